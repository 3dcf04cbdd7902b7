"""Comparing a Spark result with expected rows, order-insensitively and with float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd


def duckdb_rows(tables_dir: str, sql: str, names: tuple[str, ...]) -> pd.DataFrame:
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, pd.Timedelta):
        return v.to_pytimedelta()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df) -> list[dict]:
    if isinstance(df, list):
        return [r.asDict() if hasattr(r, "asDict") else dict(r) for r in df]
    if isinstance(df, pd.DataFrame):
        return [{k: _norm(v) for k, v in r.items()} for r in df.to_dict("records")]
    return [r.asDict() for r in df.collect()]


def _key_text(v) -> str:
    if isinstance(v, dt.datetime) and v.time() == dt.time():
        return v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return repr(v + 0.0)  # -0.0 and 0.0 are the same key
    return str(v)


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.date) and isinstance(b, dt.date) and (type(a) is dt.date or type(b) is dt.date):
        return _key_text(a) == _key_text(b)
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same_rows(actual, expected, keys: list[str], rel: float = 1e-9, abs_tol: float = 1e-12) -> None:
    got, want = rows_of(actual), rows_of(expected)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    cols = list(got[0].keys()) if got else []

    def key(r):
        return tuple((r[k] is None, _key_text(r[k])) for k in keys)

    index = {key(r): r for r in want}
    assert len(index) == len(want), "expected rows are not unique on the key"
    assert len({key(r) for r in got}) == len(got), "actual rows are not unique on the key"
    for r in got:
        w = index.get(key(r))
        assert w is not None, f"unexpected row {r}"
        for c in cols:
            assert _same(r[c], w.get(c), rel, abs_tol), f"{c}: {r[c]!r} != {w.get(c)!r} in {r}"
