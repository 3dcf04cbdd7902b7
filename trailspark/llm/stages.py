"""Intermediate tables and Arrow helpers shared by the text operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from trailspark.session import output_root


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def saved(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder of the shared job storage and read it back.

    Later steps then start from the files: a lost executor costs no recomputation
    of what stands before, and a table used twice is computed once. ``batch_rows``
    bounds the rows that cross into Python at once, for tables with large values.
    """
    path = os.path.join(output_root(df.sparkSession), f"{name}-{uuid.uuid4().hex[:12]}")
    conf = df.sparkSession.conf
    before = conf.get(BATCH_ROWS)
    try:
        conf.set(BATCH_ROWS, str(batch_rows or before))
        df.write.parquet(path)
    finally:
        conf.set(BATCH_ROWS, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows with equal ``keys`` as one table each, from batches that are sorted by them.

    Only the run at the edge of a batch is carried over to the next one.
    """
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [table[k].to_numpy(zero_copy_only=False) for k in keys]
        cuts = [0]
        cuts += [i + 1 for i in _changes(columns)]
        cuts.append(table.num_rows)
        for a, b in zip(cuts[:-1], cuts[1:]):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
            last = key
    if held:
        yield pa.concat_tables(held)


def _changes(columns) -> list[int]:
    changed = None
    for c in columns:
        here = c[1:] != c[:-1]
        changed = here if changed is None else changed | here
    return changed.nonzero()[0].tolist()
