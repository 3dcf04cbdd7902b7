"""Trip reports against pandas aggregations of the brute-force trip summary."""

from __future__ import annotations

import math

import pandas as pd
import pytest

import brute
from compare import assert_same_rows
from tabledirs import tables
from trailspark.plans import catalog


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    d = tables(request.param)
    feats = brute.features(d)
    return d, feats, brute.summary(feats)


def _mean(values):
    vals = [v for v in values if v is not None and not (isinstance(v, float) and math.isnan(v))]
    return sum(vals) / len(vals) if vals else None


def _group(summary: pd.DataFrame, keys: list[str], aggs: dict) -> pd.DataFrame:
    rows = []
    for key, g in summary.groupby(keys, dropna=False):
        key = key if isinstance(key, tuple) else (key,)
        rec = {k: (None if (isinstance(v, float) and math.isnan(v)) else v) for k, v in zip(keys, key)}
        rec.update({name: f(g) for name, f in aggs.items()})
        rows.append(rec)
    return pd.DataFrame(rows).astype(object)


def test_demand_by_origin_place(spark, case):
    d, _, s = case
    want = _group(s, ["origin_country", "origin_state", "origin_city"],
                  {"trips": len, "total_distance": lambda g: float(g.distance.sum())})
    assert_same_rows(catalog.demand_by_origin_place(spark, d), want,
                     ["origin_country", "origin_state", "origin_city"], rel=1e-6, abs_tol=1e-9)


def test_origin_destination_flows(spark, case):
    d, _, s = case
    want = _group(s, ["origin_city", "destination_city"],
                  {"trips": len, "total_distance": lambda g: float(g.distance.sum()),
                   "avg_elapsed_time": lambda g: _mean(list(g.elapsed_time))})
    assert_same_rows(catalog.origin_destination_flows(spark, d), want, ["origin_city", "destination_city"], rel=1e-6, abs_tol=1e-9)


def test_speed_by_origin_city(spark, case):
    d, _, s = case
    want = _group(s, ["origin_city"], {
        "trips": len,
        "avg_speed": lambda g: _mean(list(g.average_speed)),
        "max_speed": lambda g: max((v for v in g.average_speed if v is not None), default=None),
        "avg_elapsed_time": lambda g: _mean(list(g.elapsed_time)),
    })
    assert_same_rows(catalog.speed_by_origin_city(spark, d), want, ["origin_city"], rel=1e-6, abs_tol=1e-9)


def test_peak_hour_per_city(spark, case):
    d, _, s = case
    rows = []
    valid = s[s.origin_city.notna() & s.origin_hour.notna()]
    for city, g in valid.groupby("origin_city"):
        counts = g.origin_hour.value_counts()
        top = max(counts.items(), key=lambda kv: (kv[1], -kv[0]))
        rows.append({"origin_city": city, "peak_hour": int(top[0]), "peak_trips": int(top[1]), "city_trips": len(g)})
    assert_same_rows(catalog.peak_hour_per_city(spark, d), pd.DataFrame(rows).astype(object), ["origin_city"])


def test_daily_and_monthly(spark, case):
    d, _, s = case
    s = s.assign(day=[None if t is None else t.date() for t in s.origin_time],
                 month=[None if t is None else t.date().replace(day=1) for t in s.origin_time])
    daily = _group(s, ["day"], {"trips": len, "total_distance": lambda g: float(g.distance.sum()),
                                "total_minutes": lambda g: int(sum(v for v in g.elapsed_time if v is not None))})
    assert_same_rows(catalog.daily_trip_counts(spark, d), daily, ["day"], rel=1e-6, abs_tol=1e-9)
    monthly = _group(s, ["month"], {"trips": len, "total_distance": lambda g: float(g.distance.sum()),
                                    "avg_distance": lambda g: float(g.distance.mean())})
    assert_same_rows(catalog.monthly_distance_totals(spark, d), monthly, ["month"], rel=1e-6, abs_tol=1e-9)


def test_top_trips(spark, case):
    d, _, s = case
    longest = sorted(s.itertuples(index=False), key=lambda r: (-r.distance, r.trip))[:10]
    got = catalog.top_longest_trips(spark, d).orderBy("rank").collect()
    assert [r.trip for r in got] == [r.trip for r in longest] and [r["rank"] for r in got] == list(range(1, len(got) + 1))
    fast = sorted((r for r in s.itertuples(index=False) if r.average_speed is not None and r.average_speed == r.average_speed),
                  key=lambda r: (-r.average_speed, r.trip))[:10]
    got = catalog.top_fastest_trips(spark, d).orderBy("rank").collect()
    assert [r.trip for r in got] == [r.trip for r in fast]


def test_points_per_city_and_non_null_counts(spark, case):
    d, feats, _ = case
    f = pd.DataFrame(feats).astype(object)
    counts = f[f.city.notna()].groupby("city").size().sort_values(ascending=False)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    got = {r.city: (r.points, r["rank"]) for r in catalog.points_per_city_ranked(spark, d).collect()}
    assert got == {c: (n, i + 1) for i, (c, n) in enumerate(ranked)}
    nn = catalog.non_null_counts_by_city(spark, d).collect()
    for r in nn:
        g = f[f.city == r.city]
        assert r.n_time == g.time.notna().sum() and r.n_suburb == g.suburb.notna().sum() and r.n_trip == len(g)


def test_approximate_reports(spark, case):
    d, _, s = case
    located = catalog.reverse_geocode_all_points(spark, d).where("city is not null").toPandas()
    exact = located.groupby("city").agg(points=("seq", "size"), trips=("trip", "nunique"))
    got = {r.city: r for r in catalog.approx_distinct_trips_per_city(spark, d).collect()}
    assert set(got) == set(exact.index)
    for city, e in exact.iterrows():
        assert got[city].points == e.points
        assert abs(got[city].trips_estimate - e.trips) <= max(1, 0.05 * e.trips)
    med = {r.origin_weekday: r for r in catalog.approx_median_duration_by_weekday(spark, d).collect()}
    timed = s[s.origin_time.notna()]
    for day, g in timed.groupby("origin_weekday"):
        vals = sorted(v for v in g.elapsed_time if v is not None)
        n = len(vals)
        rank_lo = sum(v < med[day].median_elapsed_time for v in vals)
        rank_hi = sum(v <= med[day].median_elapsed_time for v in vals)
        assert rank_lo - 0.01 * n - 1 <= 0.5 * n <= rank_hi + 0.01 * n + 1
        assert med[day].trips == len(g)


def test_demand_by_destination_and_suburb(spark, case):
    d, _, s = case
    keys = ["destination_country", "destination_state", "destination_city"]
    want = _group(s, keys, {"trips": len, "total_distance": lambda g: float(g.distance.sum())})
    assert_same_rows(catalog.demand_by_destination_place(spark, d), want, keys, rel=1e-6, abs_tol=1e-9)
    keys = ["origin_country", "origin_city", "origin_suburb", "origin_postcode"]
    want = _group(s, keys, {"trips": len, "avg_distance": lambda g: float(g.distance.mean()),
                            "avg_elapsed_time": lambda g: _mean(list(g.elapsed_time))})
    assert_same_rows(catalog.demand_by_origin_suburb(spark, d), want, keys, rel=1e-6, abs_tol=1e-9)


def test_trip_stats(spark, case):
    d, _, s = case
    stats = {
        "trips": len,
        "avg_speed": lambda g: _mean(list(g.average_speed)),
        "avg_distance": lambda g: float(g.distance.mean()),
        "avg_elapsed_time": lambda g: _mean(list(g.elapsed_time)),
    }
    assert_same_rows(catalog.trip_stats_by_hour(spark, d), _group(s, ["origin_hour"], stats), ["origin_hour"],
                     rel=1e-6, abs_tol=1e-9)
    stats["total_distance"] = lambda g: float(g.distance.sum())
    assert_same_rows(catalog.trip_stats_by_weekday(spark, d), _group(s, ["origin_weekday"], stats), ["origin_weekday"],
                     rel=1e-6, abs_tol=1e-9)


def test_speed_quantiles(spark, case):
    d, _, _ = case
    speeds = catalog.point_speeds(spark, d).where("hour is not null and speed_kmh is not null").toPandas()
    got = {r.hour: r for r in catalog.approx_speed_quantiles_by_hour(spark, d).collect()}
    assert set(got) == set(speeds.hour)
    for hour, g in speeds.groupby("hour"):
        assert got[hour].points == len(g)
        for q, value in ((0.5, got[hour].p50), (0.9, got[hour].p90), (0.99, got[hour].p99)):
            below, upto = (g.speed_kmh < value).mean(), (g.speed_kmh <= value).mean()
            assert below - 0.01 <= q <= upto + 0.01
