"""Journeys, device logbooks, speed maps and travel modes against plain Python over whole tables."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import math
import random
import statistics

import pandas as pd
import pytest

import brute
from compare import assert_same_rows
from geodesic_reference import vincenty_km
from tabledirs import tables
from trailspark.operators import passages
from trailspark.operators.classes import divide_by_value
from trailspark.operators.journeys import split_journeys
from trailspark.operators.ordered_groups import exact_medians, number_in_groups
from trailspark.plans import catalog, jobs

REL = 1e-6


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request):
    d = tables(request.param)
    return d, brute.hops(brute.distinct_points(f"{d}/track_points.parquet"))


def _journeys(hop_rows, pause):
    """Journey number of every (trip, seq)."""
    number, known, found = {}, {}, {}
    for h in hop_rows:
        trip, time = h["trip"], h["time"]
        number.setdefault(trip, 0)
        if time is not None:
            if trip in known and time - known[trip] > dt.timedelta(minutes=pause):
                number[trip] += 1
            known[trip] = time
        found[trip, h["seq"]] = number[trip]
    return found


@pytest.mark.parametrize("bucket_size", [7, 4096])
def test_journeys_are_split_at_pauses(spark, case, bucket_size):
    d, hop_rows = case
    rows = split_journeys(catalog._points(spark, d), 20, bucket_size).select("trip", "seq", "journey").collect()
    assert {(r.trip, r.seq): r.journey for r in rows} == _journeys(hop_rows, 20)
    assert len(rows) == len(hop_rows)


def test_journey_summary_equals_trip_summary_of_the_parts(spark, case, tmp_path):
    """Every journey written as a trip of its own gives the same row."""
    d, hop_rows = case
    found = _journeys(hop_rows, 30)
    actual = catalog.build_journey_summary(spark, d)
    points = pd.read_parquet(f"{d}/track_points.parquet")
    points["trip"] = [f"{t}\n{found[t, s]}" for t, s in zip(points.trip, points.seq)]
    points.to_parquet(tmp_path / "track_points.parquet", coerce_timestamps="us")
    pd.read_parquet(f"{d}/gazetteer.parquet").to_parquet(tmp_path / "gazetteer.parquet")
    expected = brute.summary(brute.features(str(tmp_path)))
    expected["journey"] = [int(t.split("\n")[1]) for t in expected.trip]
    expected["trip"] = [t.split("\n")[0] for t in expected.trip]
    assert_same_rows(actual, expected, ["trip", "journey"], rel=REL, abs_tol=1e-9)
    assert spark.table(jobs.JOURNEY_TABLE).count() == actual.count()
    assert "step" not in actual.columns


def _device(trip):
    parts = trip.split("/")
    return parts[-2] if len(parts) > 1 else None


def test_device_logbook(spark, case):
    d, hop_rows = case
    totals = brute.trip_totals(hop_rows)
    by_trip = collections.defaultdict(list)
    for h in hop_rows:
        by_trip[h["trip"]].append(h)
    rows = [
        {"device": _device(t), "trip": t, "start_time": v["first"], "end_time": v["last"], "elapsed_time": v["elapsed_time"],
         "distance": v["distance"], "trip_number": None, "previous_trip": None, "idle_minutes": None, "unrecorded_km": None}
        for t, v in totals.items()
    ]
    timed = sorted((r for r in rows if r["start_time"]), key=lambda r: (str(r["device"]), r["start_time"], r["trip"].encode()))
    for _, own in itertools.groupby(timed, key=lambda r: r["device"]):
        before = None
        for i, r in enumerate(own, 1):
            r["trip_number"] = i
            if before:
                a, b = by_trip[before["trip"]][-1], by_trip[r["trip"]][0]
                r["previous_trip"] = before["trip"]
                r["idle_minutes"] = (r["start_time"] - before["end_time"]).total_seconds() / 60
                r["unrecorded_km"] = vincenty_km(a["latitude"], a["longitude"], b["latitude"], b["longitude"])
            before = r
    assert_same_rows(catalog.device_logbook(spark, d), rows, ["trip"], rel=REL, abs_tol=1e-9)


def _speeds(hop_rows):
    for h in hop_rows:
        if h["previous_segment"] == h["segment"] and h["time"] and h["previous_time"] and h["time"] > h["previous_time"]:
            yield h, h["hop_km"] / ((h["time"] - h["previous_time"]).total_seconds() / 3600)


def test_speed_map_by_hour(spark, case):
    d, hop_rows = case
    by_hour, by_cell, trips = (collections.defaultdict(list) for _ in range(3))
    for h, speed in _speeds(hop_rows):
        cell = math.floor(h["latitude"] * 20), math.floor(h["longitude"] * 20)
        by_cell[cell].append(speed)
        by_hour[*cell, h["time"].hour].append(speed)
        trips[*cell, h["time"].hour].append(h["trip"])
    rows = []
    for (a, b, hour), speeds in by_hour.items():
        median, usual = statistics.median(speeds), statistics.median(by_cell[a, b])
        rows.append({"cell_latitude": a, "cell_longitude": b, "hour": hour, "hops": len(speeds),
                     "trips": len(set(trips[a, b, hour])), "median_speed": median, "cell_speed": usual,
                     "relative_speed": median / usual if usual else None})
    assert_same_rows(catalog.speed_map_by_hour(spark, d), rows, ["cell_latitude", "cell_longitude", "hour"], rel=1e-5, abs_tol=1e-9)


def _passages(stops):
    """(from cell, to cell, hour, minutes) of one journey's (time, cell)s, walking on from the end of every visit."""
    for i, (left, cell) in enumerate(stops[:-1]):
        if stops[i + 1][1] == cell:
            continue
        reached = set()
        for time, other in stops[i + 1 :]:
            if other == cell:
                break
            if other not in reached:
                reached.add(other)
                if time >= left:
                    yield cell, other, left.hour, (time - left).total_seconds() / 60


@pytest.mark.parametrize("cells,block", [(20, 64), (1000, 5)])
def test_travel_times_by_hour(spark, case, monkeypatch, cells, block):
    d, hop_rows = case
    monkeypatch.setattr(passages.cell_passages, "__defaults__", (block,))
    number, stops = _journeys(hop_rows, 30), collections.defaultdict(list)
    for h in hop_rows:
        if h["time"] is not None:
            cell = math.floor(h["latitude"] * cells), math.floor(h["longitude"] * cells)
            stops[h["trip"], number[h["trip"], h["seq"]]].append((h["time"], cell))
    by_hour, usual = collections.defaultdict(list), collections.defaultdict(list)
    for (trip, _), own in stops.items():
        for a, b, hour, minutes in _passages(own):
            by_hour[a, b, hour].append((trip, minutes))
            usual[a, b].append(minutes)
    rows = [
        {**dict(zip(passages.FROM_TO, a + b)), "hour": hour, "passages": len(found), "trips": len({t for t, _ in found}),
         "median_minutes": statistics.median(m for _, m in found), "usual_minutes": statistics.median(usual[a, b])}
        for (a, b, hour), found in by_hour.items()
    ]
    assert rows
    assert_same_rows(catalog.travel_times_by_hour(spark, d, cells), rows, [*passages.FROM_TO, "hour"])


def _squares(logs):
    mean = sum(logs) / len(logs)
    return sum((x - mean) ** 2 for x in logs)


def _least_sum(values, classes):
    """Smallest sum of squares of any division, trying every cut between distinct values."""
    logs = sorted(map(math.log, values))
    best = {0: 0.0}
    cuts = [i for i in range(1, len(logs)) if logs[i] > logs[i - 1]] + [len(logs)]
    for _ in range(classes):
        best = {e: min(c + _squares(logs[s:e]) for s, c in best.items() if s < e) for e in cuts if min(best) < e}
    return best[len(logs)]


def test_trip_travel_modes(spark, case):
    d, hop_rows = case
    by_trip = {h["trip"]: [] for h in hop_rows}
    for h, speed in _speeds(hop_rows):
        by_trip[h["trip"]].append(speed)
    found = {r.trip: r for r in catalog.trip_travel_modes(spark, d).collect()}
    assert found.keys() == by_trip.keys()
    for trip, speeds in by_trip.items():
        typical = found[trip].typical_speed
        assert typical == pytest.approx(statistics.median(speeds), rel=1e-5) if speeds else typical is None
        assert (found[trip].mode is None) == (not typical)
    _check_division([(r.typical_speed, r.mode) for r in found.values() if r.mode is not None], 4)


def _check_division(rows, classes):
    groups = collections.defaultdict(list)
    for value, mode in rows:
        groups[mode].append(value)
    assert sorted(groups) == list(range(min(classes, len({v for v, _ in rows}))))
    assert all(max(groups[m]) < min(groups[m + 1]) for m in range(len(groups) - 1))
    total = sum(_squares(list(map(math.log, g))) for g in groups.values())
    if len({v for v, _ in rows}) > classes:
        assert total <= 1.05 * _least_sum([v for v, _ in rows], classes) + 1e-12


@pytest.mark.parametrize("kind", ["even", "close", "few", "equal", "tight"])
def test_divisions_are_near_the_best(spark, kind):
    draw = random.Random(kind)
    values = {
        "even": [draw.lognormvariate(2, 1) for _ in range(70)],
        # Groups so close together that the first ranges can't tell them apart.
        "close": [c * (1 + draw.random() * 1e-7) for c in (5, 5.00001, 5.00002, 900) for _ in range(15)],
        "few": [3.0, 3.0, math.nextafter(3.0, 4)],
        "equal": [2.5] * 9,
        "tight": [1.0, 1.0 + 1e-6, 1.0 + 2e-6, 1.0 + 5e-6, 50.0, 60.0],
    }[kind]
    table = spark.createDataFrame([(v,) for v in [*values, None, 0.0, -1.0]], "v double")
    rows = [tuple(r) for r in divide_by_value(table, "v", 3, "mode").collect()]
    assert [m for v, m in rows if not v or v < 0] == [None] * 3
    _check_division([(v, m) for v, m in rows if m is not None], 3)


def test_groups_that_span_partitions(spark):
    draw = random.Random(1)
    rows = [("big" if i % 4 else draw.choice(["a", None]), draw.randrange(500) / 7, i) for i in range(3000)]
    table = spark.createDataFrame(rows, "k string, v double, i long").repartition(7)
    groups = collections.defaultdict(list)
    for k, v, i in rows:
        groups[k].append((v, i))
    expected = {}
    for k, own in groups.items():
        own.sort()
        for n, (v, i) in enumerate(own):
            expected[i] = (n + 1, len(own), own[n - 1][1] if n else None)
    found = number_in_groups(table, ["k"], ["v", "i"], ["i"]).collect()
    assert {r.i: (r._position, r._size, r._previous and r._previous.i) for r in found} == expected
    medians = {r.k: r.m for r in exact_medians(table, ["k"], "v", "m").collect()}
    assert medians == pytest.approx({k: statistics.median(v for v, _ in own) for k, own in groups.items()})
    assert number_in_groups(table.where("false"), ["k"], ["v", "i"]).count() == 0
