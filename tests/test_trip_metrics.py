"""Distances, durations and speeds against a plain Python version with an independent geodesic."""

from __future__ import annotations

import pandas as pd
import pytest

import brute
from compare import assert_same_rows
from tabledirs import tables
from trailspark.plans import catalog

REL = 1e-6


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    d = tables(request.param)
    hop_rows = brute.hops(brute.distinct_points(f"{d}/track_points.parquet"))
    return d, hop_rows, brute.trip_totals(hop_rows)


def test_trip_duration_distance_speed(spark, case):
    d, _, totals = case
    expected = [{"trip": k, "elapsed_time": v["elapsed_time"], "distance": v["distance"],
                 "average_speed": v["average_speed"]} for k, v in totals.items()]
    assert_same_rows(catalog.trip_duration_distance_speed(spark, d), pd.DataFrame(expected).astype(object),
                     ["trip"], rel=REL, abs_tol=1e-9)


def test_trip_distance_3d(spark, case):
    d, _, totals = case
    expected = [{"trip": k, "distance_3d": v["distance_3d"]} for k, v in totals.items()]
    assert_same_rows(catalog.trip_distance_3d_km(spark, d), pd.DataFrame(expected), ["trip"], rel=REL, abs_tol=1e-9)


def test_point_hop_distances(spark, case):
    d, hop_rows, _ = case
    cols = ["trip", "seq", "previous_latitude", "previous_longitude", "previous_elevation", "hop_km"]
    expected = pd.DataFrame([{c: h[c] for c in cols} for h in hop_rows]).astype(object)
    assert_same_rows(catalog.point_hop_distances(spark, d), expected, ["trip", "seq"], rel=REL, abs_tol=1e-9)


def test_point_speeds(spark, case):
    """Speeds follow from each row's own hop and gap; the hops themselves are checked above."""
    d, hop_rows, _ = case
    actual = {(r.trip, r.seq): r.hop_km for r in catalog.point_hop_distances(spark, d).collect()}
    rows = []
    for h in hop_rows:
        gap = None
        if h["time"] is not None and h["previous_time"] is not None:
            gap = (h["time"] - h["previous_time"]).total_seconds()
        rows.append({"trip": h["trip"], "seq": h["seq"], "hour": None if h["time"] is None else h["time"].hour,
                     "hop_km": h["hop_km"], "gap_seconds": gap,
                     "speed_kmh": actual[(h["trip"], h["seq"])] / (gap / 3600.0) if gap is not None and gap > 0 else None})
    assert_same_rows(catalog.point_speeds(spark, d), pd.DataFrame(rows).astype(object), ["trip", "seq"],
                     rel=REL, abs_tol=1e-9)


def test_segment_summary(spark, case):
    d, hop_rows, _ = case
    segs: dict = {}
    for h in hop_rows:
        s = segs.setdefault((h["trip"], h["segment"]), {"points": 0, "first_seq": h["seq"], "last_seq": h["seq"],
                                                        "start_time": None, "end_time": None, "distance_km": 0.0})
        s["points"] += 1
        s["last_seq"] = h["seq"]
        if h["time"] is not None:
            s["start_time"] = s["start_time"] or h["time"]
            s["end_time"] = h["time"]
        if h["previous_segment"] == h["segment"]:
            s["distance_km"] += h["hop_km"]
    rows = [{"trip": t, "segment": g, **v,
             "elapsed_seconds": None if v["start_time"] is None else (v["end_time"] - v["start_time"]).total_seconds()}
            for (t, g), v in segs.items()]
    assert_same_rows(catalog.segment_summary(spark, d), pd.DataFrame(rows).astype(object), ["trip", "segment"],
                     rel=REL, abs_tol=1e-9)


def test_segment_gaps(spark, case):
    d, hop_rows, _ = case
    rows = []
    for before, h in zip([None, *hop_rows], hop_rows):
        if h["previous_segment"] is None or h["previous_segment"] == h["segment"]:
            continue
        gap = None
        if h["time"] is not None and h["previous_time"] is not None:
            gap = (h["time"] - h["previous_time"]).total_seconds()
        rows.append({"trip": h["trip"], "previous_segment": h["previous_segment"], "segment": h["segment"],
                     "last_seq_before": before["seq"], "first_seq_after": h["seq"],
                     "gap_start": h["previous_time"], "gap_end": h["time"], "gap_seconds": gap, "jump_km": h["hop_km"]})
    assert rows, "the tables hold multi-segment trips"
    assert_same_rows(catalog.segment_gaps(spark, d), pd.DataFrame(rows).astype(object), ["trip", "first_seq_after"],
                     rel=REL, abs_tol=1e-9)


def test_trip_distance_and_3d_hops(spark, case):
    d, hop_rows, totals = case
    expected = pd.DataFrame([{"trip": k, "distance": v["distance"]} for k, v in totals.items()])
    assert_same_rows(catalog.trip_distance_km(spark, d), expected, ["trip"], rel=REL, abs_tol=1e-9)
    expected = pd.DataFrame([{c: h[c] for c in ("trip", "seq", "hop_3d_km")} for h in hop_rows]).astype(object)
    assert_same_rows(catalog.point_hop_distances_3d(spark, d), expected, ["trip", "seq"], rel=REL, abs_tol=1e-9)


def test_distinct_points(spark, case):
    """A second run replaces what the table name stands for instead of adding to it."""
    d, hop_rows, _ = case
    cols = ["trip", "seq", "time", "latitude", "longitude", "elevation"]
    expected = pd.DataFrame([{c: h[c] for c in cols} for h in hop_rows]).astype(object)
    for _ in range(2):
        catalog.distinct_points(spark, d)
    assert_same_rows(spark.table("distinct_points").select(*cols), expected, ["trip", "seq"])
