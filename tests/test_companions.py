"""Rides recorded twice, against a comparison of all pairs of points."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from compare import assert_same_rows
from geodesic_reference import vincenty_km
from trailspark.operators.companions import rides_recorded_twice
from trailspark.schemas import POINTS

START = dt.datetime(2024, 5, 1, 8)


def point(trip, seq, second, lat, lon):
    time = None if second is None else START + dt.timedelta(seconds=second)
    return trip, 0, seq, seq, time, lat, lon, None


def pairwise(rows, seconds, metres, min_share):
    trips = {}
    for r in set(rows):
        trips.setdefault(r[0], [])
        if r[4] is not None:
            trips[r[0]].append(r)
    out = []
    for trip, mine in trips.items():
        best = None
        for other, theirs in trips.items():
            if other == trip or not mine or (-len(theirs), other) > (-len(mine), trip):
                continue
            covered = sum(
                any(abs((p[4] - q[4]).total_seconds()) <= seconds and vincenty_km(p[5], p[6], q[5], q[6]) * 1000 <= metres
                    for q in theirs)
                for p in mine
            )
            if covered / len(mine) >= min_share and (best is None or (-covered, other) < best[:2]):
                best = (-covered, other, covered / len(mine))
        out.append({"trip": trip, "timed_points": len(mine), "duplicate_of": best and best[1], "share": best and best[2]})
    return out


@pytest.mark.parametrize("seconds,metres,min_share", [(10, 100.0, 0.8), (0, 60.0, 0.5), (25, 400.0, 1.0), (60, 30_000.0, 0.9)])
def test_equals_pairwise_comparison(spark, seconds, metres, min_share):
    """Made-up rides across the antimeridian, each recorded by several devices with gaps, noise and missing times."""
    rnd, rows = random.Random(5), []
    for ride in range(4):
        lat, lon = rnd.uniform(-1, 1), 179.999 - ride * 1e-3
        path = [(s, lat + s * 1e-5, lon + s * 2e-5) for s in range(0, 200, 4)]
        for device in range(4):
            kept = [p for p in path if rnd.random() < (1.0, 1.0, 0.7, 0.4)[device]]
            for seq, (s, a, o) in enumerate(kept):
                late, off = rnd.choice([0, 0, 3, 9, 15]), rnd.uniform(-1, 1) * 6e-4
                o = (o + 180) % 360 - 180
                rows.append(point(f"{ride}-{device}", seq, None if rnd.random() < 0.1 else s + late, a + off, o))
    rows += rows[:30] + [point("untimed", 0, None, 0.0, 0.0), point("alone", 0, 5, 50.0, 8.0)]
    got = rides_recorded_twice(spark.createDataFrame(rows, POINTS), seconds, metres, min_share)
    assert_same_rows(got, pairwise(rows, seconds, metres, min_share), ["trip"])


def test_no_points(spark):
    assert rides_recorded_twice(spark.createDataFrame([], POINTS)).count() == 0
