"""Geodesic distances against published WGS-84 values and an independent Vincenty implementation."""

from __future__ import annotations

import math
import random

import pytest

from geodesic_reference import vincenty_km
from trailspark.functions.geodesic import geodesic_km

# (lat1, lon1, lat2, lon2, metres) on WGS-84.
KNOWN = [
    (0.0, 0.0, 0.0, 0.01, 1113.194908),
    (6.0, 0.0, 6.01, 0.0, 1105.864289),
    (43.668613, 40.258916, 43.658852, 40.250839, 1265.133526),
    (0.0, 0.0, 1.0, 0.0, 110574.388558),
    (0.0, 179.5, 0.0, -179.5, 111319.490793),
    (0.0, 0.0, 90.0, 0.0, 10001965.729),
]


def _distances(spark, rows):
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    return [r.km for r in df.select(geodesic_km("a", "b", "c", "d").alias("km")).collect()]


def test_known_values(spark):
    got = _distances(spark, [k[:4] for k in KNOWN])
    for (*_, metres), km in zip(KNOWN, got):
        assert abs(km * 1000 - metres) < 1e-3


def test_nearly_antipodal_is_finite(spark):
    (km,) = _distances(spark, [(0.0, 0.0, 0.5, 179.7)])
    assert km is not None and math.isfinite(km) and 19_900 < km < 20_010


def test_nulls_and_identical_points(spark):
    assert _distances(spark, [(None, 0.0, 1.0, 1.0), (1.0, 1.0, 1.0, 1.0)]) == [None, 0.0]


@pytest.mark.parametrize("spread", [0.001, 0.1, 1.0, 5.0])
def test_random_pairs(spark, spread):
    rnd = random.Random(spread)
    rows = []
    for _ in range(2000):
        la, lo = rnd.uniform(-85, 85), rnd.uniform(-180, 179.999)
        la2 = max(-89.9, min(89.9, la + rnd.uniform(-spread, spread)))
        lo2 = (lo + rnd.uniform(-spread, spread) + 180) % 360 - 180
        rows.append((la, lo, la2, lo2))
    for (a, b, c, d), km in zip(rows, _distances(spark, rows)):
        ref = vincenty_km(a, b, c, d)
        assert abs(km - ref) <= max(1e-6 * ref, 1e-9)


def test_far_pairs(spark):
    rnd = random.Random(7)
    rows = []
    while len(rows) < 2000:
        a, b, c, d = rnd.uniform(-85, 85), rnd.uniform(-180, 180), rnd.uniform(-85, 85), rnd.uniform(-180, 180)
        ref = vincenty_km(a, b, c, d)
        if ref is not None and 15_000 < ref < 19_000:
            rows.append((a, b, c, d, ref))
    for (*_, ref), km in zip(rows, _distances(spark, [r[:4] for r in rows])):
        assert abs(km - ref) <= 1e-6 * ref
