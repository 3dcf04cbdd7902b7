"""Nearest places where both points and places are crowded, against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from geodesic_reference import vincenty_km
from trailspark.operators.geocode import nearest_place, place_addresses
from trailspark.operators.reports import approx_distinct_trips_per_city
from trailspark.schemas import ADDRESS_COLUMNS

PLACE = "place_id long, latitude double, longitude double, " + ", ".join(f"{c} string" for c in ADDRESS_COLUMNS)


@pytest.mark.parametrize("radius, spread", [(0.5, 0.01), (6.0, 0.08), (40.0, 0.6), (0.0, 0.0001)])
def test_crowded_town(spark, radius, spread):
    """Made-up places around one corner of the antimeridian; some share a position, so the smallest id wins."""
    draw = random.Random(3)

    def somewhere():
        longitude = 180.0 + round(draw.gauss(0, spread), 4)
        return round(draw.gauss(-17.0, spread), 4), longitude - 360 if longitude >= 180 else longitude

    places = [(i, *somewhere()) for i in range(300)]
    places += [(1000 - i, lat, lon) for i, lat, lon in places[:60]] + [(-i, lat, lon) for i, lat, lon in places[60:90]]
    points = [(i, *somewhere()) for i in range(90)] + [(400, *places[5][1:]), (401, None, None), (402, 10.0, 10.0)]
    rows = [(*p, *[f"{c} {p[0]}" for c in ADDRESS_COLUMNS]) for p in places]
    found = nearest_place(
        spark.createDataFrame(points, "id long, latitude double, longitude double"), spark.createDataFrame(rows, PLACE), radius, points_per_task=50
    )
    got = {r.id: r for r in found.collect()}
    assert len(got) == len(points)
    for i, lat, lon in points:
        best = None
        if lat is not None and lat < 0:
            away = [(vincenty_km(lat, lon, p[1], p[2]), p[0]) for p in places]
            least = min(away)[0]
            best = min((p for d, p in away if d <= least + 1e-9), default=None) if least <= radius else None
        assert got[i].place_id == best
        assert got[i][ADDRESS_COLUMNS[0]] == (None if best is None else f"{ADDRESS_COLUMNS[0]} {best}")
        assert best is None or math.isclose(got[i].distance_km, least, rel_tol=1e-6, abs_tol=1e-9)


def test_trips_per_city_in_a_crowded_town(spark):
    """Made-up town: 3,000 points within reach of 3,000 places, 9 million pairs, none of which need to be compared."""
    places = spark.range(3000).selectExpr(
        "id AS place_id", "50 + (id % 60) / 10000 AS latitude", "8 + floor(id / 60) / 10000 AS longitude",
        "map('city', if(id % 60 < 30, 'South', 'North')) AS address",
    )
    points = spark.range(3000).selectExpr(
        "concat('trip ', id % 50) AS trip", "id AS seq", "50 + (id % 60) / 10000 AS latitude", "8 + (id % 50) / 10000 AS longitude"
    )
    found = approx_distinct_trips_per_city(nearest_place(points, place_addresses(places)))
    got = {r.city: (r.points, r.trips_estimate) for r in found.collect()}
    assert got == {"North": (1500, 50), "South": (1500, 50)}
