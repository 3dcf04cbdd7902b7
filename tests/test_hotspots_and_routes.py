"""Hotspots and thinned routes against plain Python over whole tables and made-up shapes."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random

import pytest

import brute
from compare import assert_same_rows
from geodesic_reference import vincenty_km
from tabledirs import tables
from trailspark.operators.components import connected_components
from trailspark.operators.hotspots import trip_hotspots
from trailspark.operators.routes import thin_routes
from trailspark.plans import catalog
from trailspark.schemas import POINTS

POINT_FIELDS = ["trip", "segment", "step", "seq", "time", "latitude", "longitude", "elevation"]


def _hotspots(starts, radius_m, least):
    """Rows of the hotspot table from all pairs of starts."""
    near = {t: [] for t in starts}
    for t, (lat, lon) in starts.items():
        for u, (plat, plon) in starts.items():
            if abs(lat - plat) < 0.3:
                d = vincenty_km(lat, lon, plat, plon)
                if d <= radius_m / 1000:
                    near[t].append((d, u))
    busy = {t for t, others in near.items() if len(others) >= least}
    name = {t: t for t in busy}
    changed = True
    while changed:
        changed = False
        for t in busy:
            low = min(name[u] for _, u in near[t] if u in busy)
            changed |= low != name[t]
            name[t] = low
    for t in starts.keys() - busy:
        around = [(d, u) for d, u in near[t] if u in busy]
        if around:
            name[t] = name[min(u for d, u in around if d <= min(around)[0] + 1e-9)]
    sizes = collections.Counter(name.values())
    return [{"trip": t, "latitude": p[0], "longitude": p[1], "busy": t in busy, "hotspot": name.get(t),
             "hotspot_trips": sizes.get(name.get(t))} for t, p in starts.items()]


@pytest.mark.parametrize("scale, radius_m, least", [("sf0.01", 1000, 3), ("odd", 1000, 3), ("odd", 5000, 2)])
def test_hotspots_of_tables(spark, scale, radius_m, least):
    points = brute.distinct_points(f"{tables(scale)}/track_points.parquet").drop_duplicates("trip")
    starts = {r.trip: (r.latitude, r.longitude) for r in points.itertuples()}
    actual = catalog.trip_hotspots(spark, tables(scale), radius_m, least)
    assert_same_rows(actual, _hotspots(starts, radius_m, least), ["trip"])


def _points(spark, rows):
    time = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(t, s, 0, q, time, la, lo, None) for t, s, q, la, lo in rows], POINTS)


@pytest.mark.parametrize("few_pairs", [1, 1000])
def test_crowded_starts(spark, few_pairs):
    """Crowds side by side, some just near enough and some just not, one across the antimeridian."""
    draw = random.Random(2)
    rows = []
    for centre, spread in [((0.0, 0.0), 1), ((0.0, 0.0118), 1), ((0.0, 0.0245), 1), ((50.0, 179.9995), 3), ((50.02, 10.0), 12)]:
        for _ in range(40):
            lat, lon = (c + draw.uniform(-0.001, 0.001) * spread for c in centre)
            rows.append((f"t{draw.randrange(10**6):06d}", 0, 0, lat, (lon + 180) % 360 - 180))
    starts = {t: (la, lo) for t, _, _, la, lo in rows}
    rows = [(t, 0, 0, *p) for t, p in starts.items()]
    found = trip_hotspots(_points(spark, rows), 1200, 4, few_pairs)
    assert_same_rows(found, _hotspots(starts, 1200, 4), ["trip"])


def test_hotspots_of_no_points(spark):
    assert trip_hotspots(_points(spark, [])).count() == 0


def test_components_of_text_nodes(spark):
    edges = [("d", "c"), ("c", "b"), ("x", "y"), ("b", "a"), ("q", "q"), (None, "a"), ("e", "d")]
    found = connected_components(spark.createDataFrame(edges, "a string, b string")).collect()
    assert {(r.node, r.root) for r in found} == {(c, "a") for c in "abcde"} | {("x", "x"), ("y", "x")}


def _thinned(rows, tolerance):
    """seq of the kept points of one route (seq, latitude, longitude), by recursion."""
    _, lat0, lon0 = rows[0]
    flat = [(111320 * math.cos(math.radians(lat0)) * ((lo - lon0 + 180) % 360 - 180), 111320 * (la - lat0)) for _, la, lo in rows]
    kept = {0, len(rows) - 1}

    def away(p, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        size = dx * dx + dy * dy
        t = min(1, max(0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / size)) if size else 0
        return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)

    def split(a, b):
        between = [away(flat[i], flat[a], flat[b]) for i in range(a + 1, b)]
        if between and max(between) > tolerance:
            cut = a + 1 + next(i for i, d in enumerate(between) if d >= max(between) - 1e-6)
            kept.add(cut)
            split(a, cut)
            split(cut, b)

    split(0, len(rows) - 1)
    return [rows[i][0] for i in sorted(kept)]


@pytest.mark.parametrize("scale, tolerance, stretch_points", [("sf0.001", 10, 50_000), ("odd", 10, 50_000), ("odd", 25, 60)])
def test_routes_of_tables(spark, scale, tolerance, stretch_points):
    points = brute.distinct_points(f"{tables(scale)}/track_points.parquet")
    rows = []
    for (trip, segment), g in points.groupby(["trip", "segment"]):
        seqs = _thinned(list(zip(g.seq, g.latitude, g.longitude)), tolerance)
        own = g.set_index("seq")
        for i, seq in enumerate(seqs):
            values = {c: getattr(own.loc[seq], c) for c in ("time", "latitude", "longitude", "elevation")}
            rows.append({"trip": trip, "segment": segment, "seq": seq, "position": i,
                         **{k: None if v != v else v for k, v in values.items()}})
    actual = thin_routes(catalog._points(spark, tables(scale)), tolerance, stretch_points)
    assert_same_rows(actual, rows, ["trip", "seq"], rel=0, abs_tol=0)


def test_made_up_routes(spark):
    """A loop that ends where it starts, a straight line, a standing device, a zigzag over the antimeridian, one point."""
    shapes = {
        "loop": [(0, 0), (0, 1), (1, 1), (1, 0), (0, 0)],
        "line": [(i, i) for i in range(30)],
        "still": [(5, 5)] * 9,
        "zigzag": [(i % 2, 179.9 + i / 20 - 360 * (i > 1)) for i in range(9)],
        "one": [(3, 3)],
    }
    rows = [(name, 4, 7 * i, la * 1.0, lo * 1.0) for name, shape in shapes.items() for i, (la, lo) in enumerate(shape)]
    for stretch_points in (3, 50_000):
        found = collections.defaultdict(list)
        for r in thin_routes(_points(spark, rows), 10, stretch_points).orderBy("trip", "position").collect():
            found[r.trip].append(r.seq)
        assert found == {n: _thinned([(7 * i, la * 1.0, lo * 1.0) for i, (la, lo) in enumerate(s)], 10) if len(s) > 1 else [0]
                         for n, s in shapes.items()}
