"""Reverse geocoding as a spatial join: the nearest gazetteer place within a radius.

Points and places meet in Earth-centred cubes a few radii wide. A place within geodesic
distance r of a point has a straight-line chord of at most r, so each place is copied to
every cube that is no farther from it than the radius (the gazetteer is the smaller side).
Points belong to one cube only: there is no special case at the poles or the antimeridian.

A cube with many points is dealt out to several tasks, each with all places of the cube. In
a task, a tree of nested boxes finds each point's nearest place without comparing it with all
the others, so neither the work nor the rows that move grow with how crowded a town is.

The exact geodesic distance is computed for the places so found. The nearest place wins;
distances within one micrometre tie and go to the smallest ``place_id``. Points without a
place in range are kept with nulls.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailspark.functions.address import address_fields
from trailspark.functions.boxtree import BoxTree
from trailspark.functions.geodesic import MEAN_RADIUS_KM, SHORT_HOP_KM, ecef_km, geodesic_km_sql
from trailspark.schemas import ADDRESS_COLUMNS

DEFAULT_RADIUS_KM = 6.0
TIE_KM = 1e-9  # one micrometre
POINTS_PER_TASK = 200_000

_CUBE = ["_cx", "_cy", "_cz"]
_CUBE_RADII = 2
_POINT = ["_qx", "_qy", "_qz"]
_PLACE = ["_px", "_py", "_pz"]


def place_addresses(gazetteer: DataFrame) -> DataFrame:
    """place_id, latitude, longitude and the six address fields of each gazetteer place."""
    return gazetteer.select("place_id", "latitude", "longitude", *address_fields("address"))


def nearest_place(
    points: DataFrame,
    places: DataFrame,
    radius_km: float = DEFAULT_RADIUS_KM,
    lat: str = "latitude",
    lon: str = "longitude",
    points_per_task: int = POINTS_PER_TASK,
) -> DataFrame:
    """Attach the nearest place within ``radius_km`` to each row of ``points``.

    ``places`` is the output of :func:`place_addresses` (or any frame with place_id,
    latitude, longitude and the address columns). Returns every column of ``points`` plus
    ``place_id``, ``distance_km`` and the six address columns, null when nothing is in range.
    """
    radius = float(radius_km)
    # Nothing is nearer than zero, so a search for equal positions has cubes of one kilometre.
    edge = _CUBE_RADII * radius or 1.0
    placed = points.withColumns(dict(zip(_POINT, ecef_km(lat, lon))))
    # Rows without a position are in a cube of their own, far from any place.
    placed = placed.withColumns(
        {c: F.coalesce(F.floor(F.col(q) / edge), F.lit(2**40)) for c, q in zip(_CUBE, _POINT)}
    )
    parts = placed.groupBy(*_CUBE).agg(F.ceil(F.count("*") / points_per_task).alias("_parts"))
    spread = F.pmod(F.xxhash64(*points.columns), F.coalesce("_parts", F.lit(1)))
    placed = placed.join(parts, _CUBE, "left").withColumn("_part", spread).drop("_parts")

    copies = places.where("place_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "place_id", F.col("latitude").alias("_plat"), F.col("longitude").alias("_plon"), *ADDRESS_COLUMNS,
        *[c.alias(p) for c, p in zip(ecef_km("latitude", "longitude"), _PLACE)],
    )
    carried = T.StructType([T.StructField(f.name, f.dataType) for f in copies.schema])
    within = radius * (1 + 1e-9) + TIE_KM
    for c, p in zip(_CUBE, _PLACE):
        cubes = F.sequence(F.floor((F.col(p) - within) / edge), F.floor((F.col(p) + within) / edge))
        copies = copies.withColumn(c, F.explode(cubes))
    every_part = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    copies = copies.join(parts, _CUBE).withColumn("_part", every_part).drop("_parts")

    kept = [*points.columns, *_POINT]
    near = T.StructField("_near", T.ArrayType(carried))

    def search(some: pa.Table, around: pa.Table) -> pa.Table:
        return some.select(kept).append_column("_near", _nearest(some, around.select(carried.names), within))

    keys = [*_CUBE, "_part"]
    schema = T.StructType([*placed.select(*kept).schema, near])
    found = placed.groupBy(*keys).cogroup(copies.groupBy(*keys)).applyInArrow(search, schema)
    return _choose(found, radius, lat, lon).select(
        *points.columns,
        F.col("_place.place_id").alias("place_id"),
        F.col("_place._d").alias("distance_km"),
        *[F.col(f"_place.{c}").alias(c) for c in ADDRESS_COLUMNS],
    )


def _nearest(points: pa.Table, places: pa.Table, within: float) -> pa.Array:
    """For each point the rows of ``places`` that may be its nearest place: one, unless distances tie."""

    def positions(rows: pa.Table, columns: list[str]) -> np.ndarray:
        return np.stack([rows[c].to_numpy() for c in columns], axis=1)

    point = place = np.zeros(0, np.int64)
    if len(points) and len(places):
        # Of places at one position only the smallest place_id can win.
        where = positions(places, _PLACE)
        order = np.lexsort((places["place_id"].to_numpy(), *where.T))
        where = where[order]
        first = np.append(True, (where[1:] != where[:-1]).any(axis=1))
        point, place = BoxTree(where[first]).nearest(positions(points, _POINT), within, TIE_KM)
        place = order[first][place]
    ends = np.append(0, np.cumsum(np.bincount(point, minlength=len(points))))
    rows = places.take(pa.array(place))
    rows = pa.StructArray.from_arrays([c.combine_chunks() for c in rows.columns], names=rows.column_names)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)


def _choose(found: DataFrame, radius: float, lat: str, lon: str) -> DataFrame:
    """Add ``_place``, the winner of ``_near`` with its geodesic distance ``_d``; null when none is within the radius."""
    if radius <= SHORT_HOP_KM:
        # Every candidate is a short hop: the geodesic follows from the chord.
        chord = "sqrt(" + " + ".join(f"pow({q} - p.{p}, 2)" for q, p in zip(_POINT, _PLACE)) + ")"
        exact = f"2.0D * {MEAN_RADIUS_KM!r}D * asin(least(1.0D, {chord} / {2.0 * MEAN_RADIUS_KM!r}D))"
    else:
        exact = geodesic_km_sql(f"`{lat}`", f"`{lon}`", "p._plat", "p._plon")
    fields = ", ".join(f"p.{c} AS {c}" for c in ADDRESS_COLUMNS)
    measured = F.expr(f"transform(_near, p -> struct(p.place_id AS place_id, {exact} AS _d, {fields}))")
    found = found.withColumn("_near", measured)
    found = found.withColumn("_least", F.array_min(F.transform("_near", lambda p: p["_d"])))
    tied = F.filter("_near", lambda p: (p["_d"] <= F.col("_least") + TIE_KM) & (p["_d"] <= radius))
    return found.withColumn("_place", F.array_min(tied))


# Reference SQL (DuckDB dialect) for reading the address fields of the gazetteer.
GAZETTEER_ADDRESS_FIELDS_SQL = """
SELECT place_id, latitude, longitude,
       address['country'] AS country, address['state'] AS state,
       CASE WHEN map_contains(address, 'city') THEN address['city'] ELSE address['town'] END AS city,
       address['suburb'] AS suburb, address['neighbourhood'] AS neighbourhood, address['postcode'] AS postcode
FROM gazetteer
"""
