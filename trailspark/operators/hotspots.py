"""Hotspots: groups of trip starts that lie close together, by density.

A start with enough others around it is busy, and chains of busy neighbours make a
hotspot. Comparing all pairs would be quadratic where it matters most, at places with
very many starts. So space is cut into cubes whose points are all neighbours. A cube
with enough points is full: all its points are busy and belong together, whatever
their number, and the cube stands for them. Only the few points outside full cubes are
compared one by one with what is near. Whether two full cubes are linked is decided
on smaller and smaller boxes around their points, until one pair is surely
near enough or none can be.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailspark.functions.geodesic import MEAN_RADIUS_KM, SHORT_HOP_KM, ecef_km
from trailspark.operators.components import connected_components
from trailspark.operators.endpoints import first_row_value
from trailspark.session import output_root
from trailspark.sources.sinks import new_version, save_and_reload

DEFAULT_RADIUS_M = 1000.0
DEFAULT_MIN_TRIPS = 3
TIE_KM = 1e-9  # distances closer than 1 micrometre are equal
# Boxes with at most so many pairs of points are compared point by point.
FEW_PAIRS = 1000

_AXES = ("x", "y", "z")
_CELL = ("cx", "cy", "cz")


def trip_starts(points: DataFrame) -> DataFrame:
    """trip, latitude and longitude of each trip's point with the smallest seq."""
    return points.groupBy("trip").agg(*(first_row_value(c).alias(c) for c in ("latitude", "longitude")))


def trip_hotspots(
    points: DataFrame, radius_m: float = DEFAULT_RADIUS_M, min_trips: int = DEFAULT_MIN_TRIPS, few_pairs: int = FEW_PAIRS
) -> DataFrame:
    """One row per trip: its start, whether that is busy, its hotspot and the number of trips in it.

    A start is busy with at least ``min_trips`` starts, itself included, within
    ``radius_m`` (up to 20 km). A hotspot is named after the smallest trip among its busy
    starts. A start that is not busy joins the hotspot of its nearest busy
    neighbour (ties to the smallest trip), or none.
    """
    radius = radius_m / 1000.0
    if not 0 < radius <= SHORT_HOP_KM:
        raise ValueError(f"radius_m must be above 0 and at most {SHORT_HOP_KM * 1000:.0f}")
    # Up to this length the distance over ground follows from the straight one.
    chord = 2 * MEAN_RADIUS_KM * math.sin(radius / (2 * MEAN_RADIUS_KM))
    edge = chord / math.sqrt(3) * (1 - 1e-9)
    starts = trip_starts(points)
    starts = starts.withColumns(dict(zip(_AXES, ecef_km("latitude", "longitude"))))
    starts = _saved(starts.withColumns({c: F.floor(F.col(a) / edge) for c, a in zip(_CELL, _AXES)}), "starts")
    cells = starts.groupBy(*_CELL).agg(F.count("*").alias("n"), F.min("trip").alias("first"))
    cells = _saved(cells.withColumn("full", F.col("n") >= min_trips), "cells")
    starts = starts.join(cells.select(*_CELL, "full", "first"), list(_CELL))

    near = _saved(_near_lone_starts(starts, chord), "near")
    busy_alone = near.groupBy("trip").count().where(F.col("count") >= min_trips).select(F.col("trip").alias("busy_trip"))
    # Full cubes and single busy starts are the nodes, both named by their smallest trip.
    near = near.join(busy_alone, F.col("other") == F.col("busy_trip"), "left")
    near = near.withColumn("node", F.coalesce("full_first", "busy_trip")).where("node is not null").drop("busy_trip")
    near = _saved(near.join(busy_alone, F.col("trip") == F.col("busy_trip"), "left"), "busy-near")
    lone = near.where("busy_trip is not null").select(F.col("trip").alias("a"), F.col("node").alias("b")).distinct()
    roots = connected_components(lone.union(_linked_cells(starts.where("full"), chord, few_pairs)))

    least = near.where("busy_trip is null").groupBy("trip").agg(F.min("km").alias("least"))
    nearest = near.join(least, "trip").where(F.col("km") <= F.col("least") + TIE_KM)
    nearest = nearest.groupBy("trip").agg(F.min_by("node", "other").alias("joined"))
    rows = starts.join(busy_alone, F.col("trip") == F.col("busy_trip"), "left").join(nearest, "trip", "left")
    node = F.when(F.col("full"), F.col("first")).otherwise(F.coalesce("busy_trip", "joined"))
    rows = rows.withColumn("node", node).join(roots, "node", "left").withColumn("hotspot", F.coalesce("root", "node"))
    rows = _saved(rows.select("trip", "latitude", "longitude", (F.col("full") | F.col("busy_trip").isNotNull()).alias("busy"), "hotspot"), "members")
    sizes = rows.where("hotspot is not null").groupBy("hotspot").agg(F.count("*").alias("hotspot_trips"))
    return rows.join(sizes, "hotspot", "left").select("trip", "latitude", "longitude", "busy", "hotspot", "hotspot_trips")


def _saved(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    return save_and_reload(spark, df, new_version(f"{output_root(spark)}/hotspots/{name}"), compression="zstd")


def _offsets(reach: int) -> Column:
    """All steps to a cube at most ``reach`` away along each axis."""
    steps = itertools.product(range(-reach, reach + 1), repeat=3)
    return F.array(*(F.struct(*(F.lit(s).alias(c) for s, c in zip(step, _CELL))) for step in steps))


def _near_lone_starts(starts: DataFrame, chord: float) -> DataFrame:
    """(trip, other, km, full_first) for every start outside full cubes and every start near it, itself included.

    A cube that is not full has few starts, so every start meets a bounded number of them.
    """
    wide = {f"w{c}": F.floor(F.col(a) / chord) for c, a in zip(_CELL, _AXES)}
    placed = starts.withColumns(wide)
    lone = placed.where("not full").select("trip", *_AXES, *wide, F.explode(_offsets(1)).alias("step"))
    lone = lone.select(
        F.col("trip").alias("lone"), *(F.col(a).alias(f"l{a}") for a in _AXES),
        *((F.col(f"w{c}") + F.col(f"step.{c}")).alias(f"w{c}") for c in _CELL),
    )
    length = F.sqrt(sum((F.col(a) - F.col(f"l{a}")) ** 2 for a in _AXES))
    pairs = placed.join(lone, list(wide)).withColumn("chord", length).where(F.col("chord") <= chord)
    km = 2 * MEAN_RADIUS_KM * F.asin(F.col("chord") / (2 * MEAN_RADIUS_KM))
    full_first = F.when(F.col("full"), F.col("first")).alias("full_first")
    return pairs.select(F.col("lone").alias("trip"), F.col("trip").alias("other"), km.alias("km"), full_first)


def _boxes(starts: DataFrame, size: float, side: str) -> DataFrame:
    """Starts of each full cube gathered in boxes of edge ``size``: number and extent, columns prefixed by ``side``."""
    keys = [F.floor(F.col(a) / size).alias(f"{side}k{a}") for a in _AXES]
    extent = [f(a).alias(f"{side}{n}{a}") for a in _AXES for f, n in ((F.min, "low"), (F.max, "high"))]
    return starts.groupBy(F.col("first").alias(side), *keys).agg(F.count("*").alias(f"{side}n"), *extent)


def _linked_cells(starts: DataFrame, chord: float, few_pairs: int) -> DataFrame:
    """(a, b) for full cubes with a start of one near a start of the other."""
    cubes = starts.select(*_CELL, F.col("first")).distinct()
    around = cubes.select(F.col("first").alias("a"), *_CELL, F.explode(_offsets(2)).alias("step"))
    around = around.select("a", *((F.col(c) + F.col(f"step.{c}")).alias(c) for c in _CELL))
    open_pairs = _saved(cubes.withColumnRenamed("first", "b").join(around, list(_CELL)).where("a < b").select("a", "b"), "cube-pairs")
    linked = open_pairs.where("false")
    size, before = chord, None
    while not open_pairs.isEmpty():
        a_boxes, b_boxes = _boxes(starts, size, "a"), _boxes(starts, size, "b")
        if before is None:
            pairs = open_pairs.join(a_boxes, "a").join(b_boxes, "b")
        else:
            # Only boxes inside those left open before: each is half as long as its parent.
            parent = {f"{s}p{a}": F.floor(F.col(f"{s}k{a}") / 2) for s in "ab" for a in _AXES}
            a_boxes = a_boxes.withColumns({k: v for k, v in parent.items() if k[0] == "a"})
            b_boxes = b_boxes.withColumns({k: v for k, v in parent.items() if k[0] == "b"})
            pairs = before.join(a_boxes, ["a", *(f"ap{a}" for a in _AXES)]).join(b_boxes, ["b", *(f"bp{a}" for a in _AXES)])
        gaps = [F.greatest(F.lit(0.0), F.col(f"alow{a}") - F.col(f"bhigh{a}"), F.col(f"blow{a}") - F.col(f"ahigh{a}")) for a in _AXES]
        spans = [F.greatest(F.col(f"ahigh{a}") - F.col(f"blow{a}"), F.col(f"bhigh{a}") - F.col(f"alow{a}")) for a in _AXES]
        pairs = pairs.withColumns({"least": F.sqrt(sum(g**2 for g in gaps)), "most": F.sqrt(sum(s**2 for s in spans))})
        pairs = _saved(pairs.where(F.col("least") <= chord), "box-pairs")
        near = pairs.where(F.col("most") <= chord).select("a", "b")
        few = pairs.where((F.col("most") > chord) & (F.col("an") * F.col("bn") <= few_pairs))
        linked = _saved(linked.union(near).union(_compared(starts, few, size, chord)).distinct(), "linked")
        rest = pairs.where((F.col("most") > chord) & (F.col("an") * F.col("bn") > few_pairs))
        rest = rest.join(linked, ["a", "b"], "left_anti")
        before = rest.select("a", "b", *(F.col(f"{s}k{a}").alias(f"{s}p{a}") for s in "ab" for a in _AXES))
        open_pairs, size = before, size / 2
    return linked


def _compared(starts: DataFrame, pairs: DataFrame, size: float, chord: float) -> DataFrame:
    """(a, b) of box pairs in which two starts are near each other, found by comparing their few starts."""
    for s in "ab":
        own = starts.select(
            F.col("first").alias(s), *(F.col(a).alias(f"{s}{a}") for a in _AXES),
            *(F.floor(F.col(a) / size).alias(f"{s}k{a}") for a in _AXES),
        )
        pairs = pairs.join(own, [s, *(f"{s}k{a}" for a in _AXES)])
    length = F.sqrt(sum((F.col(f"a{a}") - F.col(f"b{a}")) ** 2 for a in _AXES))
    return pairs.where(length <= chord).select("a", "b")
