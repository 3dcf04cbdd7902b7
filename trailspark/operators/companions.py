"""Rides that two devices recorded at the same time.

Two people on one ride, or a phone and a watch, give two trips where demand reports
should count one. A trip is taken as a second recording of another one if most of its
points have a point of the other nearby, in time and in space.

Space and time are cut into boxes several times as wide as what counts as nearby. Each point
is looked up in its own box only, while the points it is compared with are copied to every
box they are near: fewer than two copies on average. So a trip is never compared with another as a
whole, however long both are, and only trips that meet are compared at all.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailspark.functions.geodesic import MEAN_RADIUS_KM, SHORT_HOP_KM, ecef_km, geodesic_km
from trailspark.session import output_root
from trailspark.sources.points import distinct_points
from trailspark.sources.sinks import new_version, save_and_reload

DEFAULT_SECONDS = 10
DEFAULT_METRES = 100.0
DEFAULT_MIN_SHARE = 0.8

_BOX = ["bt", "bx", "by", "bz"]
# Width of a box in reaches. Longer times would compare more points of one trip with each other.
_WIDTH = {"bt": 8, "bx": 16, "by": 16, "bz": 16}


def rides_recorded_twice(
    points: DataFrame,
    seconds: float = DEFAULT_SECONDS,
    metres: float = DEFAULT_METRES,
    min_share: float = DEFAULT_MIN_SHARE,
) -> DataFrame:
    """trip, timed_points, duplicate_of and share: the fuller recording of each trip's ride, if there is one.

    A point is covered by another trip with a point at most ``seconds`` earlier or later and
    ``metres`` away. ``duplicate_of`` is the trip that covers most points, among those that cover at
    least ``min_share`` of them and have more points, or as many and a smaller key; ``share`` is
    the part it covers. Both are null for all other trips. Points without time are ignored; a trip
    that has no others keeps its row. Repeated rows count once.
    """
    spark = points.sparkSession
    at = F.unix_micros(F.col("time").cast("timestamp"))
    placed = distinct_points(points).select("trip", "seq", "latitude", "longitude", at.alias("t"))
    # Both sides of the join and the totals read the points.
    path = new_version(os.path.join(output_root(spark), "timed_points"))
    placed = save_and_reload(spark, placed, path, compression="zstd")

    totals = placed.groupBy("trip").agg(F.count("t").alias("timed_points"))
    covered = _meetings(placed.where("t IS NOT NULL"), seconds, metres / 1000.0).groupBy("trip", "other").agg(F.count("*").alias("covered"))
    theirs = totals.select(F.col("trip").alias("other"), F.col("timed_points").alias("other_points"))
    pairs = covered.join(totals, "trip").join(theirs, "other")
    fuller = (F.col("other_points") > F.col("timed_points")) | (
        (F.col("other_points") == F.col("timed_points")) & (F.col("other") < F.col("trip"))
    )
    share = F.col("covered") / F.col("timed_points")
    best = pairs.where(fuller & (share >= min_share)).groupBy("trip").agg(
        F.min(F.struct((-F.col("covered")).alias("rank"), "other", share.alias("share"))).alias("best")
    )
    return totals.join(best, "trip", "left").select(
        "trip", "timed_points", F.col("best.other").alias("duplicate_of"), F.col("best.share").alias("share")
    )


def _meetings(placed: DataFrame, seconds: float, km: float) -> DataFrame:
    """trip, seq, other and the point's box: once for each point and each other trip that has a point near it."""
    reach = {"bt": ("t", seconds * 1e6), "bx": ("x", km), "by": ("y", km), "bz": ("z", km)}

    def box(axis: str, value: Column) -> Column:
        # Nothing is nearer than zero, so points that must agree exactly have boxes of one unit.
        return F.floor(value / F.lit(_WIDTH[axis] * float(reach[axis][1]) or 1.0))

    # Boxes need x, y and z too, but these are computed again after rows have moved: they are longer than the coordinates.
    around = placed.withColumns(dict(zip("xyz", ecef_km("latitude", "longitude"))))
    own = around.withColumns({b: box(b, F.col(reach[b][0])) for b in _BOX}).drop(*"xyz").repartition(*_BOX)
    own = own.withColumns(dict(zip("xyz", ecef_km("latitude", "longitude"))))
    copies = around.select(
        F.col("trip").alias("other"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"),
        *[F.col(c).alias(f"{c}2") for c in "txyz"],
    )
    for b in _BOX:
        value, within = F.col(f"{reach[b][0]}2"), F.lit(float(reach[b][1]) * (1 + 1e-9))
        copies = copies.withColumn(b, F.explode(F.sequence(box(b, value - within), box(b, value + within))))

    copies = copies.drop("x2", "y2", "z2").repartition(*_BOX)
    copies = copies.withColumns(dict(zip(("x2", "y2", "z2"), ecef_km("lat2", "lon2"))))

    chord = F.sqrt(sum((F.col(a) - F.col(f"{a}2")) ** 2 for a in "xyz"))
    if km <= SHORT_HOP_KM:
        away = 2.0 * MEAN_RADIUS_KM * F.asin(F.least(F.lit(1.0), chord / (2.0 * MEAN_RADIUS_KM)))
    else:
        away = geodesic_km("latitude", "longitude", "lat2", "lon2")
    near = (F.col("trip") != F.col("other")) & (F.abs(F.col("t") - F.col("t2")) <= seconds * 1e6) & (away <= km)
    # With the box, of which a point has one, repeats are dropped where the join left them, without moving the rows again.
    return own.join(copies, _BOX).where(near).select(*_BOX, "trip", "seq", "other").distinct()
