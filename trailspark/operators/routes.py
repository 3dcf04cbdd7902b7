"""Routes thinned to the few points that keep their shape.

Between two kept points, the point farthest from the line that joins them is kept too
if it is farther than the tolerance, and so on on both sides of it. A stretch between
kept points needs nothing from outside, so stretches of ordinary length are finished
one by one in memory. Longer ones are first split where they lie: each round finds
the farthest point of every long stretch at once with two aggregates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailspark.operators.ordered_groups import POSITION, number_in_groups
from trailspark.schemas import POINTS
from trailspark.session import output_root
from trailspark.sources.points import distinct_points
from trailspark.sources.sinks import new_version, save_and_reload

DEFAULT_TOLERANCE_M = 10.0
METRES_PER_DEGREE = 111_320.0
TIE_M = 1e-6  # distances closer than 1 micrometre are equal
# Points of the longest stretch that is finished in memory.
STRETCH_POINTS = 50_000

_ROUTE = ["trip", "segment"]
_VALUES = ["time", "latitude", "longitude", "elevation"]
_ORIGIN = ["first_latitude", "first_longitude"]
_ENDS = ["n", "a_east", "a_north", "b_east", "b_north", "a_seq", "b_seq"]


def thin_routes(
    points: DataFrame, tolerance_m: float = DEFAULT_TOLERANCE_M, stretch_points: int = STRETCH_POINTS
) -> DataFrame:
    """trip, segment, seq, position and the unchanged values of the points kept of every route.

    A route is the points of one trip and segment in seq order, repeats once; ``position``
    counts its kept points from 0. Its first and last point always stay. Distances are
    measured on a plane around the route's first point. Of equally far points the one with
    the smallest seq is kept.
    """
    rows = distinct_points(points).select(*_ROUTE, "seq", *_VALUES)
    sizes = rows.groupBy(*_ROUTE).agg(
        F.count("*").alias("n"), F.max("seq").alias("last_seq"),
        *(F.min_by(c.removeprefix("first_"), "seq").alias(c) for c in _ORIGIN),
    )
    long = _saved(sizes.where(F.col("n") > stretch_points).drop("n"))
    nothing = F.lit(None)
    parts = rows.join(long, _ROUTE, "left_anti").withColumns(
        {"begin": nothing.cast("long"), "last_seq": nothing.cast("long"), **{c: nothing.cast("double") for c in _ORIGIN}}
    )
    if not long.isEmpty():
        parts = parts.unionByName(_split_long(rows.join(long, _ROUTE), tolerance_m, stretch_points))

    def finish(stretch: pa.Table) -> pa.Table:
        stretch = stretch.sort_by("seq")
        origin = [stretch[c][0].as_py() for c in _ORIGIN]
        kept = kept_points(stretch["latitude"].to_numpy(), stretch["longitude"].to_numpy(), tolerance_m, *origin)
        # The last point begins the next stretch, unless the route ends here.
        if stretch["last_seq"][0].as_py() not in (None, stretch["seq"][-1].as_py()):
            kept[-1] = False
        return stretch.filter(pa.array(kept)).select([*_ROUTE, "seq", *_VALUES])

    schema = ", ".join(f"{c} {POINTS[c].dataType.simpleString()}" for c in (*_ROUTE, "seq", *_VALUES))
    kept = number_in_groups(parts.groupBy(*_ROUTE, "begin").applyInArrow(finish, schema), _ROUTE, ["seq"])
    return kept.select(*_ROUTE, "seq", (F.col(POSITION) - 1).alias("position"), *_VALUES)


def kept_points(
    latitude: np.ndarray,
    longitude: np.ndarray,
    tolerance_m: float,
    first_latitude: float | None = None,
    first_longitude: float | None = None,
) -> np.ndarray:
    """Which points of a stretch, in order, are kept; the plane's origin is its first point unless given."""
    first_latitude = latitude[0] if first_latitude is None else first_latitude
    delta = longitude - (longitude[0] if first_longitude is None else first_longitude)
    delta = np.where(delta >= 180, delta - 360, np.where(delta < -180, delta + 360, delta))
    north = METRES_PER_DEGREE * (latitude - first_latitude)
    east = METRES_PER_DEGREE * np.cos(np.radians(first_latitude)) * delta
    kept = np.zeros(len(north), dtype=bool)
    kept[[0, -1]] = True
    open_stretches = [(0, len(north) - 1)]
    while open_stretches:
        a, b = open_stretches.pop()
        if b - a < 2:
            continue
        x, y = east[a + 1 : b] - east[a], north[a + 1 : b] - north[a]
        dx, dy = east[b] - east[a], north[b] - north[a]
        along = np.clip((x * dx + y * dy) / (dx * dx + dy * dy), 0, 1) if dx or dy else 0.0
        away = np.hypot(x - along * dx, y - along * dy)
        if away.max() > tolerance_m:
            cut = a + 1 + int(np.argmax(away >= away.max() - TIE_M))
            kept[cut] = True
            open_stretches += [(a, cut), (cut, b)]
    return kept


def _saved(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return save_and_reload(spark, df, new_version(f"{output_root(spark)}/routes"), compression="zstd")


def _split_long(rows: DataFrame, tolerance_m: float, stretch_points: int) -> DataFrame:
    """Points of long routes in stretches of at most ``stretch_points``, named by their first seq (``begin``).

    A point between two stretches stands in both.
    """
    delta = F.col("longitude") - F.col("first_longitude")
    delta = F.when(delta >= 180, delta - 360).when(delta < -180, delta + 360).otherwise(delta)
    rows = rows.withColumns({
        "north": METRES_PER_DEGREE * (F.col("latitude") - F.col("first_latitude")),
        "east": METRES_PER_DEGREE * F.cos(F.radians("first_latitude")) * delta,
        "begin": F.lit(None).cast("long"),
    })
    stretch = [*_ROUTE, "begin"]
    done, rows = None, _saved(rows)
    while True:
        ends = rows.groupBy(*stretch).agg(
            F.count("*").alias("n"),
            *(f(c, "seq").alias(f"{name}_{c}") for f, name in ((F.min_by, "a"), (F.max_by, "b")) for c in ("east", "north")),
            F.min("seq").alias("a_seq"), F.max("seq").alias("b_seq"),
        )
        rows = _joined(rows, ends, stretch)
        short = rows.where(F.col("n") <= stretch_points).drop(*_ENDS)
        done = short if done is None else done.unionByName(short)
        away = _saved(rows.where(F.col("n") > stretch_points).withColumn("away", _away()))
        if away.isEmpty():
            return done.drop("east", "north")
        most = away.groupBy(*stretch).agg(F.max("away").alias("most"))
        cuts = _joined(away, most, stretch).where(F.col("away") >= F.col("most") - TIE_M)
        cuts = cuts.groupBy(*stretch).agg(F.when(F.first("most") > tolerance_m, F.min("seq")).alias("cut"))
        split = _joined(away, cuts, stretch)
        # Nothing between the ends of a stretch without a cut is kept.
        split = split.where(F.col("cut").isNotNull() | F.col("seq").isin(F.col("a_seq"), F.col("b_seq")))
        left, right = F.col("seq") <= F.col("cut"), F.col("seq") >= F.coalesce("cut", "a_seq")
        sides = F.array_compact(F.array(F.when(left, F.col("a_seq")), F.when(right, F.coalesce("cut", "a_seq"))))
        rows = _saved(split.withColumn("begin", F.explode(sides)).drop(*_ENDS, "away", "cut"))


def _joined(rows: DataFrame, facts: DataFrame, stretch: list[str]) -> DataFrame:
    """``rows`` with what is known of their stretch; before the first round ``begin`` is null."""
    facts = facts.withColumnsRenamed({c: f"_{c}" for c in stretch})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in stretch]
    return rows.join(facts, same).drop(*(f"_{c}" for c in stretch))


def _away() -> Column:
    """Metres from a point to the line between the ends of its stretch."""
    x, y = F.col("east") - F.col("a_east"), F.col("north") - F.col("a_north")
    dx, dy = F.col("b_east") - F.col("a_east"), F.col("b_north") - F.col("a_north")
    along = F.coalesce(F.try_divide(x * dx + y * dy, dx * dx + dy * dy), F.lit(0.0))
    along = F.least(F.lit(1.0), F.greatest(F.lit(0.0), along))
    return F.hypot(x - along * dx, y - along * dy)
