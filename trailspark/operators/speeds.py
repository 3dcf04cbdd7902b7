"""Travel speed from single hops: maps by place and hour, and typical speeds of trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailspark.functions.timefmt import hour_of_day, seconds_between
from trailspark.operators.classes import divide_by_value
from trailspark.operators.hops import point_hops
from trailspark.operators.ordered_groups import exact_medians
from trailspark.session import output_root
from trailspark.sources.sinks import new_version, save_and_reload

CELL = ["cell_latitude", "cell_longitude"]
DEFAULT_CELLS_PER_DEGREE = 20
DEFAULT_MODES = 4


def grid_cell(cells_per_degree: float) -> list[Column]:
    """The grid cell of a row's latitude and longitude, as two whole numbers."""
    return [F.floor(F.col(c.removeprefix("cell_")) * float(cells_per_degree)).cast("long").alias(c) for c in CELL]


def hop_speeds(points: DataFrame) -> DataFrame:
    """trip, time, latitude, longitude and speed_kmh of every hop, at its second point.

    A hop joins two consecutive points of one segment, both with a time, the second later than the first.
    """
    seconds = seconds_between("previous_time", "time")
    moving = (F.col("previous_segment") == F.col("segment")) & (seconds > 0)
    speed = F.col("hop_km") / (seconds / 3600.0)
    return point_hops(points).where(moving).select("trip", "time", "latitude", "longitude", speed.alias("speed_kmh"))


def speed_map_by_hour(points: DataFrame, cells_per_degree: float = DEFAULT_CELLS_PER_DEGREE) -> DataFrame:
    """Median speed of each grid cell in each hour of the day, also relative to the cell's median at all hours.

    Medians are exact; no cell has to fit in one task.
    """
    spark = points.sparkSession
    hops = hop_speeds(points).select(
        *grid_cell(cells_per_degree),
        hour_of_day("time").alias("hour"), "trip", "speed_kmh",
    )
    # Read by three aggregates.
    hops = save_and_reload(spark, hops, new_version(f"{output_root(spark)}/hop_speeds"), compression="zstd")
    counts = hops.groupBy(*CELL, "hour").agg(F.count("*").alias("hops"), F.count_distinct("trip").alias("trips"))
    by_hour = exact_medians(hops, [*CELL, "hour"], "speed_kmh", "median_speed")
    by_cell = exact_medians(hops, CELL, "speed_kmh", "cell_speed")
    relative = F.when(F.col("cell_speed") != 0, F.col("median_speed") / F.col("cell_speed"))
    return counts.join(by_hour, [*CELL, "hour"]).join(by_cell, CELL).select(
        *CELL, "hour", "hops", "trips", "median_speed", "cell_speed", relative.alias("relative_speed")
    )


def trip_travel_modes(points: DataFrame, modes: int = DEFAULT_MODES) -> DataFrame:
    """trip, typical_speed (median of its hops) and mode, numbered from the slowest.

    Modes divide the logarithms of the speeds so that they differ little within a mode.
    Trips without hops have no speed; trips that don't move have no mode.
    """
    spark = points.sparkSession
    typical = exact_medians(hop_speeds(points), ["trip"], "speed_kmh", "typical_speed")
    trips = points.select("trip").distinct().join(typical, "trip", "left")
    trips = save_and_reload(spark, trips, new_version(f"{output_root(spark)}/typical_speeds"), compression="zstd")
    return divide_by_value(trips, "typical_speed", modes, "mode")
