"""Trip-level measures: duration, geodesic length and average speed.

Every measure is an aggregate over ``trip`` with map-side partial aggregation,
so a trip with a huge number of points costs one partial row per task instead
of one overloaded task. Point order is ``seq`` (document order), never ``time``:
recorded clocks can tie or run backwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailspark.functions.timefmt import rounded_minutes
from trailspark.operators.hops import BUCKET, hop_3d_km, point_hops


def timed_seq() -> Column:
    """``seq`` of points that have a time, null otherwise (ordering key that skips missing times)."""
    return F.when(F.col("time").isNotNull(), F.col("seq"))


def first_last_time_aggs() -> list[Column]:
    """Aggregates for the first and last non-null time in ``seq`` order."""
    return [
        F.min_by("time", timed_seq()).alias("first_time"),
        F.max_by("time", timed_seq()).alias("last_time"),
    ]


def average_speed(distance: str | Column = "distance", minutes: str | Column = "elapsed_time") -> Column:
    """km/h from km and rounded minutes.

    Zero minutes give 0 for a trip that moved and null for one that did not;
    null minutes give null. Never infinite or NaN.
    """
    d = F.col(distance) if isinstance(distance, str) else distance
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    return (
        F.when(m.isNull(), F.lit(None).cast("double"))
        .when(m == 0, F.when(d > 0, F.lit(0.0)))
        .otherwise(d / (m.cast("double") / 60.0))
    )


def trip_elapsed_minutes(points: DataFrame) -> DataFrame:
    """trip, elapsed_time: rounded minutes from the first to the last timed point in seq order.

    Repeated rows are identical copies, so they cannot change a first or last
    value and the aggregate runs on the raw table without a dedupe shuffle.
    """
    return points.groupBy("trip").agg(*first_last_time_aggs()).select(
        "trip", rounded_minutes("first_time", "last_time").alias("elapsed_time")
    )


def trip_elapsed_interval(points: DataFrame) -> DataFrame:
    """trip, elapsed: exact day-to-second interval between first and last timed points."""
    return points.groupBy("trip").agg(*first_last_time_aggs()).select(
        "trip", (F.col("last_time") - F.col("first_time")).alias("elapsed")
    )


def bucket_totals(hops: DataFrame) -> DataFrame:
    """Per (trip, seq bucket): first and last timed point (time and seq) and the sum of hops.

    Hops are clustered on (trip, bucket), so this aggregate needs no shuffle.
    """
    return hops.groupBy("trip", BUCKET).agg(
        F.min_by("time", timed_seq()).alias("first_time"),
        F.min(timed_seq()).alias("first_seq"),
        F.max_by("time", timed_seq()).alias("last_time"),
        F.max(timed_seq()).alias("last_seq"),
        F.sum("hop_km").alias("distance"),
    )


def trip_totals_from_buckets(buckets: DataFrame) -> DataFrame:
    """trip, first_time, last_time, elapsed_time, distance, average_speed from :func:`bucket_totals` rows."""
    agg = buckets.groupBy("trip").agg(
        F.min_by("first_time", "first_seq").alias("first_time"),
        F.max_by("last_time", "last_seq").alias("last_time"),
        F.sum("distance").alias("distance"),
    )
    return agg.select(
        "trip",
        "first_time",
        "last_time",
        rounded_minutes("first_time", "last_time").alias("elapsed_time"),
        "distance",
    ).withColumn("average_speed", average_speed())


def trip_totals_from_hops(hops: DataFrame, *more: Column) -> DataFrame:
    """trip, first_time, last_time, distance, elapsed_time, average_speed from :func:`point_hops` rows.

    ``more`` are further aggregates over the points of a trip, taken in the same pass.
    """
    agg = hops.groupBy("trip").agg(*first_last_time_aggs(), F.sum("hop_km").alias("distance"), *more)
    return agg.withColumn("elapsed_time", rounded_minutes("first_time", "last_time")).withColumn(
        "average_speed", average_speed()
    )


def trip_duration_distance_speed(points: DataFrame) -> DataFrame:
    """trip, elapsed_time, distance, average_speed for every trip of a point table."""
    return trip_totals_from_hops(point_hops(points)).select(
        "trip", "elapsed_time", "distance", "average_speed"
    )


def trip_distance_km(points: DataFrame) -> DataFrame:
    """trip, distance: sum of geodesic hops in seq order, across segment gaps."""
    return point_hops(points).groupBy("trip").agg(F.sum("hop_km").alias("distance"))


def trip_distance_3d_km(points: DataFrame) -> DataFrame:
    """trip, distance_3d: sum of hops that include elevation change; hops lacking an elevation are skipped."""
    return (
        point_hops(points)
        .withColumn("hop_3d_km", hop_3d_km())
        .groupBy("trip")
        .agg(F.coalesce(F.sum("hop_3d_km"), F.lit(0.0)).alias("distance_3d"))
    )


# Reference SQL (DuckDB dialect, tables registered as views by name) stating the
# same results without Spark; the tests compare the queries with it.
TRIP_ELAPSED_MINUTES_SQL = """
WITH ends AS (
    SELECT trip,
           arg_min(time, seq) FILTER (WHERE time IS NOT NULL) AS first_time,
           arg_max(time, seq) FILTER (WHERE time IS NOT NULL) AS last_time
    FROM track_points GROUP BY trip
)
SELECT trip,
       CAST(round_even(date_diff('microsecond', first_time, last_time) / 60000000.0, 0) AS BIGINT) AS elapsed_time
FROM ends
"""

TRIP_ELAPSED_INTERVAL_SQL = """
WITH ends AS (
    SELECT trip,
           arg_min(time, seq) FILTER (WHERE time IS NOT NULL) AS first_time,
           arg_max(time, seq) FILTER (WHERE time IS NOT NULL) AS last_time
    FROM track_points GROUP BY trip
)
SELECT trip, last_time - first_time AS elapsed FROM ends
"""
