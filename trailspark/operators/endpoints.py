"""Trip endpoints: the first and last point of every trip.

Both come out of one aggregate over ``trip`` with map-side partial aggregation,
so a very long trip never has to sit in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENDPOINT_FIELDS = ["seq", "segment", "step", "time", "latitude", "longitude", "elevation"]


def first_non_null(c: str, order: str = "seq") -> Column:
    """First non-null value of ``c`` in ``order`` (null only when every value is null)."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def last_row_value(c: str, order: str = "seq") -> Column:
    """Value of ``c`` on the row with the largest ``order``, null kept."""
    return F.max_by(F.col(c), F.col(order))


def first_row_value(c: str, order: str = "seq") -> Column:
    """Value of ``c`` on the row with the smallest ``order``, null kept."""
    return F.min_by(F.col(c), F.col(order))


def trip_endpoints(points: DataFrame) -> DataFrame:
    """Two rows per trip: ``origin`` (first non-null value per column in seq order) and ``destination``.

    The destination is the literal point with the largest seq. Repeated rows are
    identical copies and cannot change either value, so no dedupe is needed.
    """
    agg = points.groupBy("trip").agg(
        F.struct(
            F.lit("origin").alias("endpoint"), *[first_non_null(c).alias(c) for c in ENDPOINT_FIELDS]
        ).alias("o"),
        F.struct(
            F.lit("destination").alias("endpoint"), *[last_row_value(c).alias(c) for c in ENDPOINT_FIELDS]
        ).alias("d"),
    )
    return agg.select("trip", F.inline(F.array("o", "d")))


def endpoint_points(points: DataFrame, fields: tuple[str, ...] = ("latitude", "longitude")) -> DataFrame:
    """The points with the smallest and the largest seq of each trip: trip, seq and ``fields``.

    A one-point trip gives one row.
    """
    agg = points.groupBy("trip").agg(
        F.struct(F.min("seq").alias("seq"), *[first_row_value(c).alias(c) for c in fields]).alias("o"),
        F.struct(F.max("seq").alias("seq"), *[last_row_value(c).alias(c) for c in fields]).alias("d"),
    )
    return agg.select("trip", F.inline(F.array_distinct(F.array("o", "d"))))


# Reference SQL (DuckDB dialect) for trip_endpoints.
TRIP_ENDPOINTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM track_points),
agg AS (
    SELECT trip,
           min(seq) AS o_seq, arg_min(segment, seq) AS o_segment, arg_min(step, seq) AS o_step,
           arg_min(time, seq) FILTER (WHERE time IS NOT NULL) AS o_time,
           arg_min(latitude, seq) AS o_latitude, arg_min(longitude, seq) AS o_longitude,
           arg_min(elevation, seq) FILTER (WHERE elevation IS NOT NULL) AS o_elevation,
           max(seq) AS d_seq
    FROM p GROUP BY trip
)
SELECT a.trip, 'origin' AS endpoint, o_seq AS seq, o_segment AS segment, o_step AS step, o_time AS time,
       o_latitude AS latitude, o_longitude AS longitude, o_elevation AS elevation
FROM agg a
UNION ALL
SELECT a.trip, 'destination', p.seq, p.segment, p.step, p.time, p.latitude, p.longitude, p.elevation
FROM agg a JOIN p ON p.trip = a.trip AND p.seq = a.d_seq
"""
