"""Time-series views of the point table: filters, resampling, global ordering and calendars.

Times are wall-clock ``timestamp_ntz``; truncation is done field by field so
that no session time zone can move a value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.functions.timefmt import hour_of_day, local_wall_clock, truncate_ntz, weekday_name
from trailspark.operators.ranking import global_row_number
from trailspark.schemas import POINT_COLUMNS
from trailspark.sources.points import distinct_points

VALUE_COLUMNS = ["trip", "segment", "step", "seq", "latitude", "longitude", "elevation"]


def points_of_trip(points: DataFrame, trip_key: str) -> DataFrame:
    """Distinct points of one trip (exact key match) in seq order; the filter reaches the scan."""
    return distinct_points(points.where(F.col("trip") == F.lit(trip_key))).orderBy("seq")


def points_on_day(points: DataFrame, day: dt.date) -> DataFrame:
    """Distinct points with day 00:00 <= time < next day 00:00 (a half-open range that pushes down)."""
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    window = (F.col("time") >= F.lit(start).cast("timestamp_ntz")) & (F.col("time") < F.lit(end).cast("timestamp_ntz"))
    return distinct_points(points.where(window))


def complete_points(points: DataFrame) -> DataFrame:
    """Distinct points with no null column."""
    return distinct_points(points.na.drop("any", subset=POINT_COLUMNS))


def distinct_trips(points: DataFrame) -> DataFrame:
    return points.select("trip").distinct()


def active_trips_per_hour(points: DataFrame) -> DataFrame:
    """Points and distinct active trips per clock hour that holds at least one timed point."""
    timed = distinct_points(points.where(F.col("time").isNotNull()))
    return timed.groupBy(truncate_ntz("hour", "time").alias("hour_start")).agg(
        F.count("*").alias("points"), F.count_distinct("trip").alias("trips")
    )


def resample_minute_max(points: DataFrame) -> DataFrame:
    """Per-minute maximum of each column over all trips; minutes with any null maximum are dropped.

    Repeated rows cannot change a maximum, so no dedupe is needed and the
    aggregate combines map-side.
    """
    agg = points.where(F.col("time").isNotNull()).groupBy(truncate_ntz("minute", "time").alias("minute")).agg(
        *[F.max(c).alias(c) for c in VALUE_COLUMNS]
    )
    return agg.na.drop("any", subset=VALUE_COLUMNS).select("minute", *VALUE_COLUMNS)


def resample_minute_max_per_trip(points: DataFrame) -> DataFrame:
    """Per (trip, minute): distinct point count and maxima of seq, position and elevation."""
    timed = distinct_points(points.where(F.col("time").isNotNull()))
    agg = timed.groupBy("trip", truncate_ntz("minute", "time").alias("minute")).agg(
        F.count("*").alias("points"),
        *[F.max(c).alias(c) for c in ["seq", "latitude", "longitude", "elevation"]],
    )
    return agg.where(F.col("elevation").isNotNull())


def resample_month_min(points: DataFrame) -> DataFrame:
    """Per calendar month (labelled by its last day) the minimum of each column; empty months kept."""
    timed = points.where(F.col("time").isNotNull()).withColumn("month_end", F.last_day(F.to_date("time")))
    agg = timed.groupBy("month_end").agg(*[F.min(c).alias(c) for c in VALUE_COLUMNS])
    bounds = timed.agg(F.min("month_end").alias("lo"), F.max("month_end").alias("hi"))
    months = bounds.select(
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))).alias("m")
    ).select(F.last_day("m").alias("month_end"))
    return months.join(agg, "month_end", "left").select("month_end", *VALUE_COLUMNS)


def merge_raw_and_resampled(points: DataFrame) -> DataFrame:
    """Raw points followed by per-minute maxima; of rows equal in (trip, position, elevation) keep the last.

    Raw rows are ordered by (trip, seq) and come before resampled rows, which are
    ordered by minute. Duplicate sets are collapsed with one partially
    aggregated ``groupBy`` keyed on the value columns (nulls group together).
    """
    raw = distinct_points(points).select(
        "time", "trip", "latitude", "longitude", "elevation", "seq",
        F.lit("raw").alias("source"),
        F.struct(F.lit(0).alias("s"), F.col("trip").alias("t"), F.col("seq").alias("q"),
                 F.lit(None).cast("timestamp_ntz").alias("m")).alias("_order"),
    )
    resampled = resample_minute_max(points).select(
        F.col("minute").alias("time"), "trip", "latitude", "longitude", "elevation",
        F.lit(None).cast("long").alias("seq"),
        F.lit("resampled").alias("source"),
        F.struct(F.lit(1).alias("s"), F.lit(None).cast("string").alias("t"), F.lit(None).cast("long").alias("q"),
                 F.col("minute").alias("m")).alias("_order"),
    )
    keys = ["trip", "latitude", "longitude", "elevation"]
    kept = raw.unionByName(resampled).groupBy(*keys).agg(
        F.max_by(F.struct("time", "seq", "source"), "_order").alias("_row")
    )
    return kept.select("_row.time", *keys, "_row.seq", "_row.source")


def points_sorted_by_time(points: DataFrame) -> DataFrame:
    """Distinct points numbered from 0 by (time, nulls last; trip; seq) across all trips."""
    order = [F.col("time").asc_nulls_last(), F.col("trip").asc(), F.col("seq").asc()]
    numbered = global_row_number(distinct_points(points), order, "position", start=0)
    return numbered.select("position", *POINT_COLUMNS)


def point_calendar_in_zone(points: DataFrame, zone: str = "UTC") -> DataFrame:
    """Wall clock, weekday and hour of each point in ``zone``, reading recorded times as UTC."""
    local = distinct_points(points).withColumn("local_time", local_wall_clock("time", zone))
    return local.select(
        "trip", "seq", "time", "local_time",
        weekday_name("local_time").alias("weekday"), hour_of_day("local_time").alias("hour"),
    )


# Reference SQL (DuckDB dialect) for the time-series views.
DISTINCT_TRIPS_SQL = "SELECT DISTINCT trip FROM track_points"

COMPLETE_POINTS_SQL = """
SELECT DISTINCT * FROM track_points
WHERE trip IS NOT NULL AND segment IS NOT NULL AND step IS NOT NULL AND seq IS NOT NULL AND time IS NOT NULL
  AND latitude IS NOT NULL AND longitude IS NOT NULL AND elevation IS NOT NULL
"""

ACTIVE_TRIPS_PER_HOUR_SQL = """
WITH p AS (SELECT DISTINCT * FROM track_points WHERE time IS NOT NULL)
SELECT date_trunc('hour', time) AS hour_start, count(*) AS points, count(DISTINCT trip) AS trips
FROM p GROUP BY 1
"""

RESAMPLE_MINUTE_MAX_SQL = """
SELECT * FROM (
    SELECT date_trunc('minute', time) AS minute, max(trip) AS trip, max(segment) AS segment, max(step) AS step,
           max(seq) AS seq, max(latitude) AS latitude, max(longitude) AS longitude, max(elevation) AS elevation
    FROM track_points WHERE time IS NOT NULL GROUP BY 1
) WHERE trip IS NOT NULL AND segment IS NOT NULL AND step IS NOT NULL AND seq IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND elevation IS NOT NULL
"""

RESAMPLE_MINUTE_MAX_PER_TRIP_SQL = """
WITH p AS (SELECT DISTINCT * FROM track_points WHERE time IS NOT NULL)
SELECT * FROM (
    SELECT trip, date_trunc('minute', time) AS minute, count(*) AS points, max(seq) AS seq,
           max(latitude) AS latitude, max(longitude) AS longitude, max(elevation) AS elevation
    FROM p GROUP BY 1, 2
) WHERE elevation IS NOT NULL
"""

RESAMPLE_MONTH_MIN_SQL = """
WITH t AS (SELECT *, last_day(CAST(time AS DATE)) AS month_end FROM track_points WHERE time IS NOT NULL),
agg AS (
    SELECT month_end, min(trip) AS trip, min(segment) AS segment, min(step) AS step, min(seq) AS seq,
           min(latitude) AS latitude, min(longitude) AS longitude, min(elevation) AS elevation
    FROM t GROUP BY 1
),
months AS (
    SELECT last_day(CAST(m AS DATE)) AS month_end
    FROM (SELECT unnest(generate_series(date_trunc('month', min(month_end)), date_trunc('month', max(month_end)),
                                        INTERVAL 1 MONTH)) AS m FROM t)
)
SELECT months.month_end, trip, segment, step, seq, latitude, longitude, elevation
FROM months LEFT JOIN agg ON agg.month_end = months.month_end
"""

POINTS_SORTED_BY_TIME_SQL = """
WITH p AS (SELECT DISTINCT * FROM track_points)
SELECT row_number() OVER (ORDER BY time ASC NULLS LAST, trip, seq) - 1 AS position,
       trip, segment, step, seq, time, latitude, longitude, elevation
FROM p
"""

POINT_CALENDAR_UTC_SQL = """
WITH p AS (SELECT DISTINCT * FROM track_points)
SELECT trip, seq, time, time AS local_time, strftime(time, '%A') AS weekday, CAST(hour(time) AS BIGINT) AS hour
FROM p
"""

POINTS_OF_BUSIEST_TRIP_SQL = """
WITH busiest AS (SELECT trip FROM track_points GROUP BY trip ORDER BY count(*) DESC, trip LIMIT 1)
SELECT DISTINCT p.* FROM track_points p JOIN busiest USING (trip)
"""

POINTS_ON_BUSIEST_DAY_SQL = """
WITH busiest AS (
    SELECT CAST(time AS DATE) AS d FROM track_points WHERE time IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
SELECT DISTINCT p.* FROM track_points p, busiest
WHERE p.time >= CAST(busiest.d AS TIMESTAMP) AND p.time < CAST(busiest.d AS TIMESTAMP) + INTERVAL 1 DAY
"""

MERGE_RAW_AND_RESAMPLED_SQL = """
WITH raw AS (
    SELECT DISTINCT time, trip, latitude, longitude, elevation, seq FROM track_points
),
minutes AS ((""" + RESAMPLE_MINUTE_MAX_SQL + """)),
u AS (
    SELECT time, trip, latitude, longitude, elevation, seq, 'raw' AS source,
           0 AS s, trip AS t, seq AS q, CAST(NULL AS TIMESTAMP) AS m FROM raw
    UNION ALL
    SELECT minute, trip, latitude, longitude, elevation, NULL, 'resampled', 1, NULL, NULL, minute FROM minutes
)
SELECT time, trip, latitude, longitude, elevation, seq, source FROM (
    SELECT *, row_number() OVER (
        PARTITION BY trip, latitude, longitude, elevation
        ORDER BY s DESC, t DESC NULLS LAST, q DESC NULLS LAST, m DESC NULLS LAST) AS rn
    FROM u
) WHERE rn = 1
"""
