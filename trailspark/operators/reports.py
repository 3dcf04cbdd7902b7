"""Where and when trips happen: demand, speed and duration reports over trip rows.

All reports are ``groupBy`` aggregates with map-side partial aggregation over a
table with one row per trip; null is a group value of its own, and text keys are
compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailspark.functions.timefmt import hour_of_day, weekday_name
from trailspark.operators.trips import first_last_time_aggs, trip_totals_from_hops
from trailspark.operators.hops import point_hops

APPROX_DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10_000


def trips_with_start(points: DataFrame) -> DataFrame:
    """Trip totals plus origin_time, the first non-null time in seq order."""
    return trip_totals_from_hops(point_hops(points)).withColumnRenamed("first_time", "origin_time").drop("last_time")


def trip_origin_times(points: DataFrame) -> DataFrame:
    """trip, origin_time: first non-null time in seq order (no distances needed)."""
    return points.groupBy("trip").agg(*first_last_time_aggs()).select("trip", F.col("first_time").alias("origin_time"))


def _mean_non_null(c: str) -> F.Column:
    return F.avg(F.col(c))  # avg skips nulls and is null when all are null


def demand_by_place(summary: DataFrame, side: str) -> DataFrame:
    """Trips and total distance per (country, state, city) of the origin or destination."""
    keys = [f"{side}_country", f"{side}_state", f"{side}_city"]
    return summary.groupBy(*keys).agg(F.count("*").alias("trips"), F.sum("distance").alias("total_distance"))


def demand_by_origin_suburb(summary: DataFrame) -> DataFrame:
    keys = ["origin_country", "origin_city", "origin_suburb", "origin_postcode"]
    return summary.groupBy(*keys).agg(
        F.count("*").alias("trips"),
        F.avg("distance").alias("avg_distance"),
        _mean_non_null("elapsed_time").alias("avg_elapsed_time"),
    )


def demand_by_weekday_hour(points: DataFrame) -> DataFrame:
    starts = trip_origin_times(points)
    return starts.groupBy(
        weekday_name("origin_time").alias("origin_weekday"), hour_of_day("origin_time").alias("origin_hour")
    ).agg(F.count("*").alias("trips"))


def trip_stats_by_hour(trips: DataFrame) -> DataFrame:
    """trips: rows of trips_with_start."""
    return trips.groupBy(hour_of_day("origin_time").alias("origin_hour")).agg(
        F.count("*").alias("trips"),
        _mean_non_null("average_speed").alias("avg_speed"),
        F.avg("distance").alias("avg_distance"),
        _mean_non_null("elapsed_time").alias("avg_elapsed_time"),
    )


def trip_stats_by_weekday(trips: DataFrame) -> DataFrame:
    return trips.groupBy(weekday_name("origin_time").alias("origin_weekday")).agg(
        F.count("*").alias("trips"),
        _mean_non_null("average_speed").alias("avg_speed"),
        F.avg("distance").alias("avg_distance"),
        F.sum("distance").alias("total_distance"),
        _mean_non_null("elapsed_time").alias("avg_elapsed_time"),
    )


def origin_destination_flows(summary: DataFrame) -> DataFrame:
    return summary.groupBy("origin_city", "destination_city").agg(
        F.count("*").alias("trips"),
        F.sum("distance").alias("total_distance"),
        _mean_non_null("elapsed_time").alias("avg_elapsed_time"),
    )


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.to_date("origin_time").alias("day")).agg(
        F.count("*").alias("trips"),
        F.sum("distance").alias("total_distance"),
        F.coalesce(F.sum("elapsed_time"), F.lit(0)).cast("long").alias("total_minutes"),
    )


def monthly_distance_totals(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.trunc(F.to_date("origin_time"), "month").alias("month")).agg(
        F.count("*").alias("trips"),
        F.sum("distance").alias("total_distance"),
        F.avg("distance").alias("avg_distance"),
    )


def speed_by_origin_city(summary: DataFrame) -> DataFrame:
    return summary.groupBy("origin_city").agg(
        F.count("*").alias("trips"),
        _mean_non_null("average_speed").alias("avg_speed"),
        F.max("average_speed").alias("max_speed"),
        _mean_non_null("elapsed_time").alias("avg_elapsed_time"),
    )


def peak_hour_per_city(summary: DataFrame) -> DataFrame:
    """Busiest starting hour of each origin city (ties to the smallest hour)."""
    per_hour = (
        summary.where(F.col("origin_city").isNotNull() & F.col("origin_hour").isNotNull())
        .groupBy("origin_city", "origin_hour")
        .agg(F.count("*").alias("n"))
    )
    return per_hour.groupBy("origin_city").agg(
        F.max_by("origin_hour", F.struct(F.col("n"), -F.col("origin_hour"))).alias("peak_hour"),
        F.max("n").alias("peak_trips"),
        F.sum("n").alias("city_trips"),
    )


def top_trips(trips: DataFrame, by: str, k: int) -> DataFrame:
    """The k trips with the largest ``by`` (ties to the smaller trip key), ranked from 1.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge
    of k rows per partition, so only k rows per task ever move. The k rows left
    are in one partition already, so a plain window numbers them.
    """
    order = [F.col(by).desc(), F.col("trip").asc()]
    top = trips.where(F.col(by).isNotNull()).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def approx_distinct_trips_per_city(located: DataFrame) -> DataFrame:
    """Exact point counts and a HyperLogLog++ estimate of distinct trips per city."""
    return located.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count("*").alias("points"),
        F.approx_count_distinct("trip", APPROX_DISTINCT_RSD).alias("trips_estimate"),
    )


def approx_speed_quantiles_by_hour(speeds: DataFrame) -> DataFrame:
    valid = speeds.where(F.col("hour").isNotNull() & F.col("speed_kmh").isNotNull())
    q = F.percentile_approx("speed_kmh", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return valid.groupBy("hour").agg(F.count("*").alias("points"), q.alias("_q")).select(
        "hour", "points", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_median_duration_by_weekday(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col("origin_time").isNotNull())
        .groupBy(weekday_name("origin_time").alias("origin_weekday"))
        .agg(
            F.count("*").alias("trips"),
            F.percentile_approx("elapsed_time", 0.5, PERCENTILE_ACCURACY).alias("median_elapsed_time"),
            F.percentile_approx("distance", 0.5, PERCENTILE_ACCURACY).alias("median_distance"),
        )
    )


# Reference SQL (DuckDB dialect) for the report that needs no distances.
DEMAND_BY_WEEKDAY_HOUR_SQL = """
WITH starts AS (
    SELECT trip, arg_min(time, seq) FILTER (WHERE time IS NOT NULL) AS origin_time
    FROM track_points GROUP BY trip
)
SELECT strftime(origin_time, '%A') AS origin_weekday, CAST(hour(origin_time) AS BIGINT) AS origin_hour,
       count(*) AS trips
FROM starts GROUP BY 1, 2
"""
