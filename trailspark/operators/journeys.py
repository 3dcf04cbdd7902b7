"""Journeys: the parts of a recording between long pauses.

A pause shows in the time since the last known time before a point. Points are
handled in the ``(trip, seq bucket)`` parts of :mod:`trailspark.operators.hops`.
Each bucket counts the journeys that start inside it; a table with one row per bucket
carries the last known time and the running count along the trip, so a tracker that
never stops needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailspark.functions.timefmt import MICROS_PER_MINUTE, micros_between
from trailspark.operators.features import trip_summary_from_points
from trailspark.operators.geocode import DEFAULT_RADIUS_KM
from trailspark.operators.hops import BUCKET, DEFAULT_BUCKET_SIZE, bucketed_distinct_points
from trailspark.operators.trips import timed_seq
from trailspark.schemas import POINT_COLUMNS, SUMMARY_COLUMNS

DEFAULT_PAUSE_MINUTES = 30.0
JOURNEY_COLUMNS = ["trip", "journey", *(c for c in SUMMARY_COLUMNS if c not in ("trip", "step"))]


def split_journeys(
    points: DataFrame, pause_minutes: float = DEFAULT_PAUSE_MINUTES, bucket_size: int = DEFAULT_BUCKET_SIZE
) -> DataFrame:
    """Distinct points with ``journey``, which counts a trip's journeys from 0 in seq order.

    A journey starts at every point whose time is more than ``pause_minutes`` after the
    last non-null time before it. Points without time, tied clocks and clocks running
    backwards start none.
    """

    def paused(before: str, time: str) -> Column:
        return F.coalesce(micros_between(before, time) > pause_minutes * MICROS_PER_MINUTE, F.lit(False))

    in_bucket = Window.partitionBy("trip", BUCKET).orderBy("seq")
    before = F.last("time", ignorenulls=True).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))
    rows = bucketed_distinct_points(points.select(*POINT_COLUMNS), bucket_size)
    rows = rows.withColumn("_before", before).withColumn("_starts", paused("_before", "time").cast("long"))
    rows = rows.withColumn("_inside", F.sum("_starts").over(in_bucket))
    buckets = rows.groupBy("trip", BUCKET).agg(
        F.min(timed_seq()).alias("_timed_seq"),
        F.min_by("time", timed_seq()).alias("_first_time"),
        F.max_by("time", timed_seq()).alias("_last_time"),
        F.sum("_starts").alias("_starts"),
    )
    along = Window.partitionBy("trip").orderBy(BUCKET)
    earlier = along.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_known", F.last("_last_time", ignorenulls=True).over(earlier))
    # The first timed point of a bucket may end a pause that began in an earlier one.
    buckets = buckets.withColumn("_resumes", paused("_known", "_first_time").cast("long"))
    carry = buckets.select(
        "trip", BUCKET, "_timed_seq", "_resumes",
        F.coalesce(F.sum(F.col("_starts") + F.col("_resumes")).over(earlier), F.lit(0)).alias("_earlier"),
    )
    resumed = F.when(F.col("seq") >= F.col("_timed_seq"), F.col("_resumes")).otherwise(0)
    journey = (F.col("_earlier") + resumed + F.col("_inside")).cast("long")
    return rows.join(carry, ["trip", BUCKET]).select(*POINT_COLUMNS, journey.alias("journey"))


def journey_summary(journey_points: DataFrame, gazetteer: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """One origin-destination row per journey of :func:`split_journeys`, by the rules of the trip summary.

    Every journey is a trip of its own: its ends get addresses, its totals cover its points
    only, and the hop across a pause belongs to none.
    """
    own = journey_points.withColumn("trip", F.struct("trip", "journey")).select(*POINT_COLUMNS)
    summary = trip_summary_from_points(own, gazetteer, radius_km)
    whole = summary.withColumns({"journey": F.col("trip.journey"), "_trip": F.col("trip.trip")})
    return whole.drop("trip").withColumnRenamed("_trip", "trip").select(*JOURNEY_COLUMNS)
