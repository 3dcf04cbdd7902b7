"""Previous-point lookups along each trip, split so that no trip has to fit in one task.

A plain ``lag`` over ``Window.partitionBy("trip")`` sends a whole trip to a single
task; one always-on tracker can hold a large share of all points, so that task
would dominate the job. Instead points are partitioned by ``(trip, seq bucket)``
where a bucket holds at most ``bucket_size`` consecutive ``seq`` values:

1. one shuffle on ``(trip, bucket)`` feeds a window that drops repeated rows
   and a ``lag`` inside each bucket (input already clustered that way, such as
   enriched points, is not shuffled again);
2. the last point of every bucket is found by a map-side-combined aggregate
   (one small row per bucket) and shifted to the next non-empty bucket of the
   same trip with a second, tiny window;
3. that carried point fills the previous-point columns of each bucket's first row.

The result is exactly the per-trip ``lag`` in ``seq`` order, with per-task work
bounded by the bucket size instead of the trip length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailspark.functions.geodesic import with_geodesic_km

DEFAULT_BUCKET_SIZE = 4096
BUCKET = "_seq_bucket"
CARRIED = ["seq", "segment", "time", "latitude", "longitude", "elevation"]


def with_bucket(points: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Add the seq bucket column unless it is already there."""
    if BUCKET in points.columns:
        return points
    return points.withColumn(BUCKET, F.floor(F.col("seq") / F.lit(bucket_size)))


def bucketed_distinct_points(points: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Distinct points (one row per ``(trip, seq)``) clustered on ``(trip, seq bucket)``, bucket kept.

    Repeats are dropped with a window over the bucket rather than a separate
    aggregate, so the single shuffle on ``(trip, bucket)`` also serves every
    later window and join on that key. Input that is already clustered that way
    (for example enriched points from :func:`bucketed_distinct_points`) is not
    shuffled again. Other columns are carried through.
    """
    rows = with_bucket(points, bucket_size)
    in_bucket = Window.partitionBy("trip", BUCKET).orderBy("seq")
    repeat = F.coalesce(F.lag("seq").over(in_bucket) == F.col("seq"), F.lit(False))
    return rows.withColumn("_repeat", repeat).where(~F.col("_repeat")).drop("_repeat")


def with_previous_point(points: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Distinct points with ``previous_<c>`` for c in seq, segment, time, latitude, longitude, elevation.

    The previous point is the one with the next smaller ``seq`` in the same trip;
    all are null for a trip's first point. The seq bucket column and any extra
    input columns are kept.
    """
    bucketed = bucketed_distinct_points(points, bucket_size)
    in_bucket = Window.partitionBy("trip", BUCKET).orderBy("seq")
    lagged = bucketed.select(
        *bucketed.columns, *[F.lag(c).over(in_bucket).alias(f"previous_{c}") for c in CARRIED]
    )
    # Last point of every bucket, aggregated map-side from the raw rows (repeats are
    # identical copies, so they cannot change a max_by): only one partial row per
    # bucket and task is shuffled. Per-column max_by keeps it a hash aggregate.
    bucket_last = (
        with_bucket(points, bucket_size)
        .groupBy("trip", BUCKET)
        .agg(*[F.max_by(c, "seq").alias(c) for c in CARRIED])
    )
    by_bucket = Window.partitionBy("trip").orderBy(BUCKET)
    carry = bucket_last.select(
        "trip", BUCKET, *[F.lag(c).over(by_bucket).alias(f"_carry_{c}") for c in CARRIED]
    ).where(F.col("_carry_seq").isNotNull())
    joined = lagged.join(carry, ["trip", BUCKET], "left")
    first_in_bucket = F.col("previous_seq").isNull()
    return joined.select(
        *bucketed.columns,
        *[
            F.when(first_in_bucket, F.col(f"_carry_{c}")).otherwise(F.col(f"previous_{c}")).alias(f"previous_{c}")
            for c in CARRIED
        ],
    )


def point_hops(points: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Distinct points with their previous point and ``hop_km``, the geodesic step to this point.

    ``hop_km`` is 0 for a trip's first point; elevation is ignored. The seq
    bucket column and any extra input columns are kept.
    """
    prev = with_previous_point(points, bucket_size)
    hops = with_geodesic_km(
        prev, "previous_latitude", "previous_longitude", "latitude", "longitude", "_hop"
    )
    return hops.withColumn("hop_km", F.coalesce(F.col("_hop"), F.lit(0.0))).drop("_hop")


def hop_3d_km(hop_km: str = "hop_km") -> F.Column:
    """Hop including elevation change: sqrt(flat^2 + (dz / 1000)^2), null if an elevation is missing.

    0 for a trip's first point. Elevations are metres and the flat hop is km.
    """
    dz_km = (F.col("elevation") - F.col("previous_elevation")) / 1000.0
    return F.when(F.col("previous_seq").isNull(), F.lit(0.0)).otherwise(F.hypot(F.col(hop_km), dz_km))
