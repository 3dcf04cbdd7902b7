"""Forward fill along each trip without putting a whole trip in one task.

The same ``(trip, seq bucket)`` split as the previous-point lookup: a running
``last(..., ignorenulls)`` inside each bucket, plus, for values still missing at
the start of a bucket, the last non-null value of all earlier buckets of the
trip (computed on one small row per bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailspark.operators.hops import BUCKET, DEFAULT_BUCKET_SIZE, with_bucket


def forward_fill(rows: DataFrame, columns: list[str], bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Replace nulls in ``columns`` by the last non-null value at or before the row in seq order.

    ``rows`` must be unique on ``(trip, seq)``. Values never cross from one trip
    to another; rows before a trip's first value stay null.
    """
    keep = rows.columns
    bucketed = with_bucket(rows, bucket_size)
    running = Window.partitionBy("trip", BUCKET).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    filled = bucketed.select(
        *[c for c in bucketed.columns if c not in columns],
        *[F.last(c, ignorenulls=True).over(running).alias(c) for c in columns],
    )
    bucket_last = bucketed.groupBy("trip", BUCKET).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in columns]
    )
    earlier = Window.partitionBy("trip").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = bucket_last.select(
        "trip", BUCKET, *[F.last(c, ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in columns]
    )
    joined = filled.join(carry, ["trip", BUCKET], "left")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_carry_{c}")).alias(c) if c in columns else F.col(c) for c in keep]
    )
