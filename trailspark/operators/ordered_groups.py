"""Positions, previous rows and exact medians inside groups of any size.

A window over a group sends all its rows to one task, which a group with a large
share of the table would overload. Here the rows are range-partitioned by group and
order, so a large group spans several partitions. Each partition numbers its own
rows; a small table with one row per group and partition carries counts and last rows
from one partition of a group to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailspark.operators.ranking import LOCAL_BITS
from trailspark.session import output_root
from trailspark.sources.sinks import new_version, save_and_reload

POSITION = "_position"
SIZE = "_size"
PREVIOUS = "_previous"


def number_in_groups(rows: DataFrame, keys: list[str], order: list[str], carried: list[str] | None = None) -> DataFrame:
    """Add each row's ``_position`` (from 1) in its group and the group's ``_size``.

    ``order`` sorts ascending and must be total for a repeatable numbering. With ``carried``, the row before
    it in the group comes along as struct ``_previous`` of those columns, null for the first row.
    Null keys form a group like any other value.
    """
    spark = rows.sparkSession
    placed = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    # Saved, since a second evaluation may cut the ranges elsewhere.
    placed = save_and_reload(
        spark,
        placed.withColumn("_id", F.monotonically_increasing_id()),
        new_version(f"{output_root(spark)}/grouped"),
        compression="zstd",
    ).withColumn("_part", F.shiftright("_id", LOCAL_BITS))
    last = F.max_by(F.struct(*(carried or ["_id"])), "_id").alias("_last")
    parts = placed.groupBy(*keys, "_part").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"), last)
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *(F.col(k).alias(f"_key_{k}") for k in keys),
        F.col("_part").alias("_key_part"),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
        F.sum("_n").over(group).alias(SIZE),
        F.lag("_last").over(group.orderBy("_part")).alias("_carry"),
    )
    same = F.col("_part") == F.col("_key_part")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    numbered = placed.join(parts, same).withColumn(POSITION, F.col("_id") + F.col("_shift"))
    added = [POSITION, SIZE]
    if carried:
        before = F.lag(F.struct(*carried)).over(Window.partitionBy(*keys, "_part").orderBy("_id"))
        numbered = numbered.withColumn(PREVIOUS, F.coalesce(before, F.col("_carry")))
        added.append(PREVIOUS)
    return numbered.select(*rows.columns, *added)


def exact_medians(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """``keys`` and ``name``, the median of the non-null ``value``s of each group; even counts average the middle two."""
    numbered = number_in_groups(rows.select(*keys, value).where(F.col(value).isNotNull()), keys, [value])
    middle = F.col(POSITION).between(F.floor((F.col(SIZE) + 1) / 2), F.floor(F.col(SIZE) / 2) + 1)
    return numbered.where(middle).groupBy(*keys).agg(F.avg(value).alias(name))
