"""Dense global numbering of rows in a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned in the requested order (Spark samples the
keys to pick balanced boundaries) and sorted within each partition; the
partition index and the position inside it come from
``monotonically_increasing_id``. The rows are saved with these numbers, since a
second evaluation may place the boundaries elsewhere. Each saved row is then
shifted by the row count of all earlier partitions, from a table with one row per
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailspark.session import output_root
from trailspark.sources.sinks import new_version, save_and_reload

LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition index in its low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank", start: int = 1) -> DataFrame:
    """Add ``name``: position of each row in ``order`` counting from ``start``.

    ``order`` must be a total order (break ties with a unique key) for the
    numbering to be deterministic.
    """
    ids = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
    )
    spark = df.sparkSession
    ids = save_and_reload(spark, ids, new_version(f"{output_root(spark)}/ordered"), compression="zstd").withColumns(
        {
            "_part": F.shiftright(F.col("_id"), LOCAL_BITS),
            "_local": F.col("_id").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1)),
        }
    )
    sizes = ids.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    numbered = ids.join(F.broadcast(offsets), "_part")
    return numbered.select(
        *df.columns,
        (F.col("_offset") + F.col("_local") + F.lit(start)).cast("long").alias(name),
    )


# Reference SQL (DuckDB dialect) for the ranked point counts per trip.
POINTS_PER_TRIP_RANKED_SQL = """
WITH c AS (SELECT trip, count(DISTINCT seq) AS points FROM track_points GROUP BY trip)
SELECT trip, points, row_number() OVER (ORDER BY points DESC, trip) AS rank FROM c
"""
