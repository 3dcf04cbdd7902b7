"""The flat point table: reading it under its declared schema and cleaning it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailspark.schemas import POINT_COLUMNS, POINTS


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved point table (one row per recorded point) with the declared schema."""
    return spark.read.schema(POINTS).parquet(path).select(*POINT_COLUMNS)


def distinct_points(points: DataFrame) -> DataFrame:
    """Drop re-uploaded repeat rows so each recorded point appears once.

    Repeats of a ``(trip, seq)`` key are whole-row copies, so comparing the key
    alone is exact. The shuffle spreads one long trip over many tasks because
    ``seq`` is part of the hash key. Few rows are repeats, so combining them before
    the shuffle would keep nearly all rows of a task in a hash table and save nothing:
    they are sorted after it instead, which takes less memory and can spill.
    """
    same = Window.partitionBy("trip", "seq").orderBy("seq")
    return points.withColumn("_repeat", F.lag(F.lit(True)).over(same)).where("_repeat IS NULL").select(*POINT_COLUMNS)
