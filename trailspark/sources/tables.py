"""Locating and loading the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trailspark import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load table ``name`` under its declared schema when it has one."""
    declared = {
        "track_points": schemas.POINTS,
        "recordings": schemas.RECORDINGS,
        "gazetteer": schemas.GAZETTEER,
        "geocode_responses": schemas.GEOCODE_RESPONSES,
    }.get(name)
    reader = spark.read.schema(declared) if declared is not None else spark.read
    return reader.parquet(table_path(tables_dir, name))
