"""Spark session settings and shared storage locations.

The engine is a set of lazy DataFrame transformations; the session only has to
supply sensible defaults for them: adaptive execution (runtime re-planning,
partition coalescing and skew-join splitting), UTC session time so that
``timestamp_ntz`` wall-clock values never shift, and Arrow for the few places
where rows cross into Python.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "gzip",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "spark.trailspark.outputDir"


def build_session(master: str | None = None, app_name: str = "trailspark", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the engine's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf or None


def output_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write.

    Taken from ``spark.trailspark.outputDir`` when set, else a ``trailspark``
    folder under the session's checkpoint directory, else under the SQL
    warehouse directory: the shared locations a cluster names for job output.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(base.rstrip("/"), "trailspark")


def durable_root(spark: SparkSession) -> str:
    """Root folder for datasets that later sessions load by name.

    Like :func:`output_root`, but the same for every session with the same settings:
    the checkpoint directory itself is a folder of its own for each session, so its parent is taken.
    """
    own = spark.sparkContext.getCheckpointDir()
    if spark.conf.get(OUTPUT_DIR_CONF, None) or not own:
        return output_root(spark)
    return os.path.join(os.path.dirname(own.rstrip("/")), "trailspark")
