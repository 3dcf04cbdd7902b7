"""Continuous ingestion of arriving GPX recordings with Structured Streaming.

New recording files (Parquet rows of path, name, size, arrival time, text)
land in a folder. A file stream picks them up in arrival order, and every
micro-batch is processed by ``foreachBatch`` with the same batch code as the
batch jobs:

* points and quarantined files of the batch are written to
  ``points/batch=<id>/attempt=<n>`` and ``quarantine/batch=<id>/attempt=<n>``;
* the batch's trips are summarised and written to ``trips/batch=<id>/attempt=<n>``,
  and the trip table merged from all batches is published, replacing the last one.

Every attempt writes a new folder and readers keep only the latest attempt of
each batch, so a batch replayed after a crash supersedes its earlier output
instead of duplicating it (and nothing is deleted). The checkpoint records
which files were processed, so a restart never re-reads a finished file.

The current tables are views over the batch folders: all points, and the
latest trip row per trip key (a later upload of the same path replaces the
earlier row). Daily counts aggregate that trip view, so a file uploaded months
after its recording still lands on its recording's start day.
"""

from __future__ import annotations

import os
import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trailspark.operators.features import trip_summary_from_points
from trailspark.operators.geocode import DEFAULT_RADIUS_KM
from trailspark.plans.jobs import publish_summary
from trailspark.schemas import POINT_COLUMNS, RECORDINGS, SUMMARY_COLUMNS
from trailspark.sources import gpx
from trailspark.sources.gpx_folder import DEFAULT_PREFIX, stream_folder
from trailspark.sources.sinks import write_parquet


def recordings_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming DataFrame of recording rows from Parquet files landing in ``landing_dir``, oldest first."""
    reader = spark.readStream.schema(RECORDINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _batch_dir(root: str, table: str, batch_id: int) -> str:
    return os.path.join(root, table, f"batch={batch_id}", f"attempt={time.time_ns()}")


def process_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, out_root: str, gazetteer: DataFrame | None, radius_km: float
) -> None:
    """Write one micro-batch's points, quarantine and (with a gazetteer) trip rows under ``out_root``.

    The parsed batch feeds two writes, so it is kept (memory, spilling to disk)
    for the second one instead of reading and parsing the files again; its size
    is bounded by the files per trigger. A lost block is recomputed from the
    landed files.
    """
    parsed = gpx.parse_recordings(batch).persist(StorageLevel.MEMORY_AND_DISK)
    points_dir = _batch_dir(out_root, "points", batch_id)
    try:
        write_parquet(gpx.quarantine(parsed), _batch_dir(out_root, "quarantine", batch_id))
        write_parquet(gpx.recording_points(parsed), points_dir)
    finally:
        parsed.unpersist()
    if gazetteer is not None:
        points = spark.read.parquet(points_dir).select(*POINT_COLUMNS)
        write_parquet(trip_summary_from_points(points, gazetteer, radius_km), _batch_dir(out_root, "trips", batch_id))
        publish_summary(spark, current_trips(spark, out_root))


def start_recording_stream(
    spark: SparkSession,
    landing_dir: str,
    out_root: str,
    checkpoint_dir: str,
    gazetteer: DataFrame | None = None,
    radius_km: float = DEFAULT_RADIUS_KM,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the ingestion stream; with ``gazetteer`` it also keeps trip rows current.

    ``available_now`` processes everything that has landed, in batches, then
    stops; otherwise the query keeps running with a ``processing_time`` trigger.
    """
    arriving = recordings_stream(spark, landing_dir, files_per_batch)
    return _start(spark, arriving, out_root, checkpoint_dir, gazetteer, radius_km, available_now, processing_time)


def start_folder_stream(
    spark: SparkSession,
    folder: str,
    out_root: str,
    checkpoint_dir: str,
    prefix: str = DEFAULT_PREFIX,
    gazetteer: DataFrame | None = None,
    radius_km: float = DEFAULT_RADIUS_KM,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """:func:`start_recording_stream` over a folder of GPX files instead of a folder of recordings rows."""
    arriving = stream_folder(spark, folder, os.path.join(checkpoint_dir, "folder_log"), prefix)
    return _start(spark, arriving, out_root, checkpoint_dir, gazetteer, radius_km, available_now, processing_time)


def _start(
    spark: SparkSession,
    arriving: DataFrame,
    out_root: str,
    checkpoint_dir: str,
    gazetteer: DataFrame | None,
    radius_km: float,
    available_now: bool,
    processing_time: str | None,
) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, out_root, gazetteer, radius_km)

    writer = arriving.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def _read_batches(spark: SparkSession, out_root: str, table: str) -> DataFrame | None:
    """Rows of the latest attempt of every batch of ``table``; None before the first batch."""
    path = os.path.join(out_root, table)
    try:
        df = spark.read.option("basePath", path).parquet(os.path.join(path, "batch=*", "attempt=*"))
    except Exception as err:  # no batch has produced this table yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    latest = df.groupBy("batch").agg(F.max("attempt").alias("attempt"))
    # One row per batch, but batches accumulate for as long as the stream runs, so
    # no broadcast is forced: adaptive execution broadcasts it while its measured
    # size is under the threshold and falls back to a sort-merge join beyond.
    return df.join(latest, ["batch", "attempt"])


def streamed_points(spark: SparkSession, out_root: str) -> DataFrame | None:
    df = _read_batches(spark, out_root, "points")
    return None if df is None else df.select(*POINT_COLUMNS)


def streamed_quarantine(spark: SparkSession, out_root: str) -> DataFrame | None:
    df = _read_batches(spark, out_root, "quarantine")
    return None if df is None else df.select("path", "file_name", "size_bytes", "reason")


def current_trips(spark: SparkSession, out_root: str) -> DataFrame | None:
    """Trip table merged by trip key: the row from the latest batch that carried the trip."""
    df = _read_batches(spark, out_root, "trips")
    if df is None:
        return None
    latest = df.groupBy("trip").agg(F.max_by(F.struct(*SUMMARY_COLUMNS), F.col("batch")).alias("_r"))
    return latest.select("_r.*").select(*SUMMARY_COLUMNS)


def daily_trip_totals(trips: DataFrame) -> DataFrame:
    """day (date of origin_time, null kept), trips and total_distance from trip rows."""
    return trips.groupBy(F.to_date("origin_time").alias("day")).agg(
        F.count("*").alias("trips"), F.sum("distance").alias("total_distance")
    )
