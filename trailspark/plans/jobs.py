"""End-to-end jobs: ingestion, enrichment, features and the published trip summary.

Each stage writes its output (GZIP Parquet in the run's own folders, or a
published table) and the next stage reads that copy back. A rerun produces a
new complete copy that replaces the old one for readers rather than appending,
a lost executor only costs the current stage, and a stopped run can resume
from the last saved stage without repeating ingestion or geocoding.
"""

from __future__ import annotations

import functools
import operator
import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.operators.devices import device_of
from trailspark.operators.features import (
    addresses_near_new_places,
    enrich_points,
    point_features,
    trip_summary,
    trip_summary_from_points,
)
from trailspark.operators.geocode import DEFAULT_RADIUS_KM
from trailspark.operators.journeys import DEFAULT_PAUSE_MINUTES, JOURNEY_COLUMNS, journey_summary, split_journeys
from trailspark.operators.trips import timed_seq
from trailspark.schemas import ENRICHED_COLUMNS, FEATURE_COLUMNS, POINT_COLUMNS, SUMMARY_COLUMNS, TRIP_ADDRESS_COLUMNS
from trailspark.session import output_root
from trailspark.sources import gpx
from trailspark.operators.hops import BUCKET, bucketed_distinct_points, with_bucket
from trailspark.sources.points import distinct_points
from trailspark.sources.saved import remove_rows, save_dataset
from trailspark.sources.sinks import name_table, publish_table, read_published, save_and_reload, write_parquet

FEATURE_TABLE = "feature_data"
SUMMARY_TABLE = "compact_data"
JOURNEY_TABLE = "journey_data"
# Catalog names of the newest saved copy of each stage.
POINT_STAGE = "recorded_points"
QUARANTINE_STAGE = "rejected_recordings"
ENRICHED_STAGE = "enriched_points"
DISTINCT_STAGE = "distinct_points"
# Names of datasets that any later session can load.
POINT_DATASET = "merged_dataframe"
ENRICHED_DATASET = "enriched_df"
DATED_DATASET = "points_by_start_date"


@dataclass(frozen=True)
class Layout:
    """Folders of one job's saved stages under a root folder."""

    root: str

    @property
    def points(self) -> str:
        return os.path.join(self.root, "points")

    @property
    def files(self) -> str:
        return os.path.join(self.root, "files")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def enriched(self) -> str:
        return os.path.join(self.root, "enriched")

    @property
    def updates(self) -> str:
        return os.path.join(self.root, "updates")

    @property
    def trips(self) -> str:
        return os.path.join(self.root, "trips")


def fresh_layout(spark: SparkSession, name: str = "trips") -> Layout:
    """Folders for one new run of job ``name`` under the output root."""
    return Layout(os.path.join(output_root(spark), name, f"run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"))


def save_stage(spark: SparkSession, df: DataFrame, path: str, name: str) -> DataFrame:
    """Save ``df`` as GZIP Parquet, make it the current copy of table ``name``, return the saved rows."""
    saved = save_and_reload(spark, df, path)
    name_table(spark, name, path)
    return saved


def ingest_recordings(spark: SparkSession, recordings: DataFrame, layout: Layout) -> DataFrame:
    """Parse recordings; write points and the quarantine of rejected files; return the saved points.

    XML parsing is the costly step and both tables come from it, so every
    document is parsed once into a saved per-file copy (reason and first track
    only) that the two writes then read.
    """
    parsed = gpx.parsed_files(gpx.parse_recordings(recordings))
    files = save_and_reload(spark, parsed, layout.files, compression="zstd")
    save_stage(spark, gpx.quarantine(files), layout.quarantine, QUARANTINE_STAGE)
    return save_stage(spark, gpx.recording_points(files), layout.points, POINT_STAGE).select(*POINT_COLUMNS)


def refresh_datasets(
    spark: SparkSession, recordings: DataFrame, gazetteer: DataFrame, layout: Layout, radius_km: float = DEFAULT_RADIUS_KM
) -> DataFrame:
    """Ingest and enrich all ``recordings`` and make the results the current copies of both datasets.

    Returns the enriched points. A rerun with more recordings replaces both; sessions that are reading
    keep the copy they began with.
    """
    files = save_and_reload(spark, gpx.parsed_files(gpx.parse_recordings(recordings)), layout.files, compression="zstd")
    save_stage(spark, gpx.quarantine(files), layout.quarantine, QUARANTINE_STAGE)
    points = save_dataset(spark, gpx.recording_points(files), POINT_DATASET)
    return save_dataset(spark, enrich_points(points, gazetteer, radius_km), ENRICHED_DATASET)


def save_all_tables(
    spark: SparkSession, points: DataFrame, gazetteer: DataFrame, radius_km: float = DEFAULT_RADIUS_KM
) -> list[str]:
    """Save distinct points, enriched points, point features and the trip summary by name; return the names."""
    distinct = save_dataset(spark, distinct_points(points), POINT_DATASET)
    enriched = save_dataset(spark, enrich_points(distinct, gazetteer, radius_km), ENRICHED_DATASET)
    features = save_dataset(spark, point_features(enriched), FEATURE_TABLE, in_catalog=True)
    save_dataset(spark, trip_summary(features), SUMMARY_TABLE, in_catalog=True)
    return [POINT_DATASET, ENRICHED_DATASET, FEATURE_TABLE, SUMMARY_TABLE]


def erase_device(spark: SparkSession, device: str, names: list[str]) -> DataFrame:
    """Remove all rows of one device's trips from the named datasets; one row per dataset with what was removed.

    The device is compared exactly. An unknown one removes nothing, nor does repeating a removal.
    """
    rows = []
    for name in names:
        before, left = remove_rows(spark, name, device_of("trip") == device, in_catalog=name in (FEATURE_TABLE, SUMMARY_TABLE))
        rows.append((name, before, before - left, left))
    return spark.createDataFrame(rows, "table_name string, rows_before long, rows_removed long, rows_left long")


def enrich_and_save(
    spark: SparkSession, points: DataFrame, gazetteer: DataFrame, layout: Layout, radius_km: float = DEFAULT_RADIUS_KM
) -> DataFrame:
    """Geocode trip endpoints, save the enriched points, return the saved copy."""
    enriched = enrich_points(points, gazetteer, radius_km)
    return save_stage(spark, enriched, layout.enriched, ENRICHED_STAGE).select(*ENRICHED_COLUMNS)


def publish_features(spark: SparkSession, enriched: DataFrame, url: str | None = None) -> DataFrame:
    """Compute point features, publish them (replacing), return the published copy."""
    publish_table(spark, point_features(enriched), FEATURE_TABLE, url)
    return read_published(spark, FEATURE_TABLE, url).select(*FEATURE_COLUMNS)


def publish_summary(spark: SparkSession, summary: DataFrame, url: str | None = None) -> DataFrame:
    """Publish the rows of a trip summary (replacing), return the published copy."""
    publish_table(spark, summary, SUMMARY_TABLE, url)
    return read_published(spark, SUMMARY_TABLE, url).select(*SUMMARY_COLUMNS)


def publish_journeys(
    spark: SparkSession,
    points: DataFrame,
    gazetteer: DataFrame,
    layout: Layout,
    pause_minutes: float = DEFAULT_PAUSE_MINUTES,
    radius_km: float = DEFAULT_RADIUS_KM,
) -> DataFrame:
    """Split trips at long pauses, publish one row per journey (replacing), return the published copy."""
    # The summary reads the split points from several branches.
    split = save_and_reload(spark, split_journeys(points, pause_minutes), layout.points, compression="zstd")
    publish_table(spark, journey_summary(split, gazetteer, radius_km), JOURNEY_TABLE)
    return read_published(spark, JOURNEY_TABLE).select(*JOURNEY_COLUMNS)


def finish_from_enriched(spark: SparkSession, enriched_path: str, url: str | None = None) -> DataFrame:
    """Resume a run from its saved enriched points: publish features and summary, return the summary."""
    enriched = spark.read.parquet(enriched_path).select(*ENRICHED_COLUMNS)
    return publish_summary(spark, trip_summary(publish_features(spark, enriched, url)), url)


def run_trip_reporting(
    spark: SparkSession,
    recordings: DataFrame,
    gazetteer: DataFrame,
    layout: Layout,
    radius_km: float = DEFAULT_RADIUS_KM,
    url: str | None = None,
) -> DataFrame:
    """Raw recordings to both published tables; returns the published trip summary."""
    points = ingest_recordings(spark, recordings, layout)
    enrich_and_save(spark, points, gazetteer, layout, radius_km)
    return finish_from_enriched(spark, layout.enriched, url)


def merge_by_trip(published: DataFrame, updates: DataFrame) -> DataFrame:
    """Rows of ``updates`` replace rows of ``published`` with the same trip; other rows stay.

    A left-anti join keeps untouched rows, so repeating a merge with the same
    updates gives the same table.
    """
    kept = published.join(updates.select("trip"), "trip", "left_anti")
    return kept.unionByName(updates.select(*published.columns))


def upsert_summary(
    spark: SparkSession,
    new_recordings: DataFrame,
    gazetteer: DataFrame,
    current: DataFrame,
    layout: Layout,
    radius_km: float = DEFAULT_RADIUS_KM,
) -> DataFrame:
    """Process newly arrived recordings and merge their trip rows into the ``current`` trip table.

    The merged table is saved as a new folder of the run and published as the
    trip summary table; the returned rows are read back from that folder.
    """
    points = ingest_recordings(spark, new_recordings, layout)
    # The merge reads the new rows twice.
    updates = save_and_reload(spark, trip_summary_from_points(points, gazetteer, radius_km), layout.updates)
    merged = save_and_reload(spark, merge_by_trip(current.select(*SUMMARY_COLUMNS), updates), layout.trips)
    publish_table(spark, merged, SUMMARY_TABLE)
    return merged.select(*SUMMARY_COLUMNS)


def update_addresses(
    spark: SparkSession,
    points: DataFrame,
    gazetteer: DataFrame,
    new_places: DataFrame,
    layout: Layout,
    radius_km: float = DEFAULT_RADIUS_KM,
    url: str | None = None,
) -> DataFrame:
    """Bring the published trip table up to date with places new to the gazetteer; return the trips that changed.

    ``new_places`` has the gazetteer's columns; rows without a position are left out. The result has
    one row per trip with any new address value, and all addresses of that trip. Nothing else in the table changes.
    A repeated run finds nothing to change.
    """
    placed = new_places.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    published = read_published(spark, SUMMARY_TABLE, url).select(*SUMMARY_COLUMNS)
    found = addresses_near_new_places(points, gazetteer, placed, radius_km)
    same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in TRIP_ADDRESS_COLUMNS]
    differs = published.alias("old").join(found.alias("new"), "trip").where(~functools.reduce(operator.and_, same))
    changed = save_and_reload(spark, differs.select("new.*").select("trip", *TRIP_ADDRESS_COLUMNS), layout.updates)
    others = [c for c in SUMMARY_COLUMNS if c not in TRIP_ADDRESS_COLUMNS]
    updated = merge_by_trip(published, published.select(*others).join(changed, "trip"))
    # Saved before publishing: the new table is made from the one it replaces.
    publish_table(spark, save_and_reload(spark, updated, layout.trips), SUMMARY_TABLE, url)
    return changed


def start_dates(points: DataFrame) -> DataFrame:
    """trip, start_date: date of the trip's first non-null time in seq order."""
    return points.groupBy("trip").agg(F.to_date(F.min_by("time", timed_seq())).alias("start_date"))


def write_points_by_start_date(spark: SparkSession, points: DataFrame) -> DataFrame:
    """Save distinct points partitioned by their trip's start date, replacing the last copy; return the rows read back.

    Start dates (one row per trip, partially aggregated) are copied to every seq
    bucket of the trip and joined on (trip, bucket), the key the distinct points
    are clustered by, so a very long trip is never gathered into one task.
    """
    dated = start_dates(points)
    buckets = with_bucket(points).select("trip", BUCKET).distinct().join(dated, "trip")
    rows = bucketed_distinct_points(points.select(*POINT_COLUMNS)).join(buckets, ["trip", BUCKET])
    out = rows.select(*POINT_COLUMNS, "start_date")
    # Range partitioning keeps each task to one or two dates with balanced sizes, even for a hot day or trip.
    out = out.repartitionByRange("start_date", "trip", "seq")
    return save_dataset(spark, out, DATED_DATASET, partition_by=["start_date"])
