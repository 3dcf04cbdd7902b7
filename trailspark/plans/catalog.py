"""Runnable queries over a folder of input tables.

Every function takes a Spark session and the folder holding the tables
(``track_points``, ``recordings``, ``gazetteer``, ``geocode_responses``, one
Parquet dataset each) and returns a DataFrame. Functions whose job writes or
publishes do so under :func:`trailspark.session.output_root` and return the
rows as read back from what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.functions.text import coordinate_key
from trailspark.operators import devices, hotspots, passages, pointops, reports, routes, speeds, timeseries, trips
from trailspark.operators.endpoints import trip_endpoints as endpoint_rows
from trailspark.operators.features import (
    endpoint_features,
    enrich_points,
    forward_fill_addresses as fill_addresses,
    geocode_endpoints,
    point_features,
    trip_summary,
    trip_summary_from_points,
)
from trailspark.operators.geocode import DEFAULT_RADIUS_KM, nearest_place, place_addresses
from trailspark.operators.journeys import DEFAULT_PAUSE_MINUTES
from trailspark.operators.ranking import global_row_number
from trailspark.plans import jobs
from trailspark.schemas import ADDRESS_COLUMNS, ENRICHED_COLUMNS, FEATURE_COLUMNS, POINT_COLUMNS
from trailspark.sources import gpx, responses
from trailspark.sources.points import distinct_points as dedupe_points
from trailspark.sources.sinks import EMBEDDED_JDBC_URL, jdbc_url, publish_table, read_jdbc_in_slices, save_and_reload
from trailspark.sources.tables import read_table


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "track_points").select(*POINT_COLUMNS)


def _gazetteer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gazetteer")


def _recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "recordings")


def _out(spark: SparkSession, name: str) -> str:
    """A new folder for this call's output under the output root."""
    return jobs.fresh_layout(spark, name).root


# ---- ingestion -------------------------------------------------------------------------


def select_gpx_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gpx.select_gpx_files(_recordings(spark, tables_dir))


def ingest_gpx_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = jobs.fresh_layout(spark, "ingest")
    return jobs.ingest_recordings(spark, _recordings(spark, tables_dir), layout)


def quarantine_bad_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = jobs.fresh_layout(spark, "ingest")
    jobs.ingest_recordings(spark, _recordings(spark, tables_dir), layout)
    return spark.read.parquet(layout.quarantine).select("path", "file_name", "size_bytes", "reason")


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed recordings, saved and read back: the parse is the costly step, and filters on it would repeat it."""
    parsed = gpx.parse_recordings(_recordings(spark, tables_dir)).select("path", "size_bytes", "reason", "_doc", "_trk")
    return save_and_reload(spark, parsed, _out(spark, "parsed"), compression="zstd")


def recording_structure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gpx.recording_structure_counts(_parsed(spark, tables_dir))


def parse_point_time_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gpx.point_time_text(_parsed(spark, tables_dir))


# ---- trip measures ---------------------------------------------------------------------


def trip_elapsed_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_elapsed_minutes(_points(spark, tables_dir))


def trip_elapsed_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_elapsed_interval(_points(spark, tables_dir))


def trip_distance_km(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_distance_km(_points(spark, tables_dir))


def trip_distance_3d_km(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_distance_3d_km(_points(spark, tables_dir))


def trip_duration_distance_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trips.trip_duration_distance_speed(_points(spark, tables_dir))


def point_hop_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pointops.point_hop_distances(_points(spark, tables_dir))


def point_hop_distances_3d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pointops.point_hop_distances_3d(_points(spark, tables_dir))


def point_time_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pointops.point_time_gaps(_points(spark, tables_dir))


def point_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pointops.point_speeds(_points(spark, tables_dir))


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pointops.segment_summary(_points(spark, tables_dir))


def segment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pauses between recorded segments: duration and distance jumped at each boundary."""
    return pointops.segment_gaps(_points(spark, tables_dir))


def point_quality_by_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pointops.point_quality_by_trip(_points(spark, tables_dir))


# ---- geocoding -------------------------------------------------------------------------


def trip_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoint_rows(_points(spark, tables_dir))


def gazetteer_address_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return place_addresses(_gazetteer(spark, tables_dir))


def reverse_geocode_endpoints(spark: SparkSession, tables_dir: str, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    ends = endpoint_rows(_points(spark, tables_dir)).select("trip", "endpoint", "seq", "latitude", "longitude")
    located = nearest_place(ends, place_addresses(_gazetteer(spark, tables_dir)), radius_km)
    return located.select("trip", "endpoint", "seq", "latitude", "longitude", "place_id", "distance_km", *ADDRESS_COLUMNS)


def reverse_geocode_all_points(spark: SparkSession, tables_dir: str, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    pts = dedupe_points(_points(spark, tables_dir)).select("trip", "seq", "latitude", "longitude")
    located = nearest_place(pts, place_addresses(_gazetteer(spark, tables_dir)), radius_km)
    return located.select("trip", "seq", "latitude", "longitude", "place_id", "distance_km", *ADDRESS_COLUMNS)


def unmatched_endpoints(spark: SparkSession, tables_dir: str, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    located = reverse_geocode_endpoints(spark, tables_dir, radius_km)
    return located.where(F.col("place_id").isNull()).select("trip", "endpoint", "seq", "latitude", "longitude")


def enrich_trip_endpoints(spark: SparkSession, tables_dir: str, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    layout = jobs.fresh_layout(spark, "enriched")
    return jobs.enrich_and_save(spark, _points(spark, tables_dir), _gazetteer(spark, tables_dir), layout, radius_km)


def _enriched(spark: SparkSession, tables_dir: str, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Enriched points saved to a new folder and read back.

    Features and forward fill read every enriched point from several branches of
    their plans; saving them once cuts the lineage there, so the geocoding and the
    point shuffle run once instead of once per branch.
    """
    enriched = enrich_points(_points(spark, tables_dir), _gazetteer(spark, tables_dir), radius_km)
    saved = save_and_reload(spark, enriched, _out(spark, "enriched"), compression="zstd")
    return saved.select(*ENRICHED_COLUMNS)


def forward_fill_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_addresses(_enriched(spark, tables_dir))


def coordinate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = dedupe_points(_points(spark, tables_dir))
    return pts.select("trip", "seq", coordinate_key("latitude", "longitude").alias("lat_lon"))


def parse_geocoder_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.parse_geocoder_responses(read_table(spark, tables_dir, "geocode_responses"))


def latest_response_per_coordinate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.latest_response_per_coordinate(parse_geocoder_responses(spark, tables_dir))


def gazetteer_from_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses.gazetteer_from_responses(read_table(spark, tables_dir, "geocode_responses"))


# ---- features and summary --------------------------------------------------------------


def compute_point_features(spark: SparkSession, tables_dir: str, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    return jobs.publish_features(spark, _enriched(spark, tables_dir, radius_km))


def _summary(spark: SparkSession, tables_dir: str, radius_km: float = DEFAULT_RADIUS_KM, **options: bool) -> DataFrame:
    return trip_summary_from_points(_points(spark, tables_dir), _gazetteer(spark, tables_dir), radius_km, **options)


def build_trip_summary(spark: SparkSession, tables_dir: str, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    return jobs.publish_summary(spark, _summary(spark, tables_dir, radius_km))


def build_trip_summary_literal_origin(
    spark: SparkSession, tables_dir: str, radius_km: float = DEFAULT_RADIUS_KM
) -> DataFrame:
    return _summary(spark, tables_dir, radius_km, literal_origin=True)


def run_full_trip_reporting(spark: SparkSession, tables_dir: str, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    layout = jobs.fresh_layout(spark, "full_run")
    recordings, gazetteer = _recordings(spark, tables_dir), _gazetteer(spark, tables_dir)
    return jobs.run_trip_reporting(spark, recordings, gazetteer, layout, radius_km)


def summary_from_published_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish features over JDBC, read them back in parallel slices and rebuild the summary."""
    url = jdbc_url(spark) or EMBEDDED_JDBC_URL
    publish_table(spark, point_features(_enriched(spark, tables_dir)), jobs.FEATURE_TABLE, url)
    slices = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    features = read_jdbc_in_slices(spark, url, jobs.FEATURE_TABLE, "seq", slices).select(*FEATURE_COLUMNS)
    return jobs.publish_summary(spark, trip_summary(features))


def build_journey_summary(
    spark: SparkSession, tables_dir: str, pause_minutes: float = DEFAULT_PAUSE_MINUTES, radius_km: float = DEFAULT_RADIUS_KM
) -> DataFrame:
    """One row per journey between pauses, so trackers that never stop don't distort duration and speed."""
    layout = jobs.fresh_layout(spark, "journeys")
    points, gazetteer = _points(spark, tables_dir), _gazetteer(spark, tables_dir)
    return jobs.publish_journeys(spark, points, gazetteer, layout, pause_minutes, radius_km)


# ---- point table views -----------------------------------------------------------------


def distinct_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = dedupe_points(_points(spark, tables_dir))
    return jobs.save_stage(spark, points, _out(spark, "distinct_points"), jobs.DISTINCT_STAGE)


def distinct_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.distinct_trips(_points(spark, tables_dir))


def complete_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.complete_points(_points(spark, tables_dir))


def points_of_trip(spark: SparkSession, tables_dir: str, trip_key: str | None = None) -> DataFrame:
    """Points of ``trip_key``; by default the trip with the most rows (ties to the smallest key)."""
    pts = _points(spark, tables_dir)
    if trip_key is None:
        trip_key = pts.groupBy("trip").count().orderBy(F.desc("count"), "trip").first()["trip"]
    return timeseries.points_of_trip(pts, trip_key)


def points_on_day(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Points of ``day``; by default the day holding the most timed points (ties to the earliest)."""
    pts = _points(spark, tables_dir)
    if day is None:
        day = (
            pts.where(F.col("time").isNotNull()).groupBy(F.to_date("time").alias("d")).count()
            .orderBy(F.desc("count"), "d").first()["d"]
        )
    return timeseries.points_on_day(pts, day)


def points_per_trip_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = _points(spark, tables_dir).groupBy("trip").agg(F.count_distinct("seq").alias("points"))
    return global_row_number(counts, [F.col("points").desc(), F.col("trip").asc()], "rank")


def points_per_city_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    located = geocode_endpoints(_points(spark, tables_dir), _gazetteer(spark, tables_dir))
    counts = located.where(F.col("city").isNotNull()).groupBy("city").agg(F.count("*").alias("points"))
    return global_row_number(counts, [F.col("points").desc(), F.col("city").asc()], "rank")


def non_null_counts_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = endpoint_features(_points(spark, tables_dir), _gazetteer(spark, tables_dir))
    features = features.where(F.col("city").isNotNull())
    others = [c for c in FEATURE_COLUMNS if c != "city"]
    return features.groupBy("city").agg(*[F.count(c).alias(f"n_{c}") for c in others])


def write_points_by_start_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.write_points_by_start_date(spark, _points(spark, tables_dir))


def point_calendar_in_zone(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    return timeseries.point_calendar_in_zone(_points(spark, tables_dir), zone)


def active_trips_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.active_trips_per_hour(_points(spark, tables_dir))


def resample_minute_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.resample_minute_max(_points(spark, tables_dir))


def resample_minute_max_per_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.resample_minute_max_per_trip(_points(spark, tables_dir))


def resample_month_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.resample_month_min(_points(spark, tables_dir))


def merge_raw_and_resampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.merge_raw_and_resampled(_points(spark, tables_dir))


def points_sorted_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.points_sorted_by_time(_points(spark, tables_dir))


# ---- devices and speeds ----------------------------------------------------------------


def device_logbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device's trips in time order, with the idle time and unrecorded distance before each."""
    return devices.device_logbook(_points(spark, tables_dir))


def erase_device(
    spark: SparkSession, tables_dir: str, device: str = "tracker-fleet-01", radius_km: float = DEFAULT_RADIUS_KM
) -> DataFrame:
    """Save all trips, then remove one device's from every table; one row per table with what was removed."""
    names = jobs.save_all_tables(spark, _points(spark, tables_dir), _gazetteer(spark, tables_dir), radius_km)
    return jobs.erase_device(spark, device, names)


def speed_map_by_hour(
    spark: SparkSession, tables_dir: str, cells_per_degree: float = speeds.DEFAULT_CELLS_PER_DEGREE
) -> DataFrame:
    """Where and when traffic slows: median speed by grid cell and hour of the day."""
    return speeds.speed_map_by_hour(_points(spark, tables_dir), cells_per_degree)


def travel_times_by_hour(
    spark: SparkSession,
    tables_dir: str,
    cells_per_degree: float = speeds.DEFAULT_CELLS_PER_DEGREE,
    pause_minutes: float = DEFAULT_PAUSE_MINUTES,
) -> DataFrame:
    """How long it takes from one area to another at each hour, and what peak hours cost."""
    return passages.travel_times_by_hour(_points(spark, tables_dir), cells_per_degree, pause_minutes)


def trip_travel_modes(spark: SparkSession, tables_dir: str, modes: int = speeds.DEFAULT_MODES) -> DataFrame:
    """Trips sorted into travel modes by their typical speed, so walks and drives can be told apart."""
    return speeds.trip_travel_modes(_points(spark, tables_dir), modes)


def trip_hotspots(
    spark: SparkSession,
    tables_dir: str,
    radius_m: float = hotspots.DEFAULT_RADIUS_M,
    min_trips: int = hotspots.DEFAULT_MIN_TRIPS,
) -> DataFrame:
    """Spots where many trips start, found without any place names."""
    return hotspots.trip_hotspots(_points(spark, tables_dir), radius_m, min_trips)


def thin_routes_for_map(
    spark: SparkSession, tables_dir: str, tolerance_m: float = routes.DEFAULT_TOLERANCE_M
) -> DataFrame:
    """The few points of every route that keep its shape on a map."""
    return routes.thin_routes(_points(spark, tables_dir), tolerance_m)


# ---- reports ---------------------------------------------------------------------------


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trips_with_start(_points(spark, tables_dir))


def demand_by_origin_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.demand_by_place(_summary(spark, tables_dir), "origin")


def demand_by_destination_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.demand_by_place(_summary(spark, tables_dir), "destination")


def demand_by_origin_suburb(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.demand_by_origin_suburb(_summary(spark, tables_dir))


def demand_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.demand_by_weekday_hour(_points(spark, tables_dir))


def trip_stats_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trip_stats_by_hour(_trips(spark, tables_dir))


def trip_stats_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trip_stats_by_weekday(_trips(spark, tables_dir))


def origin_destination_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.origin_destination_flows(_summary(spark, tables_dir))


def daily_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_trip_counts(_trips(spark, tables_dir))


def monthly_distance_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_distance_totals(_trips(spark, tables_dir))


def speed_by_origin_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.speed_by_origin_city(_summary(spark, tables_dir))


def peak_hour_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_hour_per_city(_summary(spark, tables_dir))


def top_longest_trips(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    top = reports.top_trips(_trips(spark, tables_dir), "distance", k)
    return top.select("rank", "trip", "distance", "elapsed_time", "average_speed")


def top_fastest_trips(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    top = reports.top_trips(_trips(spark, tables_dir), "average_speed", k)
    return top.select("rank", "trip", "average_speed", "distance", "elapsed_time")


def approx_distinct_trips_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_trips_per_city(reverse_geocode_all_points(spark, tables_dir))


def approx_speed_quantiles_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_speed_quantiles_by_hour(point_speeds(spark, tables_dir))


def approx_median_duration_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_median_duration_by_weekday(_trips(spark, tables_dir))


def trip_gps_jumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-point GPS spikes of more than 20 km, so trip lengths can be judged with and without them."""
    return pointops.gps_jumps(_points(spark, tables_dir))
