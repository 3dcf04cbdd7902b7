"""The reporting stages: enriched points, point features and the trip summary.

* :func:`enrich_points` geocodes only the two endpoints of each trip and joins
  their addresses onto the distinct points by ``(trip, seq)``.
* :func:`point_features` adds calendar fields and the trip totals (duration,
  distance, average speed) repeated on every point.
* :func:`trip_summary` collapses features to one origin-destination row per
  trip; :func:`trip_summary_from_points` gives the same rows without them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailspark.functions.timefmt import hour_of_day, weekday_name
from trailspark.operators.fill import forward_fill
from trailspark.operators.endpoints import endpoint_points, first_non_null, first_row_value, last_row_value
from trailspark.operators.geocode import DEFAULT_RADIUS_KM, nearest_place, place_addresses
from trailspark.operators.hops import BUCKET, point_hops, with_bucket
from trailspark.operators.trips import (
    bucket_totals,
    trip_duration_distance_speed,
    trip_totals_from_buckets,
    trip_totals_from_hops,
)
from trailspark.schemas import (
    POINTS,
    ADDRESS_COLUMNS,
    ENRICHED_COLUMNS,
    FEATURE_COLUMNS,
    POINT_COLUMNS,
    SUMMARY_COLUMNS,
    SUMMARY_ENDPOINT_FIELDS,
)


def geocode_endpoints(points: DataFrame, gazetteer: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """trip, seq and the six address columns of each trip's first and last point."""
    ends = endpoint_points(points)
    located = nearest_place(ends, place_addresses(gazetteer), radius_km)
    return located.select("trip", "seq", *ADDRESS_COLUMNS)


def enrich_points_bucketed(points: DataFrame, gazetteer: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Enriched points keeping the seq bucket column and their ``(trip, bucket)`` clustering.

    Point rows and the endpoint address rows (at most two per trip) go through
    one shuffle on ``(trip, bucket)`` and meet in one aggregate per
    ``(trip, bucket, seq)``, which also collapses repeated rows. Later stages on
    the same key (hops, trip totals per bucket) reuse the clustering without
    moving the points again.
    """
    addresses = with_bucket(geocode_endpoints(points, gazetteer, radius_km))
    point_rows = with_bucket(points.select(*POINT_COLUMNS)).select(
        *POINT_COLUMNS, BUCKET, F.lit(True).alias("_recorded"), *[F.lit(None).cast("string").alias(c) for c in ADDRESS_COLUMNS]
    )
    address_rows = addresses.select(
        "trip",
        *[F.lit(None).cast(POINTS[c].dataType).alias(c) for c in POINT_COLUMNS if c not in ("trip", "seq")],
        "seq",
        BUCKET,
        F.lit(False).alias("_recorded"),
        *ADDRESS_COLUMNS,
    )
    merged = point_rows.unionByName(address_rows).repartition("trip", BUCKET)
    others = [c for c in POINT_COLUMNS if c not in ("trip", "seq")]
    return (
        merged.groupBy("trip", BUCKET, "seq")
        .agg(
            F.max("_recorded").alias("_recorded"),
            *[F.first(c, ignorenulls=True).alias(c) for c in others],
            *[F.max(c).alias(c) for c in ADDRESS_COLUMNS],
        )
        # An address row whose point is missing cannot occur; the guard keeps points only.
        .where("_recorded")
        .select(*ENRICHED_COLUMNS, BUCKET)
    )


def enrich_points(points: DataFrame, gazetteer: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Distinct points with address columns filled on each trip's endpoints and null elsewhere."""
    return enrich_points_bucketed(points, gazetteer, radius_km).select(*ENRICHED_COLUMNS)


def point_features(enriched: DataFrame) -> DataFrame:
    """Enriched points plus weekday, hour and the trip's elapsed_time, distance and average_speed.

    Trip totals are aggregated from the hops (partially, map-side) and then
    copied to every ``(trip, bucket)`` of the trip, so a very long trip is spread
    over many tasks when they join back. Only the totals need the previous points.
    """
    buckets = bucket_totals(point_hops(enriched.select(*POINT_COLUMNS)))
    totals = trip_totals_from_buckets(buckets).select("trip", "elapsed_time", "distance", "average_speed")
    per_bucket = buckets.select("trip", BUCKET).join(totals, "trip")
    return (
        with_bucket(enriched)
        .join(per_bucket, ["trip", BUCKET], "left")
        .withColumns({"weekday": weekday_name("time"), "hour": hour_of_day("time")})
        .select(*FEATURE_COLUMNS)
    )


def endpoint_features(points: DataFrame, gazetteer: DataFrame, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """The :func:`point_features` rows of each trip's first and last point, the only ones with an address."""
    fields = tuple(c for c in POINT_COLUMNS if c not in ("trip", "seq"))
    located = nearest_place(endpoint_points(points, fields), place_addresses(gazetteer), radius_km)
    return (
        located.join(trip_duration_distance_speed(points), "trip")
        .withColumns({"weekday": weekday_name("time"), "hour": hour_of_day("time")})
        .select(*FEATURE_COLUMNS)
    )


def trip_summary(features: DataFrame, literal_origin: bool = False) -> DataFrame:
    """One row per trip: totals, then origin_* and destination_* for each endpoint field.

    origin_X is the first non-null X in seq order, column by column (or, with
    ``literal_origin``, X of the first point, nulls kept); destination_X is X of
    the point with the largest seq, nulls kept. Weekday and hour are those of the
    endpoint's time. ``step`` is always 0.
    """
    trips = features.groupBy("trip").agg(
        *[F.max(c).alias(c) for c in ("elapsed_time", "distance", "average_speed")], *_endpoint_values(literal_origin)
    )
    located = features.where(F.coalesce(*ADDRESS_COLUMNS).isNotNull())
    return _with_places(trips, located, literal_origin)


def trip_summary_from_points(
    points: DataFrame, gazetteer: DataFrame, radius_km: float = DEFAULT_RADIUS_KM, literal_origin: bool = False
) -> DataFrame:
    """:func:`trip_summary` straight from recorded points, without building their features.

    One pass over the hops gives totals and endpoint values; at most two points
    per trip are geocoded and joined to them.
    """
    trips = trip_totals_from_hops(point_hops(points), *_endpoint_values(literal_origin))
    return _with_places(trips, geocode_endpoints(points, gazetteer, radius_km), literal_origin)


def with_new_places(gazetteer: DataFrame, new_places: DataFrame) -> DataFrame:
    """Places of both; a new place replaces the one with its ``place_id``."""
    columns = ["place_id", "latitude", "longitude", "address"]
    kept = gazetteer.join(new_places.select("place_id"), "place_id", "left_anti")
    return kept.select(*columns).unionByName(new_places.select(*columns))


def addresses_near_new_places(
    points: DataFrame, gazetteer: DataFrame, new_places: DataFrame, radius_km: float = DEFAULT_RADIUS_KM
) -> DataFrame:
    """trip and the addresses of both its ends, for all trips whose addresses new places may have changed.

    An end of a trip can only get another address if a new place, or the former position of a
    replaced one, is within the radius. Only trips with such an end are looked up in the whole gazetteer.
    """
    ends = endpoint_points(points)
    replaced = gazetteer.join(new_places.select("place_id"), "place_id", "left_semi")
    moved = replaced.select("latitude", "longitude").unionByName(new_places.select("latitude", "longitude"))
    # Which of the changed positions is near does not matter, so they need no identity or address.
    moved = moved.distinct().select(
        F.lit(0).alias("place_id"), "latitude", "longitude", *[F.lit(None).cast("string").alias(c) for c in ADDRESS_COLUMNS]
    )
    near = nearest_place(ends, moved, radius_km).where(F.col("place_id").isNotNull())
    affected = ends.join(near.select("trip").distinct(), "trip", "left_semi")
    places = place_addresses(with_new_places(gazetteer, new_places))
    return nearest_place(affected, places, radius_km).groupBy("trip").agg(
        *[first_non_null(c).alias(f"origin_{c}") for c in ADDRESS_COLUMNS],
        *[last_row_value(c).alias(f"destination_{c}") for c in ADDRESS_COLUMNS],
    )


def _endpoint_values(literal_origin: bool) -> list[Column]:
    """Aggregates for time and position at both ends of a trip, and the seq of its first and last point."""
    pick_origin = first_row_value if literal_origin else first_non_null
    measured = [c for c in SUMMARY_ENDPOINT_FIELDS if c in POINT_COLUMNS]
    return [
        F.min("seq").alias("_first_seq"),
        F.max("seq").alias("_last_seq"),
        *[pick_origin(c).alias(f"origin_{c}") for c in measured],
        *[last_row_value(c).alias(f"destination_{c}") for c in measured],
    ]


def _with_places(trips: DataFrame, located: DataFrame, literal_origin: bool) -> DataFrame:
    """Summary rows from trip rows and the few points (trip, seq, addresses) that have an address.

    Text is aggregated here only, over those few rows: the pass over all points
    keeps to fixed-width values, which Spark aggregates by hash instead of sorting.
    """
    point = F.struct("seq", *ADDRESS_COLUMNS)
    places = located.groupBy("trip").agg(
        F.min_by(point, "seq").alias("_first"),
        F.max_by(point, "seq").alias("_last"),
        *[first_non_null(c).alias(f"_any_{c}") for c in ADDRESS_COLUMNS],
    )
    at_first = F.col("_first.seq") == F.col("_first_seq")
    at_last = F.col("_last.seq") == F.col("_last_seq")
    texts = {"step": F.lit(0).cast("long")}
    for c in ADDRESS_COLUMNS:
        texts[f"origin_{c}"] = F.when(at_first, F.col(f"_first.{c}")) if literal_origin else F.col(f"_any_{c}")
        texts[f"destination_{c}"] = F.when(at_last, F.col(f"_last.{c}"))
    for side in ("origin", "destination"):
        texts[f"{side}_weekday"] = weekday_name(f"{side}_time")
        texts[f"{side}_hour"] = hour_of_day(f"{side}_time")
    return trips.join(places, "trip", "left").withColumns(texts).select(*SUMMARY_COLUMNS)


def forward_fill_addresses(enriched: DataFrame) -> DataFrame:
    """Each address column becomes its last non-null value at or before the point, within the trip."""
    return forward_fill(enriched, ADDRESS_COLUMNS).select(*ENRICHED_COLUMNS)
