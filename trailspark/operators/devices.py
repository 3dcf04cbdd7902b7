"""Devices: which one recorded a trip, and its trips in time order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailspark.functions.geodesic import with_geodesic_km
from trailspark.functions.timefmt import MICROS_PER_MINUTE, micros_between
from trailspark.operators.endpoints import first_row_value, last_row_value
from trailspark.operators.hops import point_hops
from trailspark.operators.ordered_groups import POSITION, PREVIOUS, number_in_groups
from trailspark.operators.trips import trip_totals_from_hops


def device_of(trip: str | Column = "trip") -> Column:
    """The folder a recording lies in: the text between the last two slashes, or before the only one; null without a slash."""
    trip = F.col(trip) if isinstance(trip, str) else trip
    return F.when(F.contains(trip, F.lit("/")), F.substring_index(F.substring_index(trip, "/", -2), "/", 1))


def device_logbook(points: DataFrame) -> DataFrame:
    """One row per trip with the trip its device recorded before it.

    A device's trips are ordered by start time, ties by trip. ``idle_minutes`` runs from
    the end of the previous trip to the start of this one, negative if they overlap;
    ``unrecorded_km`` is the distance between these two points. Trips without any time
    have no number, no previous trip, and are none themselves.
    """
    trips = trip_totals_from_hops(
        point_hops(points),
        first_row_value("latitude").alias("first_latitude"),
        first_row_value("longitude").alias("first_longitude"),
        last_row_value("latitude").alias("last_latitude"),
        last_row_value("longitude").alias("last_longitude"),
    ).withColumnsRenamed({"first_time": "start_time", "last_time": "end_time"})
    trips = trips.withColumns({"device": device_of(), "_untimed": F.col("start_time").isNull()})
    # Trips without time stand apart, so they take no number and are no one's previous trip.
    carried = ["trip", "end_time", "last_latitude", "last_longitude"]
    rows = number_in_groups(trips, ["device", "_untimed"], ["start_time", "trip"], carried)
    timed = ~F.col("_untimed")
    previous = {f"_{c}": F.when(timed, F.col(f"{PREVIOUS}.{c}")) for c in carried}
    rows = rows.withColumns({"trip_number": F.when(timed, F.col(POSITION)), **previous})
    rows = with_geodesic_km(rows, "_last_latitude", "_last_longitude", "first_latitude", "first_longitude", "unrecorded_km")
    return rows.select(
        "device", "trip", "trip_number", "start_time", "end_time", "elapsed_time", "distance",
        F.col("_trip").alias("previous_trip"),
        (micros_between("_end_time", "start_time") / MICROS_PER_MINUTE).alias("idle_minutes"),
        "unrecorded_km",
    )
