"""Declared schemas of every table the engine reads or writes.

Nothing is inferred: each stage's output has a fixed column order and type so
that published tables keep a stable shape across runs and engines.
"""

from __future__ import annotations

from pyspark.sql import types as T

POINT_COLUMNS = ["trip", "segment", "step", "seq", "time", "latitude", "longitude", "elevation"]

POINTS = T.StructType(
    [
        T.StructField("trip", T.StringType(), False),
        T.StructField("segment", T.LongType(), False),
        T.StructField("step", T.LongType(), False),
        T.StructField("seq", T.LongType(), False),
        T.StructField("time", T.TimestampNTZType(), True),
        T.StructField("latitude", T.DoubleType(), False),
        T.StructField("longitude", T.DoubleType(), False),
        T.StructField("elevation", T.DoubleType(), True),
    ]
)

ADDRESS_COLUMNS = ["country", "state", "city", "suburb", "neighbourhood", "postcode"]

ENRICHED_COLUMNS = POINT_COLUMNS + ADDRESS_COLUMNS

TRIP_TOTAL_COLUMNS = ["elapsed_time", "distance", "average_speed"]

FEATURE_COLUMNS = ENRICHED_COLUMNS + ["elapsed_time", "distance", "weekday", "hour", "average_speed"]

# Per-endpoint attributes carried into the trip summary, prefixed origin_/destination_.
SUMMARY_ENDPOINT_FIELDS = [
    "time",
    "latitude",
    "longitude",
    "elevation",
    "country",
    "state",
    "city",
    "suburb",
    "neighbourhood",
    "postcode",
    "weekday",
    "hour",
]

SUMMARY_COLUMNS = (
    ["trip", "step"]
    + TRIP_TOTAL_COLUMNS
    + [f"origin_{c}" for c in SUMMARY_ENDPOINT_FIELDS]
    + [f"destination_{c}" for c in SUMMARY_ENDPOINT_FIELDS]
)

# The address columns of both ends of a trip.
TRIP_ADDRESS_COLUMNS = [f"{side}_{c}" for side in ("origin", "destination") for c in ADDRESS_COLUMNS]

RECORDINGS = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("modified_at", T.TimestampNTZType(), False),
        T.StructField("body", T.StringType(), False),
    ]
)

GAZETTEER = T.StructType(
    [
        T.StructField("place_id", T.LongType(), False),
        T.StructField("latitude", T.DoubleType(), False),
        T.StructField("longitude", T.DoubleType(), False),
        T.StructField("address", T.MapType(T.StringType(), T.StringType()), True),
    ]
)

GEOCODE_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("latitude", T.DoubleType(), False),
        T.StructField("longitude", T.DoubleType(), False),
        T.StructField("requested_at", T.TimestampNTZType(), False),
        T.StructField("http_status", T.IntegerType(), False),
        T.StructField("body", T.StringType(), True),
    ]
)

# GPX 1.1 read schema: only the first track's points are used, every value is
# read as text and typed afterwards so that a bad number never rejects a file.
GPX_XML = (
    "gpx array<struct<trk: array<struct<trkseg: array<struct<trkpt: array<struct<"
    "_lat: string, _lon: string, ele: string, time: string>>>>>>>>, "
    "xs_any array<string>, _VALUE string, _corrupt_record string"
)
