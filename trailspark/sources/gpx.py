"""GPX recordings to point rows, inside Spark.

A recordings table holds one row per uploaded file (path, name, size, time of
arrival, whole text). Files are selected by name suffix, parsed with Spark's
``from_xml`` under a declared schema (every value read as text), and the first
track's points are flattened with ``posexplode``; segment and in-segment
positions are assigned while the file is still one row, so point order never
depends on row order. A file that cannot be read is routed to a quarantine
table with a reason instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailspark.functions.timefmt import parse_wall_clock, truncate_to_second
from trailspark.schemas import GPX_XML, POINT_COLUMNS

# What may stand before the root besides comments and processing instructions: an XML declaration and a
# document type, which may have declarations of its own in brackets.
_DECLARATION = (
    r"""<\?xml\s+version\s*=\s*(?:"1\.\d+"|'1\.\d+')(?:\s+encoding\s*=\s*(?:"[\w.\-]+"|'[\w.\-]+'))?"""
    r"""(?:\s+standalone\s*=\s*(?:"(?:yes|no)"|'(?:yes|no)'))?\s*\?>"""
)
_REMARKS = r"(?:\s++|<!--.*?-->|<\?(?!xml\s).*?\?>)*+"
_SUBSET = r"""\[(?:<!--.*?-->|"[^"]*+"|'[^']*+'|[^\]"'<]++|<)*+\]"""
_DOCTYPE = rf"""<!DOCTYPE\s(?:"[^"]*+"|'[^']*+'|[^\["'>]++|{_SUBSET})*+>"""
_PROLOG = rf"(?s)^(?:{_DECLARATION})?({_REMARKS})(?:{_DOCTYPE})?"

# The file's content is parsed inside this element, so that all that stands beside its root is seen.
_WHOLE = "whole-recording-file"

_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreNamespace": "true",  # <g:gpx> is read like <gpx>
    "ignoreSurroundingSpaces": "false",  # time texts are shown as written
}


def select_gpx_files(recordings: DataFrame) -> DataFrame:
    """Files whose name ends with 'gpx' (case-sensitive, no dot required)."""
    return recordings.where(F.col("file_name").endswith("gpx")).select(
        "path", F.col("path").alias("trip"), "file_name", "size_bytes", "modified_at"
    )


def parse_recordings(recordings: DataFrame) -> DataFrame:
    """Selected recordings with the parsed document ``_doc``, first track ``_trk`` and a ``reason``.

    ``reason`` is null for an accepted file, else 'malformed' (not well-formed
    XML; an empty body counts), 'not_gpx' (root element is not ``gpx``) or
    'no_track' (no ``trk`` child of the root). A leading byte-order mark is ignored. A file
    that uses entities of its own document type counts as malformed.
    """
    selected = recordings.where(F.col("file_name").endswith("gpx"))
    content = F.regexp_replace(F.regexp_replace("body", r"^\x{FEFF}", ""), F.lit(_PROLOG), F.lit("$1"))
    whole = F.concat(F.lit(f"<{_WHOLE}>"), content, F.lit(f"</{_WHOLE}>"))
    parsed = selected.select(
        "path", "file_name", "size_bytes", "modified_at", F.from_xml(whole, GPX_XML, _XML_OPTIONS).alias("_file")
    )

    def count(elements: str) -> Column:
        return F.when(F.col(elements).isNull(), 0).otherwise(F.size(elements))

    roots = count("_file.gpx") + count("_file.xs_any")
    beside = F.coalesce(F.rlike(F.col("_file._VALUE"), F.lit(r"\S")), F.lit(False))
    malformed = F.col("_file").isNull() | F.col("_file._corrupt_record").isNotNull() | (roots != 1) | beside
    parsed = parsed.withColumn("_doc", F.get("_file.gpx", F.lit(0)))
    reason = (
        F.when(malformed, F.lit("malformed"))
        .when(count("_file.gpx") == 0, F.lit("not_gpx"))
        .when(count("_doc.trk") == 0, F.lit("no_track"))
    )
    return parsed.withColumn("reason", reason).withColumn("_trk", F.get("_doc.trk", F.lit(0))).drop("_file")


def parsed_files(parsed: DataFrame) -> DataFrame:
    """One row per selected file with its ``reason`` and first track ``_trk``, the rest of the document dropped.

    This is what both :func:`quarantine` and :func:`recording_points` read, so a
    saved copy of it lets a job parse every document once and write both tables.
    """
    return parsed.select("path", "file_name", "size_bytes", "modified_at", "reason", "_trk")


def quarantine(parsed: DataFrame) -> DataFrame:
    """path, file_name, size_bytes, reason for every rejected file."""
    return parsed.where(F.col("reason").isNotNull()).select("path", "file_name", "size_bytes", "reason")


def _trimmed(name: str) -> Column:
    return F.regexp_replace(name, r"^\s+|\s+$", "")


def _segments() -> Column:
    return F.coalesce(F.col("_trk.trkseg"), F.array())


def _track_points() -> Column:
    """First track's points in document order, each tagged with its segment and step."""
    tagged = F.transform(
        _segments(),
        lambda s, i: F.transform(
            F.coalesce(s["trkpt"], F.array()),
            lambda p, j: F.struct(
                i.cast("long").alias("segment"), j.cast("long").alias("step"),
                p["_lat"].alias("lat"), p["_lon"].alias("lon"), p["ele"].alias("ele"), p["time"].alias("time"),
            ),
        ),
    )
    return F.flatten(tagged)


def _exploded(parsed: DataFrame) -> DataFrame:
    accepted = parsed.where(F.col("reason").isNull())
    return accepted.select(F.col("path").alias("trip"), F.posexplode(_track_points()).alias("seq", "p"))


def recording_points(parsed: DataFrame) -> DataFrame:
    """Point rows of every accepted file: one per trkpt of its first track."""
    return _exploded(parsed).select(
        "trip",
        F.col("p.segment").alias("segment"),
        F.col("p.step").alias("step"),
        F.col("seq").cast("long").alias("seq"),
        parse_wall_clock(_trimmed("p.time")).alias("time"),
        _trimmed("p.lat").try_cast("double").alias("latitude"),
        _trimmed("p.lon").try_cast("double").alias("longitude"),
        _trimmed("p.ele").try_cast("double").alias("elevation"),
    ).select(*POINT_COLUMNS)


def point_time_text(parsed: DataFrame) -> DataFrame:
    """trip, seq, the time text as written, its wall-clock value and the value cut to whole seconds."""
    t = parse_wall_clock(_trimmed("p.time"))
    return _exploded(parsed).select(
        "trip", F.col("seq").cast("long").alias("seq"), F.col("p.time").alias("time_text"),
        t.alias("time"), truncate_to_second(t).alias("time_seconds"),
    )


def recording_structure_counts(parsed: DataFrame) -> DataFrame:
    """Tracks, segments, empty segments and points of each accepted file, with missing-field counts."""
    pts = _track_points()
    later = F.aggregate(
        F.slice(F.col("_doc.trk"), 2, 1 << 30),
        F.lit(0).cast("long"),
        lambda acc, t: acc + F.aggregate(
            F.coalesce(t["trkseg"], F.array()), F.lit(0).cast("long"),
            lambda a, s: a + F.coalesce(F.size(s["trkpt"]), F.lit(0)).cast("long"),
        ),
    )
    return parsed.where(F.col("reason").isNull()).select(
        "path", "size_bytes",
        F.size("_doc.trk").cast("long").alias("tracks"),
        F.size(_segments()).cast("long").alias("segments"),
        F.size(F.filter(_segments(), lambda s: F.coalesce(F.size(s["trkpt"]), F.lit(0)) == 0)).cast("long").alias("empty_segments"),
        F.size(pts).cast("long").alias("points"),
        F.size(F.filter(pts, lambda p: p["time"].isNull())).cast("long").alias("points_without_time"),
        F.size(F.filter(pts, lambda p: p["ele"].isNull())).cast("long").alias("points_without_elevation"),
        later.alias("later_track_points"),
    )


# Reference SQL (DuckDB dialect) for file selection.
SELECT_GPX_FILES_SQL = """
SELECT path, path AS trip, file_name, size_bytes, modified_at FROM recordings WHERE suffix(file_name, 'gpx')
"""
