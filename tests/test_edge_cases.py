"""Hand-made inputs with known answers: GPX parsing, rounding, speed rules, ordering and bucket boundaries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import gpx_reference
from trailspark.operators import hops, trips
from trailspark.operators.features import enrich_points, trip_summary, trip_summary_from_points
from trailspark.operators.fill import forward_fill
from trailspark.operators.ranking import global_row_number
from trailspark.plans import jobs
from trailspark.schemas import GAZETTEER, POINTS, RECORDINGS
from trailspark.sources import gpx

NS = 'xmlns="http://www.topografix.com/GPX/1/1"'


def _pt(lat, lon, ele="10", time="2024-01-01T10:00:00Z"):
    ele_xml = f"<ele>{ele}</ele>" if ele is not None else ""
    time_xml = f"<time>{time}</time>" if time is not None else ""
    return f'<trkpt lat="{lat}" lon="{lon}">{ele_xml}{time_xml}</trkpt>'


def _gpx(*tracks: str) -> str:
    return f'<?xml version="1.0" encoding="UTF-8"?>\n<gpx version="1.1" creator="test" {NS}>{"".join(tracks)}</gpx>\n'


def _trk(*segments: list[str]) -> str:
    return "<trk>" + "".join("<trkseg>" + "".join(s) + "</trkseg>" for s in segments) + "</trk>"


BASIC = _gpx(_trk([_pt(0, "0.00", time="2024-01-01T10:00:00Z"), _pt(0, "0.01", time="2024-01-01T10:03:00Z"),
                   _pt(0, "0.02", time="2024-01-01T10:06:00Z")]))
FILES = {
    "basic.gpx": BASIC,
    "two_tracks.gpx": _gpx(_trk([_pt(0, 0)]), _trk([_pt(1, 1), _pt(1, 2)])),
    "segments.gpx": _gpx(_trk([_pt(0, "0.00"), _pt(0, "0.01"), _pt(0, "0.02")], [], [_pt(0, "0.03")],
                              [_pt(0, "0.04"), _pt(0, "0.05")])),
    "missing.gpx": _gpx(_trk([_pt(0, 0, ele=None), _pt(0, 1, time=None), _pt(0, 2, time="2024-01-01T10:00:01-05:00"),
                              _pt(0, 3, time="2024-01-01T10:00:01.123456Z"), _pt(0, 4, time="not a time")])),
    "bom.gpx": "\ufeff" + BASIC,
    "crlf.gpx": BASIC.replace("\n", "\r\n"),
    "empty_track.gpx": _gpx("<trk><name>x</name></trk>"),
    "truncated.gpx": BASIC[: len(BASIC) // 2],
    "kml.gpx": '<?xml version="1.0"?>\n<kml><Document/></kml>\n',
    "waypoints.gpx": _gpx('<wpt lat="1" lon="2"/>'),
    "empty.gpx": "",
    # Made-up error page standing in for a failed download.
    "error_page.gpx": "<html><body><h1>502 Bad Gateway</h1></body></html>",
    "a, b.gpx": BASIC,
    "a+b.gpx": BASIC,
    "U.GPX": BASIC,
    "tracknogpx": BASIC,
    "_hidden.gpx": BASIC,
    "x.gpx.bak": BASIC,
}


@pytest.fixture(scope="module")
def parsed(spark):
    stamp = dt.datetime(2024, 1, 2)
    rows = [(f"uploads/dev/{name}", name, len(body.encode()), stamp, body) for name, body in FILES.items()]
    return gpx.parse_recordings(spark.createDataFrame(rows, RECORDINGS)).cache()


def test_selection_is_by_suffix(spark, parsed):
    names = {r.file_name for r in parsed.select("file_name").collect()}
    assert "U.GPX" not in names and "x.gpx.bak" not in names
    assert {"tracknogpx", "_hidden.gpx", "a, b.gpx", "a+b.gpx"} <= names


def test_rejections(parsed):
    reasons = {r.file_name: r.reason for r in gpx.quarantine(parsed).collect()}
    assert reasons == {
        "truncated.gpx": "malformed",
        "empty.gpx": "malformed",
        "kml.gpx": "not_gpx",
        "error_page.gpx": "not_gpx",
        "waypoints.gpx": "no_track",
    }


def test_points(parsed):
    pts = {(r.trip.split("/")[-1], r.seq): r for r in gpx.recording_points(parsed).collect()}
    assert [pts[("two_tracks.gpx", s)].latitude for s in range(1)] == [0.0]
    assert ("two_tracks.gpx", 1) not in pts
    seg = [(pts[("segments.gpx", s)].segment, pts[("segments.gpx", s)].step) for s in range(6)]
    assert seg == [(0, 0), (0, 1), (0, 2), (2, 0), (3, 0), (3, 1)]
    assert pts[("missing.gpx", 0)].elevation is None
    assert pts[("missing.gpx", 1)].time is None
    assert pts[("missing.gpx", 2)].time == dt.datetime(2024, 1, 1, 10, 0, 1)
    assert pts[("missing.gpx", 3)].time == dt.datetime(2024, 1, 1, 10, 0, 1, 123456)
    assert pts[("missing.gpx", 4)].time is None
    assert ("empty_track.gpx", 0) not in pts
    for name in ["bom.gpx", "crlf.gpx", "a, b.gpx", "a+b.gpx"]:
        assert pts[(name, 2)].longitude == 0.02


def test_structure_counts(parsed):
    counts = {r.path.split("/")[-1]: r for r in gpx.recording_structure_counts(parsed).collect()}
    s = counts["segments.gpx"]
    assert (s.tracks, s.segments, s.empty_segments, s.points) == (1, 4, 1, 6)
    assert counts["two_tracks.gpx"].later_track_points == 2
    m = counts["missing.gpx"]
    assert (m.points_without_time, m.points_without_elevation) == (1, 1)
    assert counts["empty_track.gpx"].points == 0


def test_time_text(parsed):
    rows = {r.seq: r for r in gpx.point_time_text(parsed).where(F.col("trip").endswith("missing.gpx")).collect()}
    assert rows[3].time_text == "2024-01-01T10:00:01.123456Z"
    assert rows[3].time_seconds == dt.datetime(2024, 1, 1, 10, 0, 1)


def _points(spark, rows):
    return spark.createDataFrame(rows, POINTS)


def _t(h, m=0, s=0):
    return dt.datetime(2024, 1, 1, h, m, s)


def test_rounding_speed_and_order(spark):
    rows = []
    # Made-up trips on the equator, 0.01 degrees (1.113194908 km) apart.
    for name, secs in [("r30", 30), ("r90", 90), ("r150", 150), ("r210", 210)]:
        rows += [(name, 0, 0, 0, _t(10), 0.0, 0.0, None), (name, 0, 1, 1, _t(10) + dt.timedelta(seconds=secs), 0.0, 0.01, None)]
    rows += [("back", 0, i, i, t, 0.0, 0.01 * i, 1.0) for i, t in enumerate([_t(10, 6), _t(10, 3), _t(10, 0)])]
    rows += [("short", 0, 0, 0, _t(10), 0.0, 0.0, None), ("short", 0, 1, 1, _t(10, 0, 9), 0.0, 0.01, None)]
    rows += [("one", 0, 0, 0, _t(10), 0.0, 0.0, None), ("still", 0, 0, 0, _t(10), 1.0, 1.0, None),
             ("still", 0, 1, 1, _t(10, 0, 5), 1.0, 1.0, None), ("notime", 0, 0, 0, None, 2.0, 2.0, None)]
    res = {r.trip: r for r in trips.trip_duration_distance_speed(_points(spark, rows + rows[:3])).collect()}
    assert [res[n].elapsed_time for n in ["r30", "r90", "r150", "r210"]] == [0, 2, 2, 4]
    assert res["back"].elapsed_time == -6 and res["back"].average_speed < 0
    assert res["short"].elapsed_time == 0 and res["short"].average_speed == 0.0
    assert abs(res["short"].distance - 1.113194908) < 1e-9
    assert res["one"].distance == 0.0 and res["one"].average_speed is None
    assert res["still"].average_speed is None
    assert res["notime"].elapsed_time is None and res["notime"].average_speed is None


def test_bucketed_previous_point_matches_plain_lag(spark):
    """Tiny buckets force many bucket boundaries, empty buckets and seq gaps."""
    rows = []
    for t, n in [("a", 40), ("b", 1), ("c", 7)]:
        seqs = [i * i for i in range(n)]  # growing gaps leave whole buckets empty
        rows += [(t, i // 5, i % 5, s, _t(10) + dt.timedelta(seconds=i), 0.0, 0.001 * i, float(i)) for i, s in enumerate(seqs)]
    df = _points(spark, rows + rows[:4])
    got = {(r.trip, r.seq): r.previous_seq for r in hops.with_previous_point(df, bucket_size=3).collect()}
    want = {}
    for t in "abc":
        seqs = sorted(s for (tt, _, _, s, *_) in rows if tt == t)
        for i, s in enumerate(seqs):
            want[(t, s)] = seqs[i - 1] if i else None
    assert got == want


def test_forward_fill_across_buckets(spark):
    rows = [("a", s, "x" if s == 2 else None) for s in range(20)] + [("b", s, None if s < 5 else "y") for s in range(9)]
    df = spark.createDataFrame(rows, "trip string, seq long, city string")
    got = {(r.trip, r.seq): r.city for r in forward_fill(df, ["city"], bucket_size=3).collect()}
    assert [got[("a", s)] for s in range(4)] == [None, None, "x", "x"] and got[("a", 19)] == "x"
    assert got[("b", 4)] is None and got[("b", 8)] == "y"


def test_summary_origin_takes_first_non_null(spark):
    rows = [("t", s, _t(10, s), "s1" if s == 2 else None, 1, 2.0, 3.0) for s in range(3)]
    df = spark.createDataFrame(rows, "trip string, seq long, time timestamp_ntz, suburb string, elapsed_time long, "
                                     "distance double, average_speed double")
    for c in ["latitude", "longitude", "elevation"]:
        df = df.withColumn(c, F.lit(1.0))
    for c in ["country", "state", "city", "neighbourhood", "postcode", "weekday"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("hour", F.lit(None).cast("long"))
    first = trip_summary(df).first()
    literal = trip_summary(df, literal_origin=True).first()
    assert first.origin_suburb == "s1" and literal.origin_suburb is None and first.destination_suburb == "s1"


def test_global_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id"))
    ranked = global_row_number(df, [F.col("k").desc(), F.col("id").asc()], "rank").collect()
    want = sorted(((r.k, r.id) for r in ranked), key=lambda x: (-x[0], x[1]))
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [(r.k, r.id) for r in got] == want and [r["rank"] for r in got] == list(range(1, 5001))


def test_global_row_number_over_many_partitions(spark):
    # Wide rows over many range partitions: counts and rows must come from one and the same placing.
    df = spark.range(0, 60_000).select("id", F.xxhash64("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = global_row_number(df, [F.col("k").asc()], "position", start=0).toPandas().sort_values("position")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert got["position"].tolist() == list(range(60_000))
    assert got["k"].is_monotonic_increasing and got["text"].nunique() == 60_000


def test_gpx_prefixes_trailing_text_and_spaces(spark):
    # Made-up recordings.
    point = '<{0}trkpt lat="1" lon="2"><{0}time> 2024-01-01T10:00:00Z </{0}time></{0}trkpt>'
    body = '<{0}gpx{1}><{0}trk><{0}trkseg>' + point + "</{0}trkseg></{0}trk></{0}gpx>"
    bodies = {
        "plain": body.format("", ""),
        "prefixed": body.format("g:", ' xmlns:g="http://www.topografix.com/GPX/1/1"'),
        "comment after": body.format("", "") + "\n<!-- done -->\n",
        "text after": body.format("", "") + "done",
    }
    rows = [(k, k + ".gpx", len(v), _t(10, 0), v) for k, v in bodies.items()]
    parsed = gpx.parse_recordings(spark.createDataFrame(rows, RECORDINGS))
    assert {r.path: r.reason for r in parsed.collect()} == {
        "plain": None, "prefixed": None, "comment after": None, "text after": "malformed"
    }
    times = gpx.point_time_text(parsed).collect()
    assert {r.time_text for r in times} == {" 2024-01-01T10:00:00Z "} and {str(r.time) for r in times} == {"2024-01-01 10:00:00"}
    assert {(r.latitude, r.longitude) for r in gpx.recording_points(parsed).collect()} == {(1.0, 2.0)}


# Made-up bodies around a valid recording: what may and may not stand beside the root.
def _bodies():
    point = '<trkpt lat="1" lon="2"><time>2024-01-01T10:00:00Z</time></trkpt>'
    root = f"<gpx><trk><trkseg>{point}</trkseg></trk></gpx>"
    declared = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    subset = '<!DOCTYPE gpx [<!ELEMENT gpx (trk*)> <!-- it\'s ]> --> <!ATTLIST trk a CDATA "]>">]>'
    around = ["", "</gpx>", " text</gpx>", "text", "<!-- </trk> -->", "<?x </a> ?>\n", "<wpt/>", root, "&amp;", "<", "<!-- -- -->"]
    before = ["", declared, declared + "\n<!-- a > b -->", " " + declared, "\ufeff" + declared, "<!DOCTYPE gpx>", declared + subset,
              '<!DOCTYPE gpx SYSTEM "a>b">', "text", declared + declared, "<?xml?>", subset + subset, "<?xml-style a?>"]
    whole = [b + root + a for b in before for a in around]
    pages = ["<html><p>x</p></html>", "<html/> junk", "<html>", "<a/><b/>", " ", "{}", "<gpx/>", "<gpx></gpx>junk",
             '<x:gpx xmlns:x="u"><x:trk/></x:gpx>', "<gpx><trk/></gpx>", "<gpx><trk a='1' a='2'/></gpx>", "<gpx>&who;<trk/></gpx>"]
    return whole + pages


def test_acceptance_agrees_with_a_standard_parser(spark):
    bodies = _bodies()
    rows = [(f"u/{i}.gpx", f"{i}.gpx", len(b), _t(10, 0), b) for i, b in enumerate(bodies)]
    found = gpx.parse_recordings(spark.createDataFrame(rows, RECORDINGS)).select("path", "reason").collect()
    found = {int(r.path[2:-4]): r.reason for r in found}
    wrong = [(b, found[i], gpx_reference.read(b)[0]) for i, b in enumerate(bodies) if found[i] != gpx_reference.read(b)[0]]
    assert not wrong


def test_points_without_latitude_stay(spark, tmp_path):
    """Made-up recordings with points that lack a coordinate: the full run keeps every point and trip."""
    first = '<gpx><trk><trkseg><trkpt lon="2"/><trkpt lat="1" lon="2"/></trkseg></trk></gpx>'
    second = '<gpx><trk><trkseg><trkpt lat="x" lon="2"/></trkseg></trk></gpx>'
    rows = [(f"u/{i}.gpx", f"{i}.gpx", 1, _t(10, 0), b) for i, b in enumerate([first, second])]
    recordings = spark.createDataFrame(rows, RECORDINGS)
    gazetteer = spark.createDataFrame([(1, 1.0, 2.0, {"city": "A"})], GAZETTEER)
    full = jobs.run_trip_reporting(spark, recordings, gazetteer, jobs.Layout(str(tmp_path)))
    points = gpx.recording_points(gpx.parse_recordings(recordings))
    straight = trip_summary_from_points(points, gazetteer)
    assert enrich_points(points, gazetteer).count() == 3
    assert sorted(map(str, full.collect())) == sorted(map(str, straight.collect()))
    assert {r.trip: r.destination_city for r in full.collect()} == {"u/0.gpx": "A", "u/1.gpx": None}
