"""GPX ingestion over the recordings tables against Python's standard XML parser."""

from __future__ import annotations

import pandas as pd
import pytest

import gpx_reference as ref
from tabledirs import tables
from trailspark.plans import catalog


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def case(request):
    d = tables(request.param)
    rec = pd.read_parquet(f"{d}/recordings.parquet")
    rec = rec[rec.file_name.str.endswith("gpx")]
    parsed = {r.path: (r, *ref.read(r.body)) for r in rec.itertuples(index=False)}
    return d, parsed


def test_quarantine_reasons(spark, case):
    d, parsed = case
    want = {p: reason for p, (_, reason, _) in parsed.items() if reason}
    got = {r.path: r.reason for r in catalog.quarantine_bad_recordings(spark, d).collect()}
    assert got == want


def test_points(spark, case):
    d, parsed = case
    want = {}
    for path, (_, reason, tracks) in parsed.items():
        if reason is None:
            for p in ref.points(tracks)[0]:
                want[(path, p["seq"])] = (p["segment"], p["step"], ref.parse_time(p["time_text"]),
                                          p["latitude"], p["longitude"], p["elevation"])
    got = {(r.trip, r.seq): (r.segment, r.step, r.time, r.latitude, r.longitude, r.elevation)
           for r in catalog.ingest_gpx_recordings(spark, d).collect()}
    assert got == want


def test_structure_counts(spark, case):
    d, parsed = case
    want = {}
    for path, (row, reason, tracks) in parsed.items():
        if reason is None:
            pts, segs = ref.points(tracks)
            later = sum(1 for t in tracks[1:] for s in t if ref._local(s.tag) == "trkseg"
                        for p in s if ref._local(p.tag) == "trkpt")
            empty = sum(1 for s in segs if not any(ref._local(p.tag) == "trkpt" for p in s))
            want[path] = (row.size_bytes, len(tracks), len(segs), empty, len(pts),
                          sum(p["time_text"] is None for p in pts), sum(p["elevation"] is None for p in pts), later)
    got = {r.path: (r.size_bytes, r.tracks, r.segments, r.empty_segments, r.points, r.points_without_time,
                    r.points_without_elevation, r.later_track_points)
           for r in catalog.recording_structure_counts(spark, d).collect()}
    assert got == want
