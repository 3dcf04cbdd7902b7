"""A folder of GPX files, read at once and as a stream, against the same texts as table rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import assert_same_rows
from trailspark.schemas import RECORDINGS
from trailspark.sources import gpx, gpx_folder
from trailspark.streaming import recordings as stream

# Made up for the test: names as devices write them, and texts that can and cannot be read.
TRACK = '<gpx><trk><trkseg><trkpt lat="{0}" lon="2"><time>2024-01-01T00:00:0{0}Z</time></trkpt></trkseg></trk></gpx>'
FILES = {
    "_hidden.gpx": TRACK.format(1),
    ".dot, and + 100%25.gpx": "﻿" + TRACK.format(2),
    "münchen gpx": TRACK.format(3).replace("><", ">\r\n<"),
    "empty.gpx": "",
    "page.gpx": "<html></html>",
    "cut.gpx": TRACK.format(4)[:-9],
    "upper.GPX": TRACK.format(5),
    "notes.txt": "x",
}


def put(folder, names) -> None:
    for name in names:
        (folder / name).write_bytes(FILES[name].encode("utf-8"))


@pytest.fixture()
def folder(tmp_path):
    uploads = tmp_path / "uploads"
    (uploads / "sub.gpx").mkdir(parents=True)
    (uploads / "sub.gpx" / "inner.gpx").write_text(TRACK.format(6))
    return uploads


def as_table(spark):
    rows = [("raw/" + n, n, len(b.encode()), dt.datetime(2024, 1, 1), b) for n, b in FILES.items() if n.endswith("gpx")]
    return gpx.parse_recordings(spark.createDataFrame(rows, RECORDINGS))


def test_folder_equals_table(spark, folder):
    put(folder, FILES)
    for address in (str(folder), f"file://{folder}", f"file:{folder}"):
        parsed = gpx.parse_recordings(gpx_folder.read_folder(spark, address, "raw/"))
        assert_same_rows(gpx.recording_points(parsed), gpx.recording_points(as_table(spark)).collect(), ["trip", "seq"])
        assert_same_rows(gpx.quarantine(parsed), gpx.quarantine(as_table(spark)).collect(), ["path"])


def test_empty_folder_and_many_tasks(spark, folder):
    assert gpx_folder.read_folder(spark, str(folder)).count() == 0
    groups = gpx_folder._groups({"a": 9 << 20, "b": 9 << 20, "c": 1, "d": 99 << 20})
    assert [g.names for g in groups] == [["a"], ["b", "c"], ["d"]]


def test_stream_takes_every_file_once(spark, folder, tmp_path):
    """Files that arrive later are taken on restart, also those older than the files before them."""
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    names = sorted(FILES)
    for arriving in (names[:3], names[3:], []):
        put(folder, arriving)
        for name in arriving[::2]:
            os.utime(folder / name, (1_000_000, 1_000_000))
        stream.start_folder_stream(spark, str(folder), out, checkpoint, "raw/").awaitTermination()
    points = gpx.recording_points(as_table(spark)).collect()
    assert_same_rows(stream.streamed_points(spark, out), points, ["trip", "seq"])
    assert_same_rows(stream.streamed_quarantine(spark, out), gpx.quarantine(as_table(spark)).collect(), ["path"])


def test_repeated_step_reads_the_same_files(folder, tmp_path):
    put(folder, ["empty.gpx"])
    reader = gpx_folder._FolderStreamReader(str(folder), "", str(tmp_path / "log"))
    first = reader.latestOffset()
    put(folder, ["cut.gpx"])
    again = gpx_folder._FolderStreamReader(str(folder), "", str(tmp_path / "log"))
    assert [g.names for g in again.partitions({"step": 0}, first)] == [["empty.gpx"]]
    assert again.latestOffset() == {"step": 2}
    assert [g.names for g in again.partitions(first, {"step": 2})] == [["cut.gpx"]]
