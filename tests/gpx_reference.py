"""Independent GPX reading with Python's standard XML parser, for the tests."""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET

_TIME = re.compile(r"^\s*(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?\s*(Z|[+-]\d{2}(:?\d{2})?)?\s*$")


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def parse_time(text):
    if text is None:
        return None
    m = _TIME.match(text)
    if not m:
        return None
    frac = (m.group(5) or ".")[1:]
    micros = int((frac + "000000")[:6]) if frac else 0
    try:
        d = dt.date.fromisoformat(m.group(1))
        return dt.datetime(d.year, d.month, d.day, int(m.group(2)), int(m.group(3)), int(m.group(4)), micros)
    except ValueError:
        return None


def read(body: str):
    """(reason, root) where reason is None for an accepted file."""
    text = body[1:] if body.startswith("\ufeff") else body
    try:
        root = ET.fromstring(text.encode("utf-8"))
    except ET.ParseError:
        return "malformed", None
    if _local(root.tag) != "gpx":
        return "not_gpx", None
    tracks = [c for c in root if _local(c.tag) == "trk"]
    if not tracks:
        return "no_track", None
    return None, tracks


def _child_text(el, name):
    for c in el:
        if _local(c.tag) == name:
            return c.text if c.text is not None else ""
    return None


def points(tracks):
    out, seq = [], 0
    segs = [s for s in tracks[0] if _local(s.tag) == "trkseg"]
    for si, seg in enumerate(segs):
        for step, p in enumerate(x for x in seg if _local(x.tag) == "trkpt"):
            ele = _child_text(p, "ele")
            out.append({"segment": si, "step": step, "seq": seq, "time_text": _child_text(p, "time"),
                        "latitude": float(p.get("lat")), "longitude": float(p.get("lon")),
                        "elevation": float(ele) if ele not in (None, "") else None})
            seq += 1
    return out, segs
