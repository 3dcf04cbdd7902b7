"""Gazetteer from saved replies, local calendars and date-partitioned points against plain Python."""

from __future__ import annotations

import datetime as dt
import json
from zoneinfo import ZoneInfo

import pandas as pd
import pytest

import brute
from tabledirs import tables
from trailspark.plans import catalog


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_gazetteer_from_responses(spark, scale):
    d = tables(scale)
    latest = {}
    for r in pd.read_parquet(f"{d}/geocode_responses.parquet").itertuples(index=False):
        if r.http_status != 200 or r.body is None:
            continue
        try:
            reply = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(reply, dict) or not isinstance(reply.get("address"), dict) or reply.get("place_id") is None:
            continue
        key = (pd.Timestamp(r.requested_at), r.request_id)
        pid = int(reply["place_id"])
        if pid not in latest or key > latest[pid][0]:
            address = {k: v for k, v in reply["address"].items() if isinstance(v, str)}
            latest[pid] = (key, float(reply["lat"]), float(reply["lon"]), address, r.request_id)
    got = {r.place_id: r for r in catalog.gazetteer_from_responses(spark, d).collect()}
    assert set(got) == set(latest)
    for pid, (_, lat, lon, address, request_id) in latest.items():
        g = got[pid]
        assert (g.latitude, g.longitude, dict(g.address), g.request_id) == (lat, lon, address, request_id)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_point_calendar_in_zone(spark, zone):
    d = tables("odd")
    rows = catalog.point_calendar_in_zone(spark, d, zone).collect()
    tz = ZoneInfo(zone)
    for r in rows[::11]:
        if r.time is None:
            assert r.local_time is None and r.weekday is None and r.hour is None
            continue
        local = r.time.replace(tzinfo=dt.timezone.utc).astimezone(tz).replace(tzinfo=None)
        assert (r.local_time, r.weekday, r.hour) == (local, local.strftime("%A"), local.hour)


def test_write_points_by_start_date(spark):
    d = tables("odd")
    pts = brute.distinct_points(f"{d}/track_points.parquet")
    starts = {}
    for trip, g in pts.groupby("trip"):
        timed = g[g.time.notna()]
        starts[trip] = None if timed.empty else pd.Timestamp(timed.iloc[0].time).date()
    rows = catalog.write_points_by_start_date(spark, d).collect()
    assert len(rows) == len(pts)
    for r in rows:
        assert r.start_date == starts[r.trip]
