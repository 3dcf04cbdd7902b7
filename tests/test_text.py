"""Coordinate text keys: shortest round-trip digits in plain notation."""

from __future__ import annotations

import random

import numpy as np

from tabledirs import tables
from trailspark.functions.text import plain_decimal
from trailspark.plans import catalog


def _plain(x: float) -> str:
    return np.format_float_positional(x, unique=True, trim="0")


def test_plain_decimal_edge_values(spark):
    rnd = random.Random(3)
    values = [1e-4, -0.00012345, 1e-7, 123.0, -179.9999878, 0.0, -0.0, 1e22, 8.0]
    values += [rnd.uniform(-180, 180) for _ in range(500)] + [10 ** rnd.uniform(-12, 3) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", plain_decimal("x").alias("t")).collect():
        assert r.t == _plain(r.x), r


def test_coordinate_keys_on_odd_table(spark):
    d = tables("odd")
    rows = catalog.coordinate_keys(spark, d).collect()
    pts = {(r.trip, r.seq): r for r in spark.read.parquet(f"{d}/track_points.parquet").collect()}
    for r in rows:
        p = pts[(r.trip, r.seq)]
        assert r.lat_lon == f"{_plain(p.latitude)}, {_plain(p.longitude)}"
