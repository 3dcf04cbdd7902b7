"""Datasets saved by name: one current copy, loadable by a later session, and removal of one device's rows."""

from __future__ import annotations

import glob
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tabledirs import tables
from trailspark.operators.devices import device_of
from trailspark.plans import catalog, jobs
from trailspark.session import durable_root
from trailspark.sources import saved

READER = """
import sys
from trailspark.session import build_session
from trailspark.sources.saved import load_dataset
spark = build_session("local[1]", **{"spark.trailspark.outputDir": sys.argv[1], "spark.driver.memory": "1g"})
print("rows", sorted(r.n for r in load_dataset(spark, "numbers").collect()))
"""


def test_a_later_session_finds_one_copy(spark):
    for n in (3, 5):
        saved.save_dataset(spark, spark.range(n).withColumnRenamed("id", "n"), "numbers")
    assert len(saved.versions(spark, "numbers")) == 2
    root = os.path.dirname(os.path.dirname(catalog.__file__))
    env = {**os.environ, "PYTHONPATH": os.path.dirname(root)}
    out = subprocess.run([sys.executable, "-c", READER, durable_root(spark)], env=env, capture_output=True, text=True, timeout=300)
    assert "rows [0, 1, 2, 3, 4]" in out.stdout, out.stderr[-2000:]


def test_unfinished_copies_are_ignored(spark):
    saved.save_dataset(spark, spark.range(4), "steady")
    os.makedirs(os.path.join(durable_root(spark), "datasets", "steady", "v=9"))
    assert saved.load_dataset(spark, "steady").count() == 4
    with pytest.raises(ValueError, match="unknown-name"):
        saved.load_dataset(spark, "unknown-name")


def test_erased_device_is_in_no_file(spark):
    d = tables("sf0.001")
    points = catalog._points(spark, d)
    device = points.select(device_of().alias("d")).where("d is not null").groupBy("d").count().orderBy("count", "d").first()["d"]
    names = jobs.save_all_tables(spark, points, catalog._gazetteer(spark, d))
    before = {n: saved.load_dataset(spark, n).collect() for n in names}
    report = {r.table_name: r for r in jobs.erase_device(spark, device, names).collect()}
    own = {r.trip for r in before[names[0]] if r.trip.split("/")[-2] == device}
    assert own
    for name in names:
        rest = [r for r in before[name] if r.trip not in own]
        r = report[name]
        assert (r.rows_before, r.rows_removed, r.rows_left) == (len(before[name]), len(before[name]) - len(rest), len(rest))
        assert_same_rows(saved.load_dataset(spark, name), rest, ["trip", "seq"] if name != jobs.SUMMARY_TABLE else ["trip"], rel=0, abs_tol=0)
        files = glob.glob(os.path.join(durable_root(spark), "datasets", name, "*", "*.parquet"))
        assert spark.read.parquet(*files).where(device_of() == device).isEmpty()
    assert spark.table(jobs.SUMMARY_TABLE).count() == report[jobs.SUMMARY_TABLE].rows_left
    again = jobs.erase_device(spark, device, names).collect()
    assert all(r.rows_removed == 0 and r.rows_left == report[r.table_name].rows_left for r in again)


def test_copies_of_earlier_processes_are_named_not_removed(spark, monkeypatch):
    saved.save_dataset(spark, spark.range(6), "old")
    monkeypatch.setattr(saved, "_written", set())
    with pytest.warns(UserWarning, match="older copies of old"):
        assert saved.remove_rows(spark, "old", F.col("id") < 2) == (6, 4)
    assert len(saved.versions(spark, "old")) == 2 and saved.load_dataset(spark, "old").count() == 4
