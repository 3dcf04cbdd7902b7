"""Plans of the queries over single points: rows wait in sorters, which can spill, not in hash tables."""

from __future__ import annotations

import pytest

from trailspark.operators.timeseries import complete_points
from trailspark.schemas import POINTS
from trailspark.sources.points import distinct_points


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("view", [distinct_points, complete_points])
def test_repeats_are_dropped_without_a_hash_table(spark, capsys, view):
    rows = [(trip, 0, 0, seq, None, 1.0, 2.0, 3.0) for trip in ("a", "b") for seq in (1, 2, 2, 3)]
    points = spark.createDataFrame(rows, POINTS)
    assert "HashAggregate" not in _plan(view(points), capsys)
    assert distinct_points(points).count() == 6
