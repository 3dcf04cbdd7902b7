"""Division of rows into classes of similar values, near the best one there is.

The best division has the smallest sum of squared differences between each value's
logarithm and its class's mean. Finding it needs no more than counts and sums over
narrow ranges of values, which Spark aggregates in one pass; dynamic programming then
places the cuts between ranges. The best cut might lie inside a range. Leaving out
the ranges that hold cuts gives a sum that no division can go below, so the excess is
known, and ranges are narrowed where cuts lie until it is small enough.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 512
FINER = 64
TOLERANCE = 0.02


def divide_by_value(rows: DataFrame, value: str, classes: int, name: str, tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``name``, the class of ``value``: 0 for the smallest values up to ``classes`` - 1.

    The sum of squares is at most ``tolerance`` above the smallest one possible. Equal
    values share a class, no class is empty, and with no more distinct values than
    classes each has its own. Null, zero and negative values have a null class.
    """
    positive = rows.select(F.col(value).cast("double").alias("v")).where("v > 0")
    tops = _class_tops(positive, classes, tolerance)
    above = sum((F.when(F.col(value) > top, 1).otherwise(0) for top in tops), F.lit(0))
    return rows.withColumn(name, F.when(F.col(value) > 0, above.cast("long")))


def _class_tops(values: DataFrame, classes: int, tolerance: float) -> list[float]:
    """Largest value of every class but the last."""
    low, high = values.agg(F.min("v"), F.max("v")).first()
    if low is None:
        return []
    edges = _between(low, high, RANGES)
    while True:
        splits = [float("-inf"), *edges, float("inf")]
        ranges = Bucketizer(splits=splits, inputCol="v", outputCol="range").transform(values)
        log = F.ln("v")
        found = ranges.groupBy("range").agg(
            F.min("v"), F.max("v"), F.count("*"), F.avg(log), F.var_pop(log) * F.count("*")
        ).orderBy("range").collect()  # one row per range
        lows, highs, n, mean, spread = (np.array(c, dtype=np.float64) for c in list(zip(*found))[1:])
        wide = lows < highs
        if len(found) <= classes:
            if not wide.any():
                return highs[:-1].tolist()
            narrow = wide
        else:
            cost = _costs(n, mean, spread)
            total, ends, _ = _best_division(cost, classes, np.zeros(len(n), dtype=bool))
            least, _, cut = _best_division(cost, classes, wide)
            if total <= (1 + tolerance) * least or not cut:
                return highs[ends].tolist()
            narrow = np.zeros(len(n), dtype=bool)
            narrow[cut] = True
        finer = [_between(a, b, FINER) for a, b in zip(lows[narrow], highs[narrow])]
        edges = np.unique(np.concatenate([edges, *finer])).tolist()


def _between(low: float, high: float, parts: int) -> list[float]:
    """Cuts that part ``low`` from ``high`` and the values between them into ranges of equal ratio."""
    cuts = np.exp(np.linspace(np.log(low), np.log(high), parts + 1)[1:-1])
    return np.unique(np.append(cuts[(cuts > low) & (cuts < high)], high)).tolist()


def _costs(n: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """[i, j]: sum of squares of one class made of the ranges i .. j - 1; infinite if j <= i."""
    n, mean, spread = (np.asarray(x, dtype=np.longdouble) for x in (n, mean, spread))
    mean = mean - (n * mean).sum() / n.sum()
    counts, sums, squares = (np.concatenate([[0], np.cumsum(x)]) for x in (n, n * mean, spread + n * mean**2))
    count = counts[None, :] - counts[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = squares[None, :] - squares[:, None] - (sums[None, :] - sums[:, None]) ** 2 / count
    return np.where(count > 0, np.maximum(cost, 0), np.inf)


def _best_division(cost: np.ndarray, classes: int, skip: np.ndarray) -> tuple[float, list[int], list[int]]:
    """Least cost of a division, the last range of each class but the last, and the ranges left out.

    A range marked in ``skip`` may be left out between two classes or at either end. As it
    may have held whole classes, fewer than ``classes`` may then remain.
    """
    size = len(cost)
    before = np.full(size, np.inf, dtype=np.longdouble)  # [i]: least cost of the classes so far, over the ranges before i
    before[0] = 0
    steps, found = [], (np.inf, 0, 0)
    for made in range(1, classes + 1):
        left_out = np.full(size, np.inf, dtype=np.longdouble)
        left_out[1:] = np.where(skip, before[:-1], np.inf)
        over = left_out < before
        whole = np.where(over, left_out, before)[:, None] + cost
        begin = np.argmin(whole, axis=0)
        before = whole[begin, np.arange(size)]
        steps.append((begin, over))
        if made == classes or skip.any():
            ends = [size - 1] + [size - 2] * bool(skip[-1])
            found = min(found, *((before[end], made, end) for end in ends))
    least, made, at = found
    tops, cut = [], [size - 2] * (at < size - 1)
    for begin, over in reversed(steps[:made]):
        tops.append(at - 1)
        at = int(begin[at])
        if over[at]:
            at -= 1
            cut.append(at)
    return float(least), tops[:0:-1], cut
