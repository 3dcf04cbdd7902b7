"""Text quality as a Bradley-Terry ranking.

Each preference pair sets a document that people kept against one they rejected.
The chance that the first wins is the logistic function of the difference of their
strengths, and a strength is a weighted sum of simple text measures. Fitting the
weights to the pairs gives a strength for any text; the least acceptable one is the
quantile of strengths that corresponds to the share of rejected documents.

Every labelled text counts, however many there are: texts are dealt out to groups in which
each of them is paired with several of the other kind, and every step of the fit adds up
the pairs of all groups with Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailspark.llm.labelled import in_fold
from trailspark.llm.stages import saved
from trailspark.llm.wordhash import words
from trailspark.operators.ranking import global_row_number

LEAST_SCORE = 0.3
GROUP_TEXTS = 4000
LEAST_OF_A_KIND = 20
OPPONENTS = 4
RIDGE = 1 / 40_000
STEPS = 25

_CLASSES = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"-()", b"|", b"#$%&*+/<=>@[\\]^_`{}~", b" \t\n\r\v\f")


def _measures(column: pa.Array) -> np.ndarray:
    """One row of measures per text: shares of character kinds, of repeated and of odd words, and lengths."""
    made = [np.zeros((0, 2 * len(_CLASSES) + 11))]
    for found in words(column):
        starts = found.offsets
        size = np.maximum(np.diff(starts), 1)
        shares = []
        for kind in _CLASSES:
            is_kind = np.zeros(256, np.uint8)
            is_kind[list(kind)] = 1
            shares.append(_by_text(is_kind[found.raw], starts) / size)
        count = np.diff(found.bounds)
        some = np.maximum(count, 1)
        lengths = found.ends - found.begins
        again = np.zeros(len(found.hashes), np.uint8)
        again[1:] = found.hashes[1:] == found.hashes[:-1]
        last = found.raw[np.maximum(found.ends - 1, 0)] if len(found.ends) else np.zeros(0, np.uint8)
        symbol = np.isin(last, np.frombuffer(_CLASSES[3] + _CLASSES[4], np.uint8))
        shares += [
            _by_text(again, found.bounds) / some,
            _by_text(symbol, found.bounds) / some,
            _by_text(lengths == 1, found.bounds) / some,
            _by_text(lengths > 20, found.bounds) / some,
        ]
        mean = _by_text(lengths, found.bounds) / some
        shares = np.stack(shares, axis=1)
        # Logarithms tell a text with little of something from one with none.
        more = np.stack([np.log1p(count), count == 0, mean / 10], axis=1)
        made.append(np.concatenate([shares, np.log(shares + 0.002), more], axis=1))
    return np.concatenate(made)


def _by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    threshold: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """0 to 1; ``LEAST_SCORE`` at the threshold."""
        strength = _measures(texts) @ self.weights
        shifted = np.clip(strength - self.threshold, -500, 500)
        return 1 / (1 + np.exp(-shifted) * (1 - LEAST_SCORE) / LEAST_SCORE)


def _rows(measures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of measures as a matrix."""
    flat = measures.combine_chunks() if isinstance(measures, pa.ChunkedArray) else measures
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.reshape(-1)))


def _measured(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """id, measures and label of every labelled document outside the held-out fold."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(_measures(batch.column(1)))], ["_id", "measures"])

    docs = docs.where(F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"))).select("doc_id", "text")
    schema = T.StructType([T.StructField("_id", docs.schema["doc_id"].dataType), T.StructField("measures", T.ArrayType(T.DoubleType()))])
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("label"))
    # Measured before the join, which then moves no texts.
    return docs.mapInArrow(measure, schema).join(known, "_id")


def _pairs(texts: pa.Table) -> pa.Table:
    """Measures of a kept text less those of a rejected one; each text of the group meets ``OPPONENTS`` or more."""
    rows, label = _rows(texts["measures"]), texts["label"].to_numpy()
    order = np.lexsort((*rows.T, texts["_order"].to_numpy()))  # rows arrive in any order
    rows, label = rows[order], label[order]
    better, worse = rows[label == 1], rows[label == 0]
    if not len(better) or not len(worse):
        return pa.table({"gap": _lists(rows[:0])})
    turn = np.arange(max(len(better), len(worse)))
    gaps = [better[(turn + i * (len(better) < len(worse))) % len(better)] - worse[(turn + i * (len(better) >= len(worse))) % len(worse)] for i in range(OPPONENTS)]
    return pa.table({"gap": _lists(np.concatenate(gaps))})


def fit_pairs(gaps: DataFrame, width: int) -> np.ndarray:
    """Weights that make kept texts win all their pairs: Newton steps on the logistic loss, each one pass over ``gaps``."""
    weights = np.zeros(width)
    for _ in range(STEPS):

        def add_up(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width + 1, width + 1))
            for batch in batches:
                gap = _rows(batch.column(0))
                lost = 1 / (1 + np.exp(np.clip(gap @ weights, -500, 500)))
                total[:width, :width] += (gap * (lost * (1 - lost))[:, None]).T @ gap
                total[width, :width] += gap.T @ lost
                total[width, width] += len(gap)
            yield pa.RecordBatch.from_arrays([_lists(total.reshape(1, -1))], ["total"])

        # One small matrix per task.
        total = _rows(gaps.mapInArrow(add_up, "total array<double>").toArrow()["total"])
        total = total[np.lexsort(total.T)].sum(axis=0).reshape(width + 1, width + 1)
        ridge = RIDGE * total[width, width]
        step = np.linalg.solve(total[:width, :width] + ridge * np.eye(width), total[width, :width] - ridge * weights)
        weights = weights + step
        if np.abs(step).max() <= 1e-6 * np.abs(weights).max():
            break
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all labels outside the held-out fold.

    Without labels of both kinds nothing can be ranked: every text then scores 0.5 or so.
    """
    width = _measures(pa.array([""])).shape[1]
    texts = saved(_measured(docs, labels), "measured")
    counts = dict(texts.groupBy("label").count().collect())
    kept, rejected = counts.get(1, 0), counts.get(0, 0)
    if not kept or not rejected:
        return QualityModel(np.zeros(width), -1.0)
    groups = max(1, min((kept + rejected) // GROUP_TEXTS, min(kept, rejected) // LEAST_OF_A_KIND))
    order = F.xxhash64("_id")
    dealt = texts.select("measures", "label", order.alias("_order"), F.pmod(order, F.lit(groups)).alias("_group"))
    weights = fit_pairs(saved(dealt.groupBy("_group").applyInArrow(_pairs, "gap array<double>"), "pairs"), width)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_rows(batch.column(0)) @ weights), batch.column(1)], ["strength", "_order"])

    # As many strengths lie below the threshold as texts were rejected.
    rated = texts.select("measures", order).mapInArrow(rate, "strength double, _order long")
    ranked = global_row_number(rated, [F.col("strength"), F.col("_order")])
    middle = ranked.where(F.col("rank").between(rejected, rejected + 1)).agg(F.avg("strength")).first()[0]
    return QualityModel(weights, float(middle))


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.3 on), replacing columns of these names.

    Null texts count as empty and are scored as such. Each row is scored by its text alone.
    """
    docs = docs.drop("score", "predicted")
    model = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.value.scores(batch.column(text_column))
            yield batch.append_column("score", pa.array(scores)).append_column("predicted", pa.array((scores >= LEAST_SCORE).astype(np.int32)))

    added = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, *added]))
