"""Exact top-k search by inner product, pruning whole blocks of vectors.

Components become integers, so scores have no rounding. Vectors are stored next to
similar ones, and every ``BLOCK_VECTORS`` in a row form a block. The sum of a
block's largest (for negative query components: smallest) values bounds the score
of any of its vectors. Each query visits blocks by falling bound and stops where
the bound is below its k-th best score so far.

Queries are taken in packs of bounded size, each sent to all tasks, so vectors are
never shuffled to meet them. A sample of the vectors gives every query a first
k-th score to prune with; it changes the work, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailspark.llm.stages import saved

SCALE = 1024
PIVOTS = 64
SAMPLE_VECTORS = 2048
BLOCK_VECTORS = 128
PACK_QUERIES = 8192

_NONE = np.iinfo(np.int64).min
_EXACT = 2.0**53


def integer_components(vector: Column) -> Column:
    """floor(1024 * x) of every component; null for null vectors and those with null or non-finite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return F.when(vector.isNotNull() & ~odd, whole)


def most_similar(
    vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` best partners of every row for which ``is_query`` holds: query_id, rank, ``id_column``, score.

    Partners are all rows with another id; equal scores go to the smaller id. Rows
    without an id, and vectors that are null or hold null or non-finite components,
    take no part; missing components of shorter vectors count as zero. A repeated
    row is one more partner; a repeated query is asked once. Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    kept = vectors.select(
        F.col(id_column).cast("long").alias("id"), integer_components(F.col(vector_column)).alias("v"), is_query.alias("asks")
    ).where("id is not null and v is not null")
    width = kept.agg(F.max(F.size("v"))).first()[0] or 1
    sample = _matrix(kept.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).toArrow(), width)
    pivots = spark.sparkContext.broadcast(sample[1][:PIVOTS].astype(np.float64))

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, rows = _matrix(pa.Table.from_batches([batch]), width)
            cell = np.argmax(rows.astype(np.float64) @ pivots.value.T, axis=1)
            yield batch.append_column("cell", pa.array(cell.astype(np.int32)))

    filed = kept.mapInArrow(near, "id long, v array<long>, asks boolean, cell int")
    filed = saved(filed.repartitionByRange("cell", "id").sortWithinPartitions("cell", "id"), "vectors")
    queries = filed.where("asks").groupBy("id").agg(F.min("v").alias("v"))
    packs = -(-queries.count() // PACK_QUERIES)
    queries = saved(queries.withColumn("pack", F.pmod(F.xxhash64("id"), F.lit(max(packs, 1)))), "queries")
    found = [_searched(filed, queries.where(F.col("pack") == i), sample, k, width) for i in range(max(packs, 1))]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _searched(filed: DataFrame, queries: DataFrame, sample: tuple[np.ndarray, np.ndarray], k: int, width: int) -> DataFrame:
    """(query_id, id, score): per task, each query's best vectors as far as they can be among the best of all."""
    ids, asked = _matrix(queries.select("id", "v").toArrow(), width)
    first = _Best(ids, asked, k)
    first.visit(*sample)
    # A k-th score among some of the vectors is a lower bound of the k-th among all.
    pack = filed.sparkSession.sparkContext.broadcast((ids, asked, first.scores[:, -1]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(*pack.value[:2], k, pack.value[2])
        for batch in batches:
            best.visit(*_matrix(pa.Table.from_batches([batch]), width))
        yield best.rows()

    return saved(filed.select("id", "v").mapInArrow(search, "query_id long, id long, score long"), "found")


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and one row of ``width`` components each, shorter vectors filled up with zeros."""
    vectors = table["v"].combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.arange(width) < sizes[:, None]] = flat
    return table["id"].to_numpy().astype(np.int64), rows


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer a @ b.T, in floating point where no sum can leave its exact range."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < _EXACT:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


class _Best:
    """The k best (score, id) of each query among the vectors visited."""

    def __init__(self, queries: np.ndarray, vectors: np.ndarray, k: int, floor: np.ndarray | None = None):
        self.queries, self.vectors, self.k = queries, vectors, k
        self.floor = np.full(len(queries), _NONE) if floor is None else floor
        self.scores = np.full((len(queries), k), _NONE)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def visit(self, ids: np.ndarray, rows: np.ndarray) -> None:
        if not len(ids) or not len(self.queries):
            return
        starts = np.arange(0, len(ids), BLOCK_VECTORS)
        high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
        bounds = _product(np.maximum(self.vectors, 0), high) + _product(np.minimum(self.vectors, 0), low)
        order = np.argsort(-bounds, axis=1, kind="stable")
        active = np.arange(len(self.queries))
        for turn in range(len(starts)):
            block = order[active, turn]
            hopeful = bounds[active, block] >= np.maximum(self.scores[active, -1], self.floor[active])
            active, block = active[hopeful], block[hopeful]
            if not len(active):
                return
            by_block = np.argsort(block, kind="stable")
            for some in np.split(by_block, np.flatnonzero(np.diff(block[by_block])) + 1):
                at = starts[block[some[0]]]
                self._score(active[some], ids[at : at + BLOCK_VECTORS], rows[at : at + BLOCK_VECTORS])

    def _score(self, asking: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        scores = _product(self.vectors[asking], rows)
        scores[self.queries[asking, None] == ids] = _NONE
        scores = np.concatenate([self.scores[asking], scores], axis=1)
        ids = np.concatenate([self.ids[asking], np.broadcast_to(ids, (len(asking), len(ids)))], axis=1)
        best = np.lexsort((ids, ~scores), axis=1)[:, : self.k]  # falling score (~x is -x - 1), rising id
        self.scores[asking] = np.take_along_axis(scores, best, axis=1)
        self.ids[asking] = np.take_along_axis(ids, best, axis=1)

    def rows(self) -> pa.RecordBatch:
        query, place = np.nonzero((self.scores > _NONE) & (self.scores >= self.floor[:, None]))
        columns = [self.queries[query], self.ids[query, place], self.scores[query, place]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

