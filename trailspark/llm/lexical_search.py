"""Ranked search of all documents for a set of query items by one scan of their texts.

The terms of all items go into one Aho-Corasick automaton, each between two
guards, so it matches whole terms only. A single pass over a text then counts the
terms of every item at once; no index of the documents is built. Each document's
few counts are kept, term frequencies over all documents follow from them, and a
second pass over the counts scores the documents for the items their terms belong to.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailspark.llm.stages import saved

GUARD = " "
# Letters and digits of ASCII and every byte of other characters belong to terms; A-Z count as a-z.
_FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Items are answered in packs of about so many bytes of text; a pack's automaton is sent to all tasks.
PACK_BYTES = 16 << 20
SCORED_AT_ONCE = 512


def _folded(text: str) -> str:
    """``text`` as one character per UTF-8 byte, lower-cased, with guards for all that is in no term."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLDED).decode("latin-1")


def term_count(folded: str) -> int:
    """Terms in a folded text, repeats included."""
    inside = np.frombuffer(folded.encode("latin-1"), dtype=np.uint8) != 32
    return int(np.count_nonzero(inside[1:] & ~inside[:-1])) + int(inside[:1].sum())


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ``k`` best documents of every item: ``item_column``, rank, ``id_column``, score.

    A document scores for each of the item's terms by how often it holds the term,
    against its length, and by how few documents hold it; only scores above 0 count.
    Equal scores go to the smaller id. Rows of ``items`` with one id are one item with
    the terms of all. Items without id or terms have no result. Documents without an id
    count in the statistics but are not returned; a repeated row is ranked again.
    Empty tables give an empty result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    items = items.select(F.col(item_column).cast("long").alias("item"), F.col(item_text).cast("string").alias("text"))
    items = items.where("item is not null and text is not null")
    packs = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PACK_BYTES)
    if not packs:
        return spark.createDataFrame([], f"`{item_column}` long, rank int, `{id_column}` long, score long")
    pack = F.pmod(F.xxhash64("item"), F.lit(packs))
    found = [_best_of_pack(docs, items.where(pack == i), k) for i in range(packs)]
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")


def _best_of_pack(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(item, id, score): per task, the best documents of each item."""
    spark = docs.sparkSession
    terms: dict[str, int] = {}
    owned: dict[int, set[int]] = {}
    for row in items.collect():
        own = {terms.setdefault(t, len(terms)) for t in _folded(row["text"]).split()}
        if own:
            owned.setdefault(row["item"], set()).update(own)
    if not terms:
        return spark.createDataFrame([], "item long, id long, score long")
    counted = saved(_counted(docs, terms), "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(terms), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row["term"]] = row["count"]
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()]
    query = spark.sparkContext.broadcast((np.array(weights, dtype=np.int64), owned))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(*query.value, k)
        for batch in batches:
            for at in range(0, batch.num_rows, SCORED_AT_ONCE):
                best.visit(batch.slice(at, SCORED_AT_ONCE), n_docs, n_terms)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.rows()], ["item", "id", "score"])

    return counted.where("id is not null").mapInArrow(score, "item long, id long, score long")


def _counted(docs: DataFrame, terms: dict[str, int]) -> DataFrame:
    """(id, n, terms, times): each document's number of terms and its counts of the given ones.

    Documents without any term are left out.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for term, number in terms.items():
        automaton.add_word(GUARD + term + GUARD, number)
    automaton.make_automaton()
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = shared.value.iter
        for batch in batches:
            ids, lengths, bounds, found, times = [], [], [0], [], []
            for number, text in zip(batch["id"], batch["text"]):
                folded = _folded(text.as_py() or "")
                length = term_count(folded)
                if length:
                    # Neighbours share the guard between them: matches may overlap.
                    counts = Counter(map(itemgetter(1), matches(GUARD + folded + GUARD)))
                    ids.append(number.as_py())
                    lengths.append(length)
                    found.extend(counts.keys())
                    times.extend(counts.values())
                    bounds.append(len(found))
            bounds = pa.array(bounds, pa.int32())
            columns = [
                pa.array(ids, pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.ListArray.from_arrays(bounds, pa.array(found, pa.int32())),
                pa.ListArray.from_arrays(bounds, pa.array(times, pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "times"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, times array<long>")


class _Best:
    """The k best (score, id) of each item among the documents visited."""

    def __init__(self, weights: np.ndarray, owned: dict[int, set[int]], k: int):
        self.weights, self.k = weights, k
        self.items = np.array(list(owned), dtype=np.int64)
        self.terms = [np.fromiter(sorted(t), dtype=np.int64) for t in owned.values()]
        self.least = np.ones(len(owned), dtype=np.int64)  # scores below can't be among the best
        self.found = [np.zeros(0, dtype=np.int64)] * 3

    def visit(self, batch: pa.RecordBatch, n_docs: int, n_terms: int) -> None:
        counts = batch["times"].flatten().to_numpy()
        rows = np.repeat(np.arange(batch.num_rows), batch["times"].value_lengths().to_numpy())
        term = batch["terms"].flatten().to_numpy().astype(np.int64)
        length = 50 + (50 * batch["n"].to_numpy() * n_docs) // n_terms
        value = self.weights[term] * ((1_000_000_000 * counts) // (1000 * counts + 20 * length[rows]))
        # Columns of terms that occur here only, so the table stays small with many items.
        present, column = np.unique(term, return_inverse=True)
        table = np.zeros((batch.num_rows, len(present)), dtype=np.int64)
        table[rows, column] = value
        place = np.full(len(self.weights), -1, dtype=np.int64)
        place[present] = np.arange(len(present))
        ids = batch["id"].to_numpy()
        fresh = []
        for number, terms in enumerate(self.terms):
            columns = place[terms]
            scores = table[:, columns[columns >= 0]].sum(axis=1)
            good = np.flatnonzero(scores >= self.least[number])
            if len(good):
                fresh.append((np.full(len(good), number), ids[good], scores[good]))
        if fresh:
            self._keep([np.concatenate(c) for c in zip(self.found, *fresh)])

    def _keep(self, found: list[np.ndarray]) -> None:
        number, ids, scores = found
        order = np.lexsort((ids, -scores, number))
        number, ids, scores = number[order], ids[order], scores[order]
        place = np.arange(len(number)) - np.searchsorted(number, number)
        last = place == self.k - 1
        self.least[number[last]] = scores[last]
        best = place < self.k
        self.found = [number[best], ids[best], scores[best]]

    def rows(self) -> list[np.ndarray]:
        number, ids, scores = self.found
        return [self.items[number], ids, scores]
