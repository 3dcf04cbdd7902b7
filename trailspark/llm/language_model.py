"""Probability of texts under a log-bilinear language model.

The most frequent words have vectors of their own and are classes of their own; the
others share classes by their first two bytes. The
model predicts a word's class from the two words before it, and the word from its
class by frequency:

    P(word | before) = P(class | two before) * (c + 1) / (N_class + V_class + 1)

with c the word's count; one more type per class stands for all unseen words. The
class part is log-bilinear: a context vector is the sum of position-wise linear maps of
the vectors before, and its product with a class's vector is the class's score.

Scores are learned by noise-contrastive estimation: telling each true class from noise
classes drawn by frequency. All tokens of a batch share their noise, so a step is a few
matrix products. To sum probabilities to one without a sum over all classes, classes
lie in groups and groups in sections: the model gives the section among all, the group
within it, and the class within that. Training reads all tokens once, in shards whose
parameters are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailspark.llm.stages import saved
from trailspark.llm.wordhash import Words, fold_case, mix, words

REST_CLASSES = 32
SHARED_CLASSES = 1 + REST_CLASSES  # class 0 is the end of a text, and what stands before its first word
LEAST_SEEN = 5  # a word with a vector of its own is seen so often at least, and sqrt(tokens) / 200 times
MOST_VECTORS = 1 << 17  # bounds what is sent to all tasks; words beyond are scored by their shared class and count
KNOWN_WORDS = 100_000
COUNTER_WORDS = 1_000_000
END = np.int64(0)  # stands for the end among word hashes

VECTOR, BATCH, RATE = 15, 2048, 0.1
NOISE = (32, 16, 16)  # outcomes drawn for a batch at each level: classes, groups, sections
SCORED_AT_ONCE = 1024  # few enough for their scores to stay in a core's cache
SHARD_TOKENS = 8_000_000


class Vocabulary(NamedTuple):
    """Counts of the most frequent words, by rising hash, and sums over all training words."""

    hashes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    tokens: int
    types: int
    class_tokens: np.ndarray
    class_types: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each hash, and whether it is there at all."""
        place = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        return place, self.hashes[place] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)


def _rest_classes(found: Words) -> np.ndarray:
    """Class a word has unless it is among the most frequent ones."""
    if not len(found.hashes):
        return np.zeros(0, np.int64)
    raw = fold_case(found.raw)
    two = raw[found.begins].astype(np.uint64) | raw[np.minimum(found.begins + 1, found.ends - 1)].astype(np.uint64) << np.uint64(8)
    return 1 + (mix(two + np.uint64(1)) % np.uint64(REST_CLASSES)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, rest, n): counts of words, summed within the task as long as they are few enough to hold."""
    held: list[tuple[np.ndarray, ...]] = []
    size = 0

    def summed() -> tuple[np.ndarray, ...]:
        word, rest, n = (np.concatenate(c) for c in zip(*held))
        word, first, at = np.unique(word, return_index=True, return_inverse=True)
        return word, rest[first], np.bincount(at, n, minlength=len(word)).astype(np.int64)

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in summed()], ["word", "rest", "n"])

    for batch in batches:
        held.append((np.array([END]), np.array([0]), np.array([batch.num_rows])))
        for found in words(batch.column(0)):
            held.append((found.hashes.view(np.int64), _rest_classes(found), np.ones(len(found.hashes), np.int64)))
            size += len(found.hashes)
            if size > COUNTER_WORDS:
                held = [summed()]
                size = len(held[0][0])
                if size > COUNTER_WORDS // 2:
                    yield out()
                    held, size = [], 0
    if held:
        yield out()


def count_words(texts: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """Counts of all words of ``texts`` (text), as a table (word, rest, n), and their summary."""
    parts = texts.mapInArrow(_counted, "word long, rest long, n long")
    counts = saved(parts.groupBy("word").agg(F.min("rest").alias("rest"), F.sum("n").alias("n")), "words")
    by_rest = counts.groupBy("rest").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toArrow()
    class_tokens, class_types = np.zeros(SHARED_CLASSES, np.int64), np.zeros(SHARED_CLASSES, np.int64)
    class_tokens[by_rest["rest"].to_numpy()] = by_rest["n"].to_numpy()
    class_types[by_rest["rest"].to_numpy()] = by_rest["v"].to_numpy()
    tokens, types = int(class_tokens.sum()), int(class_types.sum())
    least = max(LEAST_SEEN, int(tokens**0.5 / 200))
    top = counts.orderBy(F.desc("n"), "word").limit(max(KNOWN_WORDS, MOST_VECTORS)).toArrow()
    word, rest, n = (top[c].to_numpy().copy() for c in ("word", "rest", "n"))
    own = np.flatnonzero((word != END) & (n >= least))[:MOST_VECTORS]
    np.subtract.at(class_tokens, rest[own], n[own])
    np.subtract.at(class_types, rest[own], 1)
    rest[own] = SHARED_CLASSES + np.arange(len(own))
    class_tokens, class_types = np.concatenate([class_tokens, n[own]]), np.concatenate([class_types, np.ones(len(own), np.int64)])
    order = np.argsort(word)
    return counts, Vocabulary(word[order], n[order], rest[order], tokens, types, class_tokens, class_types)


def _sequences(found: Words, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Tokens of a slice, each text followed by its end: class, two classes before, and what ``find`` says; and bounds."""
    bounds = found.bounds + np.arange(len(found.bounds))
    place, known = vocabulary.find(found.hashes.view(np.int64))
    classes = np.where(known, vocabulary.classes[place] if len(vocabulary.classes) else 0, _rest_classes(found))
    at = np.arange(len(classes)) + np.repeat(np.arange(found.texts), np.diff(found.bounds))
    full = np.zeros(bounds[-1], np.int64)
    full[at] = classes
    one, two = np.zeros_like(full), np.zeros_like(full)
    one[1:], two[2:] = full[:-1], full[:-2]
    two[np.minimum(bounds[:-1] + 1, len(full) - 1)] = 0  # a text's second token has only one before it
    one[bounds[:-1]] = two[bounds[:-1]] = 0
    return full, one, two, place, known, bounds


class Levels(NamedTuple):
    """Classes by falling frequency, cut into groups of ``size``, and these into sections of ``size`` groups.

    Outcomes are numbered through: classes in that order first, then groups, then sections.
    """

    size: int
    order: np.ndarray  # of each class among all
    starts: np.ndarray  # first outcome of each level, and the end
    share: np.ndarray  # of all tokens, by outcome, as a logarithm
    sums: np.ndarray  # running sums of the shares, each level's from its number on

    def outcomes(self, classes: np.ndarray) -> np.ndarray:
        """The outcome of each class at every level."""
        at = self.order[classes]
        return np.stack([at, self.starts[1] + at // self.size, self.starts[2] + at // self.size**2])


def class_levels(tokens: np.ndarray) -> Levels:
    n = len(tokens)
    size = max(round(n ** (1 / 3)), 2)
    share = np.sort(tokens + 0.5)[::-1] / (tokens + 0.5).sum()
    groups = np.add.reduceat(share, np.arange(0, n, size))
    sections = np.add.reduceat(groups, np.arange(0, len(groups), size))
    order = np.empty(n, np.int64)
    order[np.argsort(-tokens, kind="stable")] = np.arange(n)
    starts = np.cumsum([0, n, len(groups), len(sections)])
    shares = np.concatenate([share, groups, sections])
    return Levels(size, order, starts, np.log(shares).astype(np.float32), np.cumsum(shares))


class Model:
    """Parameters as rows of one table: vectors of outcomes, of classes as context, and the maps of both positions."""

    def __init__(self, levels: Levels):
        n, self.levels = len(levels.order), levels
        self.before = int(levels.starts[-1])
        self.maps = self.before + n
        self.rows = np.zeros((self.maps + 2 * VECTOR, VECTOR + 1), np.float32)
        # Without context, scores are frequencies.
        self.rows[: self.before, VECTOR] = levels.share
        self.rows[self.before : self.maps, :VECTOR] = np.random.default_rng(5).standard_normal((n, VECTOR), np.float32) * 0.3
        self.rows[self.maps :, :VECTOR] = np.tile(np.eye(VECTOR), (2, 1))

    def _contexts(self, two: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        before = self.rows.take(self.before + np.stack([two, one], axis=1), axis=0)[:, :, :VECTOR].reshape(-1, 2 * VECTOR)
        context = before @ self.rows[self.maps :]
        context[:, VECTOR] = 1  # times an outcome's last number, its score in any context
        return before, context

    def log10(self, two: np.ndarray, one: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """log10 P(class | two classes before) of each token."""
        total = np.zeros(len(classes))
        # In this order tokens that share a group or section stand together.
        order = np.argsort(self.levels.order[classes])
        outcomes = self.levels.outcomes(classes[order])
        context = self._contexts(two[order], one[order])[1]
        for own, start, end in zip(outcomes, self.levels.starts, self.levels.starts[1:]):
            size = self.levels.size if end < self.before else end - start
            family = (own - start) // size
            cuts = np.flatnonzero(np.diff(family)) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(own)]):
                if a < b:
                    first = start + family[a] * size
                    members = self.rows[first : min(first + size, end)].T
                    for i in range(a, b, SCORED_AT_ONCE):
                        k = min(i + SCORED_AT_ONCE, b)
                        total[i:k] += _log_share(context[i:k] @ members, own[i:k] - first)
        result = np.empty_like(total)
        result[order] = total / np.log(10)
        return result

    def learn(
        self, two: np.ndarray, one: np.ndarray, classes: np.ndarray, squares: np.ndarray, times: np.ndarray, draw: np.random.Generator
    ) -> None:
        """One step on a batch of tokens; ``squares`` and ``times`` hold each row's squared slopes and steps so far."""
        before, context = self._contexts(two, one)
        true, share = self.levels.outcomes(classes), self.levels.share
        level = np.repeat(np.arange(3), NOISE)
        drawn = np.searchsorted(self.levels.sums, level + draw.random(len(level)))
        drawn = np.clip(drawn, self.levels.starts[level], self.levels.starts[level + 1] - 1)
        many = np.log(NOISE).astype(np.float32)
        # How likely an outcome is true and not noise follows from its score and its share of the noise.
        noise = self.rows[drawn]
        wrong = _chance(context @ noise.T - (many[level] + share[drawn]))
        on_context = wrong @ noise
        outcomes, slopes = [drawn], [wrong.T @ context]
        for own, n in zip(true, many):
            right = self.rows.take(own, axis=0)
            missing = _chance(np.einsum("ij,ij->i", context, right) - (n + share[own])) - 1
            right *= missing[:, None]
            on_context += right
            outcomes.append(own)
            slopes.append(context * missing[:, None])
        on_context[:, VECTOR] = 0
        on_before = np.zeros((len(classes), 2, VECTOR + 1), np.float32)
        on_before[:, :, :VECTOR] = (on_context @ self.rows[self.maps :].T).reshape(-1, 2, VECTOR)
        outcomes.append(self.before + np.stack([two, one], axis=1).ravel())
        slopes.append(on_before.reshape(-1, VECTOR + 1))
        for rows, slope in (
            _summed(np.concatenate(outcomes), np.concatenate(slopes)),
            (np.arange(self.maps, len(self.rows)), before.T @ on_context),
        ):
            new = squares.take(rows, axis=0) + slope**2
            squares[rows] = new
            times[rows] += 1
            self.rows[rows] -= RATE * slope / np.sqrt(new)


def _exponential(x: np.ndarray) -> np.ndarray:
    """exp(x) in place, as a power of its series' first terms: within 1% from -9 to 9, and many times faster."""
    np.clip(x, -80, 80, out=x)
    x /= 128
    x *= x / 2 + 1
    x += 1
    for _ in range(7):
        np.multiply(x, x, out=x)
    return x


def _chance(odds: np.ndarray) -> np.ndarray:
    """Logistic function, in place."""
    np.negative(odds, out=odds)
    odds = _exponential(odds)
    odds += 1
    return np.reciprocal(odds, out=odds)


def _log_share(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Logarithm of each row's chosen share when exponentials of its scores are scaled to sum to one."""
    shares = _exponential(scores)
    return np.log(shares[np.arange(len(shares)), chosen] / shares.sum(axis=1, dtype=np.float32))


def _summed(rows: np.ndarray, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``rows`` with the sums of their slopes."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
    return rows[first], np.add.reduceat(slopes.take(order, axis=0), first, axis=0)


def train(texts: DataFrame, vocabulary: Vocabulary) -> Model:
    """Model of all tokens of ``texts``: each shard of them is read once, and a parameter's values are averaged by its steps."""
    model = Model(class_levels(vocabulary.class_tokens))
    start = texts.sparkSession.sparkContext.broadcast((vocabulary, model))
    names = [f"v{i}" for i in range(VECTOR + 1)]

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first = start.value
        own = copy(first)  # a later task of this process starts from the same values
        own.rows = first.rows.copy()
        squares, times = np.ones_like(own.rows), np.zeros(len(own.rows), np.int64)
        draw = np.random.default_rng(7)
        for batch in batches:
            for found in words(batch.column(0)):
                token, one, two, *_ = _sequences(found, known)
                mixed = draw.permutation(len(token))
                for i in range(0, len(mixed), BATCH):
                    some = mixed[i : i + BATCH]
                    own.learn(two[some], one[some], token[some], squares, times, draw)
        there = np.flatnonzero(times)
        for i in range(0, len(there), 10_000):
            some = there[i : i + 10_000]
            values = own.rows[some] * times[some, None].astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(times[some]), *map(pa.array, values.T.copy())], ["row", "n", *names])

    shards = texts.coalesce(-(-vocabulary.tokens // SHARD_TOKENS) or 1)
    parts = shards.mapInArrow(learned, "row long, n long, " + ", ".join(f"{v} float" for v in names))
    means = parts.groupBy("row").agg(*((F.sum(v) / F.sum("n")).cast("float").alias(v) for v in names)).toArrow()
    model.rows[means["row"].to_numpy()] = np.stack([means[v].to_numpy() for v in names], axis=1)
    return model


def score_texts(docs: DataFrame, is_training: Column, text_column: str = "text") -> DataFrame:
    """``docs`` without the text, with n_tokens, n_known, train_tokens, base_score and score.

    The model learns from all rows for which ``is_training`` holds and scores every
    row. Each text ends with one end token; null, empty and white-space texts consist
    of it alone. ``score`` and ``base_score`` are log10 probabilities of the whole text by
    this model and by single word frequencies. Without training rows all words are
    unseen. Repeated rows stay; columns of ``docs`` with the added names are replaced.
    """
    added = {"n_tokens", "n_known", "train_tokens", "base_score", "score"}
    texts = docs.where(is_training).select(F.col(text_column).cast("string").alias("text"))
    counts, vocabulary = count_words(texts)
    model = docs.sparkSession.sparkContext.broadcast((vocabulary, train(texts, vocabulary)))
    others = [c for c in docs.columns if c not in added and c != text_column]
    rows = docs.select(F.col(text_column).cast("string").alias("text"), F.struct(*others).alias("kept"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows of this output are saved once, so a row number within the task is enough to tell them apart.
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for found in words(batch.column(0)):
                numbers = row + np.arange(found.texts)
                row += found.texts
                columns = [*_scored(found, *model.value), batch.column(1).slice(found.first, found.texts)]
                yield pa.RecordBatch.from_arrays([pa.array(numbers), *columns], ["row", "n_tokens", "n_known", "base", "full", "rare", "kept"])

    kinds = [T.LongType()] * 3 + [T.DoubleType()] * 2 + [T.ArrayType(T.LongType())]
    names = ["row", "n_tokens", "n_known", "base", "full", "rare"]
    schema = T.StructType([T.StructField(name, kind) for name, kind in zip(names, kinds)])
    schema = schema.add("kept", rows.schema["kept"].dataType)
    scored = saved(rows.mapInArrow(score, schema), "scored")
    # Frequent words were looked up on the spot; no word left to join has more than 1 / KNOWN_WORDS of all tokens.
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("known"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "kept.*",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more).alias("base_score"),
        (F.col("full") + more).alias("score"),
    )


def _scored(found: Words, vocabulary: Vocabulary, model: Model) -> list[pa.Array]:
    """Per text: tokens, known ones, both scores, and the words whose counts are still to be added."""
    token, one, two, place, known, bounds = _sequences(found, vocabulary)
    counts = np.zeros(len(found.hashes))
    if len(vocabulary.counts):
        counts = np.where(known, vocabulary.counts[place], 0)
    ends = vocabulary.class_tokens[0]
    seen = np.bincount(np.repeat(np.arange(found.texts), np.diff(found.bounds)), np.log10(counts + 1), minlength=found.texts)
    seen = seen + np.log10(ends + 1)
    every = np.diff(bounds)
    base = seen - every * np.log10(vocabulary.tokens + vocabulary.types + 1.0)
    class_part = model.log10(two, one, token) - np.log10(vocabulary.class_tokens + vocabulary.class_types + 1.0)[token]
    full = seen + np.bincount(np.repeat(np.arange(found.texts), every), class_part, minlength=found.texts)
    total = np.concatenate([[0], np.cumsum(~known)])
    rare = pa.ListArray.from_arrays(pa.array(total[found.bounds].astype(np.int32)), pa.array(found.hashes.view(np.int64)[~known]))
    n_known = np.diff(found.bounds) - np.diff(total[found.bounds]) + int(ends > 0)
    return [pa.array(every), pa.array(n_known), pa.array(base), pa.array(full), rare]
