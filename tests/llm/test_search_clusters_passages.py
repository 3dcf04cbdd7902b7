"""Lexical search, vector clusters and passage removal against brute force over small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest

from trailspark.llm import lexical_search, repeated_passages, wordhash
from trailspark.llm.lexical_search import rank_documents
from trailspark.llm.plane_clustering import cluster_vectors, dot_products, to_planes
from trailspark.llm.repeated_passages import drop_repeated_passages

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _terms(text):
    return TERM.findall((text or "").translate(LOWER))


def _ranked(docs, items, k):
    terms = [_terms(t) for _, t in docs]
    n_docs, n_terms = sum(map(bool, terms)), sum(map(len, terms))
    owned = {}
    for item, text in items:
        if item is not None:
            owned.setdefault(item, set()).update(_terms(text))
    rows = []
    for item, own in owned.items():
        scored = []
        for (doc, _), held in zip(docs, terms):
            score = 0
            for t in own & set(held):
                df, tf = sum(t in h for h in terms), held.count(t)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                m = 100 - 50 + (50 * len(held) * n_docs) // n_terms
                score += weight * ((1_000_000_000 * tf) // (1000 * tf + 20 * m))
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        rows += [(item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scored)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("at_once", [3, 512])
def test_ranked_documents_equal_brute_force(spark, odd_docs, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "SCORED_AT_ONCE", at_once)
    draw = random.Random(5)
    parts = ["a", "A", "ab", "ñ", "Ñ", "é1", "1", "x_y", "b", "Ab", "c d", "漢字", " ", "\x7f"]

    def text(n):
        return "".join(draw.choice(parts) + draw.choice([" ", " ", "-", "", "\n"]) for _ in range(n))

    docs = [(i, text(draw.randrange(40))) for i in range(120)] + [(7, "a b c"), (None, "ab ab"), (200, None), (201, "...")]
    docs += [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    items = [(i, text(6)) for i in range(9)] + [(3, "b d"), (None, "a"), (20, None), (21, "?!"), (22, "nowhere")]
    found = rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"),
        k=10,
    )
    assert sorted(map(tuple, found.collect())) == _ranked(docs, items, 10)


def test_ranked_documents_of_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "one word")], "item_id long, text string")
    assert rank_documents(no_docs, items).count() == 0
    assert rank_documents(odd_docs, items.where("false")).count() == 0
    assert {r.doc_id for r in rank_documents(odd_docs, items).collect()} == {7, 8, 9}


def _clustered(rows, seed, k, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = [[] for _ in centroids]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centroids = [[sum(c) // len(g) for c in zip(*g)] if g else old for g, old in zip(groups, centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    total = sum(d for _, _, d in found)
    return sorted((i, c, d, sum(e for _, b, e in found if b == c), total, tuple(centroids[c])) for i, c, d in found)


@pytest.mark.parametrize("scale", [1.0, 900.0])
def test_clusters_equal_brute_force(spark, scale):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(5, 64)) * scale
    rows = [(i, [float(x) for x in centres[i % 5] + draw.normal(size=64) * scale / 3]) for i in range(90)]
    rows += [(90, rows[3][1]), (91, rows[3][1])]
    odd = [(92, None), (93, [1.0]), (94, [None] * 64), (95, [math.nan] * 64), (96, [math.inf] * 64), (None, rows[0][1])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, cluster int")
    found = cluster_vectors(table, clusters=6, rounds=4, seed=9).collect()
    assert sorted((*r[:5], tuple(r[5])) for r in found) == _clustered(rows, 9, 6, 4)


def test_clusters_of_few_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 64), (1, [0.5] * 64)], "vec_id long, embedding array<float>")
    assert [tuple(r)[:5] for r in cluster_vectors(table).collect()] == [(1, 0, 0, 0, 0)] * 2
    assert cluster_vectors(table.where("false")).count() == 0


def test_planes_give_exact_products():
    draw = np.random.default_rng(6)
    for bits in (2, 7, 12, 30):
        values = draw.integers(-(2 ** (bits - 1)), 2 ** (bits - 1), (50, 64))
        planes = to_planes(values, bits)
        assert np.array_equal(dot_products(planes, planes[7]), values @ values[7])


def _left(docs, width):
    """Remaining words of every document, window by window."""
    words = [WORD.findall(t or "") for _, t in docs]
    order = [math.inf if i is None else i for i, _ in docs]
    first = {}
    for i, own in zip(order, words):
        for p in range(len(own) - width + 1):
            key = tuple(own[p : p + width])
            first[key] = min(i, first.get(key, i))
    rows = []
    for (doc, _), i, own in zip(docs, order, words):
        gone = set()
        for p in range(len(own) - width + 1):
            if first[tuple(own[p : p + width])] < i:
                gone.update(range(p, p + width))
        rows.append((doc, len(own), len(gone), " ".join(w for p, w in enumerate(own) if p not in gone)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("width, slice_bytes", [(5, 1 << 20), (12, 1 << 20), (12, 300), (50, 2000)])
def test_passages_left_equal_brute_force(spark, odd_docs, monkeypatch, width, slice_bytes):
    # Small slices cut the longer texts of this test into pieces, in the workers too.
    draw = random.Random(width)

    def words(n):
        return [f"{draw.choice('aAbBcd')}{draw.randrange(30)}" for _ in range(n)]

    shared = [words(n) for n in (width - 1, width, width + 1, 3 * width, 9 * width)]
    docs = []
    for i in range(150):
        text = words(draw.randrange(2 * width))
        for _ in range(draw.randrange(4)):
            text += draw.choice(shared) + words(draw.randrange(width))
        docs.append((draw.randrange(120), draw.choice([" ", "\n", "  "]).join(text)))
    docs += [(500, " ".join(["again"] * 4 * width)), (501, " ".join(["again"] * 5 * width + ["end"])), (1, docs[0][1])]
    docs += [(r.doc_id, r.text) for r in odd_docs.select("doc_id", "text").collect()]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(6)
    found = drop_repeated_passages(table, width)
    assert sorted(map(tuple, found.collect()), key=str) == _left(docs, width)
    if slice_bytes < 1 << 20:
        monkeypatch.setattr(wordhash, "SLICE_BYTES", slice_bytes)
        monkeypatch.setattr(wordhash.words, "__defaults__", (slice_bytes, True))
        texts = [t for _, t in docs]
        _same_windows(texts, width)


def _same_windows(texts, width):
    """Texts cut into pieces have the same windows as whole ones."""
    import pyarrow as pa

    got = {}
    for part in repeated_passages.stretches(pa.array(texts, pa.string()), width):
        seen = repeated_passages.windows(part, width)
        got.update(zip(zip(seen.row.tolist(), seen.start.tolist()), seen.content.tolist()))
    by_words = {}
    for row, text in enumerate(texts):
        own = WORD.findall(text or "")
        for p in range(len(own) - width + 1):
            assert by_words.setdefault(tuple(own[p : p + width]), got.pop((row, p))) is not None
    assert not got and len(set(by_words.values())) == len(by_words)


def test_words_outside_spans(monkeypatch):
    monkeypatch.setattr(wordhash, "SLICE_BYTES", 7)
    draw = random.Random(8)
    for _ in range(300):
        words = [b"w%d" % i for i in range(draw.randrange(30))]
        spans = sorted((draw.randrange(30), draw.randrange(1, 9)) for _ in range(draw.randrange(4)))
        spans = [(a, n) for a, n in spans if a + n <= len(words)]
        gone = {p for a, n in spans for p in range(a, a + n)}
        left = b" ".join(w for p, w in enumerate(words) if p not in gone)
        assert repeated_passages.without(b" \n".join(words), spans) == (len(words), len(gone), left)


def test_passages_of_no_table(no_docs):
    assert drop_repeated_passages(no_docs).count() == 0
