"""Registered text queries, column by column, against plain Python over whole tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from trailspark.llm import language_model, queries, secret_scan
from trailspark.llm.toxicity import fit_toxicity, score_toxicity


def tables(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="module")
def documents():
    rows = pq.read_table(f"{tables('odd')}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    return [(r["doc_id"], r["text"] or "") for r in rows]


def test_packed_sequences(spark, documents):
    coder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coder.encode_special_tokens = True
    expected = []
    for doc, text in documents:
        ids = [*coder.encode(text, add_special_tokens=False).ids, 0]
        cuts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
            expected.append((doc, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())))
    found = queries.packed_sequences(spark, tables("odd"))
    assert found.schema["piece"].dataType.simpleString() == "int"
    rows = found.collect()
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


BASE = [
    ("assign", re.compile(r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
]


def test_document_secrets(spark, documents):
    found = queries.document_secrets(spark, tables("odd"))
    assert found.columns[:6] == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    expected = []
    for doc, text in documents:
        spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, form, group, least) in enumerate(BASE)
                 for m in form.finditer(text) if len(m[group]) >= least]
        listed = ",".join(s for _, _, s in sorted(spans))
        counts = [sum(i == j for _, i, _ in spans) for j in range(3)]
        expected.append((doc, *counts, hashlib.sha256(listed.encode()).hexdigest(), listed))
    rows = sorted(found.collect())
    assert [tuple(r)[:5] for r in rows] == [e[:5] for e in sorted(expected)]
    for r, (*_, listed) in zip(rows, sorted(expected)):
        own = [s for s in r.spans.split(",") if s]
        assert [s for s in own if not s.startswith("guess")] == [s for s in listed.split(",") if s]
        assert r.n_guess == sum(s.startswith("guess") for s in own)


def test_ordinary_words_and_addresses_are_no_secrets(spark):
    """Made-up credentials among words that the texts use, a web address and an e-mail address."""
    texts = ["about photosynthesis and congratulations again"] * 5
    texts += ["passphrase: photosynthesis", "pwd: congratulations", "token: https://example.com/page/about", "auth: someone@example.com",
              "pwd: xK9!pLq2$vRt"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.text for r in secret_scan.mask_secrets(docs).orderBy("doc_id").collect()] == [*texts[:-1], "pwd: [secret]"]


def test_edited_fingerprints(spark, documents):
    found = {r.doc_id: r for r in queries.edited_fingerprints(spark, tables("odd")).collect()}
    ordered = sorted(documents)
    assert len(found) == len(ordered)
    for (doc, text), (_, ahead) in zip(ordered, ordered[1:] + ordered[:1]):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + ahead[:quarter]
        r = found[doc]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.near_edited == 1) >= (edited == text) and 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert (r.fingerprint == r.edited_fingerprint) >= (edited == text)


def test_class_probabilities_follow_from_single_scores():
    """Probabilities from matrix products equal those from one plain sum for each token."""
    draw = np.random.default_rng(3)
    model = language_model.Model(language_model.class_levels(draw.integers(1, 500, 60)))
    model.rows += draw.standard_normal(model.rows.shape).astype(np.float32) * 0.2
    rows, levels = model.rows.astype(float), model.levels
    maps = rows[model.maps :, :15]
    order = np.argsort(levels.order)  # classes by falling frequency

    def share(context, outcomes, chosen):
        scores = {o: math.exp(float(context @ rows[o, :15]) + rows[o, 15]) for o in outcomes}
        return scores[chosen] / sum(scores.values())

    for _ in range(40):
        two, one, own = draw.integers(0, 60, 3)
        context = rows[model.before + two, :15] @ maps[:15] + rows[model.before + one, :15] @ maps[15:]
        at, size = list(order).index(own), 4
        groups, sections = 15, 4
        chance = share(context, range(60 + groups, 60 + groups + sections), 60 + groups + at // size**2)
        inside = [60 + g for g in range(groups) if g // size == at // size**2]
        chance *= share(context, inside, 60 + at // size)
        chance *= share(context, [i for i in range(60) if i // size == at // size], at)
        assert model.log10(*(np.array([x]) for x in (two, one, own)))[0] == pytest.approx(math.log10(chance), abs=0.02)


def test_one_toxic_window_in_long_texts_is_learned(spark):
    """Made-up insults stand once in each long text, seldom in one of the windows spread over it."""
    draw = random.Random(6)
    rows = []
    for i in range(500):
        words = [draw.choice("ban dor fel gim hul jor kep lum".split()) + draw.choice("a en is ou".split()) for _ in range(1500)]
        if i % 4 == 0:
            words[draw.randrange(1500)] = draw.choice(["zorkhead", "zorkling", "zorker"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(table, fit_toxicity(table.drop("toxic"), table.drop("text")))
    held = scored.where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    assert held.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.9


def test_pipeline_takes_any_column_names(spark, tmp_path):
    docs = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet")
    docs = docs.withColumns({"_id": F.lit("x"), "crawl-date": F.lit(1), "_repeated": F.lit(2), "first`id": F.lit(3), "a.b": F.lit(4)})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables("sf0.001"))
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
