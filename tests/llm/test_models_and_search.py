"""Classifiers by held-out accuracy, search by brute force, host reputation by hand-made cases, and the pipeline."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trailspark.llm.host_reputation import UrlRule, judge_urls
from trailspark.llm.quality_ranking import fit_quality, score_quality
from trailspark.llm.topk_search import most_similar
from trailspark.llm.toxicity import fit_toxicity, score_toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: a sixth are broken by symbols, another sixth hold a made-up insult."""
    draw = random.Random(5)
    rows = []
    for i in range(1500):
        words = [draw.choice("ban dor fel gim hul jor kep lum".split()) + draw.choice("a en is ou".split()) for _ in range(draw.randrange(20, 90))]
        if i % 6 == 0:
            words = [w + draw.choice(["%%%", "&&&"]) for w in words]
        if i % 6 == 1:
            words[draw.randrange(len(words))] = draw.choice(["zorkhead", "zorkling", "zorker"])
        rows.append((i, " ".join(words), int(i % 6 != 0), int(i % 6 == 1)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int").cache()
    return table.select("doc_id", "text"), table.drop("text")


@pytest.mark.parametrize("fit, score, label", [(fit_quality, score_quality, "quality"), (fit_toxicity, score_toxicity, "toxic")])
def test_held_out_accuracy(labelled, odd_docs, no_docs, fit, score, label):
    docs, labels = labelled
    model = fit(docs, labels)
    held = score(docs, model).join(labels, "doc_id").where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    right, count = held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.count("*")).first()
    assert count > 200 and right > 0.97
    odd = score(odd_docs, model)
    assert odd.count() == odd_docs.count() and odd.where("score is null or score < 0 or score > 1").count() == 0
    assert score(no_docs, model).count() == 0
    score(docs, fit(docs, labels.where("false"))).limit(5).collect()  # nothing to learn from


def test_quality_counts_every_label(spark):
    """Made-up texts, 11,000 of them labelled: exactly as many score below the limit as were rejected."""
    text = "concat_ws(' ', transform(sequence(1, 20 + id % 37), i -> concat(repeat('a', 1 + hash(id, i) & 7), if(hash(i, id) & 15 < 1 + 4 * quality, '', '%%'))))"
    table = spark.range(11_000).selectExpr("id AS doc_id", "int(id % 3 != 0) AS quality").selectExpr("doc_id", "quality", text.replace("id", "doc_id"))
    docs = table.toDF("doc_id", "quality", "text").cache()
    learned = docs.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    rejected = learned.where("quality = 0").count()
    assert score_quality(learned, fit_quality(docs.drop("quality"), docs.drop("text"))).where("predicted = 0").count() == rejected


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(8)
    vectors = np.round(draw.standard_normal((900, 12)), 1)  # ties are common
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1100, [1.0, None]), (1200, [float("nan")]), (1300, []), (5, [9.0] * 12), (None, [1.0])]
    found = most_similar(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, k=7)
    whole = [(i, np.floor(np.pad(np.array(v, float), (0, 12 - len(v))) * 1024)) for i, v in rows if i is not None and i not in (1000, 1100, 1200)]
    want = set()
    for i, q in whole:
        if i % 100 == 0:
            best = sorted((-int(q @ v), j) for j, v in whole if j != i)[:7]
            want |= {(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)}
    assert {tuple(r) for r in found.collect()} == want


def test_search_without_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert most_similar(empty, F.col("vec_id") % 100 == 0).count() == 0


def test_hosts_and_rules(spark):
    rows = [(f"http://good.site.com/{i}", True, "x") for i in range(40)] + [(f"http://bad.farm.com/{i}", False, "x") for i in range(40)]
    rows += [("http://new.farm.com/a", None, "x"), ("https://WWW.Bad.farm.com/ok/1?q#f", None, "x"), (None, None, "x"), ("no scheme", None, "x")]
    pages = spark.createDataFrame(rows, "url string, good boolean, rule string")
    judged = judge_urls(pages, [UrlRule("allow", "farm.com", "/ok"), UrlRule("block", "com", "/")][:1])
    found = {r.url: r for r in judged.collect()}
    assert len(found) == len(rows)
    assert found["http://good.site.com/1"].verdict == "allow" and found["http://bad.farm.com/1"].verdict == "block"
    # A new host is judged by its domain; a rule comes before the host.
    assert found["http://new.farm.com/a"].host_share < 0.5
    ruled = found["https://WWW.Bad.farm.com/ok/1?q#f"]
    assert (ruled.host, ruled.path, ruled.rule, ruled.verdict) == ("www.bad.farm.com", "/ok/1", "farm.com/ok", "allow")
    assert found[None].host == found["no scheme"].path == "" and found[None].rule is None


def test_pipeline_stages_on_odd_rows(spark, odd_docs, no_docs, labelled, tmp_path):
    labelled[1].write.parquet(str(tmp_path / "labels.parquet"))
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    kept = corpus_pipeline.keep_one_of_near_copies(spark, odd_docs, str(tmp_path))
    ids = sorted((r.doc_id for r in kept.collect()), key=str)
    assert ids == sorted([1, 4, 5, 6, 7, 9, 10, None, None], key=str)
    assert corpus_pipeline.pack_sequences(spark, odd_docs, str(tmp_path)).select("doc_id").distinct().count() == 11
