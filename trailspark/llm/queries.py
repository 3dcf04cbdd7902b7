"""The text and vector operators applied to a folder of tables.

Every function takes (spark, tables_dir), works on whole tables and returns a
DataFrame.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.llm import bpe, fingerprints, following
from trailspark.llm.host_reputation import UrlRule, judge_urls, url_path
from trailspark.llm.labelled import in_fold
from trailspark.llm.language_model import score_texts
from trailspark.llm.lexical_search import rank_documents
from trailspark.llm.packing import pack_documents
from trailspark.llm.plane_clustering import cluster_vectors
from trailspark.llm.quality_ranking import fit_quality, score_quality
from trailspark.llm.repeated_passages import drop_repeated_passages
from trailspark.llm.secret_scan import KINDS, scan_secrets
from trailspark.llm.similar_sets import similar_documents
from trailspark.llm.topk_search import most_similar
from trailspark.llm.toxicity import fit_toxicity, score_toxicity
from trailspark.sources.tables import read_table

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest partners of every hundredth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return most_similar(vectors, F.col("vec_id") % 100 == 0, k=10)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep, by URL rules and by how good the labelled pages of their host are.

    A page shows the document whose number its path holds; that document's quality
    label is the page's outcome.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels")
    number = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    outcomes = labels.groupBy(F.col("doc_id").alias("_document")).agg((F.min("quality") == 1).alias("good"))
    pages = pages.withColumn("_document", number.try_cast("long"))
    judged = judge_urls(pages.join(outcomes, "_document", "left"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "host_share")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every text's token ids and of the bytes they decode to."""
    return bpe.encoding_digests(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials found in every document: counts by form, and all spans as kind:start:end."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS if kind != "guess"),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count("guess").alias("n_guess"),
    )


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fingerprints follow an edit: each text against itself with its last quarter taken from the next one."""
    ordered = following.in_id_order(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in following.with_next(batches):
            texts = [t or "" for t in table["text"].to_pylist()]
            own = [i for i, ahead in enumerate(table["ahead"].to_pylist()[:-1]) if not ahead]
            quarter = [len(t) // 4 for t in texts]
            edited = [texts[i][: len(texts[i]) - quarter[i]] + texts[i + 1][: quarter[i]] for i in own]
            sketches = fingerprints.sketches(pa.array(texts, pa.string()))
            after = fingerprints.sketches(pa.array(edited, pa.string()))
            columns = [
                pa.array([table["id"][i].as_py() for i in own], pa.int64()),
                pa.array([len(texts[i]) for i in own], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array([fingerprints.to_text(sketches[i]) for i in own], pa.string()),
                pa.array([fingerprints.to_text(s) for s in after], pa.string()),
                pa.array([fingerprints.resemblance(sketches[i], s) for i, s in zip(own, after)], pa.float64()),
                pa.array([fingerprints.resemblance(sketches[i], sketches[i + 1]) for i in own], pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    return ordered.mapInArrow(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    scored = score_quality(docs.withColumn("held_out", in_fold(F.col("doc_id"))), model)
    return scored.select("doc_id", "held_out", "score", "predicted")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    scored = score_toxicity(docs.withColumn("held_out", in_fold(F.col("doc_id"))), model)
    return scored.select("doc_id", "held_out", "score", "predicted")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of them, and under plain word frequencies."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", in_fold(F.col("doc_id"), folds=7, fold=2))
    return score_texts(docs, ~F.col("held_out"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"), width=3, percent=90)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that share most with each benchmark item, to find leaked test questions."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of fifty words that an earlier one has are removed."""
    left = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight groups of similar vectors, with how tight each group is."""
    grouped = cluster_vectors(read_table(spark, tables_dir, "embeddings"), seed=3)
    listed = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return grouped.withColumn("centroid_sha256", F.sha2(listed, 256)).drop("centroid")
