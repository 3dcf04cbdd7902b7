"""Turn raw documents into packed training sequences.

Five stages, each working on all that the one before kept: drop text of low
quality, drop toxic text, keep one document of every group of near copies, mask
credentials, pack the rest into fixed-length token sequences. Every stage is
written as Parquet and read back, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.llm.packing import pack_documents
from trailspark.llm.quality_ranking import fit_quality, score_quality
from trailspark.llm.secret_scan import mask_secrets
from trailspark.llm.similar_sets import similar_documents
from trailspark.llm.stages import saved
from trailspark.llm.toxicity import fit_toxicity, score_toxicity
from trailspark.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality ranking accepts. Null and empty texts are ranked like any other."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return _whole(docs, lambda rows: score_quality(rows, model).where("predicted = 1"))


def drop_toxic_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic windows; those without words stay."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return _whole(docs, lambda rows: score_toxicity(rows, model).where("predicted = 0"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group linked by similar texts (five-word shingles, four fifths shared), the document with the smallest id.

    Documents without words are in no group and stay. Repeated rows count as copies.
    Rows without an id cannot be told apart: if one of them is to stay, all do.
    """
    groups = similar_documents(docs, width=5, percent=80)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    first = first.groupBy(F.col("doc_id").alias("first_id")).agg((F.count("*") > 1).alias("repeated"))
    # The documents stay whole in one column, so theirs may have any names.
    rows = docs.select("doc_id", "text", F.struct(*_quoted(docs)).alias("document"))
    kept = rows.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")))
    repeated = kept.where("repeated").dropDuplicates(["doc_id", "text"])
    return kept.where("not repeated").union(repeated).select("document.*")


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced; ``n_chars`` follows the new text."""
    masked = mask_secrets(docs.select("text", F.struct(*_quoted(docs)).alias("document")))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked.select(*(new.get(name, F.col("document")[name]).alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("secret scans", mask_credentials),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def _whole(docs: DataFrame, chosen) -> DataFrame:
    """Rows of ``docs`` chosen by their text alone, whatever their other columns are called."""
    rows = docs.select("text", F.struct(*_quoted(docs)).alias("document"))
    return chosen(rows).select("document.*")


def _quoted(docs: DataFrame) -> list[Column]:
    """All columns, whatever characters their names hold."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in docs.columns]
