"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def in_fold(id_column: Column, folds: int = FOLDS, fold: int = 0) -> Column:
    """Whether the checksum of the id's text falls on ``fold``; false for a null id."""
    return F.coalesce(F.crc32(id_column.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, held_out: Column) -> tuple[DataFrame, float]:
    """Texts of up to ``per_class`` documents of each label, as (text, label), and the share of label 1 among all labels.

    Rows of ``labels`` for which ``held_out`` holds, and those without an id or a
    label of 0 or 1, are left out of both. The sample is the same at every run: the
    ids with the smallest hashes.
    """
    known = labels.where(~held_out & F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    known = known.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
    chosen = [known.where(F.col("label") == value).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for value in (0, 1)]
    share = known.agg(F.avg("label")).first()[0]
    # At most 2 * per_class ids.
    chosen = F.broadcast(chosen[0].union(chosen[1]))
    docs = docs.select("doc_id", "text")
    return docs.join(chosen, docs["doc_id"] == chosen["_id"]).select("text", "label"), 0.5 if share is None else share
