"""Give every row the row after it in the order of an id, without one global sort task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS_PER_PARTITION = 6
_LEAST = -(2**63)


def in_id_order(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Rows (bucket, ahead, id, text), arranged so that a task meets each text just before the next one.

    Ids are cut into buckets at their quantiles. Each bucket stands sorted in one
    partition and ends with a copy of the next bucket's first row, marked ``ahead``;
    the last bucket ends with the very first row. Texts are shuffled once. Null ids
    come first; rows that repeat an id are ordered by text.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    key = F.coalesce("id", F.lit(_LEAST)).cast("double")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    count = parts * BUCKETS_PER_PARTITION
    cuts = docs.agg(F.percentile_approx(key, [i / count for i in range(1, count)] or [0.5], 100 * count)).first()[0]
    splits = [float("-inf"), *sorted(set(cuts or [])), float("inf")]
    bucket = Bucketizer(splits=splits, inputCol="key", outputCol="bucket")
    placed = bucket.transform(docs.withColumn("key", key)).withColumn("bucket", F.col("bucket").cast("int"))
    # One row per bucket, so at most some thousand.
    heads = placed.groupBy("bucket").agg(F.min(F.coalesce("id", F.lit(_LEAST))).alias("head")).orderBy("bucket").collect()
    before = [(head["head"], heads[i - 1]["bucket"]) for i, head in enumerate(heads)]
    before = F.broadcast(spark.createDataFrame(before, "head long, before int"))
    own = F.struct(F.col("bucket"), F.lit(False).alias("ahead"))
    copy = F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("bucket"), F.lit(True).alias("ahead")))
    return (
        placed.join(before, F.coalesce("id", F.lit(_LEAST)) == F.col("head"), "left")
        .select(F.explode(F.array_compact(F.array(own, copy))).alias("at"), "id", "text")
        .select("at.bucket", "at.ahead", "id", "text")
        .repartition(parts, "bucket")
        .sortWithinPartitions("bucket", "ahead", "id", "text")
    )


def with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables in which each row but the last is followed by its next one.

    Rows marked ``ahead`` are only there as the next one of the row before. The last
    row of a table comes again as the first of the following table.
    """
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        held = table.slice(table.num_rows - 1)
        if table.num_rows > 1:
            yield table.combine_chunks()
