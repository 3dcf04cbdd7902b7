"""Writing stages and published tables, and reading them back.

* Stage outputs are GZIP Parquet folders. Every write goes to a new folder
  (a fresh run or version folder), so nothing already on storage is ever
  deleted or overwritten, and a rerun yields a new, complete copy that
  replaces the old one for readers instead of appending to it. Reading a
  written folder back also cuts the lineage: later stages restart from the
  files, not from the raw input.
* Saved stages have a name in the session catalog that always stands for the
  newest complete copy (:func:`name_table`).
* Published tables go to a database over JDBC when a URL is configured
  (``spark.trailspark.jdbcUrl``), where the table is replaced, and otherwise to
  the session catalog, under such a name.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from trailspark.session import output_root

JDBC_URL_CONF = "spark.trailspark.jdbcUrl"
# An in-memory Derby database lives inside the Spark JVM: no server, no port,
# visible only to this process. It is the fallback for publishing when no
# database URL is configured and a JDBC round trip is asked for.
EMBEDDED_JDBC_URL = "jdbc:derby:memory:trailspark;create=true"


def new_version(base: str) -> str:
    """A folder under ``base`` no earlier write has used; names sort by creation time."""
    return os.path.join(base, f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def write_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str = "gzip"
) -> None:
    """Write ``df`` as Parquet (GZIP unless told otherwise) to the new folder ``path``.

    An existing folder is an error: callers always write to a fresh one.
    """
    writer = df.write.mode("errorifexists").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save_and_reload(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Write ``df`` to ``path`` and return what was written, read back from the files."""
    write_parquet(df, path, partition_by, compression)
    return spark.read.parquet(path).select(*df.columns)


def name_table(spark: SparkSession, name: str, path: str) -> None:
    """Let catalog table ``name`` stand for the Parquet folder ``path``.

    A table with the same columns is re-pointed in one step, so readers find the
    old copy or the new one, never none.
    """
    columns = [(c.name, c.dataType) for c in spark.read.parquet(path).schema]
    if spark.catalog.tableExists(name):
        if [(c.name, c.dataType) for c in spark.table(name).schema] == columns:
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")


def jdbc_url(spark: SparkSession, url: str | None = None) -> str | None:
    return url or spark.conf.get(JDBC_URL_CONF, None)


def publish_table(spark: SparkSession, df: DataFrame, name: str, url: str | None = None) -> None:
    """Replace table ``name`` with ``df`` in the configured database, or in the session catalog.

    Without a database the table is a new GZIP Parquet version folder under the
    output root, registered in the catalog as an external table over that folder.
    """
    target = jdbc_url(spark, url)
    if target:
        df.write.jdbc(target, name, mode="overwrite")
        return
    path = new_version(os.path.join(output_root(spark), "published", name))
    write_parquet(df, path, compression="zstd")
    name_table(spark, name, path)


def read_published(spark: SparkSession, name: str, url: str | None = None) -> DataFrame:
    target = jdbc_url(spark, url)
    if target:
        return spark.read.option("preferTimestampNTZ", "true").jdbc(target, name)
    return spark.table(name)


def read_jdbc_in_slices(
    spark: SparkSession, url: str, table: str, column: str, num_partitions: int
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel slices by the remainder of an integer ``column``.

    Remainders deal consecutive values out evenly, however they are distributed;
    rows without a value are read with the first slice.
    """
    slices = [f'ABS(MOD("{column}", {num_partitions})) = {i}' for i in range(num_partitions)]
    slices[0] += f' OR "{column}" IS NULL'
    return spark.read.option("preferTimestampNTZ", "true").jdbc(url, table, predicates=slices)
