"""Datasets saved under a name that any later session can load.

Every save writes a new version folder under the shared folder of its name. Spark
marks a folder when all of it is written, and the newest marked one is the current
copy: readers find the old copy or the new one, never a mixture or two, and need no
catalog service. Versions that this process wrote can be removed once they are
superseded; those of earlier processes are left alone and can be listed.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.session import durable_root
from trailspark.sources.sinks import name_table, new_version, write_parquet

_DONE = "_SUCCESS"
# Version folders written by this process, the only ones it may remove.
_written: set[str] = set()


def _name_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(durable_root(spark), "datasets", name)


def _file_system(spark: SparkSession, path: str):
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def versions(spark: SparkSession, name: str) -> list[str]:
    """Complete copies saved under ``name``, oldest first. One folder per save, so the list is short."""
    folder = _name_folder(spark, name)
    files, at = _file_system(spark, folder)
    if not files.exists(at):
        return []
    found = [os.path.join(folder, s.getPath().getName()) for s in files.listStatus(at) if s.isDirectory()]
    return sorted(v for v in found if files.exists(_file_system(spark, os.path.join(v, _DONE))[1]))


def save_dataset(
    spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None, in_catalog: bool = False
) -> DataFrame:
    """Save ``df`` as GZIP Parquet and make it the current copy of ``name``; return the saved rows.

    ``in_catalog`` also points the catalog table of that name to it.
    """
    path = new_version(_name_folder(spark, name))
    write_parquet(df, path, partition_by)
    _written.add(path)
    if in_catalog:
        name_table(spark, name, path)
    # The declared schema also gives partition columns their type when no row has one.
    return spark.read.schema(df.schema).parquet(path)


def load_dataset(spark: SparkSession, name: str) -> DataFrame:
    """The current copy of ``name``, whichever session saved it."""
    found = versions(spark, name)
    if not found:
        raise ValueError(f"nothing is saved under the name {name!r}")
    return spark.read.parquet(found[-1])


def remove_rows(
    spark: SparkSession, name: str, gone: Column, in_catalog: bool = False
) -> tuple[int, int]:
    """Remove the rows of ``name`` for which ``gone`` holds, from all copies; return its number of rows before and after.

    Other rows stay as they are. The current copy is written anew without the rows, then older copies are
    removed. Those of earlier processes stay and are named in a warning, for whoever manages the storage.
    """
    current = load_dataset(spark, name)
    gone = F.coalesce(gone, F.lit(False))
    before, removed = current.agg(F.count("*"), F.count_if(gone)).first()
    if removed:
        save_dataset(spark, current.where(~gone), name, in_catalog=in_catalog)
    left = []
    for path in versions(spark, name)[:-1]:
        if path in _written:
            files, at = _file_system(spark, path)
            files.delete(at, True)
            _written.discard(path)
        else:
            left.append(path)
    if left:
        warnings.warn(f"older copies of {name} may hold removed rows: {', '.join(left)}", stacklevel=2)
    return before, before - removed
