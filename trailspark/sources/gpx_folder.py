"""A folder of GPX files as rows of the recordings table, all at once or as new files arrive.

Spark's own file sources never show files whose names start with ``_`` or ``.``, which
GPS devices do write, so the folder is listed here by a data source of its own. The
listing happens on the driver, as for any file source; the files are read by the tasks,
a bounded number of bytes in each.

Read as a stream, every trigger takes all files it has not taken before, whatever their
age. Which files belong to which step of the stream is written to a log folder before
Spark plans the step, so a step repeated after a crash reads the same files. A file is
read once: move it into the folder when it is complete, and give changed files new names.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from trailspark.schemas import RECORDINGS

DEFAULT_PREFIX = "data/01_raw/"
# A task reads files of about so many bytes in all; a larger file has a task of its own.
BYTES_PER_TASK = 16 << 20


@dataclass
class FileGroup(InputPartition):
    """Names of the files one task reads."""

    names: list[str]


def _listing(folder: str) -> dict[str, int]:
    """Name and size of each GPX file directly in ``folder``."""
    system, root = fs.FileSystem.from_uri(folder)
    found = system.get_file_info(fs.FileSelector(root, recursive=False))
    return {f.base_name: f.size or 0 for f in found if f.type == fs.FileType.File and f.base_name.endswith("gpx")}


def _groups(sizes: dict[str, int]) -> list[FileGroup]:
    groups, filled = [FileGroup([])], 0
    for name in sorted(sizes):
        if groups[-1].names and filled + sizes[name] > BYTES_PER_TASK:
            groups.append(FileGroup([]))
            filled = 0
        groups[-1].names.append(name)
        filled += sizes[name]
    return groups


def _rows(folder: str, prefix: str, names: list[str]) -> Iterator[tuple]:
    system, root = fs.FileSystem.from_uri(folder)
    for name in names:
        path = f"{root.rstrip('/')}/{name}"
        modified = system.get_file_info(path).mtime
        with system.open_input_stream(path, compression=None) as file:
            content = file.read()
        text = content.decode("utf-8", errors="replace")
        yield prefix + name, name, len(content), modified.replace(tzinfo=None), text


class _FolderReader(DataSourceReader):
    def __init__(self, folder: str, prefix: str):
        self.folder, self.prefix = folder, prefix

    def partitions(self) -> list[FileGroup]:
        return _groups(_listing(self.folder))

    def read(self, partition: FileGroup) -> Iterator[tuple]:
        return _rows(self.folder, self.prefix, partition.names)


class _FolderStreamReader(DataSourceStreamReader):
    """Offsets count the steps in the log; each step's file holds the names and sizes it added."""

    def __init__(self, folder: str, prefix: str, log: str):
        self.folder, self.prefix, self.log = folder, prefix, log
        self.taken: set[str] | None = None
        self.steps = 0

    def _log_file(self, step: int) -> tuple[fs.FileSystem, str]:
        system, root = fs.FileSystem.from_uri(self.log)
        return system, f"{root.rstrip('/')}/step-{step:010d}.json"

    def _added(self, step: int) -> dict[str, int]:
        system, path = self._log_file(step)
        with system.open_input_stream(path) as file:
            return json.loads(file.read())

    def _read_log(self) -> None:
        system, root = fs.FileSystem.from_uri(self.log)
        system.create_dir(root, recursive=True)
        names = [f.base_name for f in system.get_file_info(fs.FileSelector(root))]
        self.steps = sum(n.startswith("step-") and n.endswith(".json") for n in names)
        self.taken = {name for step in range(1, self.steps + 1) for name in self._added(step)}

    def initialOffset(self) -> dict:
        return {"step": 0}

    def latestOffset(self) -> dict:
        if self.taken is None:
            self._read_log()
        new = {name: size for name, size in _listing(self.folder).items() if name not in self.taken}
        if new:
            system, path = self._log_file(self.steps + 1)
            # Renamed when complete, so that a crash leaves no half-written step behind.
            with system.open_output_stream(path + ".part") as file:
                file.write(json.dumps(new).encode())
            system.move(path + ".part", path)
            self.steps += 1
            self.taken.update(new)
        return {"step": self.steps}

    def partitions(self, start: dict, end: dict) -> list[FileGroup]:
        sizes: dict[str, int] = {}
        for step in range(start["step"] + 1, end["step"] + 1):
            sizes.update(self._added(step))
        return _groups(sizes)

    def read(self, partition: FileGroup) -> Iterator[tuple]:
        return _rows(self.folder, self.prefix, partition.names)


class GpxFolder(DataSource):
    """Options: ``path`` (the folder), ``prefix`` (stands for it in trip keys), ``log`` (streams only)."""

    @classmethod
    def name(cls) -> str:
        return "gpx_folder"

    def schema(self):
        return RECORDINGS

    def reader(self, schema) -> DataSourceReader:
        return _FolderReader(self.options["path"], self.options.get("prefix", DEFAULT_PREFIX))

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _FolderStreamReader(
            self.options["path"], self.options.get("prefix", DEFAULT_PREFIX), self.options["log"]
        )


def read_folder(spark: SparkSession, folder: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One recordings row per file directly in ``folder`` whose name ends with 'gpx', hidden names included.

    ``path`` is ``prefix`` followed by the file's name. Bytes that are not UTF-8 become
    replacement characters; an empty file gives an empty text.
    """
    spark.dataSource.register(GpxFolder)
    return spark.read.format("gpx_folder").option("prefix", prefix).load(folder)


def stream_folder(spark: SparkSession, folder: str, log: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The rows of :func:`read_folder` as a stream; ``log`` is a folder for this stream alone, kept across restarts."""
    spark.dataSource.register(GpxFolder)
    return spark.readStream.format("gpx_folder").option("prefix", prefix).option("log", log).load(folder)
