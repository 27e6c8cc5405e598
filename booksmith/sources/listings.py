"""Listings of local folders, as the sync of a cloud folder needs them.

Spark's own file readers pass over empty files and names that begin with `_` or `.`; this data source
lists every file. Folders are listed by the executors, so they must see the same disk as the driver.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "folder string, name string, modified timestamp, size bigint"
_BATCH_FILES = 10_000
# Starting a task takes longer than listing a usual folder, so a task lists up to this many.
_TASK_FOLDERS = 256


def local_path(path: str) -> str:
    """The path on disk, whether it is given as such or as a `file:` address."""
    return unquote(urlparse(path).path) if path.startswith("file:") else path


class FolderListing(DataSource):
    """`spark.read.format("folder_listing").load(path)`: every file under a local folder."""

    @classmethod
    def name(cls) -> str:
        return "folder_listing"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _FolderReader(local_path(self.options["path"]), int(self.options.get("minTasks", 1)))


class _FolderReader(DataSourceReader):
    """The folders right under the root, shared out over tasks, and a task for the root's own files."""

    def __init__(self, root: str, min_tasks: int):
        self.root = root
        self.min_tasks = min_tasks

    def partitions(self) -> list[InputPartition]:
        with os.scandir(self.root) as entries:
            folders = [e.name for e in entries if e.is_dir(follow_symlinks=False)]
        # Every n-th folder, so that large folders made one after the other don't meet in one task.
        tasks = min(len(folders), max(self.min_tasks, -(-len(folders) // _TASK_FOLDERS)))
        return [InputPartition([""]), *(InputPartition(folders[i::tasks]) for i in range(tasks))]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        found: list[tuple[str, str, int, int]] = []
        for folder, below, names in chain.from_iterable(os.walk(os.path.join(self.root, top)) for top in partition.value):
            if partition.value == [""]:
                below.clear()
            for name in names:
                try:
                    about = os.stat(os.path.join(folder, name), follow_symlinks=False)
                except FileNotFoundError:  # deleted since it was listed
                    continue
                found.append((os.path.relpath(folder, self.root), name, about.st_mtime_ns // 1000, about.st_size))
                if len(found) == _BATCH_FILES:
                    yield _batch(found)
                    found = []
        if found:
            yield _batch(found)


def _batch(files: list[tuple[str, str, int, int]]) -> pa.RecordBatch:
    folders, names, times, sizes = zip(*files, strict=True)
    readable = [[t.encode(errors="surrogateescape").decode(errors="replace") for t in texts] for texts in (folders, names)]
    columns = [*(pa.array(t, pa.string()) for t in readable), pa.array(times, pa.timestamp("us", "UTC")), pa.array(sizes, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["folder", "name", "modified", "size"])


def list_folders(spark: SparkSession, path: str) -> DataFrame:
    """Every file under a local folder: `folder_id` (its folder, from `path` on), `name`, `modified` and `size`.

    Times are cut to milliseconds, as cloud folders tell them. A file right in `path` has the folder `.`.
    """
    spark.dataSource.register(FolderListing)
    return (spark.read.format("folder_listing").option("minTasks", 2 * spark.sparkContext.defaultParallelism).load(path)
            .select(F.col("folder").alias("folder_id"), "name", F.date_trunc("millisecond", "modified").alias("modified"), "size"))


def scan_manifest(spark: SparkSession, path: str, folder_id: str, glob: str = "*") -> DataFrame:
    """(folder_id, name, modified) of the files under ``path``, read by Spark's file index.

    Only file metadata is selected, so no file content is read.  Spark's
    file listing skips empty files and names starting with ``_`` or ``.``;
    for local folders ``list_folders`` gives those too.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return files.select(F.lit(folder_id).alias("folder_id"),
                        F.element_at(F.split(F.col("path"), "/"), -1).alias("name"),
                        F.col("modificationTime").alias("modified"))
