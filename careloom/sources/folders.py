"""Read directory trees as DataFrames of ``(path, modified_at, content)``, with relative paths and UTC timestamps.

Spark's readers skip empty files and names that start with ``_`` or ``.``. To avoid silently dropping files,
executors list the tree through PyArrow, and a file system that PyArrow cannot open raises an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatchcase
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr

from careloom.functions.clock import utc_timestamp_to_ntz
from careloom.sources import storage
from careloom.sources.sinks import AppendOnlyTable
from careloom.sources.tables import SCHEMAS, stream_table

_LISTING = "path string, is_folder boolean, modified_at timestamp_ntz"
_ARROW_LISTING = pa.schema(
    {"path": pa.string(), "is_folder": pa.bool_(), "modified_at": pa.timestamp("us")}
)


def read_folder(
    spark: SparkSession, root: str, pattern: str = "*", prefix: str = ""
) -> DataFrame:
    """Recursively read all files whose names match ``pattern``, prepending ``prefix`` to their paths."""
    raw_df = spark.read.load(
        root, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    rel_path = substr(
        "path", lit(len(storage.qualified_path(spark, root).rstrip("/")) + 2)
    )
    files = raw_df.select(
        rel_path.alias("path"),
        utc_timestamp_to_ntz("modificationTime").alias("modified_at"),
        "content",
    )
    skipped_files = _with_content(
        list_folder(spark, root, pattern).join(files, "path", "left_anti"), root
    )
    return files.unionByName(skipped_files).withColumn(
        "path", concat(lit(prefix), "path")
    )


def list_folder(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """List ``(path, modified_at)`` for the files ``read_folder`` reads, scanning each tree level in parallel."""
    file_system = _open_filesystem(root)

    def should_include(entry: fs.FileInfo) -> bool:
        return entry.type == fs.FileType.Directory or (
            entry.is_file and fnmatchcase(entry.base_name, pattern)
        )

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for directory in batch["path"].to_pylist():
                entries = filter(
                    should_include,
                    file_system.get_file_info(fs.FileSelector(directory)),
                )
                rows = [
                    {"path": e.path, "is_folder": not e.is_file, "modified_at": e.mtime}
                    for e in entries
                ]
                yield pa.RecordBatch.from_pylist(rows, _ARROW_LISTING)

    n_partitions = spark.sparkContext.defaultParallelism
    level_df = listing_df = spark.createDataFrame([("", True, None)], _LISTING)
    while not (dirs_df := level_df.filter("is_folder")).isEmpty():
        level_df = storage.materialize(
            dirs_df.repartition(n_partitions, "path").mapInArrow(
                list_children, _LISTING
            )
        )
        listing_df = listing_df.unionByName(level_df)
    return listing_df.filter(~col("is_folder")).drop("is_folder")


class LandingFolder:
    """A landing directory whose files are ingested into the table at ``inbox``, once per path."""

    def __init__(self, spark: SparkSession, root: str, inbox: str) -> None:
        self.spark = spark
        self.root = root
        self.inbox = AppendOnlyTable(spark, inbox, ["path"])

    def collect_arrivals(self) -> None:
        """Ingest new files into the inbox table. A running stream only sees new files after this is called."""
        new_files = self.inbox.unseen(
            list_folder(self.spark, self.root), are_distinct=True
        )
        repartitioned_df = new_files.repartition(
            self.spark.sparkContext.defaultParallelism, "path"
        )
        self.inbox.write(_with_content(repartitioned_df, self.root))

    def stream(self, prefix: str = "") -> DataFrame:
        """Read the ingested files as a stream, prepending ``prefix`` to their paths."""
        files = stream_table(self.spark, self.inbox.path, SCHEMAS["data_files"])
        return files.withColumn("path", concat(lit(prefix), "path"))


def _open_filesystem(root: str) -> fs.FileSystem:
    try:
        file_system, base = fs.FileSystem.from_uri(
            root if urlparse(root).scheme else Path(root).absolute().as_uri()
        )
    except (pa.ArrowException, OSError) as error:
        raise OSError(
            f"{root} cannot be listed completely, because PyArrow cannot open it: {error}"
        ) from error
    return fs.SubTreeFileSystem(base, file_system)


def _with_content(listing_df: DataFrame, root: str) -> DataFrame:
    file_system = _open_filesystem(root)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, path in enumerate(batch["path"].to_pylist()):
                with file_system.open_input_file(path) as source:
                    yield batch.slice(index, 1).append_column(
                        "content", pa.array([source.read()], pa.binary())
                    )

    return listing_df.mapInArrow(read_files, SCHEMAS["data_files"])
