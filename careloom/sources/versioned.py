"""Versioned Parquet outputs with atomic commits.

Each change is written to a new subfolder and committed by creating a small manifest that references it. A job
that fails midway therefore leaves the previous version readable, and nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from careloom.sources import storage

_MANIFESTS = "_versions"
_TABLE_COLUMN = "stored_as"


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files while splitting skewed partitions across tasks."""
    return df.hint("rebalance", *partition_by) if partition_by else df


@dataclass
class Version:
    """A snapshot of related tables, each stored in one or more folders, plus a few metadata properties."""

    spark: SparkSession
    root: str
    number: int
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict[str, Any]] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)

    def paths(self, table: str) -> list[str]:
        """Return the paths of a table's folders, oldest first."""
        return [storage.join_path(self.root, folder) for folder in self.folders[table]]

    def sizes(self, table: str) -> list[int]:
        """Return the size in bytes of each of a table's folders."""
        return [storage.size_in_bytes(self.spark, path) for path in self.paths(table)]

    def read(self, table: str, start: int = 0, stop: int | None = None) -> DataFrame:
        """Read a table, optionally limited to the ``start:stop`` slice of its folders."""
        schema = StructType.fromJson(self.schemas[table])
        return (
            self.spark.read.schema(schema)
            .parquet(*self.paths(table)[start:stop])
            .select(*schema.names)
        )

    def declare(self, table: str, schema: StructType) -> None:
        """Set a table's schema, creating an empty table if it does not exist."""
        self.folders.setdefault(table, [])
        self.schemas[table] = schema.jsonValue()

    def write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        max_file_rows: int = 0,
    ) -> DataFrame:
        """Append rows to a table and read them back. A partitioned table supports only one write."""
        folder = storage.unique_name(f"{self.number:06d}-{table}")
        writer = rebalance_for_write(df, partition_by).write.option(
            "maxRecordsPerFile", max_file_rows
        )
        writer.parquet(
            storage.join_path(self.root, folder), partitionBy=list(partition_by)
        )
        self._record(table, folder, df.schema)
        return self.read(table, start=-1)

    def write_split(
        self,
        df: DataFrame,
        table: Column,
        columns: Mapping[str, Sequence[str]],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Route each row to the table named by ``table`` in one pass. ``columns`` maps each table to its columns."""
        folder = storage.unique_name(f"{self.number:06d}")
        writer = rebalance_for_write(
            df.withColumn(_TABLE_COLUMN, table), partition_by
        ).write
        writer.parquet(
            storage.join_path(self.root, folder),
            partitionBy=[_TABLE_COLUMN, *partition_by],
        )
        for name, table_columns in columns.items():
            subfolder = f"{folder}/{_TABLE_COLUMN}={name}"
            storage.make_folder(self.spark, storage.join_path(self.root, subfolder))
            self._record(
                name,
                subfolder,
                StructType([df.schema[column] for column in table_columns]),
            )

    def _record(self, table: str, folder: str, schema: StructType) -> None:
        self.declare(table, schema)
        self.folders[table].append(folder)


@dataclass(frozen=True)
class VersionedFolder:
    """A folder with a version history. Supports only one writer at a time."""

    spark: SparkSession
    root: str

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        number = self._count_versions()
        if number == 0:
            return None
        return Version(
            self.spark,
            self.root,
            **json.loads(storage.read_text(self.spark, self._manifest(number))),
        )

    def current(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.root} yet.")
        return version

    @contextmanager
    def replace(self) -> Iterator[Version]:
        """Yield a new, empty version and commit it when the block exits without an error."""
        with self.extend() as version:
            version.folders, version.schemas, version.properties = {}, {}, {}
            yield version

    @contextmanager
    def extend(self) -> Iterator[Version]:
        """Yield a new version that inherits the current version's contents, and commit it on success."""
        version = self.latest() or Version(self.spark, self.root, number=0)
        version.number += 1
        yield version
        manifest = {
            name: getattr(version, name)
            for name in ("number", "folders", "schemas", "properties")
        }
        storage.create_text(
            self.spark, self._manifest(version.number), json.dumps(manifest)
        )

    def unused_paths(self) -> list[str]:
        """List the subfolders the current version does not reference, for a retention job to remove between runs."""
        used = {
            folder.split("/")[0]
            for folders in self.current().folders.values()
            for folder in folders
        }
        unused = set(storage.list_names(self.spark, self.root)) - used - {_MANIFESTS}
        return [storage.join_path(self.root, name) for name in sorted(unused)]

    def _manifest(self, number: int) -> str:
        return storage.join_path(self.root, _MANIFESTS, f"{number:010d}.json")

    def _count_versions(self) -> int:
        """Count the consecutively numbered versions by exponential search, to avoid listing a stream's full history."""

        def is_missing(number: int) -> bool:
            return not storage.exists(self.spark, self._manifest(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
