"""Sinks for job output, with overwrite, idempotent append and upsert semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from careloom.sources import storage
from careloom.sources.versioned import Version, VersionedFolder, rebalance_for_write

ROWS = "rows"
QUARANTINE = "quarantine"
UPSERTS = "upserts"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Workspace:
    """The root directory for a job's tables. Defaults to a new scratch path under the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or storage.new_scratch_path(spark)

    def path(self, *names: str) -> str:
        """Build a path under the workspace root."""
        return storage.join_path(self.root, *names)

    def folder(self, name: str) -> VersionedFolder:
        """Return the ``VersionedFolder`` with the given name."""
        return VersionedFolder(self.spark, self.path(name))

    def read(self, name: str, table: str = ROWS) -> DataFrame:
        """Read the latest published version of ``name``. Pass ``QUARANTINE`` to read its rejected rows."""
        version = self.folder(name).current()
        if UPSERTS in version.folders:
            raise ValueError(
                f"{name} holds unmerged changes; read it through the UpsertTable that writes it."
            )
        return version.read(table)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame over the written data."""
        with self.folder(name).replace() as version:
            return version.write(ROWS, df, partition_by)

    def publish_parsed(
        self, name: str, parsed_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with the valid rows (null ``reason``) and its quarantine with the rejected rows."""
        columns = {
            ROWS: parsed_df.drop("reason").columns,
            QUARANTINE: ["path", "reason"],
        }
        with self.folder(name).replace() as version:
            destination = when(col("reason").isNull(), ROWS).otherwise(QUARANTINE)
            version.write_split(parsed_df, destination, columns, partition_by)
        return version.read(ROWS)


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only Parquet table that stores one row per key.

    Batches are deduplicated against the stored rows, so they can be replayed at any time, even after a
    partial write. If ``day_column`` is set, the table is partitioned by that date and only the partitions a
    batch touches are scanned, so a key must have the same date in every batch.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    day_column: str | None = None

    @property
    def _schema_path(self) -> str:
        return storage.join_path(self.path, "_schema.ddl")

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return storage.exists(self.spark, self._schema_path)

    def declare(self, schema: StructType) -> None:
        """Save the schema if the table is new, so that it can be read while still empty."""
        if not self.exists():
            storage.create_text(
                self.spark, self._schema_path, schema.toNullable().toDDL()
            )

    def schema(self) -> StructType:
        """Return the schema that the table was created with."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been stored in {self.path} yet.")
        return StructType.fromDDL(storage.read_text(self.spark, self._schema_path))

    def read(self, days: Sequence[date | None] | None = None) -> DataFrame:
        """Read the full table, or only the given date partitions without listing files in the others."""
        schema, paths = self.schema(), [self.path]
        if days is not None:
            requested_partitions = {
                f"{self.day_column}={day or _NULL_PARTITION}" for day in days
            }
            existing_partitions = requested_partitions.intersection(
                storage.list_names(self.spark, self.path)
            )
            paths = [
                storage.join_path(self.path, name)
                for name in sorted(existing_partitions)
            ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def days(self) -> list[date]:
        """Return the table's non-null partition dates in ascending order."""
        names = (
            name.removeprefix(f"{self.day_column}=")
            for name in storage.list_names(self.spark, self.path)
        )
        return sorted(date.fromisoformat(name) for name in names if name[0].isdigit())

    def days_of(self, df: DataFrame) -> list[date | None]:
        """Return a batch's distinct partition dates. Dates have low cardinality, so collecting them is safe."""
        return [row[0] for row in df.select(self.day_column).distinct().collect()]

    def unseen(self, df: DataFrame, are_distinct: bool = False) -> DataFrame:
        """Return one row per key not yet stored. Set ``are_distinct`` to skip a shuffle if keys are already unique."""
        deduplicated_df = df if are_distinct else df.dropDuplicates(list(self.keys))
        if not self.exists():
            return deduplicated_df
        existing_df = self.read(self.days_of(df) if self.day_column else None)
        return deduplicated_df.join(existing_df, list(self.keys), "left_anti").select(
            *df.columns
        )

    def append(self, df: DataFrame, n_partitions: int | None = None) -> None:
        """Deduplicate a batch and append the rows whose keys are not yet stored."""
        self.write(self.unseen(df), n_partitions)

    def append_if_any(self, df: DataFrame) -> None:
        """Append only non-empty batches to avoid empty files. Use for inputs that are cheap to read and often empty."""
        self.declare(df.schema)
        if not df.isEmpty():
            self.append(df)

    def write(self, df: DataFrame, n_partitions: int | None = None) -> None:
        """Append rows derived from the output of ``unseen``, without deduplicating them again.

        Rows are rebalanced by date, or repartitioned by key if ``n_partitions`` is set (for large single-day batches).
        """
        self.declare(df.schema)
        if set(df.columns) != set(self.schema().names):
            raise ValueError(
                f"{self.path} has the columns {self.schema().names}, not {df.columns}."
            )
        part_cols = [self.day_column] if self.day_column else []
        out_df = (
            rebalance_for_write(df, part_cols)
            if n_partitions is None
            else df.repartition(n_partitions, *self.keys)
        )
        out_df.write.parquet(self.path, mode="append", partitionBy=part_cols)


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table whose upserts write only the changed rows.

    ``merge`` reduces any number of rows per key to one row with the same schema, and must be commutative and
    associative. Readers apply it across the stored directories; once there are more than ``max_folders``,
    all but the first are compacted into one.
    """

    folder: VersionedFolder
    merge: Callable[[DataFrame], DataFrame]
    max_folders: int = 12

    def create_if_absent(self, df: DataFrame) -> None:
        """Create the table if it does not exist. ``df`` must already have one row per key."""
        if self.folder.latest() is None:
            with self.folder.replace() as version:
                version.write(UPSERTS, df)

    def declare(self, schema: StructType) -> None:
        """Save the schema if the table is new, so that it can be read before the first upsert."""
        if self.folder.latest() is None:
            with self.folder.replace() as version:
                version.declare(UPSERTS, schema)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows. Streaming callers pass ``batch_id`` so that a replayed micro-batch is not applied twice."""
        if batch_id is not None and self._has_applied(batch_id):
            return
        with self.folder.extend() as version:
            version.write(UPSERTS, self.merge(df))
            if batch_id is not None:
                version.properties["batch_id"] = batch_id
            if len(version.folders[UPSERTS]) > self.max_folders:
                self._merge_folders(version, start=1)

    def read(self) -> DataFrame:
        """Read the current version, merged to one row per key."""
        version = self.folder.current()
        df = version.read(UPSERTS)
        return self.merge(df) if len(version.folders[UPSERTS]) > 1 else df

    def last_batch(self) -> int:
        """Return the last committed ``batch_id``, or -1 if there is none."""
        version = self.folder.latest()
        return version.properties.get("batch_id", -1) if version else -1

    def compact(self) -> None:
        """Compact the table into a single directory so that reads need no shuffle."""
        with self.folder.extend() as version:
            self._merge_folders(version, start=0)

    def _has_applied(self, batch_id: int) -> bool:
        last_batch_id = self.last_batch()
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.folder.root} is ahead of the stream's checkpoint, which must have been replaced."
            )
        return batch_id == last_batch_id

    def _merge_folders(self, version: Version, start: int) -> None:
        merged_df = self.merge(version.read(UPSERTS, start))
        version.folders[UPSERTS] = version.folders[UPSERTS][:start]
        version.write(UPSERTS, merged_df)
