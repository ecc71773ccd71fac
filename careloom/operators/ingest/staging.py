"""Managed file collections.

A collection is a table keyed by relative path that holds each file's bytes. Downstream jobs read a few large
Parquet files instead of millions of small files, and arbitrary file names and empty files are preserved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, substring_index

from careloom.functions.text import sha256
from careloom.operators.core.relational import latest_per_key
from careloom.sources.sinks import UpsertTable
from careloom.sources.versioned import VersionedFolder


def _get_latest_deliveries(copies: DataFrame) -> DataFrame:
    return latest_per_key(copies, ["rel_path"], ["delivery"])


@dataclass(frozen=True)
class Volume:
    """A managed file collection."""

    folder: VersionedFolder

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(self.folder, _get_latest_deliveries)

    def stage(self, files: DataFrame) -> None:
        """Upsert files by path, creating the collection if needed. Files with unchanged content are skipped."""
        latest_version = self.folder.latest()
        incoming_df = files.select(
            col("path").alias("rel_path"),
            substring_index("path", "/", -1).alias("file_name"),
            length("content").cast("bigint").alias("n_bytes"),
            sha256("content").alias("sha256"),
            "modified_at",
            "content",
            lit(0 if latest_version is None else latest_version.number).alias(
                "delivery"
            ),
        )
        if latest_version is None:
            self._table.create_if_absent(incoming_df)
        else:
            changed_df = incoming_df.join(
                self.read(), ["rel_path", "sha256"], "left_anti"
            )
            self._table.upsert(changed_df.select(*incoming_df.columns))

    def read(self) -> DataFrame:
        """Return one row per stored file."""
        return self._table.read().drop("delivery")
