"""Upsert article and ticket files into their tables without letting stale files overwrite newer rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, bool_or, col, lit, when

from careloom.operators.core.relational import latest_per_key
from careloom.sources.sinks import AppendOnlyTable, UpsertTable, Workspace
from careloom.sources.storage import materialize
from careloom.sources.text_records import parse_articles, parse_tickets


@dataclass(frozen=True)
class DocumentKind:
    """A document type that is stored in a table and updated from files.

    Attributes:
        table: The table name.
        key: The primary key column.
        time: The ordering column. The row with the greatest value is kept, and nulls sort as oldest. Ties prefer
            the existing table row, then the most recently modified file, then the last path in sort order.
        parse: Parses files into table rows, plus ``path``, ``modified_at`` and ``reason``.
    """

    table: str
    key: str
    time: str
    parse: Callable[[DataFrame], DataFrame]

    def from_table(self, table_df: DataFrame) -> DataFrame:
        """Convert existing table rows to merge candidates."""
        return table_df.withColumns(
            {
                "source_path": lit(None).cast("string"),
                "modified_at": lit(None).cast("timestamp_ntz"),
                "was_in_table": lit(True),
            }
        )

    def from_files(self, parsed_df: DataFrame) -> DataFrame:
        """Convert valid parsed files to merge candidates."""
        columns = parsed_df.drop("path", "modified_at", "reason").columns
        return parsed_df.filter(col("reason").isNull()).select(
            *columns,
            col("path").alias("source_path"),
            "modified_at",
            lit(False).alias("was_in_table"),
        )

    def merge(self, candidates: DataFrame) -> DataFrame:
        """Deduplicate the candidates, keeping the latest revision of each document."""
        order_by = [
            self.time,
            col("source_path").isNull(),
            "modified_at",
            "source_path",
        ]
        return latest_per_key(
            candidates, [self.key], order_by, was_in_table=bool_or("was_in_table")
        )

    def changes(
        self, table_df: DataFrame, files: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return the new version of each document that merging ``files`` into ``table_df`` would insert or update.

        Parsed files are cached in the workspace by path and modification time, so later calls parse only new ones.
        """
        parsed_table = AppendOnlyTable(
            workspace.spark,
            workspace.path(f"{self.table}_revisions"),
            ["path", "modified_at"],
        )
        parsed_table.write(self.parse(parsed_table.unseen(files, are_distinct=True)))
        revisions_df = self.from_files(parsed_table.read())
        # Only rows from files are returned, so the table needs to supply just its key and ordering columns.
        matched_df = table_df.select(self.key, self.time).join(
            revisions_df.select(self.key).distinct(), self.key
        )
        latest_df = self.merge(
            revisions_df.unionByName(
                self.from_table(matched_df), allowMissingColumns=True
            )
        )
        return latest_df.filter(col("source_path").isNotNull())


def _parse_article_revisions(files: DataFrame) -> DataFrame:
    """Parse article files with a null embedding: files contain none, and the previous one would be stale."""
    column_overrides = {
        "tags": array_join("tags", ","),
        "embedding": lit(None).cast("array<float>"),
    }
    return parse_articles(files).withColumns(column_overrides).drop("generated_at")


ARTICLE_KIND = DocumentKind(
    "knowledge_base", "article_id", "last_updated", _parse_article_revisions
)
TICKET_KIND = DocumentKind("support_tickets", "ticket_id", "resolved_at", parse_tickets)


class DocumentTable:
    """A persisted copy of a document table, with a quarantine table for files that cannot be merged."""

    def __init__(
        self, kind: DocumentKind, workspace: Workspace, initial_df: DataFrame
    ) -> None:
        """Open the table in ``workspace``, initializing it from ``initial_df`` if it does not exist."""
        self.kind = kind
        self.table = UpsertTable(workspace.folder(kind.table), kind.merge)
        self.quarantine = AppendOnlyTable(
            workspace.spark,
            workspace.path(f"{kind.table}_quarantine"),
            keys=["path", "modified_at"],
        )
        self.table.create_if_absent(kind.from_table(initial_df))

    def merge_files(self, files: DataFrame) -> None:
        """Upsert valid files and quarantine the rest. The operation is idempotent."""
        parsed_df = materialize(self.kind.parse(files))
        self.quarantine.append_if_any(
            parsed_df.select("path", "modified_at", "reason").dropna(subset="reason")
        )
        self.table.upsert(self.kind.from_files(parsed_df))

    def read(self) -> DataFrame:
        """Return the current rows with ``source_path`` and their merge ``outcome`` relative to the initial rows."""
        outcome = (
            when(~col("was_in_table"), "inserted")
            .when(col("source_path").isNull(), "kept")
            .otherwise("updated")
        )
        return (
            self.table.read()
            .withColumn("outcome", outcome)
            .drop("was_in_table", "modified_at")
        )
