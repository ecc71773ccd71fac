"""The trace archive, partitioned by date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from careloom.functions.clock import to_calendar_date
from careloom.sources.catalog import attach_table, ensure_namespace, table_location
from careloom.sources.sinks import AppendOnlyTable, Workspace
from careloom.sources.storage import qualified_path

# Archive tables for the live assistant's traces and for traces of answers generated by this library.
ARCHIVE_TABLE = "trace_archive"
ANSWER_TRACES = "answer_traces"


class TraceArchive:
    """Stores each trace exactly once, even with late-arriving or duplicate deliveries."""

    def __init__(self, workspace: Workspace, name: str = ARCHIVE_TABLE) -> None:
        self.workspace, self.name = workspace, name
        self.table = AppendOnlyTable(
            workspace.spark, workspace.path(name), ["trace_id"], "trace_date"
        )

    def add(self, traces: DataFrame, run_id: str, tasks: int | None = None) -> None:
        """Append new traces with all their columns, tagged with ``run_id``. ``tasks`` sets the write parallelism."""
        self.table.append(
            traces.withColumns(
                {"run_id": lit(run_id), "trace_date": to_calendar_date("ts")}
            ),
            tasks,
        )

    def publish_in(self, namespace: str) -> DataFrame:
        """Register the archive and all its date partitions as a catalog table in ``namespace``, and return it."""
        spark = self.workspace.spark
        schema = self.table.read().schema.toDDL()
        ensure_namespace(spark, namespace, self.workspace.path("tables"))
        table = attach_table(
            spark, namespace, self.name, self.table.path, schema, self.table.day_column
        )
        location = table_location(spark, namespace, self.name)
        if location != qualified_path(spark, self.table.path):
            raise ValueError(
                f"{namespace} already has another trace archive, at {location}."
            )
        return table
