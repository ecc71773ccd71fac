"""Streaming jobs. Each run resumes from its checkpoint in ``output_dir``, processes new data and returns the table.

Jobs stream files from ``landing_dir``. If it is not given, they run a one-time backfill from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careloom.operators.evaluation.scoring import Scorers, quality_scorers
from careloom.operators.models.call_log import PARSER
from careloom.plans.inputs import load_replies
from careloom.sources.files import INVOICES, TICKETS, is_in_collection
from careloom.sources.folders import LandingFolder
from careloom.sources.sinks import Workspace
from careloom.sources.tables import (
    SCHEMAS,
    TRACE_METRICS_SCHEMA,
    load_table,
    stream_table,
    table_path,
)
from careloom.streaming.monitors import (
    LoadMonitor,
    QualityMonitor,
    TraceLatenessFilter,
    live_metrics,
)
from careloom.streaming.runner import replay_as_stream
from careloom.streaming.upserts import (
    CurrentTickets,
    InvoiceRegister,
    LatestInteractions,
)


def _read_table_stream(
    data_dir: str,
    table: str,
    workspace: Workspace,
    landing_dir: str | None,
    figures_only: bool = False,
    batches: int = 3,
) -> DataFrame:
    name, schema = (
        (f"{table}_figures", TRACE_METRICS_SCHEMA)
        if figures_only
        else (table, SCHEMAS[table])
    )
    if landing_dir is not None:
        return stream_table(workspace.spark, landing_dir, schema)
    return replay_as_stream(
        workspace, name, table_path(data_dir, table), schema, batches=batches
    )


def _read_file_stream(
    data_dir: str, collection: str, workspace: Workspace, landing_dir: str | None
) -> DataFrame:
    if landing_dir is not None:
        landing = LandingFolder(
            workspace.spark, landing_dir, workspace.path(f"{collection}_inbox")
        )
        landing.collect_arrivals()
        return landing.stream(prefix=f"{collection}/")
    path = table_path(data_dir, "data_files")
    schema = SCHEMAS["data_files"]
    return replay_as_stream(
        workspace,
        f"{collection}_files",
        path,
        schema,
        where=is_in_collection(collection),
    )


def stream_latest_interaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Upsert each customer's latest interaction from the stream of service interactions."""
    workspace = Workspace(spark, output_dir)
    latest = LatestInteractions(workspace)
    latest.follow(
        _read_table_stream(data_dir, "cust_service_data", workspace, landing_dir)
    ).awaitTermination()
    return latest.table.read()


def stream_ticket_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Upsert incoming ticket files into a stored copy of the ticket table. Files may arrive out of order."""
    workspace = Workspace(spark, output_dir)
    tickets = CurrentTickets(workspace, load_table(spark, data_dir, "support_tickets"))
    tickets.follow(
        _read_file_stream(data_dir, TICKETS, workspace, landing_dir)
    ).awaitTermination()
    return tickets.table.read().select(
        "ticket_id", "status", "resolved_at", "description", "resolution", "source_path"
    )


def stream_invoice_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Parse each incoming invoice file once and upsert it into a typed invoice register."""
    workspace = Workspace(spark, output_dir)
    register = InvoiceRegister(workspace)
    files = _read_file_stream(data_dir, INVOICES, workspace, landing_dir)
    register.follow(files, load_replies(spark, data_dir, PARSER)).awaitTermination()
    return register.table.read().drop("modified_at")


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    scorers: Scorers | None = None,
) -> DataFrame:
    """Score each incoming trace exactly once, using the four quality metrics by default."""
    workspace = Workspace(spark, output_dir)
    monitor = QualityMonitor(workspace)
    traces = _read_table_stream(data_dir, "traces", workspace, landing_dir)
    monitor.follow(
        traces,
        load_table(spark, data_dir, "eval_records"),
        scorers or quality_scorers(),
    ).awaitTermination()
    return monitor.table.read().drop("trace_date")


def stream_trace_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Update request, error, token and latency metrics over sliding windows per app version."""
    workspace = Workspace(spark, output_dir)
    monitor = LoadMonitor(workspace)
    monitor.follow(
        _read_table_stream(
            data_dir, "traces", workspace, landing_dir, figures_only=True
        )
    ).awaitTermination()
    return monitor.read()


def stream_closed_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    lateness: str = "5 days",
) -> DataFrame:
    """Append each window's final metrics once ``lateness`` has elapsed, for consumers that cannot handle updates.

    Traces that arrive too late or have a future or null timestamp are written to ``timely_traces_quarantine``.
    Backfills replay stored rows as a single batch because they are not in event-time order.
    """
    workspace = Workspace(spark, output_dir)
    traces = _read_table_stream(
        data_dir, "traces", workspace, landing_dir, figures_only=True, batches=1
    )
    lateness_filter = TraceLatenessFilter(workspace, lateness)
    lateness_filter.follow(traces).awaitTermination()
    window_metrics = live_metrics(lateness_filter.stream(), lateness=lateness)
    path = workspace.path("closed_windows")
    checkpoint = workspace.path("checkpoints", "closed_windows")
    query = window_metrics.writeStream.trigger(availableNow=True).start(
        path, "parquet", checkpointLocation=checkpoint
    )
    query.awaitTermination()
    return spark.read.schema(window_metrics.schema).parquet(path)
