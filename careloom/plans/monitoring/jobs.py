"""Jobs that archive the assistant's request log and compute metrics for the operations dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, percentile_approx

from careloom.functions.clock import week_start
from careloom.functions.expressions import size_or_zero
from careloom.operators.monitoring import metrics, sketches
from careloom.operators.monitoring.archive import TraceArchive
from careloom.sources.catalog import namespace_for
from careloom.sources.sinks import Workspace
from careloom.sources.storage import unique_name
from careloom.sources.tables import load_table


def trace_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Incrementally archive new traces by day and return the archive's contents.

    The initial load writes the first half of the log in a separate run, so that a failure does not roll back the
    whole load.
    """
    workspace = Workspace(spark, output_dir)
    traces = load_table(spark, data_dir, "traces")
    archive = TraceArchive(workspace)
    if not archive.table.exists():
        median_trace_id = traces.agg(percentile_approx("trace_id", 0.5)).scalar()
        archive.add(
            traces.filter(col("trace_id") <= median_trace_id), unique_name("run")
        )
    archive.add(traces, unique_name("run"))
    return archive.publish_in(namespace or namespace_for(workspace.root)).select(
        "trace_id",
        "trace_date",
        "app_version",
        "question",
        "prompt",
        "answer",
        "error",
        size_or_zero("retrieved").alias("n_retrieved"),
        concat_ws(",", "retrieved.doc_id").alias("doc_ids"),
    )


def trace_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, users, errors, tokens and latency by day and app version, including totals."""
    return metrics.compute_daily_metrics(load_table(spark, data_dir, "traces"))


def trace_metrics_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and merge them to estimate weekly users and latency.

    Each trace is counted once, even if redelivered in another run, and remains counted after removal from the log.
    """
    daily_summaries = sketches.DailySummaries(Workspace(spark, output_dir))
    daily_summaries.add(load_table(spark, data_dir, "traces"))
    return sketches.merge_summaries(
        daily_summaries.table.read(), week_start("trace_date").alias("week_start")
    )


def frequent_questions(
    spark: SparkSession, data_dir: str, min_percent: float = 0.5
) -> DataFrame:
    """Find the most frequent customer questions, as candidates for help articles and canned answers."""
    return metrics.find_frequent_questions(
        load_table(spark, data_dir, "traces"), min_percent
    )


def trace_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down latency by step and app version to identify bottlenecks."""
    return metrics.compute_step_latency(load_table(spark, data_dir, "traces"))


def trace_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which the assistant's latency was more than twice that of the preceding day."""
    return metrics.detect_hourly_latency_spikes(load_table(spark, data_dir, "traces"))
