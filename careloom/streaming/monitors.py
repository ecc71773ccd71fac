"""Streaming monitors for the assistant's traces. See ``runner.start`` for ``interval``.

A trace can be redelivered arbitrarily late, so a watermark cannot make these results exact. The table-backed
monitors instead deduplicate against a date-partitioned table, and each batch reads only the partitions it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from careloom.functions.clock import utc_timestamp_to_ntz, to_calendar_date
from careloom.functions.text import normalize_for_comparison
from careloom.operators.core.relational import measured
from careloom.operators.evaluation.datasets import (
    get_latest_expectations,
    join_expectations,
)
from careloom.operators.evaluation.scoring import Scorers, score_columns
from careloom.operators.monitoring import windows
from careloom.operators.monitoring.metrics import request_facts
from careloom.sources.sinks import AppendOnlyTable, UpsertTable, Workspace
from careloom.sources.storage import materialize
from careloom.sources.tables import TRACE_METRICS_SCHEMA, stream_table
from careloom.streaming import runner


class QualityMonitor:
    """Maintains a table with one row of scores per trace."""

    def __init__(self, workspace: Workspace) -> None:
        self.checkpoint = workspace.path("checkpoints", "trace_scores")
        self.table = AppendOnlyTable(
            workspace.spark, workspace.path("trace_scores"), ["trace_id"], "trace_date"
        )

    def follow(
        self,
        traces: DataFrame,
        eval_records: DataFrame,
        scorers: Scorers,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that scores each unscored trace against a startup snapshot of the evaluation records."""
        expectations = materialize(get_latest_expectations(eval_records))
        dated_traces = traces.withColumn("trace_date", to_calendar_date("ts"))
        columns = [
            "trace_id",
            "ts",
            "app_version",
            *score_columns(scorers),
            "trace_date",
        ]

        def write_scores(batch_df: DataFrame, _: int) -> None:
            batch_keys = measured(
                batch_df.select(
                    normalize_for_comparison("question").alias("question_key")
                ).distinct()
            )
            batch_expectations = expectations.join(
                batch_keys, "question_key", "left_semi"
            )
            self.table.write(
                join_expectations(
                    self.table.unseen(batch_df), batch_expectations
                ).select(*columns)
            )

        self.table.declare(
            join_expectations(dated_traces, expectations).select(*columns).schema
        )
        return runner.start(dated_traces, self.checkpoint, write_scores, interval)


class LoadMonitor:
    """Tracks requests, errors, tokens and latency per sliding window and app version, including late traces."""

    def __init__(
        self, workspace: Workspace, length: str = "1 hour", slide: str = "30 minutes"
    ) -> None:
        self.length, self.slide = length, slide
        self.checkpoint = workspace.path("checkpoints", "window_metrics")
        self.requests = AppendOnlyTable(
            workspace.spark, workspace.path("request_facts"), ["trace_id"], "trace_date"
        )
        self.sums = UpsertTable(workspace.folder("window_metrics"), windows.add_sums)

    def follow(self, traces: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that updates the window aggregates from a stream of traces."""
        requests = request_facts(traces).drop("user_id")
        self.sums.declare(self._window_sums(requests).schema)
        return runner.start(requests, self.checkpoint, self._update, interval)

    def read(self) -> DataFrame:
        """Return the dashboard metrics, with one row per window and app version."""
        return windows.to_dashboard_metrics(self.sums.read())

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add previously unseen requests to their window aggregates.

        Each request is stored with its batch ID, so a retried batch can still identify the rows it inserted.
        """
        self.requests.append(
            batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        )
        new_requests = self.requests.read(self.requests.days_of(batch_df)).filter(
            col("batch_id") == batch_id
        )
        self.sums.upsert(self._window_sums(new_requests), batch_id)

    def _window_sums(self, requests: DataFrame) -> DataFrame:
        return windows.aggregate_by_window(
            windows.with_event_time(requests), self.length, self.slide
        )


class TraceLatenessFilter:
    """Filters traces ahead of a watermark, which would silently drop late ones and jump forward on clock skew.

    Each new trace is either admitted or written to ``quarantine`` as ``no_time``, ``in_future`` or ``too_late``.
    """

    def __init__(
        self, workspace: Workspace, lateness: str, clock_skew: str = "10 minutes"
    ) -> None:
        self.lateness = lateness
        self.clock_skew = clock_skew
        self.checkpoint = workspace.path("checkpoints", "timely_traces")
        self.admitted = AppendOnlyTable(
            workspace.spark, workspace.path("timely_traces"), ["trace_id"], "trace_date"
        )
        self.quarantine = AppendOnlyTable(
            workspace.spark, workspace.path("timely_traces_quarantine"), ["trace_id"]
        )

    def follow(self, traces: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that routes each new trace to the admitted or quarantine table."""
        dated_traces = traces.withColumn("trace_date", to_calendar_date("ts"))
        self.admitted.declare(dated_traces.schema)
        return runner.start(dated_traces, self.checkpoint, self._sort, interval)

    def stream(self) -> DataFrame:
        """Stream the admitted traces. Each batch reads all pending files, so no trace falls behind the watermark."""
        return stream_table(
            self.admitted.spark,
            self.admitted.path,
            TRACE_METRICS_SCHEMA,
            files_per_batch=2**31 - 1,
        )

    def _sort(self, batch_df: DataFrame, _: int) -> None:
        max_event_time = (
            self.admitted.read(self.admitted.days()[-1:]).agg(F.max("ts")).scalar()
        )
        lateness, clock_skew = (
            lit(length).cast("interval") for length in (self.lateness, self.clock_skew)
        )
        reason = (
            when(isnull("ts"), "no_time")
            .when(
                col("ts") > utc_timestamp_to_ntz(current_timestamp()) + clock_skew,
                "in_future",
            )
            .when(col("ts") <= max_event_time - lateness, "too_late")
        )
        classified_df = materialize(
            self.admitted.unseen(batch_df).withColumn("reason", reason)
        )
        self.quarantine.append_if_any(classified_df.dropna(subset="reason"))
        self.admitted.write(classified_df.filter(isnull("reason")).drop("reason"))


def live_metrics(
    traces: DataFrame,
    length: str = "1 hour",
    slide: str = "30 minutes",
    lateness: str = "1 day",
) -> DataFrame:
    """Compute the ``LoadMonitor`` metrics as a stream for any sink, using Spark's state store instead of tables.

    State is bounded by a watermark, so a trace more than ``lateness`` behind the latest event time may be dropped;
    ``TraceLatenessFilter`` records those. In append mode a window is emitted once, after the watermark passes its end.
    """
    requests = windows.with_event_time(request_facts(traces)).withWatermark(
        "instant", lateness
    )
    return windows.to_dashboard_metrics(
        windows.aggregate_by_window(
            requests.dropDuplicates(["trace_id", "instant"]), length, slide
        )
    )
