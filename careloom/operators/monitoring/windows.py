"""Sliding-window load and latency metrics, stored as partial aggregates so late traces can be merged in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide, window

from careloom.functions.clock import ntz_to_utc_timestamp, utc_timestamp_to_ntz
from careloom.operators.monitoring.metrics import request_count_aggregates

_WINDOW_KEY = ("window_start", "app_version")
_COUNTS = ("n_requests", "n_errors", "n_tokens")


def with_event_time(requests: DataFrame) -> DataFrame:
    """Add ``instant``, the event-time column for windows and watermarks, to ``request_facts`` rows."""
    return requests.withColumn("instant", ntz_to_utc_timestamp("ts"))


def aggregate_by_window(
    requests: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    """Aggregate already deduplicated ``with_event_time`` rows by window and app version, in batch or streaming."""
    sums = requests.groupBy(
        window("instant", window_duration, slide_duration), "app_version"
    ).agg(
        *request_count_aggregates(),
        count("latency_ms").alias("n_latencies"),
        F.sum("latency_ms").alias("total_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )
    return sums.select(
        utc_timestamp_to_ntz("window.start").alias("window_start"), *sums.columns[1:]
    )


def add_sums(sums: DataFrame) -> DataFrame:
    """Merge partial aggregates from ``aggregate_by_window`` into one row per window and app version."""
    totals = (
        F.sum(name).alias(name)
        for name in (*_COUNTS, "n_latencies", "total_latency_ms")
    )
    return sums.groupBy(*_WINDOW_KEY).agg(
        *totals, F.max("max_latency_ms").alias("max_latency_ms")
    )


def to_dashboard_metrics(sums: DataFrame) -> DataFrame:
    """Convert the output of ``aggregate_by_window`` to dashboard metrics, including mean latency."""
    mean_latency = try_divide("total_latency_ms", "n_latencies")
    return sums.select(
        *_WINDOW_KEY, *_COUNTS, mean_latency.alias("mean_latency_ms"), "max_latency_ms"
    )
