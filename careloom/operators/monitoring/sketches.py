"""Bounded-size daily sketches that can be merged into metrics for any longer period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
)

from careloom.operators.monitoring.metrics import request_facts
from careloom.sources.sinks import AppendOnlyTable, UpsertTable, Workspace

# 2 ** 14 HyperLogLog registers estimate distinct users with a standard error of 0.8%.
USER_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error of about 0.3%.
LATENCY_SKETCH_SIZE = 1000
PERCENTILES = (50, 95, 99)


class DailySummaries:
    """A table with one row per day, holding the request count and sketches of users and latencies.

    A day's traces may arrive in any number of overlapping batches. ``counted`` deduplicates them and stores new
    traces with their run number, so the next run can complete an interrupted one.
    """

    def __init__(self, workspace: Workspace) -> None:
        self.counted = AppendOnlyTable(
            workspace.spark,
            workspace.path("counted_traces"),
            ["trace_id"],
            "trace_date",
        )
        self.table = UpsertTable(
            workspace.folder("daily_summaries"),
            lambda summaries: _merge_sketches(summaries, col("trace_date")),
        )

    def add(self, traces: DataFrame) -> None:
        """Merge traces into the daily summaries, skipping those seen in earlier batches."""
        run_number = self.table.last_batch() + 1
        requests = request_facts(traces).select(
            "trace_id", "trace_date", "user_id", "latency_ms"
        )
        self.counted.append(requests.withColumn("run", lit(run_number)))
        summaries = (
            self.counted.read()
            .filter(col("run") == run_number)
            .groupBy("trace_date")
            .agg(
                count("*").alias("n_requests"),
                hll_sketch_agg("user_id", USER_SKETCH_BITS).alias("users"),
                kll_sketch_agg_bigint("latency_ms", LATENCY_SKETCH_SIZE).alias(
                    "latencies"
                ),
            )
        )
        self.table.upsert(summaries, run_number)


def _merge_sketches(summaries: DataFrame, period: Column) -> DataFrame:
    return summaries.groupBy(period).agg(
        F.sum("n_requests").alias("n_requests"),
        hll_union_agg("users").alias("users"),
        kll_merge_agg_bigint("latencies", LATENCY_SKETCH_SIZE).alias("latencies"),
    )


def merge_summaries(summaries: DataFrame, period: Column) -> DataFrame:
    """Roll up daily summaries by ``period`` into request counts and estimates of users and latency percentiles."""
    merged = (
        _merge_sketches(summaries, period)
        .withColumn("n_users", hll_sketch_estimate("users"))
        .drop("users")
    )
    has_latencies = kll_sketch_get_n_bigint("latencies") > 0
    estimates = {
        f"p{percentile}_ms": when(
            has_latencies,
            kll_sketch_get_quantile_bigint("latencies", lit(percentile / 100)),
        )
        for percentile in PERCENTILES
    }
    return merged.withColumns(
        {name: value.cast("double") for name, value in estimates.items()}
    ).drop("latencies")
