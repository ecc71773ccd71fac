"""Dashboard metrics over the request log. Each query prunes to the columns it needs before deduplicating."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    inline,
    lit,
    percentile,
    row_number,
    sequence,
    struct,
    timestamp_add,
    try_divide,
    when,
)

from careloom.functions.clock import to_calendar_date, floor_minutes
from careloom.functions.text import normalize_for_comparison, has_text
from careloom.operators.core.relational import select_distinct


def request_count_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``n_requests``, ``n_errors`` and ``n_tokens``."""
    return [
        count("*").alias("n_requests"),
        count_if("failed").alias("n_errors"),
        coalesce(F.sum("tokens"), lit(0)).alias("n_tokens"),
    ]


def request_facts(traces: DataFrame) -> DataFrame:
    """Select the dimensions and measures of traces with a timestamp, omitting text. Does not deduplicate."""
    return traces.filter(col("ts").isNotNull()).select(
        "trace_id",
        "ts",
        "app_version",
        "user_id",
        "latency_ms",
        "tokens",
        col("error").isNotNull().alias("failed"),
        to_calendar_date("ts").alias("trace_date"),
    )


def compute_daily_metrics(traces: DataFrame) -> DataFrame:
    """Compute request, user, error and token counts and exact latency percentiles.

    Results have three grains: day and version, day, and grand total. Percentiles are computed from a histogram of
    integer milliseconds, so even the grand total buffers only one value per distinct latency.
    """
    requests = request_facts(traces).drop("ts").distinct()
    day = col("trace_date")
    version = col("app_version")
    grain = (
        when(grouping(day) == 1, "total")
        .when(grouping(version) == 1, "day")
        .otherwise("day_version")
    )
    # A struct join key lets groups match even when their day or version is null.
    group_key = struct(grain.alias("grain"), day, version)

    def aggregate_by_grain(detail_column: str, *measures: Column) -> DataFrame:
        grouping_sets = [
            [day, version, detail_column],
            [day, detail_column],
            [detail_column],
        ]
        return requests.groupingSets(grouping_sets, day, version, detail_column).agg(
            group_key.alias("group"), *measures
        )

    totals = (
        aggregate_by_grain("user_id", *request_count_aggregates())
        .groupBy("group")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            count("user_id").alias("n_users"),
            F.sum("n_errors").alias("n_errors"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    percentiles = (
        aggregate_by_grain("latency_ms", count("*").alias("n"))
        .groupBy("group")
        .agg(percentile("latency_ms", [0.5, 0.95], col("n")).alias("ms"))
    )
    return totals.join(percentiles, "group").select(
        "group.*",
        *totals.columns[1:],
        col("ms")[0].alias("p50_ms"),
        col("ms")[1].alias("p95_ms"),
    )


def find_frequent_questions(traces: DataFrame, min_percent: float = 0.5) -> DataFrame:
    """Return the questions that account for at least ``min_percent`` of all questions asked, with exact counts."""
    questions = select_distinct(
        traces.filter(has_text("question")),
        "trace_id",
        normalize_for_comparison("question").alias("question_key"),
    )
    counts = questions.groupBy("question_key").agg(count("*").alias("n_asked"))
    return counts.filter(
        col("n_asked") * 100 >= counts.agg(F.sum("n_asked")).scalar() * min_percent
    )


def compute_step_latency(traces: DataFrame) -> DataFrame:
    """Compute latency per app version and pipeline step, and how often each step is the slowest in its trace."""
    per_trace = (
        select_distinct(traces, "trace_id", "app_version", "spans")
        .select("trace_id", "app_version", inline("spans"))
        .dropna(subset=["step", "duration_ms"])
        .groupBy("trace_id", "app_version", "step")
        .agg(F.sum("duration_ms").alias("ms"))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("trace_id").orderBy(desc("ms"), "step")
            ),
        )
    )
    per_step = per_trace.groupBy("app_version", "step").agg(
        count("*").alias("n_traces"),
        F.sum("ms").alias("total_ms"),
        F.max("ms").alias("max_ms"),
        count_if(col("place") == 1).alias("n_slowest"),
    )
    time_share = try_divide(
        "total_ms", F.sum("total_ms").over(Window.partitionBy("app_version"))
    )
    return per_step.select(
        *per_step.columns[:-1], time_share.alias("time_share"), "n_slowest"
    )


def detect_hourly_latency_spikes(
    traces: DataFrame, baseline_hours: int = 24, factor: float = 2.0
) -> DataFrame:
    """Compute hourly mean latency and a trailing baseline, flagging hours above ``factor`` times the baseline."""
    timed_requests = request_facts(traces).filter(col("latency_ms").isNotNull())
    hourly_totals = (
        select_distinct(
            timed_requests,
            "trace_id",
            floor_minutes("ts", 60).alias("hour_start"),
            "latency_ms",
            "failed",
        )
        .groupBy("hour_start")
        .agg(
            count("*").alias("n"),
            count_if("failed").alias("errors"),
            F.sum("latency_ms").alias("ms"),
        )
    )
    # Fan out each hour's totals to the hours whose baseline includes it, avoiding an unpartitioned window.
    exploded = hourly_totals.withColumn(
        "ahead", explode(sequence(lit(0), lit(baseline_hours)))
    )

    def sum_current_hour(measure: str) -> Column:
        return F.sum(when(col("ahead") == 0, col(measure)))

    def sum_baseline(measure: str) -> Column:
        return F.sum(when(col("ahead") > 0, col(measure)))

    return (
        exploded.groupBy(
            timestamp_add("HOUR", "ahead", "hour_start").alias("hour_start")
        )
        .agg(
            sum_current_hour("n").alias("n_requests"),
            sum_current_hour("errors").alias("n_errors"),
            (sum_current_hour("ms") / sum_current_hour("n")).alias("mean_latency_ms"),
            (sum_baseline("ms") / sum_baseline("n")).alias("baseline_ms"),
        )
        .filter(col("n_requests").isNotNull())
        .withColumn(
            "is_anomaly",
            coalesce(col("mean_latency_ms") > factor * col("baseline_ms"), lit(False)),
        )
    )
