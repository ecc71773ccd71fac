"""Curate new evaluation records from chat logs and positively rated production traces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_last,
    col,
    count,
    lit,
    md5,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
)

from careloom.functions.text import normalize_for_comparison, has_text, sentences
from careloom.operators.core.ordered import SlicedWindow
from careloom.operators.core.relational import (
    latest_per_key,
    top_per_key,
    select_distinct,
)
from careloom.operators.evaluation.datasets import with_question_key
from careloom.operators.evaluation.feedback import compute_consensus

# Each conversation is partitioned into slices of 2 ** 16 turn numbers.
_TURN_SLICE_BITS = 16


def extract_question_answer_pairs(conversations: DataFrame) -> DataFrame:
    """Pair user turns with the assistant turn that immediately follows, deduplicated by question."""
    valid_turns = conversations.filter(col("turn").isNotNull())
    unique_turns = top_per_key(
        valid_turns,
        ["conv_id", "turn"],
        [asc_nulls_last("role"), asc_nulls_last("text")],
        1,
    )
    messages = unique_turns.select(
        "conv_id",
        "turn",
        when((col("role") == "user") & has_text("text"), col("text")).alias("question"),
        when((col("role") == "assistant") & has_text("text"), col("text")).alias(
            "reply"
        ),
    )
    window = SlicedWindow.by_value(
        messages, ["conv_id"], ["turn"], shiftright("turn", _TURN_SLICE_BITS)
    )
    pairs = (
        window.scan(next_values={"answer": col("reply")})
        .dropna(subset=["question", "answer"])
        .select(
            "conv_id",
            "turn",
            "question",
            "answer",
            md5(normalize_for_comparison("question")).alias("question_md5"),
        )
    )
    return top_per_key(pairs, ["question_md5"], ["conv_id", "turn"], 1).drop("rank")


def find_uncovered_good_answers(
    traces: DataFrame, feedback: DataFrame, records: DataFrame
) -> DataFrame:
    """For each question missing from ``records``, return the latest trace rated good and the count of such traces."""
    answered_traces = select_distinct(
        traces.filter(
            col("error").isNull() & has_text("question") & has_text("answer")
        ),
        "trace_id",
        "ts",
        "question",
        col("answer").alias("expected_answer"),
        sort_array(array_distinct(array_compact("retrieved.doc_id"))).alias(
            "expected_docs"
        ),
    )
    good_traces = answered_traces.join(
        compute_consensus(feedback).filter(col("label") == "good"),
        "trace_id",
        "left_semi",
    )
    latest_traces = latest_per_key(
        good_traces.withColumn("question_key", normalize_for_comparison("question")),
        ["question_key"],
        ["ts", "trace_id"],
        n_traces=count("*"),
    )
    return latest_traces.join(
        with_question_key(records).select("question_key").distinct(),
        "question_key",
        "left_anti",
    )


def to_dataset_records(answers: DataFrame, dataset: str, version: int) -> DataFrame:
    """Convert ``find_uncovered_good_answers`` output to versioned dataset records with a ``source_trace_id``."""
    expectations = struct(
        "expected_answer",
        sentences("expected_answer").alias("expected_facts"),
        "expected_docs",
    )
    return answers.select(
        col("trace_id").alias("record_id"),
        lit(dataset).alias("dataset"),
        lit(version).alias("version"),
        to_json(struct("question")).alias("inputs"),
        to_json(expectations).alias("expectations"),
        array().cast("array<struct<kind: string, phrase: string>>").alias("guidelines"),
        lit(["from trace"]).alias("tags"),
        col("ts").alias("updated_at"),
        col("trace_id").alias("source_trace_id"),
    )
