"""Retrieval metrics that compare search results with the expected documents in evaluation records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    avg,
    col,
    collect_set,
    count,
    lit,
    zeroifnull,
)

from careloom.operators.core.relational import select_distinct
from careloom.operators.evaluation.datasets import with_expectations, with_question_key


def build_retrieval_cases(records: DataFrame) -> DataFrame:
    """Return ``(record_id, dataset, question, expected)`` for each record with a question and expected documents."""
    valid_records = with_expectations(with_question_key(records)).filter(
        col("question_key").isNotNull() & (array_size("expected_docs") > 0)
    )
    question = col("question_key").alias("question")
    expected = array_distinct("expected_docs").alias("expected")
    return select_distinct(valid_records, "record_id", "dataset", question, expected)


def compute_retrieval_metrics(cases: DataFrame, hits: DataFrame) -> DataFrame:
    """Compute recall and reciprocal rank per case. ``hits`` holds the ranked ``doc_id`` results for those cases."""
    hit_stats = (
        hits.filter(array_contains("expected", col("doc_id")))
        .groupBy("record_id")
        .agg(
            array_size(collect_set("doc_id")).alias("n_found"),
            F.min("rank").alias("first_rank"),
        )
    )
    n_expected = array_size("expected")
    n_found = zeroifnull("n_found")
    return cases.join(hit_stats, "record_id", "left").select(
        "record_id",
        "dataset",
        n_expected.alias("n_expected"),
        n_found.alias("n_found"),
        (n_found / n_expected).alias("recall"),
        zeroifnull(1 / col("first_rank")).alias("reciprocal_rank"),
    )


def summarize_by_dataset(case_metrics: DataFrame, method: str) -> DataFrame:
    """Aggregate ``compute_retrieval_metrics`` output by dataset for one search method."""
    return case_metrics.groupBy("dataset", lit(method).alias("method")).agg(
        count("*").alias("n_records"),
        avg("recall").alias("mean_recall"),
        avg("reciprocal_rank").alias("mean_reciprocal_rank"),
    )
