"""Score traces with named scorers and aggregate the scores into reports.

A scorer is any numeric or boolean column expression over a trace and its record's ``expected_facts``,
``expected_docs`` and ``guidelines``. To add a metric, add an entry to the scorer mapping passed to the job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct, when

from careloom.functions import scores
from careloom.functions.text import normalize_for_comparison
from careloom.operators.core.relational import compute_once, select_distinct

Scorers = Mapping[str, Column]

LATENCY_THRESHOLD_MS = 3000
# Mean scores within this tolerance count as a tie.
TIE_TOLERANCE = 1e-9


def quality_scorers() -> dict[str, Column]:
    """Return the four built-in answer quality scorers."""
    return {
        "fact_precision": scores.fact_precision("answer", "expected_facts"),
        "groundedness": scores.groundedness("answer", "retrieved"),
        "relevance": scores.relevance("question", "answer"),
        "chunk_relevance": scores.fraction_true(
            scores.passage_relevance("question", "retrieved", "expected_docs")
        ),
    }


def custom_scorers() -> dict[str, Column]:
    """Return the support team's custom scorers: latency, source citation and guideline adherence."""
    return {
        "fast": col("latency_ms") <= LATENCY_THRESHOLD_MS,
        "cites_source": scores.cites_source("answer", "retrieved"),
        "guidelines": scores.guideline_adherence("answer", "guidelines"),
    }


def score_columns(scorers: Scorers) -> list[Column]:
    """Cast each scorer to double and alias it with its name."""
    return [scorer.cast("double").alias(name) for name, scorer in scorers.items()]


def score_traces(
    traces: DataFrame, scorers: Scorers, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``trace_id``, the ``keep`` columns and one column per scorer, deduplicated after dropping the text."""
    scored = compute_once(traces, _scores=struct(*score_columns(scorers)))
    return select_distinct(scored, "trace_id", *keep, "_scores.*")


def unpivot_scores(scored: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot the score columns into ``(metric, score)`` rows."""
    return scored.unpivot(scored.drop(*metrics).columns, None, "metric", "score")


def summarize_scores(pair_scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate ``unpivot_scores`` output by group and metric: row count, non-null score count and mean score."""
    return pair_scores.groupBy(*by, "metric").agg(
        count("*").alias("n_pairs"),
        count("score").alias("n_scored"),
        avg("score").alias("mean_score"),
    )


def compare_versions(
    traces: DataFrame, scorers: Scorers, base: str, candidate: str
) -> DataFrame:
    """Compare two app versions per metric on the questions scored in both, weighting each question equally."""
    version_traces = traces.filter(
        col("app_version").isin(base, candidate) & col("question").isNotNull()
    )
    keyed = version_traces.withColumn(
        "question_key", normalize_for_comparison("question")
    )
    scored = score_traces(keyed, scorers, keep=["question_key", "app_version"])
    question_scores = (
        unpivot_scores(scored, list(scorers))
        .groupBy("metric", "question_key")
        .agg(
            avg(when(col("app_version") == base, col("score"))).alias("base"),
            avg(when(col("app_version") == candidate, col("score"))).alias("candidate"),
        )
        .dropna()
    )
    # Add a placeholder row per metric so it is still reported when the versions have no questions in common.
    all_metrics = traces.sparkSession.tvf.explode(lit(list(scorers))).toDF("metric")
    score_delta = col("candidate") - col("base")
    return (
        question_scores.unionByName(all_metrics, allowMissingColumns=True)
        .groupBy("metric")
        .agg(
            count("question_key").alias("n_questions"),
            avg("base").alias("base_mean"),
            avg("candidate").alias("candidate_mean"),
            (avg("candidate") - avg("base")).alias("mean_change"),
            count_if(score_delta > TIE_TOLERANCE).alias("n_wins"),
            count_if(F.abs(score_delta) <= TIE_TOLERANCE).alias("n_ties"),
            count_if(score_delta < -TIE_TOLERANCE).alias("n_losses"),
        )
    )
