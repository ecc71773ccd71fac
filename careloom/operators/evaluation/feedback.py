"""Aggregation and reporting of user and expert feedback on answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    bool_or,
    col,
    count,
    count_if,
    desc,
    element_at,
    lit,
    max_by,
    posexplode,
    struct,
    try_divide,
    when,
)

from careloom.functions.scores import groundedness
from careloom.functions.text import normalize_for_comparison
from careloom.operators.core.relational import measured, top_per_key, select_distinct
from careloom.operators.evaluation.scoring import score_traces

# Sorted alphabetically; this order breaks ties in the majority vote.
LABELS = ["bad", "good", "unsure"]
EXPERT, USER = "expert", "user"
PASS_THRESHOLD = 0.6


def compute_consensus(feedback: DataFrame) -> DataFrame:
    """Return the majority ``label``, ``decided_by``, ``n_votes`` and ``agreement`` for each trace with votes.

    Counts each reviewer's latest vote and all anonymous votes. Expert votes override user votes.
    """
    label_position = array_position(lit(LABELS), normalize_for_comparison("label"))
    anonymous_vote_id = when(col("reviewer_id").isNull(), col("feedback_id"))
    votes = (
        feedback.filter(col("reviewer_role").isin(EXPERT, USER) & (label_position > 0))
        .groupBy(
            "trace_id",
            (col("reviewer_role") == EXPERT).alias("by_expert"),
            "reviewer_id",
            anonymous_vote_id,
        )
        .agg(
            max_by(label_position, struct("created_at", "feedback_id")).alias("choice")
        )
    )

    def count_votes(condition: Column) -> Column:
        return array(
            *(
                count_if(condition & (col("choice") == pos))
                for pos, _ in enumerate(LABELS, start=1)
            )
        )

    is_expert = col("by_expert")
    vote_counts = votes.groupBy("trace_id").agg(
        when(bool_or(is_expert), EXPERT).otherwise(USER).alias("decided_by"),
        when(bool_or(is_expert), count_votes(is_expert))
        .otherwise(count_votes(~is_expert))
        .alias("tally"),
    )
    max_votes = array_max("tally")
    n_votes = sum(col("tally")[index] for index in range(len(LABELS)))
    return vote_counts.select(
        "trace_id",
        "decided_by",
        element_at(lit(LABELS), array_position("tally", max_votes).cast("int")).alias(
            "label"
        ),
        n_votes.alias("n_votes"),
        (max_votes / n_votes).alias("agreement"),
    )


def with_consensus(traces: DataFrame, feedback: DataFrame) -> DataFrame:
    """Add ``compute_consensus`` columns to rows unique by ``trace_id``. Without votes, only ``n_votes`` is set."""
    return traces.join(compute_consensus(feedback), "trace_id", "left").fillna(
        0, ["n_votes"]
    )


def _get_groundedness_scores(traces: DataFrame) -> DataFrame:
    scored = score_traces(
        traces,
        {"groundedness": groundedness("answer", "retrieved")},
        keep=["app_version"],
    )
    return scored.filter(col("groundedness").isNotNull())


def select_traces_for_labeling(
    traces: DataFrame, feedback: DataFrame, per_version: int = 50
) -> DataFrame:
    """Select traces without expert feedback per app version, by most bad ratings, then lowest groundedness."""
    role = col("reviewer_role")
    relevant_feedback = feedback.filter(
        (role == EXPERT)
        | ((role == USER) & (normalize_for_comparison("label") == "bad"))
    )
    feedback_counts = (
        select_distinct(relevant_feedback, "feedback_id", "trace_id", "reviewer_role")
        .groupBy("trace_id")
        .agg(
            count_if(role == EXPERT).alias("n_expert"),
            count_if(role == USER).alias("n_bad"),
        )
    )
    candidates = (
        _get_groundedness_scores(traces)
        .join(feedback_counts, "trace_id", "left")
        .fillna(0, ["n_expert", "n_bad"])
    )
    order_by = [desc("n_bad"), "groundedness", "trace_id"]
    selected = top_per_key(
        candidates.filter(col("n_expert") == 0), ["app_version"], order_by, per_version
    )
    # Join the text columns back only for the selected traces.
    texts = traces.select("trace_id", "question", "answer", "retrieved")
    return texts.join(measured(selected.drop("n_expert")), "trace_id").dropDuplicates(
        ["trace_id"]
    )


def compute_expert_agreement(
    traces: DataFrame, feedback: DataFrame, threshold: float = PASS_THRESHOLD
) -> DataFrame:
    """Compute agreement and Cohen's kappa between groundedness pass/fail and expert labels, per app version."""
    expert_labels = compute_consensus(
        feedback.filter(col("reviewer_role") == EXPERT)
    ).filter(col("label").isin("good", "bad"))
    passed = col("groundedness") >= threshold
    is_good = col("label") == "good"
    conditions = {
        "n_pass_good": passed & is_good,
        "n_pass_bad": passed & ~is_good,
        "n_fail_good": ~passed & is_good,
        "n_fail_bad": ~passed & ~is_good,
    }
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    confusion_matrix = (
        _get_groundedness_scores(traces)
        .join(expert_labels, "trace_id")
        .groupBy("app_version")
        .agg(*counts)
    )

    pass_good, pass_bad, fail_good, fail_bad = (
        col(name).cast("double") for name in conditions
    )
    total = pass_good + pass_bad + fail_good + fail_bad
    p_observed = (pass_good + fail_bad) / total
    pass_rate = (pass_good + pass_bad) / total
    good_rate = (pass_good + fail_good) / total
    p_expected = pass_rate * good_rate + (1 - pass_rate) * (1 - good_rate)
    return confusion_matrix.withColumns(
        {
            "agreement": p_observed,
            "kappa": try_divide(p_observed - p_expected, 1 - p_expected),
        }
    )


def summarize_article_usage(
    articles: DataFrame, traces: DataFrame, feedback: DataFrame
) -> DataFrame:
    """Summarize how often each article was retrieved and ranked first, and how the resulting answers were rated."""
    retrievals = select_distinct(
        traces, "trace_id", "ts", array_distinct("retrieved.doc_id").alias("doc_ids")
    )
    rated = with_consensus(retrievals, feedback)
    exploded = rated.select(
        "ts", "label", posexplode("doc_ids").alias("position", "article_id")
    )
    usage = exploded.groupBy("article_id").agg(
        count("*").alias("n_traces"),
        count_if(col("position") == 0).alias("n_first"),
        count_if(col("label") == "good").alias("n_good"),
        count_if(col("label") == "bad").alias("n_bad"),
        F.max("ts").alias("last_retrieved"),
    )
    count_columns = ["n_traces", "n_first", "n_good", "n_bad"]
    bad_share = try_divide("n_bad", col("n_good") + col("n_bad"))
    return (
        articles.select("article_id")
        .join(usage, "article_id", "left")
        .fillna(0, count_columns)
        .select(
            "article_id", *count_columns, bad_share.alias("bad_share"), "last_retrieved"
        )
    )
