"""Rerank retrieved passages, using the expected documents of other questions as relevance labels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_size,
    avg,
    col,
    concat,
    count,
    get,
    isnull,
    length,
    lit,
    log,
    log1p,
    nanvl,
    posexplode,
    row_number,
    tanh,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from careloom.functions.expressions import count_where, is_true, size_or_zero
from careloom.functions.text import intersection_size, tokens
from careloom.operators.core.relational import compute_once, select_distinct

# Hold out one in this many records for testing. Splitting by record keeps questions from leaking across splits.
TEST_EVERY = 5


def _log_shared_count(condition: Callable[[Column], Column]) -> Column:
    return log1p(count_where("shared", condition))


def _bigrams(words: str) -> Column:
    return array_compact(
        transform(words, lambda word, i: concat(get(words, i - 1), lit(" "), word))
    )


# Passage features for the reranker. Long words and codes are stronger relevance signals than short words.
_FEATURES: dict[str, Callable[[], Column]] = {
    "inverse_position": lambda: 1 / col("position"),
    "log_position": lambda: log("position"),
    "log_passages": lambda: log("n_passages"),
    "search_score": lambda: nanvl(tanh("passage.score"), lit(0.0)),
    "is_unnamed": lambda: isnull("passage.doc_id"),
    "log_length": lambda: log1p(array_size("held")),
    "question_share": lambda: try_divide(
        array_size("shared"), array_size(array_distinct("asked"))
    ),
    "shared_words": lambda: _log_shared_count(lambda word: length(word) >= 4),
    "shared_long_words": lambda: _log_shared_count(lambda word: length(word) >= 7),
    "shared_codes": lambda: _log_shared_count(lambda word: word.rlike(r"\d")),
    "shared_pairs": lambda: log1p(
        intersection_size(_bigrams("asked"), _bigrams("held"))
    ),
}
FEATURES = list(_FEATURES)


def extract_passage_features(traces: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per trace and ``position``, using only the trace's question and passages.

    ``traces`` must include the columns of each trace's record. If the record has expected documents, ``relevant``
    marks passages from those documents and ``split`` is ``train`` or ``test``. Otherwise ``split`` is ``unlabelled``.
    """
    tokenized_traces = compute_once(
        traces, asked=tokens("question"), n_passages=array_size("retrieved")
    )
    passages = tokenized_traces.select(
        "*", posexplode("retrieved").alias("index", "passage")
    ).drop("retrieved")
    tokenized_passages = compute_once(
        passages, held=tokens("passage.text"), position=col("index") + 1
    )
    is_labelled = size_or_zero("expected_docs") > 0
    split = (
        when(~is_labelled, "unlabelled")
        .when(col("record_id") % TEST_EVERY == 0, "test")
        .otherwise("train")
    )
    return select_distinct(
        compute_once(tokenized_passages, shared=array_intersect("asked", "held")),
        "trace_id",
        "position",
        "passage.doc_id",
        "record_id",
        split.alias("split"),
        when(
            is_labelled, is_true(array_contains("expected_docs", col("passage.doc_id")))
        ).alias("relevant"),
        *(
            zeroifnull(feature().cast("double")).alias(name)
            for name, feature in _FEATURES.items()
        ),
    )


def rerank_passages(passages: DataFrame, probability: Column) -> DataFrame:
    """Rank each trace's passages from 1 by descending relevance ``probability``, breaking ties by position."""
    rank_window = Window.partitionBy("trace_id").orderBy(probability.desc(), "position")
    return passages.withColumn("new_rank", row_number().over(rank_window))


def evaluate_ranking(ranked: DataFrame) -> DataFrame:
    """Compute mean reciprocal rank (MRR) ``before`` and ``after`` reranking, macro-averaged over records."""
    per_trace = (
        ranked.filter("relevant")
        .groupBy("record_id", "trace_id")
        .agg(
            (1 / F.min("position")).alias("before"),
            (1 / F.min("new_rank")).alias("after"),
        )
    )
    means = [avg(name).alias(name) for name in ("before", "after")]
    return (
        per_trace.groupBy("record_id")
        .agg(*means)
        .agg(count("*").alias("n_records"), *means)
    )
