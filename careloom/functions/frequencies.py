"""Per-document term frequencies and frequency-based extractive summarization.

Terms are counted by sorting within each row, which avoids a shuffle and stays ``O(n log n)`` on long texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_repeat,
    array_size,
    arrays_zip,
    flatten,
    get,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from careloom.functions.expressions import (
    ColumnOrName,
    bind,
    null_if_empty,
    size_or_zero,
)
from careloom.functions.text import sentences, tokens


def _transform_runs(
    sorted_values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, length)`` to each run of equal values in a sorted array. ``start`` is zero-based."""

    def find_boundaries(values: Column) -> Column:
        positions = sequence(lit(0), array_size(values))
        return F.filter(
            positions,
            lambda position: ~get(values, position - 1).eqNullSafe(
                get(values, position)
            ),
        )

    def map_runs(boundaries: Column) -> Column:
        ends = F.slice(boundaries, 2, array_size(boundaries))
        return transform(
            ends, lambda end, index: func(boundaries[index], end - boundaries[index])
        )

    return bind(bind(sorted_values, find_boundaries), map_runs)


def term_counts(terms: ColumnOrName) -> Column:
    """Count the occurrences of each term and return ``array<struct<term, tf>>`` sorted by term."""

    def count_terms(sorted_terms: Column) -> Column:
        return _transform_runs(
            sorted_terms,
            lambda start, length: struct(
                sorted_terms[start].alias("term"), length.alias("tf")
            ),
        )

    return bind(sort_array(terms), count_terms)


def _mean_frequencies(sentence_array: Column) -> Column:
    """Return each sentence's mean token frequency, with frequencies counted across all sentences."""

    def index_tokens(sentence: Column, index: Column) -> Column:
        return transform(
            tokens(sentence),
            lambda token: struct(token.alias("token"), index.alias("sentence")),
        )

    def add_frequencies(by_token: Column) -> Column:
        frequencies = flatten(
            _transform_runs(
                by_token["token"], lambda _, length: array_repeat(length, length)
            )
        )
        return arrays_zip(
            by_token["sentence"].alias("sentence"), frequencies.alias("frequency")
        )

    def average_by_sentence(by_sentence: Column) -> Column:
        def average_run(start: Column, length: Column) -> Column:
            frequencies = F.slice(by_sentence, start + 1, length)["frequency"]
            return (
                aggregate(frequencies, lit(0.0), lambda acc, frequency: acc + frequency)
                / length
            )

        return _transform_runs(by_sentence["sentence"], average_run)

    by_token = sort_array(flatten(transform(sentence_array, index_tokens)))
    return bind(sort_array(bind(by_token, add_frequencies)), average_by_sentence)


def summarize(text: ColumnOrName, length: int = 1) -> Column:
    """Build an extractive summary by word frequency (Luhn, 1958) as ``struct<summary, score, n_sentences>``.

    ``summary`` contains the top ``length`` sentences in their original order, with ties going to the earlier one.
    ``score`` is the top sentence's mean word frequency. Both are null if the text has no sentences.
    """

    def select_top(candidates: Column, scores: Column) -> Column:
        sort_keys = transform(
            scores, lambda score, index: struct(-score, index.alias("number"))
        )
        top_indices = sort_array(F.slice(sort_array(sort_keys), 1, length)["number"])
        return struct(
            null_if_empty(
                array_join(transform(top_indices, lambda index: candidates[index]), " ")
            ).alias("summary"),
            array_max(scores).alias("score"),
            size_or_zero(candidates).alias("n_sentences"),
        )

    return bind(
        sentences(text),
        lambda candidates: bind(
            _mean_frequencies(candidates), lambda scores: select_top(candidates, scores)
        ),
    )
