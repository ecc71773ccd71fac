"""Tests of whether a string is a uniformly random draw from its encoding's alphabet, in built-in functions.

The battery has four tests (Knuth, volume 2, section 3.3.2): chi-squared uniformity over the symbols and over the
symbol classes, runs above and below the middle of the alphabet, and the serial correlation of neighbours.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    call_function,
    cbrt,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    exp,
    floor,
    greatest,
    instr,
    lit,
    log2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from careloom.functions.expressions import bind, count_where

# The symbol classes of each encoding, smallest alphabet first.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/" + digits, ascii_uppercase, ascii_lowercase),
    "base64url": ("-_" + digits, ascii_uppercase, ascii_lowercase),
    "mixed_base64": ("-_+/" + digits, ascii_uppercase, ascii_lowercase),
}

# P-values are rounded up to a power of 2 ** (-1 / 8), so that those of a whole corpus make a small histogram.
_STEPS_PER_HALVING = 8
_MIN_P_VALUE = 2.0**-100


def detect_encoding(value: Column) -> Column:
    """The name of the smallest alphabet that holds all characters of a string; null if none does."""
    fits = (
        when(value.rlike(f"^[{''.join(classes)}]+$"), name)
        for name, classes in ENCODINGS.items()
    )
    return coalesce(*fits)


def p_values(value: Column, encoding: Column) -> Column:
    """The p-values of the four tests for a string of two or more characters, as an array."""
    classes_of = create_map(
        *(
            lit(part)
            for name, parts in ENCODINGS.items()
            for part in (name, list(parts))
        )
    )
    classes = classes_of[encoding]

    def battery(alphabet: Column) -> Column:
        n_symbols = F.length(alphabet)
        centred = transform(
            split(value, ""),
            lambda symbol: instr(alphabet, symbol) - (n_symbols + 1) / 2,
        )
        uniformity = (
            _chi_squared(value, cells, n_symbols)
            for cells in (split(alphabet, ""), classes)
        )
        return concat(
            array(*uniformity),
            bind(centred, lambda series: _order_tests(series, n_symbols)),
        )

    return bind(array_join(classes, ""), battery)


def score_non_randomness(value: Column) -> Column:
    """How strongly the battery speaks against a string being random, as a struct.

    ``step`` is the tests' joint p-value (Simes, 1986) on a logarithmic scale, larger for stronger evidence. The
    tests gain power with length, so strings are compared only within a ``stratum`` of one encoding and half an
    octave of lengths.
    """

    def judged(encoding: Column) -> Column:
        ascending = sort_array(p_values(value, encoding))
        joint = array_min(transform(ascending, lambda p, rank: p * 4 / (rank + 1)))
        step = floor(-_STEPS_PER_HALVING * log2(greatest(joint, lit(_MIN_P_VALUE))))
        stratum = concat_ws(
            "/", encoding, floor(2 * log2(F.length(value))).cast("string")
        )
        return struct(stratum.alias("stratum"), step.alias("step"))

    return bind(detect_encoding(value), judged)


def compute_rejection_thresholds(
    evidences: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """The ``step`` from which randomness is rejected in each ``stratum`` (Benjamini and Hochberg, 1995).

    Of the strings rejected in a stratum, at most ``false_discovery_rate`` are expected to be random after all.
    Strata without a rejection are left out. There are at most 62 strata for each encoding.
    """
    stratum = Window.partitionBy("stratum")
    share_as_strong = F.sum("count").over(stratum.orderBy(desc("step"))) / F.sum(
        "count"
    ).over(stratum)
    passes = (
        F.pow(2.0, -col("step") / _STEPS_PER_HALVING)
        <= false_discovery_rate * share_as_strong
    )
    histogram = (
        evidences.groupBy("stratum", "step").count().withColumn("passes", passes)
    )
    return dict(
        histogram.filter("passes").groupBy("stratum").agg(F.min("step")).collect()
    )


def _chi_squared(value: Column, cells: Column, n_symbols: Column) -> Column:
    """Pearson's test over cells of symbols, with the tail by Wilson and Hilferty's cube root."""
    length = F.length(value)
    freedom = size(cells) - 1

    def add(total: Column, cell: Column) -> Column:
        expected = length / n_symbols * F.length(cell)
        seen = length - F.length(call_function("translate", value, cell, lit("")))
        return total + F.pow(seen - expected, 2) / expected

    variance = 2 / (9 * freedom)
    return _normal_upper_tail(
        (cbrt(aggregate(cells, lit(0.0), add) / freedom) - 1 + variance)
        / sqrt(variance)
    )


def _order_tests(centred: Column, n_symbols: Column) -> Column:
    """The two-sided runs and serial-correlation tests. Every alphabet has an even size, so no value is 0."""
    n_pairs = size(centred) - 1

    def tests(products: Column) -> Column:
        runs = (
            2 * count_where(products, lambda product: product < 0) - n_pairs
        ) / sqrt(n_pairs)
        total = aggregate(products, lit(0.0), lambda so_far, product: so_far + product)
        serial = total / ((n_symbols * n_symbols - 1) / 12) / sqrt(n_pairs)
        return transform(
            array(runs, serial), lambda score: 2 * _normal_upper_tail(F.abs(score))
        )

    return bind(
        transform(
            F.slice(centred, 2, n_pairs), lambda value, before: value * centred[before]
        ),
        tests,
    )


def _normal_upper_tail(score: Column) -> Column:
    """The standard normal tail to within 0.3% of its value (Börjesson and Sundberg, 1979)."""

    def tail(z: Column) -> Column:
        beyond = (
            exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z >= 0, beyond).otherwise(1 - beyond)

    return bind(score, tail)
