"""Evaluate document quality rules and record failures as bitmasks in a ledger table.

Texts are read once: the ledger stores each document's metrics and one bit per failed rule. A policy is a pair of
bitmasks, so new policy versions and rule ablations can be evaluated from the ledger alone.
Most thresholds are those published for the Gopher corpus (Rae et al., 2021).
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_and,
    bit_count,
    bitwise_not,
    col,
    count,
    create_map,
    explode,
    inline,
    lit,
    struct,
    when,
)

from careloom.functions.expressions import ColumnOrName, as_column, bind
from careloom.llm.arrays import (
    BLOCK_BYTES,
    byte_view,
    mix64,
    offsets_to_row_indices,
    row_slices,
    row_sums,
)
from careloom.llm.documents import id_and_text
from careloom.llm.words import Words
from careloom.sources.storage import stored

MEASUREMENTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_digits": "characters from 0 to 9",
    "n_replacements": "U+FFFD characters, which stand for undecodable bytes",
    "n_letterless_words": "words without a letter",
    "n_upper_words": "words whose letters are all capitals",
    "n_top_word": "occurrences of the most frequent word",
    "n_repeat_words": "words in a three-word window that the text has twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_open_lines": "lines that do not end like a sentence",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a metric or, if ``per`` is set, on its value as a percentage of that other metric."""

    name: str
    measurement: str
    per: str | None = None
    least: int | None = None
    most: int | None = None

    def fails(self, measured: Column) -> Column:
        """Return whether a struct of metrics violates the bounds. A ratio of 0/0 passes."""
        value = 100 * measured[self.measurement]
        denominator = measured[self.per] if self.per else lit(100)
        too_low = lit(False) if self.least is None else value < self.least * denominator
        return (
            too_low
            if self.most is None
            else too_low | (value > self.most * denominator)
        )


# A rule's index is its bit position in persisted ledgers, so always append new rules at the end.
RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", most=50),
    Rule("too_long", "n_words", most=100_000),
    Rule("odd_word_length", "word_chars", per="n_words", least=300, most=1_000),
    Rule("symbols", "n_symbols", per="n_words", most=10),
    Rule("digits", "n_digits", per="word_chars", most=30),
    Rule("broken_encoding", "n_replacements", per="word_chars", most=1),
    Rule("letterless_words", "n_letterless_words", per="n_words", most=20),
    Rule("shouting", "n_upper_words", per="n_words", most=40),
    Rule("keyword_stuffing", "n_top_word", per="n_words", most=25),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=30),
    Rule("open_lines", "n_open_lines", per="n_lines", most=88),
    Rule("bullets", "n_bullet_lines", per="n_lines", most=90),
    Rule("ellipses", "n_ellipsis_lines", per="n_lines", most=30),
)
RULE_BITS = {rule.name: 1 << index for index, rule in enumerate(RULES)}


def mask_of(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(RULE_BITS[name] for name in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerated`` of the ``warnings``."""

    version: int
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failed_bits: ColumnOrName = "failed_bits") -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        bits = as_column(failed_bits)
        n_warnings = bit_count(bits.bitwiseAND(mask_of(self.warnings)))
        return (bits.bitwiseAND(mask_of(self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )


BASE_POLICY = Policy(1, fatal=("too_short", "repeated_phrases"))
CURRENT_POLICY = Policy(
    2,
    fatal=(
        *BASE_POLICY.fatal,
        "symbols",
        "broken_encoding",
        "letterless_words",
        "shouting",
        "keyword_stuffing",
    ),
    warnings=(
        "too_long",
        "odd_word_length",
        "digits",
        "repeated_lines",
        "open_lines",
        "bullets",
        "ellipses",
    ),
    tolerated=1,
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def build_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Write each row's ``doc_id``, ``MEASUREMENTS`` and ``failed_bits`` to a new ``path`` and return the result.

    Duplicate rows and rows with a null ID are recorded like any other. Null or empty text scores 0 on every metric
    and fails only ``too_short``.
    """
    doc_id, text = id_and_text(docs)
    metrics = docs.select(doc_id, _measure_text(text).alias("measured"))
    return stored(
        metrics.select(
            "doc_id", "measured.*", _failed_bits(col("measured")).alias("failed_bits")
        ),
        path,
    )


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the policy's ``kept`` flag and ``policy_version`` to the ledger."""
    return ledger.withColumns(
        {"kept": policy.keeps(), "policy_version": lit(policy.version)}
    )


def drop_rejected(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass ``policy``, preserving all columns.

    Metrics and rules are evaluated inline to avoid joining the documents to a ledger.
    """
    _, text = id_and_text(docs)
    return docs.filter(bind(bind(_measure_text(text), _failed_bits), policy.keeps))


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute each rule's impact under each policy version from the ledger's distinct failure bitmasks.

    ``n_failed`` counts the documents that fail the rule, and ``implied_bits`` holds the failure bits they all share.
    The policy keeps ``n_kept`` documents. Removing the rule would keep another ``n_regained`` documents containing
    ``words_regained`` words.
    """
    patterns = ledger.groupBy("failed_bits").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    bits = col("failed_bits")
    rule_bit = col("bit")
    rules = create_map(*(lit(item) for entry in RULE_BITS.items() for item in entry))
    outcomes = (
        struct(
            lit(policy.version).alias("policy_version"),
            policy.keeps(bits).alias("kept"),
            (
                ~policy.keeps(bits)
                & policy.keeps(bits.bitwiseAND(bitwise_not(rule_bit)))
            ).alias("regained"),
        )
        for policy in policies
    )
    exploded = patterns.select("*", explode(rules).alias("rule", "bit")).select(
        "*", inline(array(*outcomes))
    )
    fails_rule = bits.bitwiseAND(rule_bit) != 0

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return exploded.groupBy("policy_version", "rule").agg(
        sum_if("n_docs", fails_rule).alias("n_failed"),
        bit_and(when(fails_rule, bits)).alias("implied_bits"),
        sum_if("n_docs", col("kept")).alias("n_kept"),
        sum_if("n_docs", col("regained")).alias("n_regained"),
        sum_if("n_words", col("regained")).alias("words_regained"),
    )


def _failed_bits(measured: Column) -> Column:
    return reduce(
        operator.add,
        (rule.fails(measured).cast("long") * RULE_BITS[rule.name] for rule in RULES),
    )


def _measure_text(text: Column) -> Column:
    @arrow_udf(", ".join(f"{name} long" for name in MEASUREMENTS))
    def measure(texts: pa.Array) -> pa.Array:
        metrics = np.zeros((len(MEASUREMENTS), len(texts)), np.int64)
        for rows in row_slices(byte_view(texts)[1], BLOCK_BYTES):
            block_metrics = _measure_words(
                Words.between_spaces(texts[rows])
            ) | _measure_lines(texts[rows])
            metrics[:, rows] = [block_metrics[name] for name in MEASUREMENTS]
        return pa.StructArray.from_arrays(list(metrics), list(MEASUREMENTS))

    return measure(text)


def _measure_words(words: Words) -> dict[str, np.ndarray]:
    vocabulary = words.vocabulary
    per_word = {
        "word_chars": pc.utf8_length(vocabulary),
        "n_symbols": pc.count_substring_regex(vocabulary, "[#*$%&|<>]"),
        "n_digits": pc.count_substring_regex(vocabulary, "[0-9]"),
        "n_replacements": pc.count_substring(vocabulary, "\N{REPLACEMENT CHARACTER}"),
        "n_letterless_words": pc.invert(pc.match_substring_regex(vocabulary, r"\pL")),
        "n_upper_words": pc.utf8_is_upper(vocabulary),
    }
    metrics = {
        name: row_sums(np.asarray(values)[words.codes], words.offsets)
        for name, values in per_word.items()
    }

    doc_indices = offsets_to_row_indices(words.offsets)
    doc_word_keys, counts = np.unique(
        doc_indices << 32 | words.codes, return_counts=True
    )
    max_freq = np.zeros(len(words.lengths), np.int64)
    np.maximum.at(max_freq, doc_word_keys >> 32, counts)

    starts = np.flatnonzero(doc_indices[2:] == doc_indices[:-2])
    codes = words.codes.astype(np.uint64)
    trigrams = mix64(doc_indices[starts] << 32 | words.codes[starts]) ^ (
        codes[starts + 1] << 32 | codes[starts + 2]
    )
    _, trigram_ids, counts = np.unique(
        trigrams, return_inverse=True, return_counts=True
    )
    repeated = np.zeros(len(codes), bool)
    repeated[starts[counts[trigram_ids] > 1, None] + np.arange(3)] = True
    return metrics | {
        "n_words": words.lengths,
        "n_top_word": max_freq,
        "n_repeat_words": row_sums(repeated, words.offsets),
    }


def _measure_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.values
    offsets = lines_by_doc.offsets.to_numpy()
    trimmed = pc.ascii_trim_whitespace(lines)
    suffix = pc.utf8_slice_codeunits(trimmed, -3)
    is_duplicate = np.ones(len(lines), bool)
    doc_line_keys = (
        offsets_to_row_indices(offsets) << 32
        | pc.dictionary_encode(lines).indices.to_numpy()
    )
    is_duplicate[np.unique(doc_line_keys, return_index=True)[1]] = False
    is_nonblank = pc.binary_length(trimmed).to_numpy() > 0
    per_line = {
        "n_lines": is_nonblank,
        "n_dup_lines": is_duplicate,
        "n_open_lines": pc.invert(
            pc.match_substring_regex(suffix, "[.!?\"'”»。！？]$")
        ),
        "n_bullet_lines": pc.match_substring_regex(trimmed, "^[-*•‣◦▪]"),
        "n_ellipsis_lines": pc.match_substring_regex(suffix, r"(\.\.\.|…)$"),
    }
    return {
        name: row_sums(np.asarray(flags) & is_nonblank, offsets)
        for name, flags in per_line.items()
    }
