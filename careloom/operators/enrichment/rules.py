"""Rule-based classification, sentiment, routing and word-by-word translation using ``term_rules``."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from careloom.functions.expressions import ColumnOrName, as_column, bind, count_where
from careloom.functions.text import TOKEN, terms_key, token_set, tokens
from careloom.operators.core.relational import compute_once, latest_per_key, lookup

# Rule sets up to this size are inlined in the query to avoid a shuffle. Larger sets use a join.
MAX_INLINE_RULES = 2_000

_RULES_TYPE = "array<struct<label: string, weight: bigint>>"


def rule_set(term_rules: DataFrame, name: str) -> DataFrame:
    """Return the rules in the named set, with terms lowercased."""
    return term_rules.filter(col("rule_set") == name).select(
        "rule_id",
        lower("term").alias("term"),
        "label",
        col("weight").cast("bigint").alias("weight"),
    )


def with_matches(
    rows: DataFrame, terms: Column, rules: DataFrame, max_inline: int = MAX_INLINE_RULES
) -> DataFrame:
    """Add ``matches``: an array of ``(label, weight)`` rules per element of ``terms``, null for unmatched terms."""
    collected_rules = rules.select("term", "label", "weight").take(max_inline + 1)
    if len(collected_rules) > max_inline:
        return _with_joined_matches(rows, terms, rules)
    rules_by_term: dict[str, list[dict]] = {}
    for term, label, weight in collected_rules:
        rules_by_term.setdefault(term, []).append({"label": label, "weight": weight})
    rule_map = from_json(lit(json.dumps(rules_by_term)), f"map<string, {_RULES_TYPE}>")
    # Check ``isin`` first: it probes a hash set, whereas a map lookup is a linear scan.
    return compute_once(
        rows,
        matches=transform(
            terms, lambda term: when(term.isin(*rules_by_term), rule_map[term])
        ),
    )


def _with_joined_matches(rows: DataFrame, terms: Column, rules: DataFrame) -> DataFrame:
    rules_by_term = rules.groupBy("term").agg(
        collect_list(struct("label", "weight")).alias("rules")
    )
    keyed = compute_once(rows, _terms=terms).withColumn(
        "_terms_key", terms_key("_terms")
    )
    exploded_terms = (
        keyed.select("_terms_key", "_terms")
        .distinct()
        .select("_terms_key", posexplode("_terms"))
    )
    matches_by_key = (
        lookup(exploded_terms.withColumnRenamed("col", "term"), rules_by_term, "term")
        .groupBy("_terms_key")
        .agg(sort_array(collect_list(struct("pos", "rules")))["rules"].alias("matches"))
    )
    empty_matches = when(
        col("_terms_key").isNotNull(), array().cast(f"array<{_RULES_TYPE}>")
    )
    return lookup(keyed, matches_by_key, "_terms_key").select(
        *rows.columns, coalesce("matches", empty_matches).alias("matches")
    )


def _sum_weights_by_label(matched_rules: Column) -> Column:
    """Sum ``(label, weight)`` pairs into ``array<struct<label, score>>``, sorted by score descending, then label."""

    def rank_labels(rules: Column) -> Column:
        def build_sort_key(label: Column) -> Column:
            weights = F.filter(rules, lambda rule: rule["label"] == label)["weight"]
            score = aggregate(
                weights, lit(0).cast("bigint"), lambda acc, weight: acc + weight
            )
            return struct((-score).alias("deficit"), label.alias("label"))

        ranked = sort_array(transform(array_distinct(rules["label"]), build_sort_key))
        return transform(
            ranked,
            lambda entry: struct(
                entry["label"].alias("label"), (-entry["deficit"]).alias("score")
            ),
        )

    return bind(matched_rules, rank_labels)


def _matched_labels() -> Column:
    """Flatten ``matches`` into an array of labels, deduplicated within each matched term."""
    return flatten(
        transform(
            array_compact("matches"), lambda rules: array_distinct(rules["label"])
        )
    )


def with_label(
    rows: DataFrame, text: ColumnOrName, term_rules: DataFrame, rules: str = "category"
) -> DataFrame:
    """Add the ``label`` with the highest total term weight and that total as ``score``; null if nothing matches."""
    matched = with_matches(rows, token_set(text), rule_set(term_rules, rules))
    top_label = get(_sum_weights_by_label(flatten(array_compact("matches"))), 0)
    return compute_once(matched, _best=top_label).select(*rows.columns, "_best.*")


def with_sentiment(
    rows: DataFrame, text: ColumnOrName, term_rules: DataFrame
) -> DataFrame:
    """Add ``sentiment`` and the positive and negative word counts it is derived from."""
    matched = with_matches(rows, tokens(text), rule_set(term_rules, "sentiment"))
    with_counts = compute_once(
        matched.withColumn("_labels", _matched_labels()),
        n_positive=count_where("_labels", lambda label: label == "positive"),
        n_negative=count_where("_labels", lambda label: label == "negative"),
    )
    has_positive = col("n_positive") > 0
    has_negative = col("n_negative") > 0
    sentiment = (
        when(has_positive & has_negative, "mixed")
        .when(has_positive, "positive")
        .when(has_negative, "negative")
        .when(has_positive.isNotNull(), "neutral")
    )
    return with_counts.select(
        *rows.columns, sentiment.alias("sentiment"), "n_positive", "n_negative"
    )


def with_specialists(
    rows: DataFrame, text: ColumnOrName, term_rules: DataFrame, default: str
) -> DataFrame:
    """Add the sorted ``specialists`` with the most matching terms, and their match count as ``overlap``."""
    matched = with_matches(rows, token_set(text), rule_set(term_rules, "route"))
    unit_weights = transform(
        _matched_labels(),
        lambda label: struct(label.alias("label"), lit(1).alias("weight")),
    )
    max_overlap = get("_totals", 0)["score"]
    top_specialists = F.filter("_totals", lambda total: total["score"] == max_overlap)[
        "label"
    ]
    return compute_once(matched, _totals=_sum_weights_by_label(unit_weights)).select(
        *rows.columns,
        when(max_overlap > 0, top_specialists)
        .otherwise(lit([default]))
        .alias("specialists"),
        coalesce(max_overlap, lit(0)).cast("int").alias("overlap"),
    )


def with_translation(
    rows: DataFrame,
    text: ColumnOrName,
    term_rules: DataFrame,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Add ``coverage`` (the fraction of words in the glossary) and ``translated`` (the word-by-word translation).

    Text below ``min_coverage`` is assumed to be in another language and is left unchanged.
    """
    glossary = latest_per_key(
        rule_set(term_rules, "glossary"), ["term"], ["weight", -col("rule_id")]
    )
    original = as_column(text)
    tokenized = compute_once(rows, _words=regexp_extract_all(original, lit(TOKEN), 0))
    matched = with_matches(
        tokenized, transform("_words", lambda word: lower(word)), glossary
    )

    n_matched = count_where("matches", lambda rules: rules.isNotNull())
    coverage = n_matched / greatest(array_size("matches"), lit(1))
    translated_words = zip_with(
        "matches", "_words", lambda rules, word: coalesce(rules[0]["label"], word)
    )
    segments = zip_with(
        split(original, TOKEN),
        translated_words,
        lambda sep, word: concat_ws("", sep, word),
    )
    translated = when(
        col("coverage") >= min_coverage, array_join(segments, "")
    ).otherwise(original)
    return matched.withColumn("coverage", coverage).select(
        *rows.columns, "coverage", translated.alias("translated")
    )
