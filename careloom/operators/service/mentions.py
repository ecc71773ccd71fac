"""Detect mentions of known customer names in free text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_set,
    desc,
    explode,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from careloom.functions.expressions import bind
from careloom.functions.text import TOKEN
from careloom.operators.core.relational import lookup
from careloom.operators.service.customers import filter_named_customers
from careloom.sources.storage import materialize

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def find_mentions(
    messages: DataFrame, key: str, text: str, names: DataFrame
) -> DataFrame:
    """Return ``(key, name)`` for each of the distinct ``names`` mentioned in a message.

    Names must match exactly on token boundaries, so a name that does not start and end with a letter or digit
    never matches. Mentions nested inside longer ones are dropped. N-grams are generated for each token count found
    in ``names`` and matched with an equi-join, so the cost does not grow with the number of names.
    """
    ngram_sizes = (
        names.select(regexp_count("name", lit(TOKEN)).alias("n"))
        .filter("n > 0")
        .agg(collect_set("n"))
    )

    def build_ngrams(parts: Column) -> Column:
        length = 2 * col("n_words") - 1
        starts = when(
            array_size(parts) >= length,
            sequence(lit(1), array_size(parts) - length + 1, lit(2)),
        )
        return transform(
            starts,
            lambda start: struct(
                start.alias("start"),
                (start + length).alias("end"),
                array_join(F.slice(parts, start, length), "").alias("name"),
            ),
        )

    tokens_and_separators = regexp_extract_all(
        regexp_replace(text, rf"\A{_SEPARATOR_PATTERN}", ""),
        lit(f"{TOKEN}|{_SEPARATOR_PATTERN}"),
        0,
    )
    with_ngram_size = messages.select(
        key, text, explode(ngram_sizes.scalar()).alias("n_words")
    )
    matches = lookup(
        with_ngram_size.select(key, inline(bind(tokens_and_separators, build_ngrams))),
        names,
        "name",
        "left_semi",
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("start", desc("end"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    outermost_matches = matches.withColumn(
        "reach", F.max("end").over(preceding_window)
    ).filter(col("end") > zeroifnull("reach"))
    return outermost_matches.select(key, "name").distinct()


def get_mentioned_customer_histories(
    messages: DataFrame, key: str, text: str, interactions: DataFrame
) -> DataFrame:
    """Return ``n_interactions`` per ``issue_category`` for every ``customer_name`` mentioned in each message.

    A message with no mentions yields a single row with nulls and a count of 0.
    """
    histories = materialize(
        filter_named_customers(interactions).groupBy("name", "issue_category").count()
    )
    mentions = find_mentions(messages, key, text, histories.select("name").distinct())
    return (
        messages.select(key)
        .join(lookup(mentions, histories, "name", "inner"), key, "left")
        .select(
            key,
            col("name").alias("customer_name"),
            "issue_category",
            zeroifnull("count").alias("n_interactions"),
        )
    )
