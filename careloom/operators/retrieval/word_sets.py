"""Query deduplication by token set. Texts with the same tokens are searched once and share the results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, sort_array

from careloom.functions.text import terms_key, token_set
from careloom.operators.core.relational import compute_once, lookup
from careloom.operators.retrieval.ranking import FEATURES

TOKEN_SET_KEY = "words_key"


def with_token_set(df: DataFrame, text: str) -> DataFrame:
    """Add the text's sorted distinct tokens as ``features`` and a ``words_key`` that identifies the token set."""
    tokenized_df = compute_once(df, **{FEATURES: sort_array(token_set(text))})
    return compute_once(tokenized_df, **{TOKEN_SET_KEY: terms_key(FEATURES)})


def distinct_queries(tokenized_df: DataFrame) -> DataFrame:
    """Return the distinct non-empty token sets from the output of ``with_token_set``."""
    return (
        tokenized_df.filter(array_size(FEATURES) > 0)
        .select(TOKEN_SET_KEY, FEATURES)
        .distinct()
    )


def join_hits_to_rows(tokenized_df: DataFrame, hits: DataFrame) -> DataFrame:
    """Join search hits back to the output of ``with_token_set``, producing one row per input row and hit."""
    return lookup(tokenized_df.drop(FEATURES), hits, TOKEN_SET_KEY, "inner").drop(
        TOKEN_SET_KEY
    )
