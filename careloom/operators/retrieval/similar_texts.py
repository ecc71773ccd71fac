"""Exact top-k text similarity join, using the cosine similarity of token sets. No qualifying pair is missed.

Two sets can reach a minimum cosine only if they share one of their rarest tokens (the prefix filter; Bayardo, Ma
and Srikant, 2007). An equi-join on those tokens finds all candidates, and each text's join fan-out is counted
first. Texts with low fan-out are joined. Boilerplate texts would match a large part of the other table, so they
are compared with all of it in a tiled search, which avoids producing one row per pair.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    row_number,
    sqrt,
)

from careloom.functions.text import intersection_size
from careloom.operators.core.relational import compute_once, lookup, top_per_key
from careloom.operators.retrieval.ranking import (
    FEATURES,
    SCORE_SCALE,
    best_per_query,
    quantize_scores,
    quantized_score_column,
)
from careloom.operators.retrieval.scorers import cosine_of_sets
from careloom.operators.retrieval.tiles import (
    TILE_VALUES,
    SearchInput,
    TiledSearch,
    store_side,
    store_search_inputs,
)
from careloom.operators.retrieval.word_sets import (
    TOKEN_SET_KEY,
    distinct_queries,
    join_hits_to_rows,
    with_token_set,
)
from careloom.sources.storage import materialize

# A joined candidate costs about as much as 250 pairs in a tile.
MAX_CANDIDATE_SHARE = 0.004


def find_similar_texts(
    df: DataFrame,
    candidates: DataFrame,
    text: str,
    k: int,
    minimum: float,
    max_candidate_share: float = MAX_CANDIDATE_SHARE,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Join each row to its ``k`` most similar candidates that score at least ``minimum``.

    Both tables must have the ``text`` column; the remaining columns of ``candidates`` form its key.
    """
    if minimum <= 0:
        raise ValueError("The minimum similarity must be above 0.")
    tokenized = with_token_set(df, text)
    item_key = candidates.drop(text).columns
    tokenized_candidates = with_token_set(candidates, text).filter(
        array_size(FEATURES) > 0
    )
    # Among candidates with the same token set, only the first ``k`` by key can appear in the results.
    eligible = top_per_key(tokenized_candidates, [TOKEN_SET_KEY], item_key, k).select(
        *item_key, FEATURES
    )
    queries, items = store_search_inputs(distinct_queries(tokenized), eligible)

    tiled_search = TiledSearch(partial(cosine_of_sets, minimum=minimum), k, tile_values)
    # Scores are compared at six decimal places, so one just below the minimum can still qualify.
    threshold = max(minimum - 1 / SCORE_SCALE, 0.0)
    pairs, high_fanout = _candidate_pairs(
        queries.rows, items.rows, threshold, max_candidate_share * items.n_rows
    )
    hits = best_per_query(
        _score_pairs(pairs, queries.rows, items.rows, minimum),
        [TOKEN_SET_KEY],
        item_key,
        k,
    )
    if high_fanout.n_rows:
        hits = hits.unionByName(tiled_search.in_all_shards(high_fanout, items))
    return join_hits_to_rows(tokenized, hits)


def _suffix_length(size: Column, minimum: float) -> Column:
    """Return the largest number of a set's tokens that another set can share and still never reach ``minimum``."""
    return greatest(ceil(minimum**2 * size) - 1, lit(0))


def _prefix_tokens(df: DataFrame, frequencies: DataFrame, minimum: float) -> DataFrame:
    """Return ``(key, size, term)`` for each set's prefix: its tokens excluding the suffix of most frequent ones."""
    key = df.drop(FEATURES).columns
    size = col("size")
    terms = df.select(
        *key, array_size(FEATURES).alias("size"), explode(FEATURES).alias("term")
    )
    rarity_rank = row_number().over(
        Window.partitionBy(*key).orderBy("frequency", "term")
    )
    ranked = lookup(terms, frequencies, "term").withColumn("rarity", rarity_rank)
    return ranked.filter(col("rarity") <= size - _suffix_length(size, minimum)).select(
        *key, "size", "term"
    )


def _candidate_pairs(
    queries: DataFrame, items: DataFrame, minimum: float, max_fanout: float
) -> tuple[DataFrame, SearchInput]:
    """Return the candidate pairs for queries within ``max_fanout``, and the queries that exceed it."""
    frequencies = (
        items.select(explode(FEATURES).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("frequency"))
    )
    frequencies = materialize(frequencies)
    query_prefixes, item_prefixes = (
        materialize(_prefix_tokens(df, frequencies, minimum)) for df in (queries, items)
    )

    fanout = lookup(
        query_prefixes, item_prefixes.groupBy("term").count(), "term", "inner"
    )
    high_fanout_keys = (
        fanout.groupBy(TOKEN_SET_KEY)
        .agg(F.sum("count").alias("reach"))
        .filter(col("reach") > max_fanout)
    )
    high_fanout = store_side(queries.join(high_fanout_keys, TOKEN_SET_KEY, "left_semi"))
    return (
        _prune_candidate_pairs(
            query_prefixes.join(high_fanout.rows, TOKEN_SET_KEY, "left_anti"),
            item_prefixes,
            minimum,
        ),
        high_fanout,
    )


def _prune_candidate_pairs(
    query_prefixes: DataFrame, item_prefixes: DataFrame, minimum: float
) -> DataFrame:
    """Keep the pairs whose prefixes overlap enough to justify fetching their full token sets.

    Any other tokens that a pair shares must be in the suffix of one of its two sets.
    """
    matches = query_prefixes.withColumnRenamed("size", "asked_size").join(
        item_prefixes, "term"
    )
    overlaps = matches.groupBy(*matches.drop("term").columns).agg(
        count("*").alias("shared")
    )
    max_overlap = col("shared") + _suffix_length(
        greatest("asked_size", "size"), minimum
    )
    required_overlap = minimum * sqrt(col("asked_size").cast("double") * col("size"))
    return overlaps.filter(max_overlap >= required_overlap).drop(
        "asked_size", "size", "shared"
    )


def _score_pairs(
    pairs: DataFrame, queries: DataFrame, items: DataFrame, minimum: float
) -> DataFrame:
    with_query = pairs.join(queries.withColumnRenamed(FEATURES, "asked"), TOKEN_SET_KEY)
    pair_features = with_query.join(items, items.drop(FEATURES).columns)
    cosine = intersection_size("asked", FEATURES) / sqrt(
        array_size("asked").cast("double") * array_size(FEATURES)
    )
    return compute_once(pair_features, score=cosine).filter(
        quantized_score_column() >= float(quantize_scores(minimum))
    )
