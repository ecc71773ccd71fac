"""Text embedding and exact nearest-neighbor search by cosine similarity."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    pmod,
    sqrt,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from careloom.functions.text import sha256, tokens
from careloom.functions.vectors import hashed_embedding, is_valid_vector, squared_norm
from careloom.operators.core.relational import compute_once, lookup, top_per_key
from careloom.operators.models.inference import Model
from careloom.operators.retrieval.ranking import SCORE_SCALE
from careloom.operators.retrieval.tiles import TILE_VALUES
from careloom.operators.retrieval.vector_index import VectorIndex
from careloom.sources.sinks import Workspace
from careloom.sources.storage import materialize, stored

HASHED_DIMENSIONS = 64
# Queries are replicated to every cluster they probe, which only pays off for clusters of roughly this size or larger.
CLUSTER_ITEMS = 2_000
# Number of hash buckets used to flag heavily duplicated vectors. Bounds the broadcast size regardless of their count.
COPY_SLOTS = 2**19


def embed(
    df: DataFrame,
    text: str,
    model: Model | None = None,
    dimensions: int = HASHED_DIMENSIONS,
) -> DataFrame:
    """Add the L2-normalized ``embedding`` of a text column and its ``norm`` before normalization.

    ``model`` must return a JSON array of ``dimensions`` numbers. Without a model, feature hashing is used. The
    embedding is null for zero vectors and for missing or invalid responses.
    """
    if model is None:
        return compute_once(
            df, _vector=hashed_embedding(tokens(text), dimensions)
        ).select(*df.columns, "_vector.*")
    responses = compute_once(
        model.infer(df, col(text)), _raw=from_json("response", "array<double>")
    )
    with_norm = compute_once(responses, norm=sqrt(squared_norm("_raw")))
    unit_vector = when(
        is_valid_vector("_raw", dimensions),
        transform("_raw", lambda value: value / col("norm")),
    )
    return with_norm.select(*df.columns, "norm", unit_vector.alias("embedding"))


def filter_valid_vectors(df: DataFrame, key: str, dimensions: int) -> DataFrame:
    """Return ``(key, embedding)`` for rows whose embedding is valid for similarity search."""
    return df.filter(is_valid_vector("embedding", dimensions)).select(key, "embedding")


def find_nearest_neighbors(
    queries: DataFrame,
    items: DataFrame,
    dimensions: int,
    k: int = 5,
    minimum: float = -1.0,
    cluster_items: int = CLUSTER_ITEMS,
    tile_values: int = TILE_VALUES,
) -> DataFrame:
    """Return the exact top ``k`` items per query with a similarity of at least ``minimum``.

    Both inputs must have a valid ``embedding``; all other columns are treated as keys. Query vectors are
    deduplicated, and only the first ``k`` items per distinct embedding are candidates. Items are coarsely clustered
    so each query can prune clusters that provably contain no match. Data that does not cluster still requires an
    all-pairs comparison.
    """
    candidates = _limit_duplicate_vectors(items, k)
    index_dir = Workspace(items.sparkSession).folder("vector_index")
    index = VectorIndex.build(
        index_dir,
        candidates,
        dimensions,
        min_list_size=cluster_items,
        settle=False,
        by_list=False,
    )

    keyed_queries = materialize(
        queries.withColumn("vector_key", unhex(sha256(to_json("embedding"))))
    )
    unique_queries = keyed_queries.select("vector_key", "embedding").distinct()
    hits = replace(index, tile_values=tile_values).search_exactly(
        unique_queries, k, minimum
    )
    return lookup(keyed_queries.drop("embedding"), hits, "vector_key", "inner").drop(
        "vector_key"
    )


def _limit_duplicate_vectors(items: DataFrame, k: int) -> DataFrame:
    """Keep the first ``k`` items per distinct embedding, ordered by key.

    Duplicates are counted by hash. Only vectors in the bucket of a hash that occurs more than ``k`` times are
    shuffled and compared in full, so bucket collisions add work but never drop rows.
    """
    items = stored(items)
    vector_hash = xxhash64("embedding")
    frequent_hashes = (
        items.groupBy(vector_hash.alias("digest")).count().filter(col("count") > k)
    )
    buckets = broadcast(
        materialize(
            frequent_hashes.select(pmod("digest", COPY_SLOTS).alias("_slot")).distinct()
        )
    )
    in_bucket = pmod(vector_hash, COPY_SLOTS) == col("_slot")
    top_items = top_per_key(
        items.join(buckets, in_bucket, "left_semi"),
        ["embedding"],
        items.drop("embedding").columns,
        k,
    )
    return items.join(buckets, in_bucket, "left_anti").unionByName(
        top_items.drop("rank")
    )


def search_by_embedding(
    df: DataFrame,
    text: str,
    items: DataFrame,
    k: int = 5,
    model: Model | None = None,
    dimensions: int = HASHED_DIMENSIONS,
) -> DataFrame:
    """Join each row to the ``k`` items most similar to its text, keeping only positive scores.

    ``items`` must have a key and an ``embedding`` produced by ``embed`` with the same settings. Texts are
    deduplicated before the search.
    """
    keyed_df = df.filter(col(text).isNotNull()).withColumn("text_key", sha256(text))
    embeddings = embed(
        keyed_df.select("text_key", text).distinct(), text, model, dimensions
    )
    queries = embeddings.select("text_key", "embedding")
    hits = find_nearest_neighbors(
        *(vectors.dropna(subset="embedding") for vectors in (queries, items)),
        dimensions,
        k,
        1 / SCORE_SCALE,
    )
    return lookup(keyed_df, hits, "text_key", "inner").drop("text_key")
