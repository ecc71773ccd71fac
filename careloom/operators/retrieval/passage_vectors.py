"""Incrementally maintain a vector index of the corpus's passages, embedding only new or changed ones."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when, xxhash64

from careloom.operators.retrieval.corpus import (
    CHUNK_KEY,
    DOCUMENT_KEY,
    KnowledgeSource,
    combine_sources,
    cut_into_chunks,
)
from careloom.operators.retrieval.vector_index import VectorIndex
from careloom.operators.retrieval.vector_search import HASHED_DIMENSIONS, embed
from careloom.sources.storage import materialize
from careloom.sources.versioned import VersionedFolder


def ensure_current_index(
    folder: VersionedFolder, sources: Mapping[str, KnowledgeSource], built_from: str
) -> VectorIndex:
    """Return the passage index for ``sources`` at snapshot ``built_from``, building or refreshing it if needed."""
    passages = _chunk_with_digest(combine_sources(sources))
    if folder.latest() is None:
        return VectorIndex.build(
            folder, _embed_passages(passages), HASHED_DIMENSIONS, built_from=built_from
        )
    if VectorIndex.open(folder).built_from != built_from:
        return VectorIndex.refresh(
            folder, passages, embed=_embed_passages, built_from=built_from
        )
    return VectorIndex.open(folder)


def upsert_documents(
    folder: VersionedFolder, changes: Mapping[str, KnowledgeSource]
) -> VectorIndex:
    """Upsert documents into the index. Upserting a document with no text deletes it."""
    documents = materialize(combine_sources(changes))
    return VectorIndex.refresh(
        folder,
        _chunk_with_digest(documents),
        documents.select(*DOCUMENT_KEY),
        _embed_passages,
    )


def diff_indexes(before: VectorIndex, after: VectorIndex) -> DataFrame:
    """Return each passage in either index with its ``outcome``, old and new list IDs, and new ``embedding``."""
    previous = (
        before.vectors()
        .select(*CHUNK_KEY, "list_id", "digest")
        .toDF(*CHUNK_KEY, "list_before", "digest_before")
    )
    joined = previous.join(
        after.vectors().withColumnRenamed("list_id", "list_after"), CHUNK_KEY, "full"
    )
    outcome = (
        when(isnull("list_before"), "inserted")
        .when(isnull("list_after"), "deleted")
        .when(col("digest") != col("digest_before"), "updated")
        .otherwise("kept")
    )
    return joined.select(
        *CHUNK_KEY, outcome.alias("outcome"), "list_before", "list_after", "embedding"
    )


def _chunk_with_digest(documents: DataFrame) -> DataFrame:
    return cut_into_chunks(documents).withColumn("digest", xxhash64("text"))


def _embed_passages(passages: DataFrame) -> DataFrame:
    return (
        embed(passages, "text")
        .select(*CHUNK_KEY, "embedding", "digest")
        .dropna(subset="embedding")
    )
