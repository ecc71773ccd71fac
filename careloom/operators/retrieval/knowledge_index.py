"""A persistent inverted index: chunks, postings sorted by term, and corpus statistics.

Refreshes are incremental. Each appends the new chunks, tombstones for the documents they replace, and deltas to
the statistics. Existing chunks are scanned once to find the replaced ones, but are not parsed or written again.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    inline,
    lit,
    log,
    xxhash64,
    zeroifnull,
)

from careloom.concurrency import map_concurrently
from careloom.functions.frequencies import term_counts
from careloom.functions.text import tokens
from careloom.operators.core.relational import measured, estimate_num_partitions
from careloom.operators.retrieval.corpus import (
    CHUNK_KEY,
    CHUNK_OVERLAP,
    CHUNK_WORDS,
    DOCUMENT_KEY,
    KnowledgeSource,
    combine_sources,
    cut_into_chunks,
)
from careloom.operators.retrieval.replacements import REPLACED, exclude_replaced
from careloom.sources.storage import materialize
from careloom.sources.versioned import Version, VersionedFolder

# Target number of postings per task when sorting, counting or collecting.
TASK_POSTINGS = 500_000

_CHUNKS = "chunks"
_POSTINGS = "postings"
_TERMS = "terms"
_TERM_COUNTS = ("n_chunks", "n_docs", "n_occurrences")
# Maximum number of terms to push down as a filter on the postings scan. More would touch most pages anyway.
_MAX_LISTED_TERMS = 1_000


@dataclass(frozen=True)
class KnowledgeIndex:
    """A snapshot of a stored index. It stays searchable while later versions are written."""

    version: Version

    @classmethod
    def open(cls, folder: VersionedFolder) -> KnowledgeIndex:
        """Open the current version of the index."""
        return cls(folder.current())

    @classmethod
    def build(
        cls,
        folder: VersionedFolder,
        sources: Mapping[str, KnowledgeSource],
        size: int = CHUNK_WORDS,
        overlap: int = CHUNK_OVERLAP,
        built_from: str | None = None,
    ) -> KnowledgeIndex:
        """Index all documents in ``sources``, replacing any existing index.

        ``built_from`` identifies the source snapshot, so readers can detect a stale index.
        """
        with folder.replace() as version:
            version.properties.update(
                size=size,
                overlap=overlap,
                n_chunks=0,
                n_tokens=0,
                built_from=built_from,
            )
            added = _add_chunks(version, _build_corpus(sources))
            _write_postings_and_stats(
                version, added, signed=added.withColumn("sign", lit(1))
            )
        return cls(version)

    @classmethod
    def refresh(
        cls, folder: VersionedFolder, changes: Mapping[str, KnowledgeSource]
    ) -> KnowledgeIndex:
        """Upsert documents into the index, skipping unchanged ones.

        Upserting a document with no text deletes it.
        """
        incoming = materialize(_build_corpus(changes))
        current = cls.open(folder)
        existing = current.chunks().join(
            measured(incoming.select(*DOCUMENT_KEY)), DOCUMENT_KEY, "left_semi"
        )
        return cls._replace(
            folder, materialize(existing.drop("text")), incoming, current.built_from
        )

    @classmethod
    def synchronize(
        cls,
        folder: VersionedFolder,
        sources: Mapping[str, KnowledgeSource],
        built_from: str | None = None,
    ) -> KnowledgeIndex:
        """Like ``refresh``, but treat ``sources`` as a full snapshot and delete documents missing from it."""
        return cls._replace(
            folder,
            cls.open(folder).chunks().drop("text"),
            _build_corpus(sources),
            built_from,
        )

    @classmethod
    def _replace(
        cls,
        folder: VersionedFolder,
        existing: DataFrame,
        incoming: DataFrame,
        built_from: str | None,
    ) -> KnowledgeIndex:
        join_keys = [*DOCUMENT_KEY, "digest"]
        changed = incoming.join(existing, join_keys, "left_anti")
        removed = existing.join(incoming, join_keys, "left_anti")
        with folder.extend() as version:
            version.properties["built_from"] = built_from
            tombstones = removed.select(
                *DOCUMENT_KEY, lit(version.number).alias("replaced_in")
            )
            version.write(REPLACED, tombstones.distinct())
            added = _add_chunks(version, changed)
            inserts = added.select(*removed.columns).withColumn("sign", lit(1))
            _write_postings_and_stats(
                version,
                added,
                signed=inserts.unionByName(removed.withColumn("sign", lit(-1))),
            )
        return cls(version)

    @classmethod
    def compact(cls, folder: VersionedFolder) -> KnowledgeIndex:
        """Rewrite the index to purge chunks replaced by past refreshes. Nothing is parsed again."""
        current = cls.open(folder)
        with folder.replace() as version:
            version.properties.update(current.version.properties)
            chunks = version.write(
                _CHUNKS, current.chunks().withColumn("added_in", lit(version.number))
            )
            _add_postings(version, chunks)
            version.write(_TERMS, current.terms().drop("idf"))
        return cls(version)

    @property
    def built_from(self) -> str | None:
        """The source snapshot that the index was last built from or synchronized with, if recorded."""
        return self.version.properties["built_from"]

    @property
    def n_chunks(self) -> int:
        """The number of chunks, including those with no tokens."""
        return self.version.properties["n_chunks"]

    @property
    def mean_tokens(self) -> float:
        """The mean chunk length in tokens."""
        return self.version.properties["n_tokens"] / max(self.n_chunks, 1)

    def chunks(self) -> DataFrame:
        """Return the chunks with their text, lengths and ``terms``, an array of ``(term, tf)``."""
        return exclude_replaced(self.version.read(_CHUNKS), self.version)

    def postings(self, terms: DataFrame) -> DataFrame:
        """Join each row of ``terms`` to the postings for its ``term``, including ``tf`` and ``n_tokens``.

        Postings are sorted by term, so for a small set of terms the scan skips pages that contain none of them.
        """
        postings = exclude_replaced(self.version.read(_POSTINGS), self.version)
        query_terms = measured(terms)
        if (
            len(term_rows := query_terms.take(_MAX_LISTED_TERMS + 1))
            <= _MAX_LISTED_TERMS
        ):
            postings = postings.filter(
                col("term").isin([row["term"] for row in term_rows])
            )
        return postings.join(query_terms, "term")

    def terms(self) -> DataFrame:
        """Return one row per term with its chunk, document and occurrence counts and its ``idf``."""
        counts = self.version.read(_TERMS)
        if len(self.version.folders[_TERMS]) > 1:
            totals = (F.sum(name).alias(name) for name in _TERM_COUNTS)
            counts = counts.groupBy("term").agg(*totals).filter(col("n_chunks") > 0)
        chunk_freq = col("n_chunks")
        return counts.withColumn(
            "idf", log(1 + (self.n_chunks - chunk_freq + 0.5) / (chunk_freq + 0.5))
        )

    def changes_since(self, previous: KnowledgeIndex) -> DataFrame:
        """Return the terms whose chunk or occurrence counts were changed by refreshes since ``previous``."""
        count_columns = ("n_chunks", "n_occurrences")
        deltas = self.version.read(_TERMS, start=len(previous.version.folders[_TERMS]))
        net_deltas = deltas.groupBy("term").agg(
            *(F.sum(name).alias(f"{name}_added") for name in count_columns)
        )
        changed = net_deltas.filter("n_chunks_added != 0 OR n_occurrences_added != 0")
        counts = (
            (zeroifnull(name) + delta).alias(f"{name}_{suffix}")
            for name in count_columns
            for suffix, delta in (("before", 0), ("after", col(f"{name}_added")))
        )
        return changed.join(previous.terms(), "term", "left").select("term", *counts)


def _build_corpus(sources: Mapping[str, KnowledgeSource]) -> DataFrame:
    return combine_sources(sources).withColumn("digest", xxhash64("text"))


def _add_chunks(version: Version, corpus: DataFrame) -> DataFrame:
    chunks = cut_into_chunks(
        corpus, version.properties["size"], version.properties["overlap"]
    )
    chunks_with_terms = chunks.withColumn("tokens", tokens("text")).select(
        *chunks.columns,
        array_size("tokens").alias("n_tokens"),
        term_counts("tokens").alias("terms"),
        lit(version.number).alias("added_in"),
    )
    return version.write(_CHUNKS, chunks_with_terms)


def _write_postings_and_stats(
    version: Version, added: DataFrame, signed: DataFrame
) -> None:
    """Concurrently write postings for the ``added`` chunks and update statistics from the ``signed`` chunks."""
    steps = (
        lambda: _add_postings(version, added),
        lambda: _update_stats(version, signed),
    )
    map_concurrently(version.spark, lambda step: step(), steps)


def _add_postings(version: Version, chunks: DataFrame) -> None:
    """Write sorted postings. The range key includes the chunk key to spread frequent terms across tasks."""
    postings = chunks.select(inline("terms"), *CHUNK_KEY, "n_tokens", "added_in")
    sort_keys = ["term", *CHUNK_KEY]
    version.write(
        _POSTINGS,
        postings.repartitionByRange(
            _postings_partition_count(chunks), *sort_keys
        ).sortWithinPartitions(*sort_keys),
    )


def _postings_partition_count(chunks: DataFrame) -> int:
    """Estimate the partition count for the chunks' postings, using token count as an upper bound on postings."""
    return estimate_num_partitions(
        chunks.sparkSession,
        chunks.agg(zeroifnull(F.sum("n_tokens"))).first()[0],
        TASK_POSTINGS,
    )


def _update_stats(version: Version, chunks: DataFrame) -> None:
    """Add chunks with ``sign`` 1 to the statistics and subtract those with ``sign`` -1."""
    sign = col("sign")
    n_chunks, n_tokens = chunks.agg(F.sum(sign), F.sum(sign * col("n_tokens"))).first()
    version.properties["n_chunks"] += n_chunks or 0
    version.properties["n_tokens"] += n_tokens or 0

    # Most documents are a single chunk, whose terms are already distinct. Only chunks of longer documents need a
    # shuffle to count each document once per term. They are repartitioned before their terms are exploded.
    is_long_doc = (col("chunk_no") > 0) | (col("n_words") == version.properties["size"])
    short_doc_chunks = chunks.filter(~is_long_doc)
    long_doc_chunks = chunks.filter(is_long_doc)
    short_doc_terms = short_doc_chunks.select(inline("terms"), sign).withColumn(
        "n_chunks", lit(1)
    )
    long_doc_terms = (
        long_doc_chunks.repartition(
            _postings_partition_count(long_doc_chunks), *DOCUMENT_KEY
        )
        .select(inline("terms"), sign, *DOCUMENT_KEY)
        .groupBy("term", "sign", *DOCUMENT_KEY)
        .agg(count("*").alias("n_chunks"), F.sum("tf").alias("tf"))
        .drop(*DOCUMENT_KEY)
    )
    per_document = short_doc_terms.unionByName(long_doc_terms).withColumns(
        {"n_docs": lit(1), "n_occurrences": col("tf")}
    )
    totals = (F.sum(sign * col(name)).alias(name) for name in _TERM_COUNTS)
    version.write(_TERMS, per_document.groupBy("term").agg(*totals))
