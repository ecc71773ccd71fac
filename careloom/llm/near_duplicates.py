"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets share one node. ``lsh_forest`` generates a few candidate pairs per node, which
are verified on the full sets and grouped into connected components. The cost stays linear even for a very large
cluster. A forest region is resolved once all its members are in one component. The remaining regions get an exact
search for edges between their components, so no link within a region is missed.

Text is tokenized on ASCII whitespace, with only A-Z lowercased. Shingles are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    monotonically_increasing_id,
    struct,
)

from careloom.llm.arrays import (
    binary_array,
    list_array,
    lengths_to_offsets,
    iter_text_blocks,
)
from careloom.llm.documents import (
    KEY_COLUMNS,
    build_key_columns,
    select_keyed_documents,
    semi_join_keys,
    anti_join_keys,
)
from careloom.llm.lsh_forest import LshForest, find_candidate_pairs, place
from careloom.llm.set_links import (
    SETS_PER_BLOCK,
    verify_pairs,
    find_links_between_components,
)
from careloom.llm.words import Words
from careloom.operators.core.components import connected_components
from careloom.operators.core.relational import lookup, measured
from careloom.sources.storage import stored

_SKETCHES_SCHEMA = """
    key_id long, key_hash long, doc_id long, n_shingles long, digest binary, regions array<long>, tails array<long>"""


def group_near_duplicates(
    docs: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    forest: LshForest = LshForest(),
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``KEY_COLUMNS``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Documents are linked if their similarity is at least ``percent / 100``. Each component is identified by its
    smallest document ID, and that document is kept. A text shorter than one shingle counts as a single shingle;
    a null text or one with no words is never linked. Null IDs sort last, and a hash breaks ties between different
    texts with the same ID. Duplicate rows get the same result.
    """
    rows = select_keyed_documents(docs)
    sketches = stored(
        rows.mapInArrow(
            partial(_compute_sketches, width=shingle_words, forest=forest),
            _SKETCHES_SCHEMA,
        )
    )
    sort_key = struct(isnull("doc_id").alias("no_id"), *KEY_COLUMNS, "doc_id")
    by_digest = sketches.filter(col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "regions", "tails"
    )
    nodes = stored(
        by_digest.agg(F.min(sort_key).alias("first")).withColumn(
            "node", monotonically_increasing_id()
        )
    )

    lsh_index = place(nodes)
    node_keys = measured(
        nodes.join(lsh_index, "node", "left_semi")
        .select("node", "first.*")
        .select("node", *KEY_COLUMNS)
    )
    texts = rows.join(node_keys, KEY_COLUMNS).select("node", "text")
    shingled = texts.mapInArrow(
        partial(_compute_full_shingle_sets, width=shingle_words),
        "node long, shingles binary",
    )
    sets = stored(shingled.dropDuplicates(["node"]))

    initial_components = connected_components(
        verify_pairs(find_candidate_pairs(lsh_index), sets, percent)
    )
    singletons = nodes.select(
        "node", "digest", "n_shingles", "first", col("node").alias("component")
    )
    clusters = _relabel_components(singletons, initial_components)
    new_edges = find_links_between_components(
        _find_unresolved_members(lsh_index, clusters), sets, percent, block_sets
    )
    clusters = stored(_relabel_components(clusters, connected_components(new_edges)))

    canonical_docs = clusters.groupBy("component").agg(F.min("first").alias("keeper"))
    canonical_by_digest = lookup(clusters, canonical_docs, "component", "inner").select(
        "digest", "keeper"
    )
    canonical = coalesce("keeper", sort_key)
    return lookup(sketches, canonical_by_digest, "digest", row_id="key_hash").select(
        *KEY_COLUMNS,
        "doc_id",
        "n_shingles",
        canonical["doc_id"].alias("component_id"),
        (canonical == sort_key).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Keep one row per near-duplicate cluster, preserving all columns. Exact duplicate rows are also deduplicated."""
    key_counts = (
        group_near_duplicates(docs, percent).groupBy(*KEY_COLUMNS, "kept").count()
    )
    duplicate_keys = stored(key_counts.filter(~col("kept") | (col("count") > 1)))
    duplicates = semi_join_keys(docs, duplicate_keys.filter("kept"))
    deduped = (
        duplicates.select(*build_key_columns(duplicates), struct("*").alias("row"))
        .dropDuplicates(KEY_COLUMNS)
        .select("row.*")
    )
    return anti_join_keys(docs, duplicate_keys).union(deduped)


def _relabel_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    merged = lookup(nodes, components.toDF("component", "merged"), "component")
    return merged.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _find_unresolved_members(lsh_index: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return members of multi-component regions. Regions with the same hub overlap, so they share a ``family``."""
    members = lsh_index.join(clusters.select("node", "component", "n_shingles"), "node")
    regions = members.groupBy("region").agg(
        (F.min("component") != F.max("component")).alias("divided")
    )
    unresolved = lookup(members, regions.filter("divided"), "region", "left_semi")
    return stored(
        unresolved.select(
            col("hub.node").alias("family"), "node", "component", "n_shingles"
        ).distinct()
    )


def _shingle_sets(block: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    return Words.between_spaces(pc.ascii_lower(block["text"])).shingle_sets(width)


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], width: int, forest: LshForest
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        sets, offsets = _shingle_sets(block, width)
        sizes = np.diff(offsets)
        regions, tails = forest.labels(sets, lengths_to_offsets(sizes[sizes > 0]))
        label_offsets = lengths_to_offsets((sizes > 0) * forest.trees)
        digests = [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None
            for hashes in np.split(sets, offsets[1:-1])
        ]
        yield pa.record_batch(
            {name: block[name] for name in (*KEY_COLUMNS, "doc_id")}
            | {
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "regions": list_array(regions.ravel(), label_offsets),
                "tails": list_array(tails.ravel(), label_offsets),
            }
        )


def _compute_full_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        yield pa.record_batch(
            {
                "node": block["node"],
                "shingles": binary_array(*_shingle_sets(block, width)),
            }
        )
