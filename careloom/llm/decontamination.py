"""Benchmark contamination detection using size-partitioned MinHash (based on LSH Ensemble, Zhu et al., 2016).

MinHash estimates Jaccard similarity, which is tiny between a short item and a long document even if the document
contains the entire item. Items are therefore partitioned by size, and for each partition documents are split into
windows of its maximum size. If a fraction ``t`` of an item's ``m`` shingles occurs anywhere in a document, the item
has the same MinHash as one of the document's ``u``-shingle windows with probability at least ``t * m / (m + u)``.
Each partition uses enough hash functions to make false negatives negligible, and every candidate is verified exactly.
Items and windows are equi-joined on MinHash value, so a benchmark of any size takes two passes over the corpus.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and spacing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from careloom.llm.arrays import (
    binary_array,
    byte_view,
    hash_multipliers,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    iter_text_blocks,
)
from careloom.llm.documents import (
    KEY_COLUMNS,
    select_keyed_documents,
    semi_join_keys,
    anti_join_keys,
)
from careloom.llm.words import Words
from careloom.operators.core.relational import lookup
from careloom.sources.storage import stored

# Approximate maximum bytes of item shingles per block when verifying a document against all its candidates.
ITEM_BLOCK_BYTES = 16 * 2**20
# The probability of missing an item whose containment is exactly at the threshold.
FALSE_NEGATIVE_RATE = 1e-6

# A bitmap indexed by the low bits of the item MinHashes filters out non-matching windows before the join.
_FILTER_BITS = 26
_FILTER_MASK = 2**_FILTER_BITS - 1
# Latin-1 symbols and spaces, the General Punctuation block, and the ideographic space and punctuation marks.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"

_ITEM_SETS_SCHEMA = "item_id long, width long, window long, size long, shingles binary"
_MATCHES_SCHEMA = (
    "key_id long, key_hash long, doc_id long, item_id long, containment double"
)


class _Partition(NamedTuple):
    """An item size partition and the number of hash functions required by its smallest item."""

    shingle_words: int
    window: int
    n_hashes: int


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Find documents that contain a benchmark item from ``items(item_id, text)``.

    Return ``KEY_COLUMNS``, ``doc_id``, ``item_id`` and ``containment`` for each match. Containment is the fraction
    of the item's distinct shingles that occur anywhere in the document, and must be at least ``threshold``. An item
    shorter than a shingle must occur as a whole phrase. Items and documents without words never match. Duplicate
    documents produce duplicate matches, items are deduplicated, and null IDs are preserved.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    texts = items.select(
        col("item_id").cast("long"), coalesce("text", lit("")).alias("text")
    ).distinct()
    shingled = texts.mapInArrow(
        partial(_shingle_items, shingle_words=shingle_words), _ITEM_SETS_SCHEMA
    )
    item_sets = stored(
        shingled.filter(col("size") > 0).withColumn(
            "item", monotonically_increasing_id()
        )
    )
    stats = (
        item_sets.groupBy("width", "window")
        .agg(F.min("size").alias("least"), F.sum("size").alias("total"))
        .collect()
    )
    partitions = [
        _make_partition(row.width, row.window, row.least, threshold) for row in stats
    ]
    candidates = stored(
        _find_candidates(select_keyed_documents(docs), item_sets, partitions)
    )

    n_blocks = max(1, math.ceil(8 * sum(row.total for row in stats) / block_bytes))
    pairs = lookup(candidates, item_sets, "item", "inner").withColumn(
        "block", pmod(xxhash64("item"), lit(n_blocks))
    )
    blocks = pairs.groupBy(*KEY_COLUMNS, "block").agg(
        collect_list(struct("item_id", "shingles")).alias("items")
    )
    candidate_docs = select_keyed_documents(
        semi_join_keys(docs, candidates.select(*KEY_COLUMNS).distinct())
    )
    joined = candidate_docs.join(blocks.hint("merge"), KEY_COLUMNS)
    widths = {partition.shingle_words for partition in partitions}
    return joined.mapInArrow(
        partial(_verify_candidates, widths=widths, threshold=threshold), _MATCHES_SCHEMA
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns."""
    return anti_join_keys(docs, find_contamination(docs, items, threshold))


def _words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, treating Unicode quotes, dashes and spaces like their ASCII equivalents."""
    return Words.between_signs(
        pc.utf8_lower(pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " "))
    )


def _make_partition(
    width: int, window: int, min_size: int, threshold: float
) -> _Partition:
    n_hashes = math.ceil(
        math.log(FALSE_NEGATIVE_RATE)
        / math.log1p(-threshold * min_size / (min_size + window))
    )
    return _Partition(width, window, n_hashes)


def _shingle_items(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = _words(block["text"])
        # An item shorter than the shingle width is hashed as a single shingle of its own length.
        widths = np.minimum(words.lengths, shingle_words)
        item_sets, offsets = words.shingle_sets(shingle_words)
        for width in range(1, shingle_words):
            if len(short_items := np.flatnonzero(widths == width)):
                phrases, phrase_offsets = words.shingles(width)
                item_sets[offsets[short_items]] = phrases[phrase_offsets[short_items]]
        sizes = np.diff(offsets)
        windows = 2 ** np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
        columns = {
            "item_id": block["item_id"],
            "width": widths,
            "window": windows,
            "size": sizes,
        }
        yield pa.record_batch(columns | {"shingles": binary_array(item_sets, offsets)})


def _find_candidates(
    docs: DataFrame, item_sets: DataFrame, partitions: list[_Partition]
) -> DataFrame:
    """Return ``KEY_COLUMNS`` and ``item`` for each item that shares a MinHash with one of a document's windows."""
    minhashes = stored(
        item_sets.mapInArrow(
            partial(_compute_item_minhashes, partitions=partitions),
            "item long, window long, low long",
        )
    )
    slots = minhashes.select(
        col("low").bitwiseAND(_FILTER_MASK).cast("int").alias("slot")
    )
    bitmap_words = (
        slots.groupBy(shiftright("slot", 6))
        .agg(expr("bit_or(shiftleft(1L, slot & 63))"))
        .toArrow()
    )
    bitmap = np.zeros(2**_FILTER_BITS // 64, np.int64)
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(bitmap)

    def probe_bitmap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            yield from _compute_window_minhashes(
                block, partitions, broadcast_bitmap.value
            )

    window_minhashes = docs.mapInArrow(
        probe_bitmap, "key_id long, key_hash long, window long, low long"
    )
    return (
        lookup(window_minhashes, minhashes, ["low", "window"], "inner")
        .select(*KEY_COLUMNS, "item")
        .distinct()
    )


def _compute_minhashes(
    shingles: np.ndarray, starts: np.ndarray, n_hashes: int
) -> Iterator[np.ndarray]:
    return (
        np.minimum.reduceat(shingles * factor, starts).view(np.int64)
        for factor in hash_multipliers(n_hashes)
    )


def _compute_item_minhashes(
    batches: Iterator[pa.RecordBatch], partitions: list[_Partition]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        item_sets = byte_view(batch["shingles"])[0].view(np.uint64)
        items, widths, windows, sizes = (
            batch[name].to_numpy() for name in ("item", "width", "window", "size")
        )
        for width, window, n_hashes in partitions:
            if len(rows := np.flatnonzero((widths == width) & (windows == window))):
                shingles = item_sets[
                    concat_ranges(lengths_to_offsets(sizes)[rows], sizes[rows])
                ]
                for hashes in _compute_minhashes(
                    shingles, lengths_to_offsets(sizes[rows])[:-1], n_hashes
                ):
                    yield pa.record_batch(
                        {
                            "item": items[rows],
                            "window": np.full(len(hashes), window),
                            "low": hashes,
                        }
                    )


def _compute_window_minhashes(
    block: pa.RecordBatch, partitions: list[_Partition], bitmap: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct window MinHashes that pass the item ``bitmap`` filter."""
    words = _words(block["text"])
    shingled = {
        width: words.shingles(width)
        for width in {partition.shingle_words for partition in partitions}
    }
    for width, window, n_hashes in partitions:
        shingles, offsets = shingled[width]
        n_windows = -(-np.diff(offsets) // window)
        window_docs = np.repeat(np.arange(len(n_windows)), n_windows)
        hits = []
        for hashes in _compute_minhashes(
            shingles,
            offsets[window_docs] + concat_ranges(0, n_windows) * window,
            n_hashes,
        ):
            hit_indices = np.flatnonzero(
                bitmap[(hashes & _FILTER_MASK) >> 6] >> (hashes & 63) & 1
            )
            hits.append(
                np.column_stack([window_docs[hit_indices], hashes[hit_indices]])
            )
        doc_indices, hashes = np.unique(np.concatenate(hits), axis=0).T
        keys = {name: block[name].take(doc_indices) for name in KEY_COLUMNS}
        yield pa.record_batch(
            keys | {"window": np.full(len(hashes), window), "low": hashes}
        )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], widths: set[int], threshold: float
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words, items = _words(block["text"]), block["items"].flatten()
        shingled = [words.shingles(width) for width in widths]
        item_bytes, offsets = byte_view(items.field("shingles"))
        item_counts = block["items"].value_lengths().to_numpy()
        scores = np.empty(len(items))
        for doc, (start, stop) in enumerate(pairwise(lengths_to_offsets(item_counts))):
            doc_shingles = np.concatenate(
                [
                    shingles[starts[doc] : starts[doc + 1]]
                    for shingles, starts in shingled
                ]
            )
            scores[start:stop] = _containment(
                doc_shingles, item_bytes.view(np.uint64), offsets[start : stop + 1] // 8
            )
        hits = np.flatnonzero(scores >= threshold)
        doc_indices = np.repeat(np.arange(len(block)), item_counts)[hits]
        columns = {
            name: block[name].take(doc_indices) for name in (*KEY_COLUMNS, "doc_id")
        }
        yield pa.record_batch(
            columns
            | {
                "item_id": items.field("item_id").take(hits),
                "containment": scores[hits],
            }
        )


def _containment(
    doc_shingles: np.ndarray, item_sets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the fraction of each item's shingle set, delimited by ``offsets``, that occurs in ``doc_shingles``."""
    item_shingles = item_sets[offsets[0] : offsets[-1]]
    sorted_doc_shingles = np.sort(doc_shingles)
    is_match = (
        sorted_doc_shingles.take(
            sorted_doc_shingles.searchsorted(item_shingles), mode="clip"
        )
        == item_shingles
    )
    return row_sums(is_match, offsets - offsets[0]) / np.diff(offsets)
