"""Exact substring deduplication across a corpus (Lee et al., 2022), using many small suffix arrays.

Column-wise construction takes one pass over a collection per column, so strings must be short and each collection
must fit in a task. Texts are therefore split into overlapping segments. Every window of ``min_bytes`` has an
anchor (minimizer): the minimum hash among its substrings of half that length. A segment is a run of windows with
the same anchor. Each window belongs to exactly one segment and identical windows share an anchor, so suffix-sorting
each anchor's segments together finds every repeat. Identical segments are counted and deduplicated first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    length,
    lit,
    md5,
    pmod,
    sequence,
    struct,
    substring,
    unhex,
    xxhash64,
)

from careloom.llm.arrays import (
    binary_array,
    byte_view,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    iter_text_blocks,
)
from careloom.llm.collection_bwt import CollectionBwt
from careloom.llm.documents import KEY_COLUMNS, select_keyed_documents
from careloom.llm.task_files import work_folder
from careloom.operators.core.relational import lookup
from careloom.sources.storage import qualified_path, new_scratch_path, stored

# Target number of segments per collection. An anchor with up to four times as many still goes into one collection.
SEGMENTS_PER_COLLECTION = 1_000

_SPAN_COLUMNS = [*KEY_COLUMNS, "start", "end"]
_SPAN_SCHEMA = "key_id long, key_hash long, start long, end long"
# Anchors are computed for this many windows at a time so that the arrays fit in the CPU cache.
_STRIDE = 32_768


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    collection_size: int = SEGMENTS_PER_COLLECTION,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``(start, end)``, and the remaining bytes as
    ``kept``. Removal may split a multi-byte character. All occurrences are removed, including overlapping ones and
    those within one text, and matches never cross document boundaries. Duplicate rows count as repeats, and null
    IDs are preserved. Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must have at least one byte.")
    keyed_docs = select_keyed_documents(docs)
    extract = partial(_extract_segments, min_bytes=min_bytes)
    segments = stored(
        keyed_docs.mapInArrow(
            extract, f"{_SPAN_SCHEMA}, anchor long, content_hash long, periodic boolean"
        )
    )
    candidates = stored(
        lookup(segments, _find_recurring_anchors(segments), "anchor", "left_semi")
    )
    variants = stored(
        candidates.groupBy("anchor", "content_hash").agg(
            count("*").alias("copies"),
            F.min(struct(*_SPAN_COLUMNS)).alias("place"),
            F.max("periodic").alias("periodic"),
        )
    )

    duplicates = lookup(
        candidates,
        variants.filter(col("copies") > 1),
        ["anchor", "content_hash"],
        "left_semi",
    )
    spans = duplicates.select(*_SPAN_COLUMNS).unionByName(
        _find_partial_repeats(keyed_docs, variants, min_bytes, collection_size)
    )
    spans_by_doc = spans.groupBy(*KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return lookup(keyed_docs, stored(spans_by_doc), KEY_COLUMNS).mapInArrow(
        _remove_spans, schema
    )


def _find_recurring_anchors(segments: DataFrame) -> DataFrame:
    """Return anchors that occur in multiple segments or twice in a ``periodic`` one. Only these can be in a repeat."""
    anchor_stats = segments.groupBy("anchor").agg(
        count("*").alias("n_segments"), F.max("periodic").alias("periodic")
    )
    return anchor_stats.filter((col("n_segments") > 1) | col("periodic")).drop(
        "periodic"
    )


def _find_partial_repeats(
    docs: DataFrame, variants: DataFrame, min_bytes: int, collection_size: int
) -> DataFrame:
    """Find spans that repeat within or across the distinct segments of each anchor."""
    candidates = lookup(
        variants, _find_recurring_anchors(variants), "anchor", "inner"
    ).select("place.*", "anchor", "n_segments")
    spans_by_doc = candidates.groupBy(*KEY_COLUMNS).agg(
        collect_list(struct("start", "end", "anchor", "n_segments")).alias("spans")
    )
    extracted = lookup(docs, spans_by_doc, KEY_COLUMNS, "inner").mapInArrow(
        _extract_span_bytes,
        f"{_SPAN_SCHEMA}, anchor long, n_segments long, content binary",
    )
    segments = stored(extracted.distinct())

    is_skewed = col("n_segments") > 4 * collection_size
    n_collections = max(
        1, math.ceil(segments.filter(~is_skewed).count() / collection_size)
    )
    collections = segments.filter(~is_skewed).withColumn(
        "collection", pmod(xxhash64("anchor"), lit(n_collections))
    )
    scratch_dir = qualified_path(docs.sparkSession, new_scratch_path(docs.sparkSession))

    def search(collection: pa.Table) -> pa.Table:
        return _search_collection(collection, min_bytes, scratch_dir)

    repeated_spans = collections.groupBy("collection").applyInArrow(
        search, _SPAN_SCHEMA
    )
    return repeated_spans.unionByName(
        _search_windows(segments.filter(is_skewed), min_bytes)
    )


def _search_collection(
    collection: pa.Table, min_bytes: int, scratch_dir: str
) -> pa.Table:
    """Return each segment's span from first to last repeated window. Its windows all overlap, so one span suffices."""
    lengths = np.diff(byte_view(collection["content"])[1])
    content, offsets = byte_view(_compress_anchors(collection, min_bytes))
    n_windows = lengths - min_bytes + 1
    window_bytes = min_bytes - lengths + np.diff(offsets)
    with work_folder(scratch_dir) as task_fs:
        bwt = CollectionBwt.build(content, offsets, int(window_bytes.max()), task_fs)
    width = n_windows.max()
    repeated = (
        np.maximum(bwt.prefixes, np.roll(bwt.prefixes, -1))[bwt.suffix_ranks(width)]
        >= window_bytes[:, None]
    )
    repeated &= np.arange(width) < n_windows[:, None]

    start = collection["start"].to_numpy()
    first = repeated.argmax(axis=1)
    last = width - 1 - repeated[:, ::-1].argmax(axis=1)
    spans = {name: collection[name] for name in KEY_COLUMNS} | {
        "start": start + first,
        "end": start + last + min_bytes,
    }
    return pa.table(spans).filter(repeated.any(axis=1))


def _compress_anchors(collection: pa.Table, min_bytes: int) -> pa.Array:
    """Replace each segment's anchor bytes with a short placeholder so BWT construction processes fewer columns.

    Each placeholder maps to exactly one byte string and is invalid UTF-8, so window equality is preserved. An anchor
    that recurs within any segment is left unchanged, as that segment's windows do not all contain the same occurrence.
    """
    content, offsets = byte_view(collection["content"])
    anchor_bytes = _anchor_bytes(min_bytes)
    anchors = collection["anchor"].to_numpy()
    hashes = _sliding_reduce(content.astype(np.uint64), anchor_bytes, _chain_hashes)
    anchor_starts = hashes[
        offsets[:-1, None] + np.arange(min_bytes - anchor_bytes + 1)
    ].argmin(axis=1)
    is_recurring = np.isin(
        anchors, anchors[anchor_starts < np.diff(offsets) - min_bytes]
    )

    segments = collection["content"].to_pylist()
    placeholders = {}
    for row in np.flatnonzero(~is_recurring):
        segment = segments[row]
        start = anchor_starts[row]
        end = anchor_starts[row] + anchor_bytes
        placeholder = placeholders.setdefault(
            segment[start:end], b"\xff%x\xfe" % len(placeholders)
        )
        segments[row] = segment[:start] + placeholder + segment[end:]
    return pa.array(segments, pa.binary())


def _search_windows(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Find repeated spans by counting window hashes, for skewed anchors with too many segments for one task."""
    exploded = segments.withColumn(
        "shift", explode(sequence(lit(0), length("content") - min_bytes))
    )
    window_hash = unhex(md5(substring("content", col("shift") + 1, lit(min_bytes))))
    windows = exploded.select(
        *KEY_COLUMNS, "start", "shift", window_hash.alias("window")
    )
    repeated = (
        windows.groupBy("window").count().filter(col("count") > 1).select("window")
    )
    by_segment = lookup(windows, repeated, "window", "left_semi").groupBy(
        *KEY_COLUMNS, col("start").alias("origin")
    )
    return by_segment.agg(
        F.min(col("start") + col("shift")).alias("start"),
        F.max(col("start") + col("shift") + min_bytes).alias("end"),
    ).drop("origin")


def _anchor_bytes(min_bytes: int) -> int:
    return (min_bytes + 1) // 2


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The two halves may overlap in the last step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _chain_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * 0x9E3779B97F4A7C15
    combined ^= combined >> 29
    combined += right
    return combined


def _find_anchor_runs(
    content: np.ndarray, min_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's start offset, each run's anchor, and the offsets of windows where the anchor may recur."""
    starts, anchors, recurrences = [], [], []
    for offset in range(0, len(content) - min_bytes + 1, _STRIDE):
        hashes = _sliding_reduce(
            content[offset : offset + _STRIDE + min_bytes - 1].astype(np.uint64),
            anchor_bytes,
            _chain_hashes,
        )
        minimizers = _sliding_reduce(hashes, min_bytes - anchor_bytes + 1, np.minimum)
        unchanged = minimizers[1:] == minimizers[:-1]
        change_points = np.flatnonzero(np.append(True, ~unchanged))
        starts.append(offset + change_points)
        anchors.append(minimizers[change_points])
        recurrences.append(
            offset
            + np.flatnonzero(
                (hashes[: len(minimizers)] == minimizers) & np.append(unchanged, True)
            )
        )
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    changed = np.append(True, anchors[1:] != anchors[:-1])
    return starts[changed], anchors[changed], np.concatenate(recurrences)


def _extract_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    anchor_bytes = _anchor_bytes(min_bytes)
    # Longer runs of the same anchor occur only in periodic text and are split into multiple segments.
    max_windows = min_bytes - anchor_bytes + 1
    for block in iter_text_blocks(batches):
        content, offsets = byte_view(block["text"])
        if len(content) < min_bytes:
            continue
        change_points, anchors, recurrences = _find_anchor_runs(
            content, min_bytes, anchor_bytes
        )
        run_starts = np.sort(
            np.concatenate([change_points, offsets[offsets < len(content)]])
        )
        doc_idx = offsets.searchsorted(run_starts, "right") - 1
        run_ends = np.minimum(
            np.append(run_starts[1:], len(content)),
            offsets[doc_idx + 1] - min_bytes + 1,
        )
        n_parts = np.maximum(-(-(run_ends - run_starts) // max_windows), 0)

        doc_idx, starts = (
            np.repeat(doc_idx, n_parts),
            np.repeat(run_starts, n_parts) + concat_ranges(0, n_parts) * max_windows,
        )
        ends = (
            np.minimum(starts + max_windows, np.repeat(run_ends, n_parts))
            + min_bytes
            - 1
        )
        raw = content.tobytes()
        hashes = [
            xxhash.xxh3_64_intdigest(raw[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        yield pa.record_batch(
            {name: block[name].take(doc_idx) for name in KEY_COLUMNS}
            | {
                "start": starts - offsets[doc_idx],
                "end": ends - offsets[doc_idx],
                "anchor": anchors[change_points.searchsorted(starts, "right") - 1].view(
                    np.int64
                ),
                "content_hash": np.array(hashes, np.uint64).view(np.int64),
                "periodic": recurrences.searchsorted(starts)
                < recurrences.searchsorted(ends - min_bytes),
            }
        )


def _flatten_spans(
    block: pa.RecordBatch, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's document index and its start and end offsets in the block's byte buffer."""
    doc_idx = pc.list_parent_indices(block["spans"]).to_numpy()
    spans = block["spans"].flatten()
    return (
        doc_idx,
        offsets[doc_idx] + spans.field("start").to_numpy(),
        offsets[doc_idx] + spans.field("end").to_numpy(),
    )


def _extract_span_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        content, offsets = byte_view(block["text"])
        doc_idx, starts, ends = _flatten_spans(block, offsets)
        raw, spans = content.tobytes(), block["spans"].flatten()
        span_bytes = [
            raw[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        yield pa.record_batch(
            {name: block[name].take(doc_idx) for name in KEY_COLUMNS}
            | {field.name: spans.field(field.name) for field in spans.type}
            | {"content": pa.array(span_bytes, pa.binary())}
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        content, offsets = byte_view(block["text"])
        doc_idx, starts, ends = _flatten_spans(block, offsets)
        order = np.argsort(starts)
        doc_idx = doc_idx[order]
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        is_new_span = (np.diff(doc_idx, prepend=-1) > 0) | (
            starts > np.roll(max_ends, 1)
        )
        doc_idx = doc_idx[is_new_span]
        starts = starts[is_new_span]
        ends = max_ends[np.roll(is_new_span, -1)]

        span_offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(block)))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
        )
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(content)
        )
        remaining = content[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": list_array(spans, span_offsets),
                "kept": binary_array(
                    remaining,
                    offsets - lengths_to_offsets(row_sums(ends - starts, span_offsets)),
                ),
            }
        )
