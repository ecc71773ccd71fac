"""NumPy and Arrow helpers for vectorised text processing.

A ragged array is a flat array of values with ``offsets``: row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Target text size per block, which bounds task memory. A larger document is never split.
BLOCK_BYTES = 4 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], dtype=sums.dtype
    )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def ranked(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit hashes and the zero-based dense rank of each input hash.

    ``sort`` is faster than ``argsort``, so each hash's index is packed into its low bits. This can leave a few
    hashes out of order, which is fixed by a stable sort that runs in linear time on nearly sorted input.
    """
    bits = len(hashes).bit_length()
    order = (
        np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
        & 2**bits - 1
    ).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    ranks = np.empty(len(hashes), np.int32)
    ranks[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_hashes[is_first], ranks


def hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd 64-bit multipliers, each of which defines a permutation of the hash space."""
    return mix64(np.arange(1, count + 1)) | 1


def byte_view(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return an Arrow string or binary array as a ragged array of bytes."""
    binary = texts.cast(pa.large_binary())
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, binary.offset * 8
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding the raw bytes of each row."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_view(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a numeric Arrow list array as a ragged array, treating null lists as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def row_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices of a ragged array with at most ``max_values`` values each. A longer row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks with about ``BLOCK_BYTES`` in their ``text`` column."""
    for batch in batches:
        for row_slice in row_slices(byte_view(batch["text"])[1], BLOCK_BYTES):
            yield batch[row_slice]


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as LEB128 varints (seven bits per byte), one per row of a ragged array."""
    lengths = np.ones(len(values), np.int64)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >> shift > 0
    offsets = lengths_to_offsets(lengths)
    encoded = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        encoded[positions] = values & 127 | has_more << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return encoded, offsets


def from_varints(encoded: np.ndarray) -> np.ndarray:
    """Decode concatenated LEB128 varints to integers."""
    ends = np.flatnonzero(encoded < 128)
    lengths = np.diff(ends, prepend=-1)
    values = encoded[ends].astype(np.int64)
    for bytes_read in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > bytes_read)
        values[pending] = (
            values[pending] << 7 | encoded[ends[pending] - bytes_read] & 127
        )
    return values
