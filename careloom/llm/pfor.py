"""Vectorized patched frame-of-reference (PFOR) encoding of 32-bit integers (Zukowski et al., 2006).

Each block of ``BLOCK_VALUES`` values has the following little-endian layout:

- header: the minimum (4 bytes), then one byte each for the bit width, exception count and high-bits size in bytes;
- payload: the low ``width`` bits of each value after subtracting the minimum, bit-packed with no padding;
- exceptions: for each value that needs more bits, its position (1 byte) followed by its remaining high bits.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from careloom.llm.arrays import lengths_to_offsets, concat_ranges

BLOCK_VALUES = 128
# Each block uses the smallest bit width that fits this percentage of its values.
WIDTH_PERCENTILE = 90

_HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("n_exceptions", "u1"), ("high_bytes", "u1")]
)
_BYTES_PER_BIT = BLOCK_VALUES // 8


def encode_blocks(
    values: np.ndarray, percentile: float = WIDTH_PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``values`` and return the bytes and block offsets. A partial final block is padded with its last value."""
    if len(values) == 0:
        return np.empty(0, np.uint8), lengths_to_offsets(values)
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_VALUES), "edge"
    ).reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks)
    minima = sorted_blocks[:, 0]
    deltas = blocks - minima[:, None]
    widths = _bit_lengths(
        sorted_blocks[:, max(math.ceil(BLOCK_VALUES * percentile / 100), 1) - 1]
        - minima
    )
    high_bytes = (_bit_lengths(sorted_blocks[:, -1] - minima) - widths + 7) // 8
    block_ids, positions = np.divmod(
        np.flatnonzero(deltas > (2**widths - 1).astype(np.uint32)[:, None]),
        BLOCK_VALUES,
    )
    n_exceptions = np.bincount(block_ids, minlength=len(blocks))

    offsets = lengths_to_offsets(
        _HEADER.itemsize + widths * _BYTES_PER_BIT + n_exceptions * (1 + high_bytes)
    )
    encoded = np.empty(offsets[-1], np.uint8)
    headers = np.rec.fromarrays([minima, widths, n_exceptions, high_bytes], _HEADER)
    _sliding_byte_windows(encoded, _HEADER.itemsize)[offsets[:-1]] = headers.view(
        np.uint8
    ).reshape(len(blocks), -1)
    payload_offsets = offsets[:-1] + _HEADER.itemsize
    for width in set(widths.tolist()) - {0}:
        mask = widths == width
        _sliding_byte_windows(encoded, width * _BYTES_PER_BIT)[
            payload_offsets[mask]
        ] = _pack(deltas[mask], width)

    exception_offsets = _exception_offsets(
        payload_offsets, widths, n_exceptions, high_bytes
    )
    encoded[exception_offsets] = positions
    high_bits = deltas[block_ids, positions] >> widths[block_ids]
    for byte_idx in range(high_bytes.max()):
        has_byte = high_bytes[block_ids] > byte_idx
        encoded[exception_offsets[has_byte] + 1 + byte_idx] = (
            high_bits[has_byte] >> 8 * byte_idx & 255
        )
    return encoded, offsets


def decode_blocks(encoded: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode the blocks that start at the given byte offsets."""
    if len(offsets) == 0:
        return np.empty(0, np.uint32)
    headers = (
        _sliding_byte_windows(encoded, _HEADER.itemsize)[offsets].view(_HEADER).ravel()
    )
    widths, n_exceptions, high_bytes = (
        headers[name].astype(np.int64) for name in _HEADER.names[1:]
    )
    payload_offsets = offsets + _HEADER.itemsize
    deltas = np.zeros((len(offsets), BLOCK_VALUES), np.uint32)
    for width in set(widths.tolist()) - {0}:
        mask = widths == width
        deltas[mask] = _unpack(
            _sliding_byte_windows(encoded, width * _BYTES_PER_BIT)[
                payload_offsets[mask]
            ],
            width,
        )

    exception_offsets = _exception_offsets(
        payload_offsets, widths, n_exceptions, high_bytes
    )
    block_ids = np.repeat(np.arange(len(offsets)), n_exceptions)
    high_bits = np.zeros(len(exception_offsets), np.int64)
    for byte_idx in range(high_bytes.max()):
        has_byte = high_bytes[block_ids] > byte_idx
        high_bits[has_byte] |= (
            encoded[exception_offsets[has_byte] + 1 + byte_idx].astype(np.int64)
            << 8 * byte_idx
        )
    deltas[block_ids, encoded[exception_offsets]] |= (
        high_bits << widths[block_ids]
    ).astype(np.uint32)
    return (deltas + headers["minimum"][:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _sliding_byte_windows(buffer: np.ndarray, length: int) -> np.ndarray:
    """Return a view where row ``i`` is ``buffer[i : i + length]``."""
    return sliding_window_view(buffer, length, writeable=buffer.flags.writeable)


def _exception_offsets(
    payload_offsets: np.ndarray,
    widths: np.ndarray,
    n_exceptions: np.ndarray,
    high_bytes: np.ndarray,
) -> np.ndarray:
    base_offsets = np.repeat(payload_offsets + widths * _BYTES_PER_BIT, n_exceptions)
    return base_offsets + concat_ranges(0, n_exceptions) * np.repeat(
        1 + high_bytes, n_exceptions
    )


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack each group of 32 values into ``width`` 32-bit words, vectorizing each lane across all blocks."""
    lanes = np.ascontiguousarray((blocks & 2**width - 1).reshape(-1, 32).T)
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * width, 32)
        words[word_idx] |= lane << shift
        if shift + width > 32:
            words[word_idx + 1] |= lane >> 32 - shift
    return np.ascontiguousarray(words.T).view(np.uint8).reshape(len(blocks), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(-1, width).T)
    lanes = np.empty((32, words.shape[1]), np.uint32)
    for lane_idx in range(32):
        word_idx, shift = divmod(lane_idx * width, 32)
        lanes[lane_idx] = words[word_idx] >> shift
        if shift + width > 32:
            lanes[lane_idx] |= words[word_idx + 1] << 32 - shift
    return (lanes & 2**width - 1).T.reshape(len(packed), BLOCK_VALUES)
