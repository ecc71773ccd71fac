"""Dictionary-encoded words and hashed word shingles for a block of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from careloom.llm.arrays import (
    binary_array,
    byte_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Polynomial hash multiplier: the odd 64-bit golden ratio constant.
_STEP = 0x9E3779B97F4A7C15
# Maps every ASCII byte other than a lowercase letter or digit to a space.
_PUNCTUATION_TO_SPACES = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_lowercase + string.digits
        else ord(" ")
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class Words:
    """A ragged array of words with one row per text, whose ``codes`` index into the block's ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split texts into words on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(texts)
        words = parts.values
        offsets = parts.offsets.to_numpy().astype(np.int64)
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = pc.dictionary_encode(words.filter(non_empty))
        n_empty_before = np.flatnonzero(~non_empty).searchsorted(offsets)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets - n_empty_before
        )

    @classmethod
    def between_signs(cls, texts: pa.Array) -> Words:
        """Lowercase A-Z and split on non-alphanumeric ASCII characters. Non-ASCII characters are preserved."""
        content, offsets = byte_view(pc.ascii_lower(texts))
        spaced = np.frombuffer(
            content.tobytes().translate(_PUNCTUATION_TO_SPACES), np.uint8
        )
        return cls.between_spaces(binary_array(spaced, offsets).view(pa.string()))

    @property
    def lengths(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word. Hashes are stable across blocks."""
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's ``width``-word shingles, in order, as a ragged array.

        A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
        """
        lengths = self.lengths
        padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        word_hashes = np.insert(
            self.vocabulary_hashes()[self.codes],
            np.repeat(self.offsets[1:], padding),
            0,
        )
        rolling_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
        for i in range(width):
            rolling_hashes *= _STEP
            rolling_hashes += word_hashes[i : i + len(rolling_hashes)]
        counts = np.maximum(lengths + padding - width + 1, 0)
        return mix64(
            rolling_hashes[
                concat_ranges(lengths_to_offsets(lengths + padding)[:-1], counts)
            ]
        ), lengths_to_offsets(counts)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's ``shingles``, deduplicated and sorted in ascending order."""
        shingles, offsets = self.shingles(width)
        for row in np.split(shingles, offsets[1:-1]):
            row.sort()
        duplicate_indices = np.setdiff1d(
            np.flatnonzero(shingles[1:] == shingles[:-1]) + 1,
            offsets,
            assume_unique=True,
        )
        return np.delete(
            shingles, duplicate_indices
        ), offsets - duplicate_indices.searchsorted(offsets)
