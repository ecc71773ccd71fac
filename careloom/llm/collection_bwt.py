"""Column-wise construction of a string collection's Burrows-Wheeler transform (BWT) and LCP array.

This follows Bauer, Cox and Rosone (2013) and Cox, Garofalo, Rosone and Sciortino (2016). Each iteration prepends
one symbol to every string, inserting one suffix per string into the sorted order. Suffixes are never compared
directly: a new suffix's rank and longest common prefix (LCP) values are derived from those of the suffix it
extends. Between iterations the BWT and LCP array are spilled to a file, which is read and rewritten sequentially.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyarrow import fs

from careloom.llm.arrays import concat_ranges, offsets_to_row_indices


@dataclass(frozen=True)
class CollectionBwt:
    """The BWT and LCP array over the sorted suffixes of all strings, with empty suffixes first.

    ``symbols`` holds the byte preceding each suffix, and ``prefixes`` holds its capped LCP with the previous suffix.
    ``whole_ranks[i]`` is the rank of the full string ``i``; ``symbols`` is undefined at those ranks.
    """

    symbols: np.ndarray
    prefixes: np.ndarray
    whole_ranks: np.ndarray

    @classmethod
    def build(
        cls,
        content: np.ndarray,
        offsets: np.ndarray,
        max_lcp: int,
        folder: fs.FileSystem,
    ) -> CollectionBwt:
        """Build the BWT from a ragged array of bytes, spilling to ``folder``, which must be empty."""
        lengths = np.diff(offsets)
        # Row ``c`` holds the symbols preceding position ``c``. Shorter strings start in later iterations, so all
        # strings finish in the same one.
        preceding_symbols = np.zeros((lengths.max() + 1, len(lengths)), np.uint8)
        preceding_symbols[
            concat_ranges(1, lengths), offsets_to_row_indices(offsets)
        ] = content

        spill_files = _GenerationFiles(folder, np.min_scalar_type(max_lcp + 1))
        string_ids = ranks = np.empty(0, np.int64)
        for column in range(lengths.max(), -1, -1):
            symbols, lcp = spill_files.read()
            new_ranks, rank_order, updated_ranks, updated_lcp = _extend(
                symbols, lcp, ranks, max_lcp
            )
            new_string_ids = np.flatnonzero(lengths == column)
            n_empty = len(string_ids) + len(new_string_ids)
            ranks = np.concatenate(
                [np.arange(len(string_ids), n_empty), n_empty + new_ranks]
            )
            string_ids = np.concatenate([new_string_ids, string_ids[rank_order]])

            is_existing = np.ones(len(symbols) + len(ranks), bool)
            is_existing[ranks] = False
            merged_symbols, merged_lcp = (
                np.zeros(len(is_existing), array.dtype) for array in (symbols, lcp)
            )
            merged_symbols[is_existing], merged_lcp[is_existing] = symbols, lcp
            merged_symbols[ranks] = preceding_symbols[column, string_ids]
            merged_lcp[n_empty + updated_ranks] = updated_lcp
            spill_files.write(merged_symbols, merged_lcp)
        return cls(*spill_files.read(), ranks[np.argsort(string_ids)])

    def suffix_ranks(self, n_columns: int) -> np.ndarray:
        """Return the inverse suffix array: the suffix rank at the first ``n_columns`` positions of each string.

        Entries past the end of a string are undefined.
        """
        symbols = self.symbols.astype(np.int16)
        symbols[self.whole_ranks] = -1
        next_suffix_ranks = np.argsort(symbols, kind="stable")
        columns = [self.whole_ranks]
        for _ in range(n_columns - 1):
            columns.append(next_suffix_ranks[columns[-1]])
        return np.column_stack(columns)


def _extend(
    symbols: np.ndarray, lcp: np.ndarray, ranks: np.ndarray, max_lcp: int
) -> tuple[np.ndarray, ...]:
    """Extend each suffix at ``ranks`` (sorted ascending) by prepending its BWT symbol.

    Return the new suffixes' sorted ranks among the non-empty suffixes, the matching permutation of ``ranks``,
    the ranks whose LCP changes, and their new LCP values.
    """
    source_ranks = np.argsort(symbols, kind="stable")
    is_active = np.zeros(len(symbols), bool)
    is_active[ranks] = True
    new_ranks = np.flatnonzero(is_active.take(source_ranks))

    # For adjacent suffixes with the same first symbol, the LCP is 1 plus the minimum LCP between their source ranks.
    updated_ranks = np.concatenate(
        [new_ranks, new_ranks[new_ranks + 1 < len(symbols)] + 1]
    )
    updated_ranks = updated_ranks[np.argsort(source_ranks[updated_ranks])]
    lower = source_ranks[updated_ranks - 1]
    upper = source_ranks[updated_ranks]
    same_symbol = np.flatnonzero(
        (updated_ranks > 0) & (symbols[lower] == symbols[upper])
    )
    bounds = np.column_stack([lower[same_symbol], upper[same_symbol]]).ravel()
    updated_lcp = np.zeros(len(updated_ranks), lcp.dtype)
    updated_lcp[same_symbol] = np.minimum(
        np.minimum.reduceat(np.roll(lcp, -1), bounds)[::2] + 1, max_lcp
    )
    return (
        new_ranks,
        np.argsort(symbols[ranks], kind="stable"),
        updated_ranks,
        updated_lcp,
    )


class _GenerationFiles:
    """Spill files, one per iteration, each holding the BWT followed by the LCP array."""

    def __init__(self, folder: fs.FileSystem, lcp_dtype: np.dtype) -> None:
        self._folder = folder
        self._prefix_type = lcp_dtype
        self._number = 0
        self.write(np.empty(0, np.uint8), np.empty(0, lcp_dtype))

    def write(self, symbols: np.ndarray, lcp: np.ndarray) -> None:
        self._number, self._n_suffixes = self._number + 1, len(symbols)
        with self._folder.open_output_stream(f"{self._number}.bwt") as stream:
            stream.write(symbols)
            stream.write(lcp)

    def read(self) -> tuple[np.ndarray, np.ndarray]:
        """Read the arrays from the latest spill file, then delete it, since no later iteration needs it."""
        with self._folder.open_input_stream(f"{self._number}.bwt") as stream:
            symbols = stream.read(self._n_suffixes)
            lcp = stream.read(self._n_suffixes * self._prefix_type.itemsize)
        self._folder.delete_file(f"{self._number}.bwt")
        return np.frombuffer(symbols, np.uint8), np.frombuffer(lcp, self._prefix_type)
