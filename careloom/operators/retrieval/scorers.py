"""Scoring functions for a single search tile. Every scorer is exact and breaks ties in favor of the earlier item."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from careloom.functions.vectors import as_matrix, normalize_rows
from careloom.operators.retrieval.ranking import quantize_scores
from careloom.operators.retrieval.tiles import Matches

# Covers both single-precision rounding error and the tolerance within which scores tie.
SCREENING_TOLERANCE = 1e-4

# Queries are scored in batches of at most this many rows and this many scores.
_STRIP_ROWS, _STRIP_CELLS = 128, 1_000_000
# A term shared by more than this fraction of a tile's pairs is faster to count with a matrix product.
_COMMON_PAIR_SHARE = 0.01
_MAX_DENSE_CELLS = 4_000_000
# Offsets the screening tolerance so that the minimum admits every positive score, however small, but not 0.
_ABOVE_ZERO = np.nextafter(SCREENING_TOLERANCE, 1.0)


class _Postings:
    """Inverted index for one tile: maps each term to the items containing it and, optionally, its ``impacts``."""

    def __init__(
        self, terms: pa.Array, lengths: np.ndarray, impacts: np.ndarray | None = None
    ) -> None:
        encoded = terms.dictionary_encode()
        term_ids = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary
        self.sizes = np.bincount(term_ids)
        term_order = np.argsort(term_ids, kind="stable")
        offsets = np.cumsum(self.sizes)[:-1]
        self.items = np.split(
            np.repeat(np.arange(len(lengths)), lengths)[term_order], offsets
        )
        self.impacts = (
            None if impacts is None else np.split(impacts[term_order], offsets)
        )

    def term_ids(self, queries: pa.ListArray) -> list[np.ndarray]:
        """Return each query's term IDs, dropping out-of-vocabulary terms."""
        ids = pc.index_in(queries.flatten(), self.vocabulary).fill_null(-1).to_numpy()
        offsets = np.cumsum(queries.value_lengths().to_numpy())[:-1]
        return [query_terms[query_terms >= 0] for query_terms in np.split(ids, offsets)]


def iter_row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices that keep the size of each score matrix bounded."""
    batch_size = max(1, min(_STRIP_ROWS, _STRIP_CELLS // n_columns))
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def _top_k_candidates(estimates: np.ndarray, k: int, minimum: float) -> np.ndarray:
    """Return the indices of columns that could be in any row's top ``k``, based on single-precision scores."""
    n_columns = estimates.shape[1]
    block_maxima = np.maximum.reduceat(
        estimates, np.arange(0, n_columns, max(1, n_columns // (8 * k))), axis=1
    )
    thresholds = np.sort(block_maxima, axis=1)[:, -min(k, block_maxima.shape[1])]
    thresholds = np.maximum(thresholds, minimum) - SCREENING_TOLERANCE
    return np.flatnonzero((estimates >= thresholds[:, None]).any(axis=0))


def _best(
    scores: np.ndarray, row_offset: int, columns: np.ndarray, k: int, minimum: float
) -> Iterator[Matches]:
    quantized = quantize_scores(scores)
    rows = np.arange(len(scores))
    for _ in range(min(k, len(columns))):
        top_indices = quantized.argmax(axis=1)
        is_match = quantized[rows, top_indices] >= quantize_scores(minimum)
        yield row_offset + rows[is_match], columns[top_indices[is_match]], scores[
            rows, top_indices
        ][is_match]
        quantized[rows, top_indices] = -np.inf


def cosine_of_vectors(
    queries: pa.ListArray, items: pa.ListArray, k: int, minimum: float = -1.0
) -> Iterator[Matches]:
    """Score vectors by cosine similarity. Pairs are screened in float32, and candidates are rescored in float64."""
    item_vectors = normalize_rows(as_matrix(items))
    screening_matrix = np.ascontiguousarray(item_vectors.T, dtype=np.float32)
    for rows in iter_row_slices(len(queries), len(item_vectors)):
        query_vectors = normalize_rows(as_matrix(queries[rows]))
        columns = _top_k_candidates(
            query_vectors.astype(np.float32) @ screening_matrix, k, minimum
        )
        yield from _best(
            query_vectors @ item_vectors[columns].T, rows.start, columns, k, minimum
        )


def cosine_of_sets(
    queries: pa.ListArray, items: pa.ListArray, k: int, minimum: float
) -> Iterator[Matches]:
    """Score non-empty term sets by cosine. Rare terms are counted via postings, common ones via a matrix product."""
    query_sizes, item_sizes = (
        side.value_lengths().to_numpy().astype(np.int64) for side in (queries, items)
    )
    postings = _Postings(items.flatten(), item_sizes)
    query_terms = postings.term_ids(queries)

    pair_counts = postings.sizes * np.bincount(
        np.concatenate(query_terms), minlength=len(postings.sizes)
    )
    n_common = min(
        np.sum(pair_counts > _COMMON_PAIR_SHARE * len(queries) * len(items)),
        _MAX_DENSE_CELLS // len(items),
    )
    common_terms = {
        term: index
        for index, term in enumerate(np.argsort(-pair_counts)[:n_common].tolist())
    }
    item_matrix = np.zeros((len(common_terms), len(items)), np.float32)
    for term, index in common_terms.items():
        item_matrix[index, postings.items[term]] = 1

    query_scale, item_scale = (
        sizes.astype(np.float32) ** -0.5 for sizes in (query_sizes, item_sizes)
    )
    for rows in iter_row_slices(len(queries), len(items)):
        batch = [terms.tolist() for terms in query_terms[rows]]
        query_matrix = np.zeros((len(batch), len(common_terms)), np.float32)
        for row, terms in zip(query_matrix, batch, strict=True):
            row[[common_terms[term] for term in terms if term in common_terms]] = 1
        overlaps = query_matrix @ item_matrix
        for row, terms in zip(overlaps, batch, strict=True):
            if rare_postings := [
                postings.items[term] for term in terms if term not in common_terms
            ]:
                np.add.at(row, np.concatenate(rare_postings), np.float32(1))
        estimates = overlaps * item_scale
        estimates *= query_scale[rows, None]
        columns = _top_k_candidates(estimates, k, minimum)
        scores = overlaps[:, columns] / np.sqrt(
            np.outer(query_sizes[rows], item_sizes[columns])
        )
        yield from _best(scores, rows.start, columns, k, minimum)


def sum_of_impacts(
    queries: pa.ListArray, items: pa.ListArray, k: int
) -> Iterator[Matches]:
    """Score items by summing their positive ``impact`` over a query's term set. A match must share a ``term``."""
    item_terms = items.flatten()
    postings = _Postings(
        item_terms.field("term"),
        items.value_lengths().to_numpy(),
        item_terms.field("impact").to_numpy(),
    )
    query_terms = postings.term_ids(queries)
    for rows in iter_row_slices(len(queries), len(items)):
        sums = np.zeros((len(query_terms[rows]), len(items)))
        for row, term_ids in zip(sums, query_terms[rows], strict=True):
            if terms := term_ids.tolist():
                item_indices = np.concatenate([postings.items[term] for term in terms])
                np.add.at(
                    row,
                    item_indices,
                    np.concatenate([postings.impacts[term] for term in terms]),
                )
        columns = _top_k_candidates(sums, k, _ABOVE_ZERO)
        scores = sums[:, columns]
        yield from _best(
            np.where(scores > 0, scores, -1.0), rows.start, columns, k, 0.0
        )
