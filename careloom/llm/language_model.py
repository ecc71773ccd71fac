"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of every order.
Mixture weights are bucketed by the longest context seen in training and its count, binned by powers of two. They
are learned by expectation-maximisation on leave-one-out counts: each training document in turn is subtracted from
the counts and predicted from the remaining documents.

Texts are split on ASCII whitespace, with A to Z lowercased and one end-of-text token appended.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careloom.llm.arrays import mix64, ranked, row_sums
from careloom.llm.ngram_counts import NgramCounts, TokenBlock
from careloom.sources.storage import stored

# Held-out tokens are aggregated into histogram cells with one axis per order. This cap keeps the cell count small.
MAX_ORDER = 3
EM_ITERATIONS = 100

_BUCKETS_PER_ORDER = 64
# A cell spans a factor of four in each estimate; the last index on each axis is reserved for zero estimates.
_CELLS_PER_AXIS = 32


@dataclass(frozen=True)
class InterpolatedModel:
    """N-gram counts and mixture weights. ``weights[bucket]`` holds the uniform weight, then one weight per order."""

    counts: NgramCounts
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, training: Column, order: int = MAX_ORDER
    ) -> InterpolatedModel:
        """Fit the model on the rows of ``docs`` where ``training`` is true. Rows are not deduplicated."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
        counts = NgramCounts.gather(docs, training, order)
        components = [f"part_{length}" for length in range(order + 1)]
        aggregate_cells = partial(
            _aggregate_held_out_cells, n_tokens=counts.n_tokens, n_types=counts.n_types
        )
        cells = counts.map_blocks(
            aggregate_cells,
            ", ".join(["cell long", *(f"{name} double" for name in components)]),
        )
        sums = stored(
            cells.groupBy("cell").agg(*(F.sum(name).alias(name) for name in components))
        )
        totals = sums.toArrow().sort_by("cell")
        buckets = totals["cell"].to_numpy() // _CELLS_PER_AXIS**order
        return cls(
            counts,
            _learn_weights(
                buckets,
                np.column_stack([totals[name].to_numpy() for name in components]),
            ),
        )

    def scores(self) -> DataFrame:
        """Score every row passed to ``fit``, including held-out rows and rows with null or duplicate IDs.

        ``score`` is the log10 probability of the text, and ``base_score`` is its log10 probability under a unigram
        model with add-0.5 smoothing. ``n_known`` is how many of its ``n_tokens`` were seen in training. All
        out-of-vocabulary words count as a single type in the uniform component. Null or empty text consists of just
        the end-of-text token. If there are no training rows, every score is 0.
        """
        score = partial(
            _score_block,
            weights=self.weights,
            n_tokens=self.counts.n_tokens,
            n_types=self.counts.n_types,
        )
        schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
        perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        return self.counts.map_blocks(score, schema).withColumn(
            "perplexity", perplexity
        )


def _estimate_probabilities(
    block: TokenBlock, counts: np.ndarray, n_tokens: np.ndarray | int, n_types: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its probability under the uniform component and each n-gram order."""
    # The start-of-text count equals the end-of-text count. Any other context is the preceding (n-1)-gram.
    n_texts = counts[0, block.offsets[1:] - 1]
    contexts = [
        np.broadcast_to(n_tokens, counts.shape[1]),
        *(block.preceding(row, n_texts) for row in counts[:-1]),
    ]
    estimates = np.full((len(counts) + 1, counts.shape[1]), 1 / (n_types + 1))
    buckets = np.zeros(counts.shape[1], np.int64)
    for length, context_counts in enumerate(contexts, 1):
        estimates[length] = counts[length - 1] / np.maximum(context_counts, 1)
        buckets = np.where(
            context_counts > 0,
            length * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1] - 1,
            buckets,
        )
    return buckets, estimates


def _aggregate_held_out_cells(
    block: TokenBlock, counts: np.ndarray, n_tokens: int, n_types: int
) -> pa.Table:
    """Compute each training token's leave-one-document-out estimates, normalise them to sum to 1, and sum by cell."""
    is_training = block.per_token(block.training)
    doc_hashes = block.per_token(mix64(np.arange(len(block.training))))
    # An n-gram can repeat within a document only if its (n-1)-gram suffix does.
    repeat_candidates = np.flatnonzero(is_training)
    counts -= is_training
    for length in range(1, len(counts) + 1):
        _, group_ids = ranked((block.ngrams(length) + doc_hashes)[repeat_candidates])
        repeat_counts = np.bincount(group_ids)[group_ids] - 1
        counts[length - 1, repeat_candidates] -= repeat_counts
        repeat_candidates = repeat_candidates[repeat_counts > 0]
    cells, estimates = _estimate_probabilities(
        block, counts, n_tokens - block.per_token(np.diff(block.offsets)), n_types
    )
    cells, estimates = cells[is_training], estimates.compress(is_training, axis=1)
    for row in estimates[1:]:
        cells = cells * _CELLS_PER_AXIS + np.where(
            row > 0, (1 - np.frexp(row)[1]) // 2, _CELLS_PER_AXIS - 1
        )
    encoded = pa.array(cells).dictionary_encode()
    distinct_cells, group_ids = encoded.dictionary, encoded.indices.to_numpy()
    sums = (
        np.bincount(group_ids, fractions).astype(np.float64)
        for fractions in estimates / estimates.sum(axis=0)
    )
    return pa.table(
        {"cell": distinct_cells}
        | {f"part_{length}": column for length, column in enumerate(sums)}
    )


def _learn_weights(buckets: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation, weighting each cell by its token count (its row sum).

    Each bucket has a prior of one pseudo-count spread over its available components, so no text has probability 0.
    """
    n_components = cells.shape[1]
    bucket_orders = np.arange(n_components * _BUCKETS_PER_ORDER) // _BUCKETS_PER_ORDER
    weights = prior = (np.arange(n_components) <= bucket_orders[:, None]) / (
        bucket_orders[:, None] + 1
    )
    token_counts = cells.sum(axis=1, keepdims=True)
    for _ in range(EM_ITERATIONS):
        joint = weights[buckets] * cells
        responsibilities = joint * token_counts / joint.sum(axis=1, keepdims=True)
        expected_counts = prior + np.column_stack(
            [np.bincount(buckets, col, len(prior)) for col in responsibilities.T]
        )
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
    for bucket in np.setdiff1d(np.arange(len(prior)), buckets):
        if bucket % _BUCKETS_PER_ORDER:
            weights[bucket] = weights[bucket - 1]
    return weights


def _score_block(
    block: TokenBlock,
    counts: np.ndarray,
    weights: np.ndarray,
    n_tokens: int,
    n_types: int,
) -> pa.Table:
    buckets, estimates = _estimate_probabilities(block, counts, n_tokens, n_types)
    mixture_probs = sum(
        weight[buckets] * estimate
        for weight, estimate in zip(weights.T, estimates, strict=True)
    )
    unigram_probs = (counts[0] + 0.5) / (n_tokens + 0.5 * (n_types + 1))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": ~block.training,
            "n_tokens": np.diff(block.offsets),
            "n_known": row_sums(counts[0] > 0, block.offsets),
            "base_score": row_sums(np.log10(unigram_probs), block.offsets),
            "score": row_sums(np.log10(mixture_probs), block.offsets),
        }
    )
