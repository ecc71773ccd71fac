"""Spherical k-means over a table of embeddings. Each iteration is one scan that returns only per-cluster sums.

MLlib's k-means initializes from a partitioning-dependent sample and tests convergence by centroid movement.
An index must be deterministic across runs, and needs nearly all vectors to be in their nearest inverted list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count_distinct,
    pmod,
    posexplode,
    rint,
    sqrt,
    transform,
    xxhash64,
)

from careloom.functions.expressions import bind
from careloom.functions.vectors import (
    as_matrix,
    as_vectors,
    squared_norm,
    normalize_rows,
)
from careloom.operators.retrieval.scorers import iter_row_slices

# Training converges when at most this fraction of vectors is closer to another cluster's centroid.
CONVERGENCE_TOLERANCE = 0.04
MAX_PASSES = 100


def iter_cosine_similarities(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield cosine similarities between unit vectors and centroids, one bounded slice of rows at a time."""
    return (
        (rows, unit_vectors[rows] @ centroids.T)
        for rows in iter_row_slices(len(unit_vectors), len(centroids))
    )


def _nearest_centroids(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            scores.argmax(axis=1)
            for _, scores in iter_cosine_similarities(unit_vectors, centroids)
        ]
    )


@dataclass(frozen=True)
class Clustering:
    """A k-means result: the centroids used for assignment (``anchors``) and the clusters' ``means`` and ``sizes``."""

    anchors: np.ndarray
    means: np.ndarray
    sizes: np.ndarray

    def lists_per_cluster(self, n_lists: int) -> np.ndarray:
        """Return the number of inverted lists allocated to each cluster.

        Each cluster gets one. If the items have too few distinct directions, the extra lists are allocated in
        proportion to cluster size to spread out duplicate vectors.
        """
        n_extra_lists = n_lists - len(self.sizes)
        return 1 + n_extra_lists * self.sizes // max(self.sizes.sum(), 1)

    def assign(
        self, items: DataFrame, n_lists: int, names: np.ndarray | None = None
    ) -> DataFrame:
        """Add each item's ``list_id``, and its cosine similarity to its cluster mean as ``centre_score``.

        List IDs are taken from ``names`` if given, and are otherwise numbered from 0.
        """
        names = np.arange(n_lists) if names is None else names
        arrays = (
            self.anchors,
            normalize_rows(self.means),
            self.lists_per_cluster(n_lists),
            names,
        )
        broadcast_arrays = items.sparkSession.sparkContext.broadcast(arrays)

        def assign_lists(vectors: pa.Array, key_hashes: pa.Array) -> pa.Array:
            unit_vectors, (centroids, unit_means, list_counts, list_names) = (
                normalize_rows(as_matrix(vectors)),
                broadcast_arrays.value,
            )
            labels = _nearest_centroids(unit_vectors, centroids)
            list_ids = list_names[
                (np.cumsum(list_counts) - list_counts)[labels]
                + key_hashes.to_numpy() % list_counts[labels]
            ]
            scores = (unit_vectors * unit_means[labels]).sum(axis=1)
            return pa.StructArray.from_arrays(
                [list_ids.astype(np.int32), scores], ["list_id", "centre_score"]
            )

        key_hash = xxhash64(*items.drop("embedding").columns)
        assignment = arrow_udf(assign_lists, "list_id int, centre_score double")(
            "embedding", key_hash
        )
        return items.withColumn("_place", assignment).select(*items.columns, "_place.*")


def cluster(
    items: DataFrame, k: int, dimensions: int, settle: bool = True
) -> Clustering:
    """Group materialized items with valid embeddings into at most ``k`` clusters using Lloyd's algorithm.

    Raises ``RuntimeError`` if training does not converge. If ``settle`` is false, each vector is simply assigned to
    its nearest initial centroid.
    """
    initial_centroids = _init_centroids(items, k) if k else np.empty((0, dimensions))
    current, _ = _assign_clusters(items, initial_centroids, initial_centroids)
    if not settle:
        return current
    for _ in range(MAX_PASSES):
        centroids = np.where(
            current.sizes[:, None] > 0, normalize_rows(current.means), current.anchors
        )
        updated, n_reassigned = _assign_clusters(items, centroids, current.anchors)
        if n_reassigned <= CONVERGENCE_TOLERANCE * current.sizes.sum():
            return current
        current = updated
    raise RuntimeError(f"The clusters did not settle in {MAX_PASSES} passes.")


def _init_centroids(items: DataFrame, k: int) -> np.ndarray:
    """Sample distinct directions by hash, so the choice is pseudorandom, deterministic and unbiased by duplicates."""
    direction = bind(
        sqrt(squared_norm("embedding")),
        lambda norm: transform(
            "embedding", lambda value: rint(value / norm * 10_000).cast("int")
        ),
    )
    directions = items.select(direction.alias("seed"))
    n_directions = directions.agg(count_distinct(xxhash64("seed"))).scalar()
    # Downsample to about ``2 * k`` candidates first, so that each task does not return its own top ``k``.
    candidates = directions.filter(
        pmod(xxhash64("seed"), n_directions) < 2 * k + 50
    ).distinct()
    return normalize_rows(
        as_matrix(
            candidates.orderBy(xxhash64("seed"), "seed").limit(k).toArrow()["seed"]
        )
    )


def _assign_clusters(
    items: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[Clustering, int]:
    """Return the clustering for ``centroids`` and the number of vectors reassigned since ``previous_centroids``."""
    broadcast_centroids = items.sparkSession.sparkContext.broadcast(
        (centroids, previous_centroids)
    )
    # One row per cluster: the sum of its unit vectors, its size, and the number of vectors reassigned to it.
    shape = (len(centroids), centroids.shape[1] + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            unit_vectors = normalize_rows(as_matrix(batch["embedding"]))
            labels, previous_labels = (
                _nearest_centroids(unit_vectors, matrix)
                for matrix in broadcast_centroids.value
            )
            np.add.at(
                totals,
                labels,
                np.column_stack(
                    [
                        unit_vectors,
                        np.ones(len(unit_vectors)),
                        labels != previous_labels,
                    ]
                ),
            )
        nonempty_clusters = np.flatnonzero(totals[:, -2])
        yield pa.record_batch(
            {
                "cluster": nonempty_clusters,
                "totals": as_vectors(totals[nonempty_clusters]),
            }
        )

    aggregated = (
        items.select("embedding")
        .mapInArrow(aggregate_partition, "cluster bigint, totals array<double>")
        .select("cluster", posexplode("totals").alias("position", "value"))
        .groupBy("cluster", "position")
        .agg(F.sum("value").alias("total"))
        .toArrow()
    )
    broadcast_centroids.unpersist()
    totals = np.zeros(shape)
    totals[aggregated["cluster"].to_numpy(), aggregated["position"].to_numpy()] = (
        aggregated["total"].to_numpy()
    )
    sums = totals[:, :-2]
    sizes = totals[:, -2].astype(np.int64)
    reassigned_counts = totals[:, -1]
    return Clustering(centroids, sums / np.maximum(sizes, 1)[:, None], sizes), int(
        reassigned_counts.sum()
    )
