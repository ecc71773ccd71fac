"""Vector search with an inverted file (IVF) index (Jegou, Douze and Schmid, 2011).

Vectors are clustered into inverted lists. A query is compared with the centroids and then probes only some lists:
the nearest few for an approximate search, or all that could contain a better match for an exact search.
A refresh keeps the centroids fixed and writes only the new vectors and tombstones for those they replace.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    lit,
    size,
    xxhash64,
)

from careloom.functions.vectors import as_matrix, as_vectors, normalize_rows
from careloom.operators.core.relational import top_per_key
from careloom.operators.retrieval import kmeans
from careloom.operators.retrieval.ranking import FEATURES, best_per_query
from careloom.operators.retrieval.replacements import REPLACED, exclude_replaced
from careloom.operators.retrieval.scorers import SCREENING_TOLERANCE, cosine_of_vectors
from careloom.operators.retrieval.tiles import TILE_VALUES, SearchInput, TiledSearch
from careloom.sources.storage import materialize
from careloom.sources.versioned import Version, VersionedFolder

# The centroids are broadcast to every task, so their total number of values is capped (64 MB).
MAX_CENTRE_VALUES = 8_000_000
# Until the index is tuned, ``n_probe`` is this factor times the square root of the number of lists.
PROBES_PER_ROOT = 3
# The recall that tuning targets, and the number of queries sampled to measure it.
TARGET_RECALL = 0.98
RECALL_SAMPLE = 400
# An exact search replicates a query to at most this many lists. Beyond that, it falls back to brute force.
MAX_VISITS = 16

_NO_LISTS = "array<int>"


@dataclass(frozen=True)
class VectorIndex:
    """A persisted IVF index. Queries must have a key and a valid ``embedding``."""

    version: Version
    tile_values: int = TILE_VALUES

    @classmethod
    def open(cls, folder: VersionedFolder) -> VectorIndex:
        """Open the current version of the index."""
        return cls(folder.current())

    @classmethod
    def build(
        cls,
        folder: VersionedFolder,
        items: DataFrame,
        dimensions: int,
        min_list_size: int = 1,
        settle: bool = True,
        built_from: str | None = None,
        by_list: bool = True,
    ) -> VectorIndex:
        """Cluster items that have a key and a valid ``embedding``, and write them partitioned by list.

        The number of lists is the square root of the item count, reduced if needed to reach ``min_list_size``.
        A ``digest`` column is used for change detection; it defaults to a hash of the embedding.
        ``built_from`` identifies the state of the source data, so readers can detect a stale index.
        With ``by_list=False`` the items are written unpartitioned. This saves a shuffle, but every search scans all.
        """
        items = materialize(_with_digest(items))
        n_items = items.count()
        n_lists = math.ceil(min(math.sqrt(n_items), n_items / min_list_size))
        if n_lists * dimensions > MAX_CENTRE_VALUES:
            raise ValueError(
                f"The centres of {n_lists} lists are too many to broadcast; raise the lists' size."
            )
        clustering = kmeans.cluster(items, n_lists, dimensions, settle)

        with folder.replace() as version:
            n_probe = math.ceil(PROBES_PER_ROOT * math.sqrt(n_lists))
            version.properties.update(
                dimensions=dimensions, n_probe=n_probe, built_from=built_from
            )
            list_stats = _compute_list_stats(
                _add_vectors(version, clustering.assign(items, n_lists), by_list)
            ).toArrow()
            means = np.repeat(
                clustering.means, clustering.lists_per_cluster(n_lists), axis=0
            )
            centroids = list_stats.append_column(
                "centre", as_vectors(means[list_stats["list_id"].to_numpy()])
            )
            version.write(
                "centres", items.sparkSession.createDataFrame(centroids).coalesce(1)
            )
        return cls(version)

    @classmethod
    def refresh(
        cls,
        folder: VersionedFolder,
        items: DataFrame,
        scope: DataFrame | None = None,
        embed: Callable[[DataFrame], DataFrame] | None = None,
        built_from: str | None = None,
    ) -> VectorIndex:
        """Incrementally replace the indexed items with ``items``, or only those whose key matches a ``scope`` row.

        Items already indexed with the same ``digest`` are left unchanged. The rest are passed to ``embed``, if they
        have no ``embedding`` yet, and assigned to the nearest centroid. An empty index is rebuilt from scratch.
        """
        previous = cls.open(folder)
        incoming = materialize(_with_digest(items))
        built_from = built_from or previous.built_from
        columns = previous.vectors().drop("list_id", "centre_score").columns
        indexed = previous.vectors().select(*columns).drop("embedding")
        existing = materialize(
            indexed
            if scope is None
            else indexed.join(scope, scope.columns, "left_semi")
        )
        changed = incoming.join(existing, existing.columns, "left_anti")
        added = (embed(changed) if embed else changed).select(*columns)
        if not len(previous._lists):
            return cls.build(
                folder,
                added,
                previous.version.properties["dimensions"],
                built_from=built_from,
            )

        list_ids, centroids = previous._centres
        clustering = kmeans.Clustering(
            centroids, centroids, np.ones(len(centroids), np.int64)
        )
        with folder.extend() as version:
            version.properties["built_from"] = built_from
            removed = existing.join(incoming, existing.columns, "left_anti").drop(
                "digest"
            )
            version.write(
                REPLACED, removed.withColumn("replaced_in", lit(version.number))
            )
            _add_vectors(
                version, clustering.assign(materialize(added), len(centroids), list_ids)
            )
            list_stats = _compute_list_stats(cls(version).vectors()).join(
                previous.centres().select("list_id", "centre"), "list_id"
            )
            version.folders["centres"] = []
            version.write("centres", list_stats.coalesce(1))
        return cls(version)

    @classmethod
    def tune(
        cls,
        folder: VersionedFolder,
        queries: DataFrame,
        k: int = 5,
        target_recall: float = TARGET_RECALL,
    ) -> VectorIndex:
        """Run ``probes_for_recall`` on representative queries and save the result as the index's ``n_probe``."""
        n_probe = cls.open(folder).probes_for_recall(queries, k, target_recall)
        with folder.extend() as version:
            version.properties["n_probe"] = n_probe
        return cls(version)

    @property
    def built_from(self) -> str | None:
        """The state of the source data as of the last build or refresh, if recorded."""
        return self.version.properties["built_from"]

    @property
    def n_probe(self) -> int:
        """The default number of lists to probe per query."""
        return self.version.properties["n_probe"]

    def centres(self) -> DataFrame:
        """Return one row per list: its size, minimum ``centre_score`` and centroid (the mean of its unit vectors)."""
        return self.version.read("centres")

    def vectors(self) -> DataFrame:
        """Return the indexed items with ``digest``, ``list_id`` and ``centre_score``.

        If they are partitioned by list, a filter on ``list_id`` reads only the matching partition.
        """
        return self._vectors

    def search(
        self, queries: DataFrame, k: int = 5, n_probe: int | None = None
    ) -> DataFrame:
        """Return the ``k`` most similar items from each query's ``n_probe`` nearest lists.

        Probing more lists improves recall. ``n_probe`` defaults to the value stored with the index.
        """
        probes = array().cast(_NO_LISTS)
        if n_lists := len(self._lists):
            probes = self._nearest_lists(min(n_probe or self.n_probe, n_lists))
        query_probes = materialize(queries.withColumn("list_id", probes))
        return self._search_lists(
            TiledSearch(cosine_of_vectors, k, self.tile_values), query_probes
        )

    def probes_for_recall(
        self, queries: DataFrame, k: int = 5, target_recall: float = TARGET_RECALL
    ) -> int:
        """Estimate how many lists these queries must probe to reach ``target_recall`` at ``k``.

        This depends on how clustered the vectors are, so it is measured by running an exact search for a bounded
        sample of the queries, in one scan of the index.
        """
        query_key = queries.drop("embedding").columns
        sample = (
            queries.orderBy(xxhash64(*query_key))
            .limit(RECALL_SAMPLE)
            .toArrow()["embedding"]
            .combine_chunks()
        )
        if not len(sample) or not len(self._lists):
            return 1

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                matches = cosine_of_vectors(sample, batch["embedding"], k)
                query_indices, item_indices, scores = map(
                    np.concatenate, zip(*matches, strict=True)
                )
                yield pa.record_batch(
                    {
                        "query": query_indices,
                        "list_id": batch["list_id"].take(item_indices),
                        "score": scores,
                    }
                )

        indexed = self._vectors.select("embedding", "list_id")
        scored = indexed.mapInArrow(
            score_batches, "query bigint, list_id int, score double"
        )
        neighbours = top_per_key(
            scored, ["query"], [desc("score"), "list_id"], k
        ).toArrow()

        list_ids, centroids = self._centres
        similarities = normalize_rows(as_matrix(sample)) @ centroids.T
        query_list_pairs = zip(
            neighbours["query"].to_numpy(),
            np.searchsorted(list_ids, neighbours["list_id"]),
            strict=True,
        )
        probes_needed = [
            np.sum(similarities[query] >= similarities[query, list_index])
            for query, list_index in query_list_pairs
        ]
        return int(np.quantile(probes_needed, target_recall, method="higher"))

    def search_exactly(
        self, queries: DataFrame, k: int = 5, minimum: float = -1.0
    ) -> DataFrame:
        """Return each query's exact top ``k`` items among those that score at least ``minimum``.

        The nearest list gives a lower bound on the ``k``-th best score. By the triangle inequality on angles,
        another list can improve on it only if the query is close enough to that list's centroid. Queries close
        to too many centroids fall back to a brute-force search instead of being replicated to each list.
        """
        if not len(self._lists):
            return self.search(queries, k)
        query_key = queries.drop("embedding").columns
        search = TiledSearch(
            partial(cosine_of_vectors, minimum=minimum), k, self.tile_values
        )
        initial_probes = materialize(
            queries.withColumn("list_id", self._nearest_lists(1))
        )
        hits = materialize(self._search_lists(search, initial_probes))

        thresholds = hits.filter(col("rank") == k).select(*query_key, "score")
        extra_lists = array_except(
            self._lists_in_reach(greatest("score", lit(minimum))), "list_id"
        )
        extra_probes = materialize(
            initial_probes.join(thresholds, query_key, "left").select(
                *queries.columns, extra_lists.alias("list_id")
            )
        )
        n_brute_force, n_probing = extra_probes.agg(
            count_if(isnull("list_id")), count_if(size("list_id") > 0)
        ).first()
        if not n_brute_force and not n_probing:
            return hits
        item_key = hits.drop(*query_key, "rank", "score").columns
        if n_probing:
            hits = hits.unionByName(
                self._search_lists(search, extra_probes.dropna(subset="list_id"))
            )
        if n_brute_force:
            brute_force_hits = self._search_all(
                search, extra_probes.filter(isnull("list_id")), n_brute_force
            )
            hits = hits.unionByName(brute_force_hits).dropDuplicates(
                [*query_key, *item_key]
            )
        return best_per_query(hits, query_key, item_key, k)

    @cached_property
    def _vectors(self) -> DataFrame:
        segments = (
            self.version.read("vectors", i, i + 1)
            for i in range(len(self.version.folders["vectors"]))
        )
        return exclude_replaced(reduce(DataFrame.unionByName, segments), self.version)

    @cached_property
    def _lists(self) -> pa.Table:
        return self.centres().toArrow().sort_by("list_id")

    @cached_property
    def _centres(self) -> tuple[np.ndarray, np.ndarray]:
        return self._lists["list_id"].to_numpy(), normalize_rows(
            as_matrix(self._lists["centre"])
        )

    def _search_lists(self, search: TiledSearch, query_probes: DataFrame) -> DataFrame:
        dimensions = self.version.properties["dimensions"]
        list_sizes = self._lists.select(["list_id", "n_items"])
        item_value_counts = {
            entry["list_id"]: entry["n_items"] * dimensions
            for entry in list_sizes.to_pylist()
        }
        return search.within_cells(
            _to_search_input(query_probes),
            _to_search_input(self._vectors),
            "list_id",
            item_value_counts,
        )

    def _search_all(
        self, search: TiledSearch, queries: DataFrame, n_queries: int
    ) -> DataFrame:
        dimensions = self.version.properties["dimensions"]
        n_items = sum(self._lists["n_items"].to_pylist())
        inputs = ((queries, n_queries), (self._vectors, n_items))
        return search.in_all_shards(
            *(
                SearchInput(_to_search_input(df).drop("list_id"), n, n * dimensions)
                for df, n in inputs
            )
        )

    def _nearest_lists(self, n_probe: int) -> Column:
        broadcast_centroids = self.version.spark.sparkContext.broadcast(self._centres)

        def find_nearest_lists(vectors: pa.Array) -> pa.Array:
            list_ids, centroids = broadcast_centroids.value
            batches = kmeans.iter_cosine_similarities(
                normalize_rows(as_matrix(vectors)), centroids
            )
            indices = np.vstack(
                [
                    np.argpartition(-scores, n_probe - 1)[:, :n_probe].copy()
                    for _, scores in batches
                ]
            )
            return as_vectors(list_ids[indices])

        return arrow_udf(find_nearest_lists, "array<int>")("embedding")

    def _lists_in_reach(self, threshold: Column) -> Column:
        """Return the lists where an item could score at least ``threshold``, or null if more than ``MAX_VISITS``."""
        list_radii = _angle(self._lists["min_score"].to_numpy())
        broadcast_lists = self.version.spark.sparkContext.broadcast(
            (*self._centres, list_radii)
        )

        def find_candidate_lists(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            list_ids, centroids, radii = broadcast_lists.value
            query_radii = _angle(thresholds.to_numpy() - SCREENING_TOLERANCE)
            candidates = []
            for rows, scores in kmeans.iter_cosine_similarities(
                normalize_rows(as_matrix(vectors)), centroids
            ):
                in_range = _angle(scores) <= radii + query_radii[rows, None]
                candidates += [
                    list_ids[mask] if mask.sum() <= MAX_VISITS else None
                    for mask in in_range
                ]
            return pa.array(candidates, pa.list_(pa.int32()))

        return arrow_udf(find_candidate_lists, "array<int>")("embedding", threshold)


def _with_digest(items: DataFrame) -> DataFrame:
    return (
        items
        if "digest" in items.columns
        else items.withColumn("digest", xxhash64("embedding"))
    )


def _add_vectors(
    version: Version, assigned_vectors: DataFrame, by_list: bool = True
) -> DataFrame:
    added = assigned_vectors.withColumn("added_in", lit(version.number))
    return version.write("vectors", added, partition_by=["list_id"] if by_list else [])


def _compute_list_stats(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("list_id").agg(
        count("*").alias("n_items"), F.min("centre_score").alias("min_score")
    )


def _angle(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1.0, 1.0))


def _to_search_input(df: DataFrame) -> DataFrame:
    return df.drop("centre_score", "digest").withColumnRenamed("embedding", FEATURES)
