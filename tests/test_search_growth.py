"""Tests that search shuffle size and memory usage stay proportional to input size. All data is synthetic."""

import random
import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from careloom.functions.vectors import as_vectors
from careloom.operators.core.relational import top_per_key
from careloom.operators.retrieval import scorers, tiles, vector_search
from careloom.operators.retrieval.ranking import best_per_query
from careloom.operators.retrieval.tiles import TiledSearch, store_search_inputs
from careloom.operators.retrieval.vector_index import VectorIndex
from careloom.sources.storage import unique_name
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.test_retrieval import top_k_pairs, normalize_rows, make_embeddings_df


def test_intermediate_hit_count_does_not_scale_with_shard_count(spark):
    rng = np.random.default_rng(3)
    parallelism = spark.sparkContext.defaultParallelism
    queries = rng.normal(size=(30, 4))
    items = rng.normal(size=(20 * 5 * parallelism, 4))
    items[::7] = queries[0]
    input_dfs = make_embeddings_df(spark, "query", queries), make_embeddings_df(
        spark, "item", items
    )
    search_inputs = store_search_inputs(
        *(df.withColumnRenamed("embedding", "features") for df in input_dfs)
    )
    with patch.object(tiles, "best_per_query", side_effect=best_per_query) as merge_spy:
        matches_df = TiledSearch(
            scorers.cosine_of_vectors, k=3, tile_values=80
        ).in_all_shards(*search_inputs)
    assert merge_spy.call_args.args[0].count() <= 3 * len(queries) * parallelism
    assert_same_rows(
        collect_sorted_rows(matches_df),
        top_k_pairs(normalize_rows(queries) @ normalize_rows(items).T, 3),
    )


def test_query_fan_out_is_bounded_for_unclustered_vectors(spark):
    rng = np.random.default_rng(4)
    queries = rng.normal(size=(20, 32))
    items = rng.normal(size=(600, 32))
    input_dfs = make_embeddings_df(spark, "query", queries), make_embeddings_df(
        spark, "item", items
    )
    with patch.object(
        TiledSearch, "within_cells", autospec=True, side_effect=TiledSearch.within_cells
    ) as search_spy:
        matches_df = vector_search.find_nearest_neighbors(
            *input_dfs, 32, cluster_items=1
        )
    probe_counts = [
        len(list_ids)
        for call in search_spy.call_args_list
        for (list_ids,) in collect_sorted_rows(call.args[1], "list_id")
    ]
    assert max(probe_counts) <= 16
    assert_same_rows(
        collect_sorted_rows(matches_df),
        top_k_pairs(normalize_rows(queries) @ normalize_rows(items).T, 5),
    )


def measure_shuffle_bytes(spark, action):
    sc = spark.sparkContext
    job_group = unique_name("measured")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


def test_ad_hoc_search_prepares_items_without_shuffling_vectors(spark):
    vectors = np.random.default_rng(6).normal(size=(4000, 64))
    queries_df = make_embeddings_df(spark, "query", vectors[:3])
    items_df = make_embeddings_df(spark, "item", vectors)

    def prepare_search():
        with patch.object(
            VectorIndex, "search_exactly", side_effect=InterruptedError
        ), pytest.raises(InterruptedError):
            vector_search.find_nearest_neighbors(queries_df, items_df, 64)

    assert 0 < measure_shuffle_bytes(spark, prepare_search) < vectors.nbytes / 10


@pytest.mark.parametrize("slots", [1, 3, vector_search.COPY_SLOTS])
def test_only_excess_duplicates_are_dropped_despite_hash_collisions(spark, slots):
    rows = [(key, [1.0, 0.0]) for key in (None, 1, 1, 2, 3)] + [
        (0, [1.0, -0.0]),
        (4, None),
        (5, []),
    ]
    rows += [(key, [float(key), 1.0]) for key in range(6, 20)] * 2
    items_df = spark.createDataFrame(rows, "item int, embedding array<double>")
    with patch.object(vector_search, "COPY_SLOTS", slots):
        for df in (items_df, items_df.limit(0)):
            expected_df = top_per_key(df, ["embedding"], ["item"], 3).drop("rank")
            assert collect_sorted_rows(
                vector_search._limit_duplicate_vectors(df, 3)
            ) == collect_sorted_rows(expected_df)


def test_shared_term_matches_even_with_near_zero_impact():
    items = pa.array([[{"term": "a", "impact": 2.0}], [{"term": "b", "impact": 1e-9}]])
    match_batches = scorers.sum_of_impacts(pa.array([["b"], ["a"], ["c"]]), items, 2)
    assert [hit for batch in match_batches for hit in zip(*batch, strict=True)] == [
        (0, 1, 1e-9),
        (1, 0, 2.0),
    ]


def measure_peak_memory_mb(match_batches):
    tracemalloc.start()
    try:
        next(match_batches)
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_scoring_full_tile_of_word_sets_uses_bounded_memory():
    row_indices = np.arange(tiles.TILE_VALUES // 50)[:, None]
    word_sets = as_vectors((row_indices * 7 + np.arange(50)) % 400).cast(
        pa.list_(pa.string())
    )
    assert (
        measure_peak_memory_mb(
            scorers.cosine_of_sets(word_sets, word_sets, 3, minimum=0.5)
        )
        < 64
    )


def test_scoring_full_tile_of_vectors_uses_bounded_memory():
    vectors = as_vectors(
        np.random.default_rng(6).normal(size=(tiles.TILE_VALUES // 64, 64))
    )
    assert measure_peak_memory_mb(scorers.cosine_of_vectors(vectors, vectors, 5)) < 22
