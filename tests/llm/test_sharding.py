"""Test load balance, slot assignment and edge cuts in label-propagation sharding."""

import zlib
from collections import Counter, defaultdict
from random import Random

from careloom.llm.queries import document_shards
from careloom.llm.sharding import shard_documents
from tests.helpers import collect_by_key, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, write_corpus


def assert_balanced_and_contiguous(assignments, n_shards):
    loads = Counter()
    slots_by_shard = defaultdict(list)
    rows = collect_sorted_rows(assignments, "shard", "slot", "size")
    for shard, slot, size in rows:
        loads[shard] += size
        slots_by_shard[shard].append(slot)
    max_doc_size = max(size for _, _, size in rows)
    assert set(loads) == set(range(n_shards))
    assert all(
        abs(load - loads.total() / n_shards) <= max_doc_size for load in loads.values()
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_shards_are_balanced_and_colocate_identical_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS[:8],
        *(
            prose(seed, 20 + seed % 30)
            for seed in [*range(2_500), *range(60), *range(20)]
        ),
    ]
    result = document_shards(spark, write_corpus(tmp_path, texts))
    assert_balanced_and_contiguous(result, 40)
    rows = collect_sorted_rows(result)
    contents = [(text or "").encode() for text in texts]
    assert [(*row[:4], row[6]) for row in rows] == [
        (doc_id, len(content) + 16, zlib.crc32(content), "bytes", None)
        for doc_id, content in enumerate(contents)
    ]
    assert len({(contents[row[0]], row[4]) for row in rows}) == len(set(contents))


def test_balances_shards_with_skewed_document_sizes(spark):
    texts = [
        f"{doc_id:04}" + "x" * (3_000 if doc_id < 7 else 20) for doc_id in range(1_000)
    ]
    loads = [
        load
        for _, load in collect_sorted_rows(
            shard_documents(documents(spark, texts), 10).groupBy("shard").sum("size")
        )
    ]
    assert len(loads) == 10 and max(loads) - min(loads) <= 80


def test_oversized_group_split_is_independent_of_input_partitioning(spark):
    texts = ["the hot text"] * 400 + [f"text {i:07}" for i in range(800)]
    single_partition, multi_partition = (
        shard_documents(documents(spark, texts, n_partitions), 8, passes=1)
        for n_partitions in (1, 5)
    )
    assert_balanced_and_contiguous(single_partition, 8)
    assert collect_sorted_rows(single_partition) == collect_sorted_rows(multi_partition)


def test_label_propagation_keeps_edge_cut_low_when_all_documents_are_linked(spark):
    shuffled_ids = Random(1).sample(range(800), 800)
    cliques = [shuffled_ids[start : start + 8] for start in range(0, 800, 8)]
    edges = [
        (clique[i], clique[j]) for clique in cliques for i in range(8) for j in range(i)
    ]
    edges_df = spark.createDataFrame(
        [*edges, (1, 1), (None, 2), (3, 9_999)], "a long, b long"
    )
    result = shard_documents(
        documents(spark, [prose(seed, 10) for seed in range(800)]),
        4,
        edges_df,
        passes=4,
    )
    assert_balanced_and_contiguous(result, 4)
    shard_by_doc = collect_by_key(result, "doc_id", "shard")
    assert (
        sum(shard_by_doc[src] != shard_by_doc[dst] for src, dst in edges) / len(edges)
        < 0.15
    )
