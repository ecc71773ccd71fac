"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pytest

from careloom.llm.lsh_forest import find_candidate_pairs, place
from careloom.llm.near_duplicates import group_near_duplicates
from careloom.llm.queries import near_duplicate_groups
from careloom.llm.set_links import find_links_between_components
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    replace_random_words,
    prose,
    load_sample_texts,
    split_words,
    write_corpus,
)


def brute_force_near_duplicates(texts, threshold_percent):
    word_lists = [split_words(ascii_lower(text)) for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in word_lists
    ]
    component_ids = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        n_shared = len(shingles[left] & shingles[right])
        if n_shared and 100 * n_shared >= threshold_percent * (
            len(shingles[left]) + len(shingles[right]) - n_shared
        ):
            min_id, max_id = sorted((component_ids[left], component_ids[right]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def test_groups_duplicates_transitive_matches_and_pairs_at_the_threshold(
    spark, sample_root, tmp_path
):
    words = prose(1, 104).split()
    chain_words = prose(2, 400).split()
    texts = [
        " ".join(words),
        " ".join(words[:89]),
        " ".join(words[16:]),
        "ONE",
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *load_sample_texts(sample_root),
        *(" ".join(chain_words[i : i + 150]) for i in range(0, 250, 10)),
    ]
    expected = brute_force_near_duplicates(texts, 85)
    assert [row[2] for row in expected[:9]] == [0, 0, 2, 3, 4, 4, 6, 7, 8]
    assert len({row[2] for row in expected[-25:]}) == 1
    assert (
        collect_sorted_rows(near_duplicate_groups(spark, write_corpus(tmp_path, texts)))
        == expected
    )


@pytest.mark.parametrize("percent", [80, 85])
def test_dense_clusters_near_the_threshold_match_brute_force(spark, percent):
    source = prose(1, 200)
    omitted_source = prose(2, 150)
    shared_prefix = prose(3, 90)
    texts = [
        source,
        *(replace_random_words(source, seed, 1 + seed % 5) for seed in range(200)),
    ]
    texts += [replace_random_words(omitted_source, seed, 2) for seed in range(200, 400)]
    texts += [
        f"{shared_prefix} {prose(seed, 5 + seed % 40)}" for seed in range(400, 550)
    ]
    groups = group_near_duplicates(documents(spark, texts), percent, block_sets=40)
    assert collect_sorted_rows(
        groups, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_near_duplicates(texts, percent)


@pytest.mark.parametrize(("percent", "most_edits"), [(80, 6), (85, 4)])
def test_groups_edited_copies_when_only_some_fall_in_a_dense_cluster(
    spark, percent, most_edits
):
    shared_prefix = prose(0, 100)
    texts = [f"{shared_prefix} {prose(seed, 30)}" for seed in range(1, 81)]
    for group_seed in range(1_000, 1_500, 10):
        source = f"{shared_prefix} {prose(group_seed, 200)}"
        texts += [
            replace_random_words(source, seed, 1 + seed % most_edits)
            for seed in range(group_seed, group_seed + 10)
        ]
    groups = group_near_duplicates(documents(spark, texts), percent, block_sets=40)
    assert collect_sorted_rows(
        groups, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_near_duplicates(texts, percent)


def test_set_unmatched_in_large_candidate_group_is_still_linked_in_small_group(spark):
    shingles = {
        node: [*range(50), *range(100 * node, 100 * node + 50)] for node in range(1, 11)
    }
    shingles[11] = shingles[1][5:]
    memberships = [*((1, node) for node in range(1, 11)), (2, 1), (2, 11)]
    members = spark.createDataFrame(
        [(group_id, node, node, len(shingles[node])) for group_id, node in memberships],
        "family long, node long, component long, n_shingles long",
    )
    shingle_sets = spark.createDataFrame(
        [
            (node, np.array(hashes, np.uint64).tobytes())
            for node, hashes in shingles.items()
        ],
        "node long, shingles binary",
    )
    assert collect_sorted_rows(
        find_links_between_components(members, shingle_sets, 85, block_sets=5)
    ) == [(11, 1)]


def test_candidate_pairs_use_longest_common_prefix_neighbours_and_hub_node(spark):
    high_byte = 2**56
    tails = {
        1: [high_byte, 4 * high_byte],
        2: [high_byte + 1, 2 * high_byte],
        3: [2 * high_byte, high_byte],
        4: [2 * high_byte + 1, 3 * high_byte],
    }
    rows = [
        *((node, [10, 11], node_tails) for node, node_tails in tails.items()),
        (5, [12, 13], [high_byte, high_byte]),
    ]
    forest = place(
        spark.createDataFrame(rows, "node long, regions array<long>, tails array<long>")
    )
    first_tree_rows = collect_sorted_rows(forest.filter("region = 10"), "node", "after")
    assert first_tree_rows == [(1, (7, 2)), (2, (0, 3)), (3, (7, 4)), (4, (None, None))]
    assert collect_sorted_rows(find_candidate_pairs(forest)) == [
        (1, 2),
        (1, 4),
        (2, 3),
        (2, 4),
        (3, 4),
    ]
