"""Test column-wise BWT construction against suffix sorting, and repeat removal against brute-force window counts."""

import os
from collections import Counter
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careloom.llm.arrays import lengths_to_offsets
from careloom.llm.collection_bwt import CollectionBwt
from careloom.llm.queries import repeated_passages
from careloom.llm.repeats import remove_repeats
from careloom.llm.task_files import work_folder
from tests.helpers import collect_sorted_rows, sha256_hex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    load_sample_texts,
    write_corpus,
)


def brute_force_remove_repeats(texts, width):
    """Yield the byte length, removed spans and remaining bytes of each text."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[i : i + width]
        for content in contents
        for i in range(len(content) - width + 1)
    )
    for content in contents:
        repeat_mask = bytearray(len(content))
        for i in range(len(content) - width + 1):
            if window_counts[content[i : i + width]] > 1:
                repeat_mask[i : i + width] = b"\1" * width
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(content)), repeat_mask.__getitem__)
            if is_repeat
        ]
        kept_bytes = bytes(
            byte
            for byte, is_repeat in zip(content, repeat_mask, strict=True)
            if not is_repeat
        )
        yield len(content), [(run[0], run[-1] + 1) for run in runs], kept_bytes


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=12).map(bytes), min_size=1
    ),
    st.sampled_from([3, 300]),
)
def test_bwt_and_lcp_array_match_sorted_suffixes(tmp_path_factory, strings, max_lcp):
    content = np.frombuffer(b"".join(strings), np.uint8)
    offsets = lengths_to_offsets([len(string) for string in strings])
    with work_folder(f"file:{tmp_path_factory.getbasetemp()}/100% work") as folder:
        bwt = CollectionBwt.build(content, offsets, max_lcp, folder)
    ranks = bwt.suffix_ranks(13)
    suffix_array = sorted(
        (ranks[i, pos], string, pos)
        for i, string in enumerate(strings)
        for pos in range(len(string) + 1)
    )
    suffixes = [string[pos:] for _, string, pos in suffix_array]
    assert [rank for rank, _, _ in suffix_array] == list(range(len(bwt.symbols)))
    assert suffixes == sorted(suffixes)
    assert all(
        bwt.symbols[rank] == string[pos - 1]
        for rank, string, pos in suffix_array
        if pos
    )
    lcp_lengths = (
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *suffixes], suffixes, strict=False)
    )
    assert bwt.prefixes.tolist() == [min(length, max_lcp) for length in lcp_lengths]


def test_removes_only_repeats_of_at_least_200_bytes(spark, sample_root, tmp_path):
    passages = [prose(seed, 60).encode("ascii", "ignore").decode() for seed in range(4)]
    texts = [
        *EDGE_CASE_TEXTS,
        *load_sample_texts(sample_root),
        prose(5, 12_000),
        replace_random_words(prose(5, 12_000), 1, 200),
    ]
    texts += [f"{delimiter}{passages[0][:200]}{delimiter}" for delimiter in "12"]
    texts += [f"{delimiter}{passages[1][:199]}{delimiter}" for delimiter in "12"]
    texts += [
        f"{passages[2]} twice {passages[2]}",
        passages[3][:150],
        passages[3][150:300],
        passages[3],
    ]
    expected = [
        (doc_id, length, length - len(kept_bytes), len(spans), sha256_hex(kept_bytes))
        for doc_id, (length, spans, kept_bytes) in enumerate(
            brute_force_remove_repeats(texts, 200)
        )
    ]
    assert (
        collect_sorted_rows(repeated_passages(spark, write_corpus(tmp_path, texts)))
        == expected
    )
    assert [row[2] for row in expected[-8:]] == [
        200,
        200,
        0,
        0,
        2 * len(passages[2]),
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("width", "collection_segments"), [(15, 8), (9, 10_000), (1, 10)]
)
def test_finds_all_repeats_with_periodic_texts_and_skewed_anchors(
    spark, width, collection_segments
):
    alphabet = "ab" if width > 9 else "abé"
    texts = [
        "".join(Random(seed).choices(alphabet, k=seed * 3)) for seed in range(60)
    ] + ["c" * 40, "de" * 30, "fg"]
    texts += [
        "h" * (width + 1),
        ("ijk" * width)[: width + 3],
        ("lmn" * width)[: width + 2],
    ]
    result = remove_repeats(documents(spark, texts), width, collection_segments)
    assert collect_sorted_rows(result) == [
        (doc_id, *expected)
        for doc_id, expected in enumerate(brute_force_remove_repeats(texts, width))
    ]
