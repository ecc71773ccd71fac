"""Tests that containment search matches a brute-force comparison of every benchmark item with every document."""

import re

import pytest

from careloom.llm.decontamination import drop_contaminated, find_contamination
from careloom.llm.queries import benchmark_contamination
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    load_sample_texts,
    write_corpus,
)


def shingles(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(*(words[offset:] for offset in range(width)), strict=False))


def brute_force_contamination(texts, items, threshold):
    benchmark_shingles = [
        next(
            (
                item_shingles
                for width in (5, 4, 3, 2, 1)
                if (item_shingles := shingles(item, width))
            ),
            None,
        )
        for item in items
    ]
    for doc_id, text in enumerate(texts):
        doc_shingles = set().union(*(shingles(text, width) for width in range(1, 6)))
        for item_id, item_shingles in enumerate(benchmark_shingles):
            if (
                item_shingles
                and len(item_shingles & doc_shingles) / len(item_shingles) >= threshold
            ):
                yield doc_id, item_id, len(item_shingles & doc_shingles) / len(
                    item_shingles
                )


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(("threshold", "block_bytes"), [(0.8, 10**6), (0.4, 6_000)])
def test_finds_contamination_across_item_and_document_sizes(
    spark, threshold, block_bytes
):
    items = [
        prose(size, size) for size in (2, 3, 4, 5, 6, 9, 13, 20, 21, 37, 70, 150, 700)
    ] + [None, "", "?!", "one"]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1_000, 30_000) + " " + items[6] + " " + prose(1_001, 30_000),
    ]
    for seed, item in enumerate(items[:13]):
        midpoint = len(item) // 2
        texts += [
            item,
            f"{prose(2_000 + seed, 300)} “{item.upper().replace(' ', ', ')}”",
            replace_random_words(item, seed, 1),
        ]
        texts += [
            f"{item[midpoint:]} {prose(3_000 + seed, 500)} {item[:midpoint]}",
            item[:midpoint],
        ]
    matches = find_contamination(
        documents(spark, texts),
        make_benchmark_df(spark, items),
        threshold,
        block_bytes=block_bytes,
    )
    assert_same_rows(
        collect_sorted_rows(matches, "doc_id", "item_id", "containment"),
        list(brute_force_contamination(texts, items, threshold)),
    )


def test_report_flags_exactly_the_contaminated_sample_documents(
    spark, sample_root, tmp_path
):
    texts = load_sample_texts(sample_root)
    items = load_sample_texts(sample_root, "benchmark")
    matches = list(brute_force_contamination(texts, items, 0.8))
    expected = []
    for doc_id in range(len(texts)):
        scores = {
            item_id: containment
            for matched_doc_id, item_id, containment in matches
            if matched_doc_id == doc_id
        }
        expected.append(
            (
                doc_id,
                bool(scores),
                len(scores),
                max(scores.values(), default=0.0),
                ",".join(map(str, scores)),
            )
        )
    assert matches
    assert_same_rows(
        collect_sorted_rows(
            benchmark_contamination(spark, write_corpus(tmp_path, texts, items))
        ),
        expected,
    )


def test_threshold_is_inclusive_and_empty_benchmark_drops_nothing(spark):
    item_words = prose(1, 14).split()
    docs = documents(spark, [" ".join(item_words[:12]), " ".join(item_words[:11])])
    assert collect_sorted_rows(
        drop_contaminated(docs, make_benchmark_df(spark, [" ".join(item_words)])),
        "doc_id",
    ) == [(1,)]
    assert drop_contaminated(docs, make_benchmark_df(spark, [])).count() == 2


def test_multi_block_benchmark_scans_corpus_at_most_twice(spark):
    items = [prose(seed, 30) for seed in range(20)]
    texts = [" ".join(items), items[3], prose(99, 50)]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, texts).mapInArrow(count_rows, "doc_id long, text string")
    matches = find_contamination(
        docs, make_benchmark_df(spark, items), block_bytes=2_000
    )
    assert_same_rows(
        collect_sorted_rows(matches, "doc_id", "item_id", "containment"),
        list(brute_force_contamination(texts, items, 0.8)),
    )
    assert rows_read.value <= 2 * len(texts)
