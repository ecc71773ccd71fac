"""Test the quality ledger, filtering policies and rule ablations. The low-quality texts are synthetic."""

import re
from collections import Counter

import pytest

from careloom.llm import quality
from careloom.llm.queries import quality_verdicts
from tests.helpers import collect_by_key, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_texts,
    split_words,
    write_corpus,
)

CLEAN_TEXT = prose(1, 200)
LINES = CLEAN_TEXT.split("\n")
EXPECTED_FAILURES = {
    CLEAN_TEXT: [],
    prose(2, 50): [],
    prose(2, 49): ["too_short"],
    f"{CLEAN_TEXT} {CLEAN_TEXT}".replace("\n", " "): ["repeated_phrases"],
    CLEAN_TEXT.replace(" ", "# "): ["symbols"],
    CLEAN_TEXT.replace(" ", "123 "): ["digits"],
    CLEAN_TEXT.replace("a", "\ufffd"): ["broken_encoding"],
    CLEAN_TEXT.upper(): ["shouting"],
    CLEAN_TEXT.replace(" ", " buy "): ["keyword_stuffing"],
    CLEAN_TEXT.replace(" ", " - "): ["letterless_words", "keyword_stuffing"],
    CLEAN_TEXT.replace(" ", "longer "): ["odd_word_length"],
    CLEAN_TEXT + "\nMore." * 8: ["repeated_lines"],
    CLEAN_TEXT.replace(".", ""): ["open_lines"],
    "\n".join(f"• {line}.." for line in LINES): ["bullets", "ellipses"],
}


@pytest.fixture(scope="module")
def ledger(spark):
    return quality.build_ledger(documents(spark, list(EXPECTED_FAILURES)))


def test_base_metrics_match_python_reference(spark, sample_root, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *load_sample_texts(sample_root),
        "a b",
        "c a b c",
        "x x x",
        "x x x x",
        "A b c a b c",
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:], strict=False))
        counts = Counter(trigrams)
        n_repeated = len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        metrics = (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
        )
        expected.append(
            (
                doc_id,
                *metrics,
                n_repeated,
                len(words) < 50 or 2 * n_repeated > len(words),
            )
        )
    rows = collect_sorted_rows(quality_verdicts(spark, write_corpus(tmp_path, texts)))
    assert [row[:7] for row in rows] == expected
    assert not any(row[6] and row[7] for row in rows)


def test_each_rule_sets_its_own_bit(ledger):
    assert collect_by_key(ledger, "doc_id", "failed_bits") == dict(
        enumerate(map(quality.mask_of, EXPECTED_FAILURES.values()))
    )


def test_policies_keep_different_documents_and_filter_matches_current_policy(
    spark, ledger
):
    def get_kept_ids(policy):
        return [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                quality.apply_policy(ledger, policy).filter("kept"), "doc_id"
            )
        ]

    assert get_kept_ids(quality.BASE_POLICY) == [0, 1, *range(4, 14)]
    assert get_kept_ids(quality.CURRENT_POLICY) == [0, 1, 5, 10, 11, 12]
    filtered = quality.drop_rejected(documents(spark, list(EXPECTED_FAILURES)))
    assert [row[0] for row in collect_sorted_rows(filtered)] == [0, 1, 5, 10, 11, 12]


def test_ablations_count_data_recovered_by_disabling_each_rule(ledger):
    ablations = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(quality.compute_ablations(ledger))
    }
    assert len(ablations) == len(quality.POLICIES) * len(quality.RULES)
    assert ablations[1, "too_short"] == (1, quality.RULE_BITS["too_short"], 12, 1, 49)
    assert ablations[1, "shouting"] == (1, quality.RULE_BITS["shouting"], 12, 0, 0)
    assert ablations[2, "keyword_stuffing"] == (
        2,
        quality.RULE_BITS["keyword_stuffing"],
        6,
        1,
        390,
    )
    assert ablations[2, "letterless_words"] == (
        1,
        quality.mask_of(["letterless_words", "keyword_stuffing"]),
        6,
        0,
        0,
    )
    assert ablations[2, "bullets"][3:] == (1, 210)
    assert ablations[2, "too_long"] == (0, None, 6, 0, 0)


def test_verdicts_agree_with_the_labelled_sample(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    verdicts = (
        quality_verdicts(spark, sample_dir)
        .filter("n_words >= 50")
        .join(labels, "doc_id")
    )
    confusion_matrix = Counter(collect_sorted_rows(verdicts, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
