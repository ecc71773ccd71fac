"""Test the suffix automaton against brute-force search, and license detection on edited notices."""

import re
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from careloom.llm.license_texts import LICENSE_NAME_PHRASES, TEMPLATES
from careloom.llm.licenses import scan_licenses
from careloom.llm.queries import license_labels
from careloom.llm.suffix_automaton import SuffixAutomaton
from tests.helpers import collect_by_key, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    replace_random_words,
    prose,
    load_sample_texts,
    write_corpus,
)

TOKENS = st.lists(st.integers(0, 2), max_size=14)


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@settings(deadline=None, max_examples=300)
@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_automaton_finds_all_maximal_matches(sequences, stream):
    matches = []
    for sequence_id, sequence in enumerate(sequences):
        for shift in range(-len(stream), len(sequence)):
            match_mask = (
                0 <= pos + shift < len(sequence) and sequence[pos + shift] == token
                for pos, token in enumerate(stream)
            )
            matches += [
                (sequence_id, run.end(), run.end() + shift, len(run[0]))
                for run in re.finditer(b"\1+", bytes(match_mask))
            ]
    longest_match_lengths = [
        max(
            (
                pos - end + length
                for _, end, _, length in matches
                if end - length < pos <= end
            ),
            default=0,
        )
        for pos in range(1, len(stream) + 1)
    ]
    automaton = SuffixAutomaton(sequences)
    assert [
        length for _, length in automaton.matching_statistics(stream)
    ] == longest_match_lengths
    assert sorted(automaton.maximal_matches(stream, 2)) == sorted(
        match for match in matches if match[3] >= 2
    )


def test_finds_all_license_name_mentions(spark, sample_root, tmp_path):
    fragments = [
        "MIT",
        "mit",
        "License",
        "license",
        "apache",
        "General Public",
        "the",
        "é",
        " ",
        " ",
        "-",
        "_",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *load_sample_texts(sample_root),
        "ends in mit",
        "license opens",
    ]
    texts += ["".join(Random(seed).choices(fragments, k=200)) for seed in range(100)]
    expected = []
    for doc_id, text in enumerate(texts):
        words = split(text)
        mentions = {
            pos: label
            for phrase, label in LICENSE_NAME_PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase.split())] == phrase.split()
        }
        first = min(mentions, default=None)
        last = max(mentions, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(mentions),
                first,
                last,
                ",".join(sorted(set(mentions.values()))),
            )
        )
    rows = collect_sorted_rows(license_labels(spark, write_corpus(tmp_path, texts)))
    assert [row[:6] for row in rows] == expected
    assert all(
        set(row[5].split(",")) <= {"", *row[6].split(",")} and 0 <= row[7] <= 1
        for row in rows
    )


def test_distinguishes_each_template_from_similar_licenses(spark):
    texts = [f"{prose(1, 30)}\n{text}\n{prose(2, 30)}" for _, text in TEMPLATES]
    notices = collect_by_key(
        scan_licenses(documents(spark, texts)), "doc_id", "notices"
    )
    assert notices == {
        doc_id: [(label, 30, 30 + len(split(text)), 1.0)]
        for doc_id, (label, text) in enumerate(TEMPLATES)
    }


def test_chains_matches_across_edits_only_when_ordered_and_nearby(spark):
    mit, isc = TEMPLATES[0][1], dict(TEMPLATES)["isc"]
    mit_chunks = [
        " ".join(split(mit)[start : start + 21]) for start in range(0, 84, 21)
    ]
    texts = [
        replace_random_words(mit, 1, 6).replace("\n", "\n// "),
        f"{mit} {isc} {mit}",
        " ".join(reversed(mit_chunks)),
        f" {prose(1, 40)} ".join(mit_chunks),
        "Licensed under CC BY-NC 4.0.",
        "She was licensed under the old rules to use, copy and sell the software.",
    ]
    notices = collect_by_key(
        scan_licenses(documents(spark, texts)), "doc_id", "notices"
    )
    labels = [
        [notice["label"] for notice in notices[doc_id]] for doc_id in range(len(texts))
    ]
    assert labels == [["mit"], ["mit", "isc", "mit"], [], [], ["cc-by-nc"], []]
    assert 0.8 < notices[0][0]["coverage"] < 1
