"""Unit tests for column functions. All addresses, numbers and model responses are synthetic."""

import base64
import hashlib
import json
import math
import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from careloom.functions import (
    elements,
    fields,
    frequencies,
    masking,
    prompts,
    replies,
    scores,
    text,
    vectors,
)
from careloom.functions.json_values import int_at, parse_json
from tests.helpers import parse_timestamp, evaluate_column_function, tokenize

PASSAGES_SCHEMA = "array<struct<doc_id: string, text: string>>"
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def text_batch_strategy(*fragments):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=30).map("".join),
        min_size=30,
        max_size=30,
    )


def assert_column_cases(spark, function, cases, schema="value string"):
    assert evaluate_column_function(
        spark, function, [value for value, _ in cases], schema
    ) == [expected for _, expected in cases]


def test_tokens_support_unicode_and_preserve_accents(spark):
    assert_column_cases(
        spark,
        text.tokens,
        [("Señal 5G, 画面_x", ["señal", "5g", "画面", "x"]), ("?!", []), (None, None)],
    )


def test_sentences_split_on_newlines_and_spaces_after_punctuation(spark):
    assert_column_cases(
        spark,
        text.sentences,
        [("A 1.5 b.  C!\n- d? ... e", ["A 1.5 b.", "C!", "- d?", "e"]), ("...", [])],
    )


def test_similarity_is_the_cosine_of_token_sets(spark):
    cases = [
        (("a b b", "B c d e f g h i"), (1, 0.25)),
        (("a", "!"), (0, 0.0)),
        (("a", None), (None, None)),
    ]
    assert_column_cases(spark, text.similarity, cases, "a string, b string")


def test_tidy_normalizes_only_whitespace_punctuation_and_initial_capital(spark):
    assert_column_cases(
        spark,
        text.tidy,
        [
            ("\t hi ,, there ! !...\n", "Hi, there!..."),
            ("élan\u00a0 ?!", "élan\u00a0?!"),
            (" ", ""),
        ],
    )


@few_examples
@given(text_batch_strategy("a", "É", " ", "\n", "\u00a0", ",", ".", "!", "?", ":"))
def test_tidy_is_idempotent(spark, values):
    for once, twice in evaluate_column_function(
        spark,
        lambda value: array(text.tidy(value), text.tidy(text.tidy(value))),
        values,
    ):
        assert once == twice


@few_examples
@given(text_batch_strategy("a ", "B ", "b", "é ", ". ", "\n", "! "))
def test_term_counts_and_summaries_match_python_reference(spark, values):
    term_counts = evaluate_column_function(
        spark, lambda value: frequencies.term_counts(text.tokens(value)), values
    )
    for value, counts, summary in zip(
        values,
        term_counts,
        evaluate_column_function(spark, frequencies.summarize, values),
        strict=True,
    ):
        expected_counts = Counter(tokenize(value))
        assert counts == sorted(expected_counts.items())
        sentences = [
            segment.strip(" ")
            for segment in re.split(r"\n|(?<=[.!?]) ", value)
            if tokenize(segment)
        ]
        mean_counts = {
            sentence: sum(map(expected_counts.get, tokenize(sentence)))
            / len(tokenize(sentence))
            for sentence in sentences
        }
        top_sentence = max(sentences, key=mean_counts.get, default=None)
        assert summary == (top_sentence, mean_counts.get(top_sentence), len(sentences))


def test_multi_sentence_summaries_preserve_sentence_order(spark):
    summary = evaluate_column_function(
        spark,
        lambda value: frequencies.summarize(value, 2)["summary"],
        ["x fee. y z. fee fee."],
    )
    assert summary == ["x fee. fee fee."]


def test_extract_labelled_value_uses_only_first_matching_line(spark):
    cases = [
        ("x\nDEVICE:  X1 \nDevice: X2", "X1"),
        ("Device:\nDevice: X2", None),
        (" Device: X1", None),
    ]
    assert_column_cases(
        spark, lambda value: fields.extract_labelled_value(value, "Device"), cases
    )
    assert_column_cases(
        spark,
        lambda value: fields.extract_labelled_value(value, "Fee (net)"),
        [("fee (net): 3", "3")],
    )


def test_error_codes_are_normalized_and_require_word_boundaries(spark):
    assert_column_cases(
        spark,
        fields.error_codes,
        [("err7150 ERR-7150 (e-123) xE-555 E-12 BIL-123456", ["E-123", "ERR-7150"])],
    )


def test_money_date_and_timestamp_parsing_is_strict(spark):
    assert_column_cases(
        spark,
        fields.money,
        [
            ("-$1,234.50", Decimal("-1234.50")),
            ("1.00", None),
            ("$1.5", None),
            ("$1.00\n", None),
        ],
    )
    assert_column_cases(
        spark,
        fields.iso_date,
        [("2024-02-29", date(2024, 2, 29)), ("2023-02-29", None), ("2024-2-9", None)],
    )
    assert_column_cases(
        spark,
        fields.local_time,
        [
            ("2024-03-10 02:30:00.5", parse_timestamp("2024-03-10 02:30:00.5")),
            ("2024-03-10", None),
        ],
    )


@few_examples
@given(
    text_batch_strategy(
        "a",
        "é",
        "@",
        ".co",
        "+",
        "-",
        " ",
        ".",
        "1",
        "555",
        "0000",
        "(555) ",
        "IMEI ",
        "cus-",
        "a@b.co",
    )
)
def test_masking_matches_sequential_regex_substitution(spark, values):
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
        r"(?<=IMEI )\d{9,15}\b",
        r"\b\d{4}([ -]?\d{4}){3}\b",
        r"(\(\d{3}\) |\b\d{3}-)\d{3}-\d{4}\b",
        r"\b\d{1,3}(\.\d{1,3}){3}\b",
        r"\b(CUS|SUB)-\d+\b",
    ]
    for value, result in zip(
        values,
        evaluate_column_function(spark, masking.mask_with_counts, values),
        strict=True,
    ):
        masked, counts = value, []
        for pattern in patterns:
            masked, count = re.subn(
                pattern, "[MASKED]", masked, flags=re.ASCII | re.IGNORECASE
            )
            counts.append(count)
        assert result == (masked, *counts)


def test_long_texts_are_processed_without_truncation(spark):
    log = "a" * 500_000 + " @ " + "!" * 100_000 + " x@example.com"
    assert evaluate_column_function(spark, masking.mask, [log]) == [
        log.removesuffix("x@example.com") + "[MASKED]"
    ]
    assert evaluate_column_function(spark, text.tidy, [log])[0].endswith(
        " @! x@example.com"
    )

    report = " ".join(f"w{i} v{i}." for i in range(50_000)) + " End end."
    assert evaluate_column_function(spark, frequencies.summarize, [report]) == [
        ("End end.", 2.0, 50_001)
    ]

    table = "\n".join(["| a |"] * 100_000)
    paragraph = "\n".join(["line"] * 100_000)
    parsed = evaluate_column_function(
        spark, elements.markdown_document, [f"{table}\n{paragraph}"]
    )
    assert parsed == [([("table", table), ("text", paragraph)], 1, None)]


def test_parse_json_rejects_trailing_content_and_empty_input(spark):
    cases = [
        ('{"a":1} ', True),
        ("null", True),
        ('{"a":1}}', False),
        ("1, 2", False),
        ("[1]]", False),
        ("", False),
    ]
    assert_column_cases(spark, lambda value: parse_json(value).isNotNull(), cases)


def test_int_at_accepts_only_json_integers_and_digit_strings(spark):
    cases = [
        ("3", 3),
        ('"03"', 3),
        ("-3", -3),
        ('"-3"', None),
        ("2.5", None),
        ("true", None),
        (str(2**31), None),
    ]
    assert_column_cases(spark, lambda value: int_at(parse_json(value), "$"), cases)


def test_transcript_is_read_from_the_first_prediction(spark):
    cases = [
        ('{"predictions":[{"text":"","transcript":"b"}]}', ("", "text")),
        ('{"predictions":[{"text":4,"transcript":" b\\n"}]}', (" b\n", "transcript")),
        ('{"predictions":["a","b"]}', ("a", "string")),
        ('{"predictions":[{"z": 1, "a": [null]}]}', ('{"a":[null],"z":1}', "json")),
        ('{"predictions":[]}', None),
    ]
    assert_column_cases(spark, replies.transcript_of, cases)


def test_answer_is_read_from_the_first_matching_response_format(spark):
    multipart_response = '{"output_text":"","output":[{},{"content":[{"text":"a"},{"text":""},{"text":"b"}]}]}'
    cases = [
        (
            '{"output_text":"x","choices":[{"message":{"content":"y"}}]}',
            ("x", "output_text"),
        ),
        (multipart_response, ("a\nb", "output")),
        ('{"choices":[{"message":{"content":null}}]}', (None, "choices")),
        ('{"choices":', ('{"choices":', "raw")),
    ]
    assert_column_cases(spark, replies.answer_of, cases)


def test_request_payloads_round_trip(spark):
    clip = bytes(range(256)) * 40
    question = ' "é\\\n\x01🙂 '
    (audio_payload,) = evaluate_column_function(
        spark,
        lambda value: prompts.audio_request(value, "inputs"),
        [clip],
        "value binary",
    )
    assert (
        base64.b64decode(json.loads(audio_payload)["inputs"][0], validate=True) == clip
    )
    chat_payload, null_payload = evaluate_column_function(
        spark, lambda value: prompts.chat_request(value, "input"), [question, None]
    )
    assert (json.loads(chat_payload), null_payload) == (
        {"input": [{"role": "user", "content": question}]},
        None,
    )


def test_fill_template_does_not_expand_placeholders_in_values(spark):
    cases = [(("{{b}} $1", None), "{{b}} $1//{{c}}")]
    assert_column_cases(
        spark,
        lambda *_: prompts.fill_template("{{a}}/{{b}}/{{c}}", ["a", "b"]),
        cases,
        "a string, b string",
    )


def test_markdown_is_parsed_into_typed_blocks(spark):
    blocks = [
        ("title", "T"),
        ("text", "a\n####### b"),
        ("table", "|x|\n|y|"),
        ("section_header", "S"),
        ("text", "c"),
    ]
    assert_column_cases(
        spark,
        elements.markdown_document,
        [("# T\n a \r\n####### b\n|x|\f|y|\n## S\n\nc", (blocks, 2, None))],
    )


def test_hashed_embedding_uses_signed_feature_hashing(spark):
    bucket_sums = [0.0] * 64
    for token in ["señal", "b", "b"]:
        token_hash = int(hashlib.md5(token.encode()).hexdigest()[:8], 16)
        bucket_sums[token_hash % 64] += -1 if token_hash // 64 % 2 else 1
    embeddings = evaluate_column_function(
        spark,
        lambda value: vectors.hashed_embedding(text.tokens(value)),
        [None, "Señal b B", "?"],
    )
    norm = math.hypot(*bucket_sums)
    assert embeddings == [
        (0.0, None),
        (norm, pytest.approx([value / norm for value in bucket_sums])),
        (0.0, None),
    ]


def test_sentence_support_requires_sixty_percent_token_overlap_with_one_passage(spark):
    cases = [
        (("a b c d e. a b x y z.", [("1", "a b c"), ("2", "x y")]), [True, False]),
        (("a.", [None, ("1", None)]), [False]),
        (("a.", None), [False]),
    ]
    assert_column_cases(
        spark,
        scores.sentence_support,
        cases,
        f"answer string, passages {PASSAGES_SCHEMA}",
    )


def test_sentence_support_handles_long_answers_and_passages(spark):
    answer = " ".join(f"w{i} v{i}." for i in range(20_001))
    passage = " ".join(f"w{i} v{i}" for i in range(0, 20_001, 3))
    cases = [
        ((answer, [("1", None), ("2", passage)]), [i % 3 == 0 for i in range(20_001)])
    ]
    assert_column_cases(
        spark,
        scores.sentence_support,
        cases,
        f"answer string, passages {PASSAGES_SCHEMA}",
    )
