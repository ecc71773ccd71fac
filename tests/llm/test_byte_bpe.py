"""Tests that chunked BPE encoding matches tiktoken on unchunked text."""

import base64
import struct
from pathlib import Path
from random import Random

import pytest
import tiktoken

from careloom.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from careloom.llm.documents import select_keyed_documents as keyed_documents
from careloom.llm.queries import BYTE_VOCABULARY, bpe_round_trip
from careloom.llm.vocabularies import vocabulary_path
from tests.helpers import (
    evaluate_column_function,
    collect_by_key,
    collect_sorted_rows,
    sha256_hex,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, write_corpus

RANKS_PATH = vocabulary_path(BYTE_VOCABULARY)


def make_tiktoken_encoder(pattern=SPLIT_PATTERN):
    lines = map(str.split, Path(RANKS_PATH).read_text().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_round_trip_matches_tiktoken_ids_and_original_bytes(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, prose(1, 20_000), "😀a" * 40_000]
    encode = make_tiktoken_encoder()
    expected = []
    for doc_id, text in enumerate(texts):
        ids = encode(text or "")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256_hex(struct.pack(f"<{len(ids)}I", *ids)),
                sha256_hex(text or ""),
            )
        )
    assert (
        collect_sorted_rows(bpe_round_trip(spark, write_corpus(tmp_path, texts)))
        == expected
    )


@pytest.mark.parametrize(("chunk", "overlap"), [(16, 16), (29, 11), (5, 1)])
def test_chunk_boundaries_do_not_affect_token_ids(spark, chunk, overlap):
    parts = [
        "'",
        "'s",
        "'re",
        "r",
        "e",
        "ll",
        " ",
        "  ",
        "\n",
        " \n",
        " ",
        "\x1c",
        "7",
        "42",
        "!",
        "é",
        "😀",
        "word",
    ]
    texts = ["".join(Random(seed).choices(parts, k=120)) for seed in range(150)]
    encode = make_tiktoken_encoder()
    encoded = ByteBpe(spark, RANKS_PATH, chunk, overlap).encode(documents(spark, texts))
    assert collect_by_key(encoded, "doc_id", "ids") == dict(
        enumerate(map(encode, texts))
    )


def test_long_text_is_split_into_one_piece_per_chunk(spark):
    text = prose(2, 3_000)
    pieces = ByteBpe(spark, RANKS_PATH, 500, 60)._pieces(
        keyed_documents(documents(spark, [text]))
    )
    parts = [piece for _, piece in collect_sorted_rows(pieces, "piece_no", "text")]
    assert "".join(parts) == text
    assert max(map(len, parts)) <= 560


def test_pre_token_over_a_million_characters_is_merged_without_splitting(spark):
    encode_unsplit = make_tiktoken_encoder("(?s).+")
    spaces = " " * 1_100_000
    encoded = ByteBpe(spark, RANKS_PATH).encode(
        documents(spark, [f"start{spaces} end"])
    )
    assert encoded.first()["ids"] == encode_unsplit("start") + encode_unsplit(
        spaces
    ) + encode_unsplit(" end")


def test_decode_returns_raw_bytes_for_partial_utf8_sequences(spark):
    ids = make_tiktoken_encoder()("𝔘")
    decoded = evaluate_column_function(
        spark,
        ByteBpe(spark, RANKS_PATH).decode,
        [ids[:1], ids[1:], [], None],
        "ids array<int>",
    )
    assert decoded[0] + decoded[1] == "𝔘".encode()
    assert 0 < len(decoded[0]) < 4
    assert decoded[2:] == [b"", b""]
