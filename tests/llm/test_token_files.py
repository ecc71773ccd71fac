"""Test PFOR block round trips, and token files against whole-text encoding by the tokenizers library."""

import struct
import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from careloom.llm.pfor import decode_blocks, encode_blocks
from careloom.llm.queries import WORD_VOCABULARY, packed_tokens
from careloom.llm.token_files import TokenFile, read_token_files, write_token_files
from careloom.llm.vocabularies import vocabulary_path
from tests import helpers
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_texts,
    write_corpus,
)


def reference_token_ids(texts, vocabulary=WORD_VOCABULARY):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 40),
    st.sampled_from([0, 50, 90, 100]),
)
def test_blocks_round_trip_with_any_bit_width_and_outliers(
    length, bit_width, n_outliers, percentile
):
    rng = np.random.default_rng(length)
    values = rng.integers(0, 2**bit_width, length) + rng.integers(
        0, 2**32 - 2**bit_width + 1
    )
    values[rng.permutation(length)[:n_outliers]] = rng.integers(
        0, 2**32, min(n_outliers, length)
    )
    encoded, offsets = encode_blocks(values, percentile)
    assert decode_blocks(encoded, offsets[:-1])[:length].tolist() == values.tolist()


def test_block_layout_matches_documented_format():
    values = np.array([1_000, 1_001] * 64)
    values[6] = 1_000 + 0x2468
    encoded, _ = encode_blocks(values)
    assert encoded.tobytes() == struct.pack(
        "<IBBB", 1_000, 1, 1, 2
    ) + b"\xaa" * 16 + bytes([6, 0x34, 0x12])


def test_token_files_contain_reference_ids_in_order(spark, sample_root, tmp_path):
    fragments = [
        " ",
        "\n",
        " ",
        "\x85",
        "\u0301",
        "e",
        "Σ",
        "İ",
        "'s",
        "'",
        "12",
        ".",
        "<|endoftext|>",
        "😀",
        "word",
    ]
    fragments += ["<|EndOfText|>", "Word", "'LL", ",", "#"]
    texts = [
        *EDGE_CASE_TEXTS,
        *load_sample_texts(sample_root),
        *("".join(Random(seed).choices(fragments, k=60)) for seed in range(200)),
    ]
    ids_by_doc = reference_token_ids(texts)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for doc_id, (start, ids) in enumerate(
            zip(accumulate(map(len, ids_by_doc), initial=0), ids_by_doc, strict=False)
        )
    ]
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            collect_sorted_rows(
                packed_tokens(
                    spark, write_corpus(tmp_path, texts), str(tmp_path / "out 100%")
                )
            )
            == expected
        )
    assert len(list((tmp_path / "out 100%").glob("*.pfor"))) > 1


def test_reads_arbitrary_ranges_and_ignores_files_not_in_manifest(spark, tmp_path):
    texts = [prose(1, 400), "two  spaces\n"]
    tokenizer_path = vocabulary_path("byte_bpe_50k.json")
    ((file_name, _, _, _),) = collect_sorted_rows(
        write_token_files(documents(spark, texts), str(tmp_path), tokenizer_path, 2)
    )
    first_ids, second_ids = reference_token_ids(texts, "byte_bpe_50k.json")
    with pa.OSFile(str(tmp_path / file_name)) as source:
        for start, stop in [
            (0, 0),
            (0, 1),
            (127, 129),
            (256, 384),
            (300, len(first_ids + second_ids)),
        ]:
            assert (
                TokenFile(source).read(start, stop).tolist()
                == (first_ids + second_ids)[start:stop]
            )

    truncated = (tmp_path / file_name).read_bytes()[:-5]
    (tmp_path / "tokens-of-a-lost-task.pfor").write_bytes(truncated)
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == [
        (0, 0, first_ids),
        (1, len(first_ids), second_ids),
    ]
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(truncated))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, texts), str(tmp_path), tokenizer_path, 2)


def test_task_rolls_over_to_new_file_at_size_limit(spark, tmp_path):
    texts = [prose(seed, 50) for seed in range(12)]
    with helpers.settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "100"}):
        manifest = write_token_files(
            documents(spark, texts),
            str(tmp_path),
            vocabulary_path(WORD_VOCABULARY),
            2,
            500,
        )
    assert 1 < manifest.count() < 12
    assert [
        ids
        for _, ids in collect_sorted_rows(
            read_token_files(spark, str(tmp_path)), "start", "ids"
        )
    ] == reference_token_ids(texts)
