"""Byte-level BPE over overlapping chunks, so that long texts are pre-tokenised and encoded in parallel.

Each chunk overlaps the next and is pre-tokenised independently. A scan that starts mid-text may initially find
incorrect boundaries, but the split pattern has no lookbehind, so two adjacent scans agree from their first common
boundary onwards. That boundary is the split point (``start_seam`` and ``end_seam``). BPE never merges across
pre-tokens, so encoding the pieces between split points separately and concatenating their token IDs gives the
same result as encoding the whole text.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_min,
    arrow_udf,
    col,
    collect_list,
    count,
    every,
    explode,
    first,
    flatten,
    isnotnull,
    lag,
    lead,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
)

from careloom.functions.expressions import ColumnOrName
from careloom.llm.arrays import (
    binary_array,
    byte_view,
    list_array,
    list_view,
    lengths_to_offsets,
    row_slices,
    iter_text_blocks,
)
from careloom.llm.documents import KEY_COLUMNS, select_keyed_documents
from careloom.llm.vocabularies import SharedTokenizer

# The pre-tokenisation pattern of the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows its stack on a pre-token of about a million characters.
_MAX_SCANNED_CHARS = 2**18
# Approximate number of token IDs per decode batch. Decoding uses several times the memory of its input.
_DECODED_IDS = 2**18


class _RankTable:
    """BPE merge ranks and token bytes, parsed from a file with one Base64 token and its rank per line."""

    def __init__(self, content: str) -> None:
        lines = (line.split() for line in content.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encodings: dict[str, tiktoken.Encoding] = {}
        tokens = {rank: token for token, rank in self._ranks.items()}
        self._token_bytes = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary()
        )

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= _MAX_SCANNED_CHARS:
            return self._merge(text, SPLIT_PATTERN)
        id_buffer = bytearray()
        for pre_token in regex.finditer(SPLIT_PATTERN, text):
            id_buffer += self._merge(pre_token[0], "(?s).+").tobytes()
        return np.frombuffer(id_buffer, np.uint32)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = list_view(id_lists)
        tokens = self._token_bytes.take(ids)
        if tokens.null_count:
            raise ValueError("An ID has no rank in the vocabulary.")
        token_bytes, token_offsets = byte_view(tokens)
        return binary_array(token_bytes, token_offsets[offsets])

    def _merge(self, text: str, pattern: str) -> np.ndarray:
        if pattern not in self._encodings:
            encoding = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
            self._encodings[pattern] = encoding
        return self._encodings[pattern].encode_to_numpy(text, disallowed_special=())


class ByteBpe:
    """Byte-level BPE tokeniser backed by a ``.tiktoken`` rank file, without special tokens."""

    def __init__(
        self,
        spark: SparkSession,
        ranks_path: str,
        chunk_chars: int = 16_384,
        overlap_chars: int = 512,
    ):
        if not 0 < overlap_chars <= chunk_chars:
            raise ValueError("The overlap must be positive and no longer than a chunk.")
        self._ranks = SharedTokenizer(spark, ranks_path, _RankTable)
        self.chunk_chars = chunk_chars
        self.overlap_chars = overlap_chars

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` for every row, including duplicates and rows with a null ``doc_id``.

        Null text yields no tokens. Texts that fit in one chunk are encoded map-side; only longer texts are shuffled.
        """
        keyed_docs = select_keyed_documents(docs)
        is_single_chunk = length("text") <= self.chunk_chars
        encoded_short = self._encode_texts(
            keyed_docs.filter(is_single_chunk).select("doc_id", "text")
        )

        pieces = self._encode_texts(self._pieces(keyed_docs.filter(~is_single_chunk)))
        ordered_ids = sort_array(collect_list(struct("piece_no", "ids")))["ids"]
        reassembled = pieces.groupBy(*KEY_COLUMNS, "doc_id", "copies").agg(
            flatten(ordered_ids).alias("ids")
        )
        encoded_long = reassembled.select(
            "doc_id", "ids", explode(sequence(lit(1), "copies"))
        )
        return encoded_short.unionByName(encoded_long.select("doc_id", "ids"))

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of token IDs to raw bytes, which may not be valid UTF-8. Unknown IDs raise an error."""
        tokenizer = self._ranks

        @arrow_udf("binary")
        def decoded(id_lists: pa.Array) -> pa.Array:
            batch_slices = row_slices(list_view(id_lists)[1], _DECODED_IDS)
            return pa.concat_arrays(
                [
                    tokenizer.get().decode(id_lists[row_slice])
                    for row_slice in batch_slices
                ]
            )

        return decoded(ids)

    def _chunks(self, docs: DataFrame) -> DataFrame:
        """Split documents into overlapping chunks, deduplicated and shuffled across the cluster."""
        pattern = f"(?s)(?=(.{{1,{self.chunk_chars + self.overlap_chars}}}+)).{{1,{self.chunk_chars}}}+"
        exploded_chunks = posexplode(regexp_extract_all("text", lit(pattern), 1)).alias(
            "chunk_no", "chunk"
        )
        return (
            docs.select(*KEY_COLUMNS, "doc_id", exploded_chunks)
            .groupBy(*KEY_COLUMNS, "chunk_no")
            .agg(
                first("doc_id").alias("doc_id"),
                first("chunk").alias("chunk"),
                count("*").alias("copies"),
            )
        )

    def _pieces(self, docs: DataFrame) -> DataFrame:
        """Return the pieces of text between consecutive split points.

        If a pre-token extends past the overlap, later scans cannot be trusted, so the remaining text is one piece.
        """
        chunks = self._chunks(docs)
        scan = partial(
            _find_overlap_boundaries, step=self.chunk_chars, overlap=self.overlap_chars
        )
        bounds = chunks.mapInArrow(
            scan,
            "key_id long, key_hash long, chunk_no int, head array<int>, tail array<int>",
        )

        doc_window = Window.partitionBy(*KEY_COLUMNS).orderBy("chunk_no")
        first_common_boundary = array_min(
            array_intersect("tail", lead("head").over(doc_window))
        )
        splits = (
            bounds.withColumn("shared", first_common_boundary)
            .withColumn(
                "end_seam",
                when(every(isnotnull("shared")).over(doc_window), col("shared")),
            )
            .withColumn("start_seam", lag("end_seam").over(doc_window))
            .withColumn("piece_no", count("start_seam").over(doc_window))
        )
        start = zeroifnull("start_seam")
        end = self.chunk_chars + zeroifnull("end_seam")
        fragment = struct(
            "chunk_no", substring("chunk", start + 1, end - start).alias("text")
        )
        by_piece = chunks.join(splits, [*KEY_COLUMNS, "chunk_no"]).groupBy(
            *KEY_COLUMNS, "doc_id", "copies", "piece_no"
        )
        return by_piece.agg(
            array_join(sort_array(collect_list(fragment))["text"], "").alias("text")
        )

    def _encode_texts(self, df: DataFrame) -> DataFrame:
        tokenizer = self._ranks

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches):
                ids = [
                    tokenizer.get().encode(text) for text in block["text"].to_pylist()
                ]
                id_lists = list_array(
                    np.concatenate(ids).view(np.int32),
                    lengths_to_offsets([len(row) for row in ids]),
                )
                yield block.drop_columns("text").append_column("ids", id_lists)

        return df.mapInArrow(
            encode,
            df.drop("text").withColumn("ids", lit(None).cast("array<int>")).schema,
        )


def _find_overlap_boundaries(
    batches: Iterator[pa.RecordBatch], step: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    """Find the pre-token boundaries in each chunk's head and tail overlaps, relative to the start of each overlap."""
    for batch in batches:
        heads, tails = [], []
        for chunk in batch["chunk"].to_pylist():
            # The last two matches may be truncated by the end of the chunk.
            ends = np.cumsum(
                [len(pre_token) for pre_token in regex.findall(SPLIT_PATTERN, chunk)]
            )[:-2]
            # Whitespace splitting depends on the next character, so a piece must not end in whitespace.
            ends = [
                end
                for end in ends[(ends < overlap) | (ends >= step)].tolist()
                if not chunk[end - 1].isspace()
            ]
            heads.append([end for end in ends if end < overlap])
            tails.append([end - step for end in ends if end >= step])
        columns = {
            name: pa.array(ends, pa.list_(pa.int32()))
            for name, ends in (("head", heads), ("tail", tails))
        }
        yield pa.record_batch(
            {name: batch[name] for name in (*KEY_COLUMNS, "chunk_no")} | columns
        )
