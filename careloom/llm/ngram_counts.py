"""Count n-grams across a corpus and look up the counts needed by each block of documents.

The full model is never broadcast or held by one task. Each block sends its distinct n-grams and pre-aggregated counts
to the shards that own them, so a frequent n-gram is sent once per block. Each shard sums the counts and responds in
request order, so responses only need to contain counts. N-grams are identified by 64-bit hashes.

Orders are counted from lowest to highest, as in Apriori (Agrawal and Srikant, 1994). A shard returns 0 for an n-gram
that occurs in only one block or in no training text. The local count is then the global count, both for that n-gram
and for any longer one containing it, so the longer ones are never sent. Blocks and responses use the same bucketing,
so they can be cogrouped without another shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from careloom.functions.expressions import is_true
from careloom.llm.arrays import (
    binary_array,
    byte_view,
    from_varints,
    list_array,
    mix64,
    lengths_to_offsets,
    ranked,
    iter_text_blocks,
    to_varints,
)
from careloom.llm.documents import id_and_text
from careloom.llm.words import Words
from careloom.operators.core.relational import estimate_num_partitions
from careloom.sources.catalog import bucketed_table
from careloom.sources.storage import stored_briefly

TOKENS_PER_SHARD = 1_000_000
TOKENS_PER_BUCKET = 2_000_000

# Sentinel token hashes that mark the start and end of a text.
_START, _END = 1, 2
_ALL_POSITIONS = slice(None)
_BLOCKS_SCHEMA = """
    doc_ids array<long>, training array<boolean>, lengths array<long>, codes binary, hashes binary, n_tokens long"""
_REQUESTS_SCHEMA = "block long, shard long, keys binary, counts binary"
_RESPONSES_SCHEMA = "block long, shard long, counts binary, n_types long, n_tokens long"


@dataclass(frozen=True)
class TokenBlock:
    """A block of documents as a ragged array of token hashes. Each document ends with an end-of-text token.

    ``unigrams`` equals ``ranked(tokens)``, but is computed by sorting only the block's vocabulary.
    """

    doc_ids: pa.Array
    training: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray
    unigrams: tuple[np.ndarray, np.ndarray]

    @classmethod
    def from_row(cls, rows: pa.Table | pa.RecordBatch, index: int) -> TokenBlock:
        """Deserialize the block stored in row ``index``."""
        codes = from_varints(np.frombuffer(rows["codes"][index].as_buffer(), np.uint8))
        hashes = np.frombuffer(rows["hashes"][index].as_py(), np.uint64)
        vocabulary, rank = ranked(hashes)
        offsets = lengths_to_offsets(rows["lengths"][index].values.to_numpy())
        is_training = np.asarray(rows["training"][index].values)
        return cls(
            rows["doc_ids"][index].values,
            is_training,
            offsets,
            hashes[codes],
            (vocabulary, rank[codes]),
        )

    def per_token(self, doc_values: np.ndarray) -> np.ndarray:
        """Repeat each document's value once per token."""
        return np.repeat(doc_values, np.diff(self.offsets))

    def preceding(self, values: np.ndarray, fill_value: np.ndarray | int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram of length ``order`` ending at each token."""
        keys = self.tokens
        for _ in range(order - 1):
            keys = mix64(self.preceding(keys, _START)) + self.tokens
        return keys

    def ranked_ngrams(
        self, order: int, indices: np.ndarray | slice = _ALL_POSITIONS
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply ``ranked`` to the n-grams ending at the given token indices."""
        return (
            self.unigrams
            if order == 1 and indices is _ALL_POSITIONS
            else ranked(self.ngrams(order)[indices])
        )


@dataclass(frozen=True)
class NgramCounts:
    """Tokenized documents and the training counts of their n-grams, both persisted in shared storage."""

    blocks: DataFrame
    answers: DataFrame
    order: int
    n_tokens: int
    n_types: int

    @classmethod
    def gather(cls, docs: DataFrame, is_training: Column, order: int) -> NgramCounts:
        """Count n-grams up to length ``order`` in the rows where ``is_training`` is true."""
        spark = docs.sparkSession
        rows = docs.select(*id_and_text(docs), is_true(is_training).alias("training"))
        tokenized = rows.mapInArrow(_tokenise, _BLOCKS_SCHEMA).withColumn(
            "block", monotonically_increasing_id()
        )
        # A retried task may produce different block boundaries, so materialize the blocks before bucketing by ID.
        with stored_briefly(tokenized) as staged_blocks:
            total_tokens = staged_blocks.agg(F.sum("n_tokens")).first()[0] or 0
            n_buckets = estimate_num_partitions(spark, total_tokens, TOKENS_PER_BUCKET)
            with bucketed_table(spark, "block", n_buckets) as append_blocks:
                blocks = append_blocks(staged_blocks)
        n_shards = max(
            math.ceil(total_tokens / TOKENS_PER_SHARD),
            spark.sparkContext.defaultParallelism,
        )

        requests = blocks.mapInArrow(
            partial(_build_unigram_requests, n_shards=n_shards), _REQUESTS_SCHEMA
        )
        with bucketed_table(spark, "block", n_buckets) as append_responses:
            for length in range(1, order + 1):
                new_responses = requests.groupBy("shard").applyInArrow(
                    _build_count_responses, _RESPONSES_SCHEMA
                )
                responses = append_responses(
                    new_responses.withColumn("order", lit(length))
                )
                if length < order:
                    build_requests = partial(
                        _build_count_requests, order=length + 1, n_shards=n_shards
                    )
                    requests = _apply_with_responses(
                        blocks, responses, build_requests, _REQUESTS_SCHEMA
                    )
        n_tokens, n_types = (
            responses.filter(col("order") == 1)
            .agg(F.sum("n_tokens"), F.sum("n_types"))
            .first()
        )
        return cls(blocks, responses, order, n_tokens or 0, n_types or 0)

    def map_blocks(
        self, func: Callable[[TokenBlock, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its count matrix, where row ``n - 1`` corresponds to ``block.ngrams(n)``."""
        order = self.order

        def process_block(row: pa.Table, answers: pa.Table) -> pa.Table:
            block = TokenBlock.from_row(row, 0)
            return func(block, _resolve_counts(block, answers, order))

        return _apply_with_responses(self.blocks, self.answers, process_block, schema)


def _apply_with_responses(
    blocks: DataFrame,
    answers: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block's row with the responses it has received so far and apply ``func``."""
    by_block = answers.select("block", "order", "shard", "counts").groupBy("block")
    return (
        blocks.groupBy("block")
        .cogroup(by_block)
        .applyInArrow(lambda row, responses: func(row, responses), schema)
    )


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = Words.between_spaces(pc.ascii_lower(block["text"]))
        codes = np.insert(words.codes + 1, words.offsets[1:], 0)
        block_offsets = np.array([0, len(block)])
        yield pa.record_batch(
            {
                "doc_ids": list_array(block["doc_id"], block_offsets),
                "training": list_array(block["training"], block_offsets),
                "lengths": list_array(words.lengths + 1, block_offsets),
                "codes": [to_varints(codes)[0].tobytes()],
                "hashes": [np.insert(words.vocabulary_hashes(), 0, _END).tobytes()],
                "n_tokens": [len(codes)],
            }
        )


def _totals(answers: pa.Table, order: int) -> np.ndarray:
    """Decode one block's response counts for the given order, sorted by the hash of the requested n-grams."""
    return from_varints(
        byte_view(
            answers.filter(pc.equal(answers["order"], order)).sort_by("shard")["counts"]
        )[0]
    )


def _next_lookup_positions(block: TokenBlock, is_shared: np.ndarray) -> np.ndarray:
    """Return the positions of (n+1)-grams whose prefix and suffix n-grams both got a nonzero response."""
    return np.flatnonzero(is_shared & block.preceding(is_shared, True))


def _get_lookup_positions(
    block: TokenBlock, answers: pa.Table | None, order: int
) -> np.ndarray | slice:
    """Return the positions of n-grams of the given order whose counts cannot be resolved locally."""
    positions = _ALL_POSITIONS
    for length in range(1, order):
        _, rank = block.ranked_ngrams(length, positions)
        is_shared = np.zeros(len(block.tokens), bool)
        is_shared[positions] = (_totals(answers, length) > 0)[rank]
        positions = _next_lookup_positions(block, is_shared)
    return positions


def _resolve_counts(block: TokenBlock, answers: pa.Table, order: int) -> np.ndarray:
    """Return training counts by order and token, using shard totals and falling back to local counts."""
    counts = np.empty((order, len(block.tokens)), np.int64)
    is_training = block.per_token(block.training)
    positions = _ALL_POSITIONS
    for length in range(1, order + 1):
        keys, rank = block.ranked_ngrams(length)
        was_requested = np.zeros(len(keys), bool)
        totals = np.zeros(len(keys), np.int64)
        was_requested[rank[positions]] = True
        totals[was_requested] = _totals(answers, length)
        counts[length - 1] = np.maximum(
            totals, np.bincount(rank[is_training], minlength=len(keys))
        )[rank]
        if length < order:
            positions = _next_lookup_positions(block, (totals > 0)[rank])
    return counts


def _build_unigram_requests(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index in range(len(batch)):
            yield from _build_count_requests(
                batch.slice(index, 1), None, 1, n_shards
            ).to_batches()


def _build_count_requests(
    row: pa.Table | pa.RecordBatch, answers: pa.Table | None, order: int, n_shards: int
) -> pa.Table:
    """Build requests with a block's distinct unresolved n-grams and local training counts, sharded by hash range."""
    block = TokenBlock.from_row(row, 0)
    positions = _get_lookup_positions(block, answers, order)
    keys, rank = block.ranked_ngrams(order, positions)
    counts, count_offsets = to_varints(
        np.bincount(
            rank[block.per_token(block.training)[positions]], minlength=len(keys)
        )
    )
    shard_ids = ((keys >> 32) * n_shards >> 32).astype(np.int64)
    shard_offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=n_shards))
    return pa.table(
        {
            "block": np.full(len(shard_offsets) - 1, row["block"][0].as_py()),
            "shard": shard_ids[shard_offsets[:-1]],
            "keys": binary_array(keys, shard_offsets),
            "counts": binary_array(counts, count_offsets[shard_offsets]),
        }
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    """Return the total count of each n-gram requested by multiple blocks, and 0 for all others.

    The first row also carries the shard's type and token counts.
    """
    key_bytes, offsets = byte_view(questions["keys"])
    _, rank = ranked(key_bytes.view(np.uint64))
    totals = np.bincount(rank, from_varints(byte_view(questions["counts"])[0])).astype(
        np.int64
    )
    counts, count_offsets = to_varints((totals * (np.bincount(rank) > 1))[rank])
    is_first_row = np.arange(len(questions)) == 0
    return pa.table(
        {
            "block": questions["block"],
            "shard": questions["shard"],
            "counts": binary_array(counts, count_offsets[offsets // 8]),
            "n_types": is_first_row * np.count_nonzero(totals),
            "n_tokens": is_first_row * totals.sum(),
        }
    )
