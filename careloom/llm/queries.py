"""Queries that run each operator on the ``documents`` table of a data directory and return per-document metrics."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    col,
    collect_set,
    concat,
    concat_ws,
    crc32,
    isnotnull,
    length,
    lit,
    sha2,
    sort_array,
    zeroifnull,
)

from careloom.functions.expressions import count_where
from careloom.llm.arrays import binary_array, list_view
from careloom.llm.byte_bpe import ByteBpe
from careloom.llm.decontamination import find_contamination
from careloom.llm.documents import KEY_COLUMNS, select_keyed_documents, read_documents
from careloom.llm.language_model import InterpolatedModel
from careloom.llm.licenses import scan_licenses
from careloom.llm.near_duplicates import group_near_duplicates
from careloom.llm.quality import BASE_POLICY, apply_policy, build_ledger
from careloom.llm.repeats import remove_repeats
from careloom.llm.sharding import shard_documents
from careloom.llm.token_files import read_token_files, write_token_files
from careloom.llm.vocabularies import vocabulary_path
from careloom.operators.core.relational import lookup
from careloom.sources.storage import new_scratch_path
from careloom.sources.tables import table_path

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text with byte-level BPE, returning checksums of the token IDs and decoded bytes."""
    bpe = ByteBpe(spark, vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    return bpe.encode(read_documents(spark, data_dir)).select(
        "doc_id",
        _array_size_as_long("ids").alias("n_tokens"),
        sha2(_to_little_endian_bytes("ids"), 256).alias("ids_sha256"),
        sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a trigram model trained on 80% of the documents, split by a hash of ``doc_id``."""
    fold = crc32(col("doc_id").cast("string")) % 5
    model = InterpolatedModel.fit(read_documents(spark, data_dir), training=fold != 1)
    train_tokens = lit(model.counts.n_tokens).cast("long").alias("train_tokens")
    return model.scores().select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts."""
    law = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    shards = shard_documents(read_documents(spark, data_dir), n_shards)
    return shards.select(
        "doc_id", "size", "text_crc32", law, "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes, returning removal counts and a checksum of the remainder."""
    return remove_repeats(read_documents(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_size_as_long("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a ``benchmark`` item, returning the matched item IDs and maximum containment."""
    docs = read_documents(spark, data_dir)
    matches = find_contamination(
        docs, spark.read.parquet(table_path(data_dir, "benchmark"))
    )
    per_doc = matches.groupBy(*KEY_COLUMNS).agg(
        collect_set("item_id").alias("items"), F.max("containment").alias("best")
    )
    return lookup(
        select_keyed_documents(docs).drop("text"), per_doc, KEY_COLUMNS
    ).select(
        "doc_id",
        isnotnull("best").alias("contaminated"),
        zeroifnull(_array_size_as_long("items")).alias("n_items"),
        zeroifnull("best").alias("containment"),
        concat_ws(",", sort_array("items").cast("array<string>")).alias("items"),
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Write the quality ledger for all documents and evaluate it against the base and current policies."""
    return apply_policy(
        build_ledger(read_documents(spark, data_dir), ledger_path)
    ).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        (~BASE_POLICY.keeps()).alias("base_failed"),
        *("kept", "failed_bits", "policy_version"),
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write documents to token files, then read back each document's start offset, token count and checksum."""
    output_path = output_dir or new_scratch_path(spark)
    tokenizer_path = vocabulary_path(WORD_VOCABULARY, tokenizer_dir)
    write_token_files(
        read_documents(spark, data_dir), output_path, tokenizer_path, END_OF_DOCUMENT
    )
    return read_token_files(spark, output_path, as_bytes=True).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 85% Jaccard similarity of five-word shingles, keeping the first of each cluster."""
    return group_near_duplicates(read_documents(spark, data_dir), percent=85).drop(
        *KEY_COLUMNS
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each text with the licenses it mentions or quotes, scored by maximum template coverage."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size_as_long("mentions").alias("n_base"),
        array_min("mentions.start").alias("first_word"),
        array_max("mentions.start").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        zeroifnull(array_max("notices.coverage")).alias("score"),
    )


def _array_size_as_long(array_col: str) -> Column:
    return array_size(array_col).cast("long")


def _to_little_endian_bytes(ids_col: str) -> Column:
    @arrow_udf("binary")
    def pack_ids(id_lists: pa.Array) -> pa.Array:
        values, offsets = list_view(id_lists)
        return binary_array(values.astype("<i4", copy=False), offsets)

    return pack_ids(ids_col)
