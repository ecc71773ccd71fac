"""The common document schema for operators, and the join key that links their results back to the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, xxhash64

from careloom.operators.core.relational import measured
from careloom.sources.tables import repartition_for_parallelism, table_path

# IDs may be null or duplicated, so the join key combines the ID with a content hash. Neither column is ever null.
KEY_COLUMNS = ["key_id", "key_hash"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``, partitioned for expensive per-row processing."""
    path = table_path(data_dir, "documents")
    return repartition_for_parallelism(spark.read.parquet(path), path)


def id_and_text(docs: DataFrame) -> list[Column]:
    """Return ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return [
        docs["doc_id"].cast("long").alias("doc_id"),
        coalesce(docs["text"], lit("")).alias("text"),
    ]


def build_key_columns(docs: DataFrame) -> list[Column]:
    """Build the ``KEY_COLUMNS`` expressions. Rows share a key only if they have the same ID and text."""
    doc_id, text = id_and_text(docs)
    return [
        coalesce(doc_id, lit(0)).alias("key_id"),
        xxhash64(doc_id, text).alias("key_hash"),
    ]


def select_keyed_documents(docs: DataFrame) -> DataFrame:
    """Select ``KEY_COLUMNS``, ``doc_id`` and ``text`` for every row."""
    return docs.select(*build_key_columns(docs), *id_and_text(docs))


def semi_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that match ``keys`` on ``KEY_COLUMNS``, preserving all columns."""
    return _join_on_keys(docs, keys, "left_semi")


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that do not match ``keys`` on ``KEY_COLUMNS``, preserving all columns."""
    return _join_on_keys(docs, keys, "left_anti")


def _join_on_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys_df = measured(keys.select(*KEY_COLUMNS))
    return docs.join(
        keys_df,
        [
            col == keys_df[name]
            for col, name in zip(build_key_columns(docs), KEY_COLUMNS, strict=True)
        ],
        how,
    )
