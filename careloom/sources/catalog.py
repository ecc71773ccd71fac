"""Helpers for catalog tables with parameterized names. Identifiers are always quoted before use in SQL."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from careloom.sources import storage
from careloom.sources.tables import SCHEMAS, table_path


def quote_name(name: str) -> str:
    """Escape and backtick-quote a single identifier for use in SQL or ``col``."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Return an escaped SQL string literal, for statements that do not support parameter markers."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified_name(namespace: str, *names: str) -> str:
    """Return the quoted name of a namespace (``schema`` or ``catalog.schema``) or of an object in it."""
    return ".".join(map(quote_name, [*namespace.split("."), *names]))


def namespace_for(folder: str) -> str:
    """Derive the default namespace for a directory's tables from a hash of its path."""
    return "careloom_" + hashlib.sha256(str(folder).encode()).hexdigest()[:12]


def ensure_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist."""
    location_clause = (
        ""
        if location is None
        else f" LOCATION {quote_text(storage.qualified_path(spark, location))}"
    )
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {qualified_name(namespace)}{location_clause}"
    )


def scan_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """Read a catalog table."""
    return spark.table(qualified_name(namespace, table))


def table_location(spark: SparkSession, namespace: str, table: str) -> str:
    """Return the fully qualified storage location of a catalog table."""
    metadata_json = spark.sql(
        f"DESCRIBE TABLE EXTENDED {qualified_name(namespace, table)} AS JSON"
    ).first()[0]
    return storage.qualified_path(spark, json.loads(metadata_json)["location"])


def write_table(
    df: DataFrame,
    namespace: str,
    table: str,
    mode: str = "overwrite",
    folder: str | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Save a DataFrame as a catalog table, creating its namespace if needed, and return the table.

    An overwrite also replaces the schema, whereas an append must match it. If ``folder`` is set, an overwrite
    writes to a new subdirectory of it and leaves the previous files in place.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace, folder)
    writer = df.write.format(table_format).mode(mode)
    if folder is not None and mode == "overwrite":
        location = storage.join_path(
            storage.qualified_path(spark, folder), storage.unique_name(table)
        )
        writer = writer.option("path", location)
    writer.saveAsTable(qualified_name(namespace, table))
    return scan_table(spark, namespace, table)


@contextmanager
def bucketed_table(
    spark: SparkSession, key: str, n_buckets: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that appends to a new bucketed table in the shared directory and returns the full table.

    Tables with the same bucket key and count join without a shuffle. Spark reads bucketing metadata only from the
    catalog, so the table is registered for the ``with`` block. Its files and returned DataFrames stay valid afterwards.
    """
    shared_dir = storage.qualified_path(spark, storage.get_shared_folder(spark))
    namespace = f"spark_catalog.{namespace_for(shared_dir)}"
    table = storage.unique_name("careloom").replace("-", "_")
    full_name = qualified_name(namespace, table)
    ensure_namespace(
        spark, namespace, storage.join_path(shared_dir, namespace_for(shared_dir))
    )
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )

    def append(df: DataFrame) -> DataFrame:
        writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key)
        with storage.releasing_shuffles(spark):
            writer.saveAsTable(
                full_name,
                "parquet",
                "append",
                path=storage.join_path(shared_dir, table),
            )
        return spark.table(full_name)

    try:
        yield append
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {full_name}")


def attach_table(
    spark: SparkSession,
    namespace: str,
    table: str,
    path: str,
    schema: str,
    partition_by: str | None = None,
) -> DataFrame:
    """Register existing Parquet files as an external table, without copying them, and return the table."""
    full_name = qualified_name(namespace, table)
    partition_clause = (
        f"PARTITIONED BY ({quote_name(partition_by)})" if partition_by else ""
    )
    location = quote_text(storage.qualified_path(spark, path))
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full_name} ({schema}) USING parquet {partition_clause} LOCATION {location}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(full_name)
    spark.catalog.refreshTable(full_name)
    return spark.table(full_name)


def attach_data_dir(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> str:
    """Register the given input tables from ``data_dir`` in the catalog and return their namespace."""
    namespace = namespace_for(storage.qualified_path(spark, str(data_dir)))
    ensure_namespace(
        spark, namespace, storage.join_path(storage.get_shared_folder(spark), namespace)
    )
    for table in tables:
        attach_table(
            spark, namespace, table, table_path(data_dir, table), SCHEMAS[table]
        )
    return namespace
