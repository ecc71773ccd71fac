"""Jobs that load raw files into tables.

Files are read from the ``data_files`` table, or from a file system folder if one is provided.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    month,
    percentile_approx,
    regexp_replace,
    substr,
    substring,
    unix_seconds,
    year,
)

from careloom.concurrency import map_concurrently
from careloom.operators.ingest.csv_loads import (
    DEVICES_SCHEMA,
    PLANS_SCHEMA,
    AppendOnlyCsvTable,
    load_with_inferred_schema,
    profile_tables,
    read_with_schema,
)
from careloom.operators.ingest.revisions import ARTICLE_KIND, DocumentTable
from careloom.operators.ingest.staging import Volume
from careloom.sources.catalog import namespace_for, write_table
from careloom.sources.csv_records import filter_csv_files
from careloom.sources.files import (
    ARTICLES,
    AUDIO,
    INVOICES,
    TICKETS,
    load_collection,
    filter_collection,
)
from careloom.sources.folders import read_folder
from careloom.sources.sinks import Workspace
from careloom.sources.storage import materialize
from careloom.sources.tables import load_table
from careloom.sources.text_records import parse_articles, parse_tickets


def _read_csv_exports(
    spark: SparkSession, data_dir: str, table: str, folder: str | None
) -> DataFrame:
    if folder is None:
        return filter_csv_files(
            load_table(spark, data_dir, "data_files", spread=True), table
        )
    return read_folder(spark, folder, "*.csv", prefix=f"csv/{table}/").withColumn(
        "table_name", lit(table)
    )


def _overwrite_table(
    df: DataFrame, table: str, namespace: str | None, workspace: Workspace
) -> DataFrame:
    return write_table(
        df,
        namespace or namespace_for(workspace.root),
        table,
        folder=workspace.path("tables"),
    )


def _sanitize_partition_value(column: str) -> Column:
    """Sanitize a header value for use as a partition folder name on any file system."""
    return substring(regexp_replace(lower(column), "[^a-z0-9]+", "_"), 1, 64)


def setup_load_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    manifest: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load each CSV dataset into a catalog table with an inferred schema and profile its columns.

    ``manifest`` maps table names to folders of CSV files.
    """
    if manifest is None:
        files_df = filter_csv_files(
            load_table(spark, data_dir, "data_files", spread=True)
        )
    else:
        files_df = reduce(
            DataFrame.unionByName,
            (_read_csv_exports(spark, data_dir, *entry) for entry in manifest.items()),
        )
    workspace = Workspace(spark, output_dir)
    return profile_tables(
        spark,
        load_with_inferred_schema(
            files_df, namespace or namespace_for(workspace.root), workspace
        ),
    )


def devices_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Overwrite the ``devices`` table from CSV files using an explicit schema, quarantining invalid records."""
    workspace = Workspace(spark, output_dir)
    files_df = _read_csv_exports(spark, data_dir, "devices", folder)
    devices_df = read_with_schema(files_df, DEVICES_SCHEMA, workspace.folder("devices"))
    return _overwrite_table(devices_df, "devices", namespace, workspace)


def plans_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Overwrite the ``plans`` table from CSV files using an explicit schema. A data limit of 0 means unlimited."""
    workspace = Workspace(spark, output_dir)
    plans_df = read_with_schema(
        _read_csv_exports(spark, data_dir, "plans", folder),
        PLANS_SCHEMA,
        workspace.folder("plans"),
    )
    return _overwrite_table(
        plans_df.withColumn("unlimited_data", col("data_limit_gb") == 0),
        "plans",
        namespace,
        workspace,
    )


def csv_append_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "billing",
    folder: str | None = None,
) -> DataFrame:
    """Incrementally append new CSV exports to a table and return the ledger of all its files.

    If the table does not exist, it is created from the first export in path order. The older half of the backlog,
    by modification time, is then loaded as a separate batch so that a failure does not roll back the entire load.
    """
    files_df = _read_csv_exports(spark, data_dir, table, folder)
    target = AppendOnlyCsvTable(Workspace(spark, output_dir).folder(table))
    if target.folder.latest() is None:
        mtime = unix_seconds(col("modified_at").cast("timestamp"))
        first_path, median_mtime = files_df.agg(
            F.min("path"), percentile_approx(mtime, 0.5)
        ).first()
        target.append(files_df.filter(col("path") == first_path))
        target.append(
            files_df.filter((col("path") == first_path) | (mtime <= median_mtime))
        )
    target.append(files_df)
    return target.ledger()


def setup_stage_volumes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    pattern: str = "*",
) -> DataFrame:
    """Stage the article, ticket, invoice and audio files into four volumes and list their contents.

    ``folder`` is a directory with one subfolder per collection. Only files whose names match ``pattern`` are read
    from it.
    """
    if folder is None:
        files_df = load_table(spark, data_dir, "data_files")
    else:
        files_df = materialize(read_folder(spark, folder, pattern))
    workspace = Workspace(spark, output_dir)

    def stage_collection(collection: str) -> DataFrame:
        volume = Volume(workspace.folder(f"volumes/{collection}"))
        volume.stage(
            filter_collection(files_df, collection).withColumn(
                "path", substr("path", lit(len(collection) + 2))
            )
        )
        return volume.read().select(
            lit(collection).alias("volume"),
            "rel_path",
            "file_name",
            "n_bytes",
            "sha256",
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, stage_collection, (ARTICLES, TICKETS, INVOICES, AUDIO)),
    )


def article_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load help article files into a typed table partitioned by type and category, quarantining invalid files."""
    partition_cols = {
        "type_folder": _sanitize_partition_value("article_type"),
        "category_folder": _sanitize_partition_value("category"),
    }
    parsed_df = parse_articles(
        load_collection(spark, data_dir, ARTICLES, folder)
    ).withColumns(partition_cols)
    return (
        Workspace(spark, output_dir)
        .publish_parsed("articles", parsed_df, list(partition_cols))
        .drop("modified_at", *partition_cols)
    )


def ticket_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load ticket files into a typed table partitioned by creation year and month, quarantining invalid files."""
    partition_cols = {"year": year("created_at"), "month": month("created_at")}
    parsed_df = parse_tickets(
        load_collection(spark, data_dir, TICKETS, folder)
    ).withColumns(partition_cols)
    return (
        Workspace(spark, output_dir)
        .publish_parsed("tickets", parsed_df, list(partition_cols))
        .drop("modified_at", *partition_cols)
    )


def article_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Upsert article files into a stored copy of the knowledge base. Stale files never overwrite newer records."""
    article_table = DocumentTable(
        ARTICLE_KIND,
        Workspace(spark, output_dir),
        load_table(spark, data_dir, "knowledge_base"),
    )
    article_table.merge_files(load_collection(spark, data_dir, ARTICLES, folder))
    return article_table.read().select(
        "article_id", "title", "last_updated", "body", "outcome", "source_path"
    )
