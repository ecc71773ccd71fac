"""Validated CSV ingestion: explicit-schema loads, inferred-schema loads, and incremental appends."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    lit,
    min_by,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from careloom.concurrency import map_concurrently
from careloom.sources.catalog import quote_name, write_table
from careloom.sources.csv_records import (
    INFERRED_TYPES,
    column_names,
    records,
    structure_error,
    parse_typed_records,
    try_cast_field,
    with_header,
)
from careloom.sources.sinks import QUARANTINE, ROWS, Workspace
from careloom.sources.versioned import Version, VersionedFolder

DEVICES_SCHEMA = """
    device_id string, device_name string, manufacturer string, device_type string,
    retail_price decimal(12,2), monthly_installment decimal(12,2), storage_gb int,
    color_options array<string>, release_date date, is_5g_compatible boolean, is_active boolean"""
PLANS_SCHEMA = """
    plan_id string, plan_name string, plan_type string, monthly_price decimal(12,2), data_limit_gb int,
    unlimited_calls boolean, unlimited_texts boolean, contract_required boolean, description string,
    is_active boolean"""

FILES_TABLE = "files"

_RAW_COLUMNS = ["path", "record_no", "record", "reason"]


def _write_with_quarantine(
    version: Version,
    validated_df: DataFrame,
    output_columns: list[str],
    partition_by: Sequence[str] = (),
) -> None:
    """Write ``output_columns`` of valid records (null ``reason``) and quarantine the raw text of invalid ones.

    Record 0 of each file goes to the ``files`` table, so rejected files are tracked even if they have no records.
    """
    columns_by_table = {
        ROWS: output_columns,
        QUARANTINE: _RAW_COLUMNS,
        FILES_TABLE: _RAW_COLUMNS,
    }
    target_table = (
        when(col("record_no") == 0, FILES_TABLE)
        .when(col("reason").isNull(), ROWS)
        .otherwise(QUARANTINE)
    )
    output_df = validated_df.withColumn(
        "record", when(target_table != ROWS, col("record"))
    )
    version.write_split(
        output_df.select(*dict.fromkeys(output_columns + _RAW_COLUMNS)),
        target_table,
        columns_by_table,
        partition_by,
    )


def _validate_record_structure(
    files_with_header: DataFrame, header_matches: Column
) -> DataFrame:
    records_df = records(files_with_header.withColumn("header_fits", header_matches))
    return records_df.withColumn("reason", structure_error(col("header_fits")))


def read_with_schema(
    files: DataFrame, schema: str, folder: VersionedFolder
) -> DataFrame:
    """Return records that match ``schema`` and have a non-null first column, and quarantine the rest."""
    struct_type = StructType.fromDDL(schema)
    with folder.replace() as version:
        _write_with_quarantine(
            version,
            parse_typed_records(files, struct_type, required=struct_type.names[0]),
            ["row"],
        )
    return version.read(ROWS).select("row.*")


def _first_header() -> Column:
    return min_by("header", when(col("header").isNotNull(), col("path")))


def _infer_types(valid_df: DataFrame) -> dict[tuple[str, int], DataType]:
    """Infer the narrowest type that fits all values for each table and column position, skipping all-null columns."""
    values_df = valid_df.select(
        "table_name", posexplode("fields").alias("position", "value")
    ).dropna(subset="value")
    cast_checks = [
        bool_and(try_cast_field(col("value"), candidate).isNotNull())
        for candidate in INFERRED_TYPES
    ]
    cast_results = (
        values_df.groupBy("table_name", "position")
        .agg(array(*cast_checks, lit(True)))
        .collect()
    )
    return {
        (table, position): (*INFERRED_TYPES, StringType())[castable.index(True)]
        for table, position, castable in cast_results
    }


def _sanitize_table_name(table: str) -> str:
    """Return a catalog-safe table name, adding a hash suffix to avoid collisions if the name had to change."""
    sanitized = re.sub(r"[^a-z0-9_]", "_", table.lower())
    return (
        table
        if sanitized == table
        else f"{sanitized}_{hashlib.sha256(table.encode()).hexdigest()[:8]}"
    )


def load_with_inferred_schema(
    files: DataFrame, namespace: str, workspace: Workspace
) -> dict[str, DataFrame]:
    """Overwrite one catalog table per ``table_name`` in ``files``, inferring column types from all its values.

    Each table takes its header from its first file in path order. Files with a different header and records with
    the wrong field count are quarantined under ``csv_records``. All files are parsed in a single pass.
    """
    files_with_header = with_header(files)
    headers = dict(
        files_with_header.groupBy("table_name").agg(_first_header()).dropna().collect()
    )
    expected_headers = create_map(
        *(lit(value) for entry in headers.items() for value in entry)
    )
    header_matches = (
        col("header") == expected_headers[col("table_name")] if headers else lit(False)
    )
    # Partition by a hash because not every table name is a valid directory name.
    validated_df = _validate_record_structure(
        files_with_header, header_matches
    ).withColumn("table_hash", xxhash64("table_name"))
    with workspace.folder("csv_records").replace() as version:
        _write_with_quarantine(
            version,
            validated_df,
            ["table_name", "fields", "table_hash"],
            partition_by=["table_hash"],
        )
    valid_df = version.read(ROWS)
    types = _infer_types(valid_df)

    def overwrite_table(table: str) -> DataFrame:
        columns = [
            try_cast_field(
                col("fields")[position], types.get((table, position), StringType())
            ).alias(name)
            for position, name in enumerate(column_names(headers[table]))
        ]
        partition_df = valid_df.filter(col("table_hash") == xxhash64(lit(table)))
        table_df = partition_df.filter(col("table_name") == table).select(*columns)
        return write_table(
            table_df,
            namespace,
            _sanitize_table_name(table),
            folder=workspace.path("tables"),
        )

    return dict(
        zip(
            headers,
            map_concurrently(workspace.spark, overwrite_table, headers),
            strict=True,
        )
    )


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with its data type and its row, null and distinct counts."""

    def unpivot(name: str, table: DataFrame) -> DataFrame:
        # Adding zero normalizes -0.0 to 0.0, so equal values cast to the same string.
        values = [
            (
                col(quote_name(column.name)) + 0
                if column.dataType == DoubleType()
                else col(quote_name(column.name))
            )
            for column in table.schema
        ]
        string_values = array(*(value.cast("string") for value in values))
        return table.select(
            lit(name).alias("table_name"),
            posexplode(string_values).alias("position", "value"),
        )

    empty_df = unpivot("", spark.range(0).limit(0))
    unpivoted_df = reduce(
        DataFrame.unionByName,
        (unpivot(name, table) for name, table in tables.items()),
        empty_df,
    )
    counts_df = unpivoted_df.groupBy(
        "table_name", (col("position") + 1).alias("column_no")
    ).agg(
        count("*").alias("n_rows"),
        count_if(col("value").isNull()).alias("n_nulls"),
        count_distinct("value").alias("n_distinct"),
    )
    column_metadata = [
        (name, column.name, column_no, column.dataType.simpleString())
        for name, table in tables.items()
        for column_no, column in enumerate(table.schema, start=1)
    ]
    metadata_df = spark.createDataFrame(
        column_metadata,
        "table_name string, column_name string, column_no int, data_type string",
    )
    profile_df = metadata_df.join(
        counts_df, ["table_name", "column_no"], "left"
    ).fillna(0)
    return profile_df.select(*metadata_df.columns, "n_rows", "n_nulls", "n_distinct")


@dataclass(frozen=True)
class AppendOnlyCsvTable:
    """An append-only table of string columns that ingests each CSV export at most once.

    A run's records, rejects and file ledger entries are committed atomically, so an interrupted run loads
    nothing and is safe to retry.
    """

    folder: VersionedFolder

    def append(self, files: DataFrame) -> None:
        """Load files not yet in the ledger. The first run's first file in path order defines the columns."""
        with self.folder.extend() as version:
            if FILES_TABLE in version.folders:
                files = files.join(version.read(FILES_TABLE), "path", "left_anti")
            files_with_header = with_header(files.select("path", "content"))
            if version.properties.get("header") is None:
                version.properties["header"] = files_with_header.agg(
                    _first_header()
                ).first()[0]
            header_matches = col("header") == lit(version.properties["header"])
            _write_with_quarantine(
                version,
                _validate_record_structure(files_with_header, header_matches),
                ["path", "fields"],
            )

    def read(self) -> DataFrame:
        """Return the table's rows."""
        version = self.folder.current()
        names = column_names(version.properties["header"] or [])
        columns = [
            col("fields")[position].alias(name) for position, name in enumerate(names)
        ]
        return version.read(ROWS).select(*columns)

    def ledger(self) -> DataFrame:
        """Return one row per processed file with its status and its loaded and rejected record counts.

        The status is ``loaded``, ``bad_encoding`` for a file that is not UTF-8, or else ``schema_mismatch``.
        """
        version = self.folder.current()
        status = when(col("reason") == "empty_file", "schema_mismatch").otherwise(
            col("reason")
        )
        entries = (
            version.read(FILES_TABLE).select("path", status.alias("status")),
            version.read(ROWS).select("path", lit(1).alias("loaded")),
            version.read(QUARANTINE).select("path", lit(1).alias("rejected")),
        )
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), entries
        )
        return combined_df.groupBy("path").agg(
            coalesce(F.max("status"), lit("loaded")).alias("status"),
            count("loaded").alias("n_loaded"),
            count("rejected").alias("n_rejected"),
        )

    def rejects(self) -> DataFrame:
        """Return the quarantined records with their source file and rejection reason."""
        return self.folder.current().read(QUARANTINE)
