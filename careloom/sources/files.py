"""File collections: DataFrames of ``(path, modified_at, content)`` with one row per file.

A collection is loaded from a directory tree or from the ``data_files`` table, which stores an ingested tree in
far fewer files. Jobs accept either source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, try_validate_utf8

from careloom.functions.expressions import ColumnOrName, as_column
from careloom.sources.folders import read_folder
from careloom.sources.tables import load_table

ARTICLES = "knowledge_base"
TICKETS = "support_tickets"
INVOICES = "invoice"
AUDIO = "audio"


def decode_utf8(content: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(as_column(content).cast("string"))


def strip_bom(text: ColumnOrName) -> Column:
    """Remove a leading byte order mark (BOM)."""
    return regexp_replace(text, r"\A\x{FEFF}", "")


def decode_normalized_text(content: ColumnOrName) -> Column:
    """Decode bytes with ``decode_utf8``, strip the BOM and normalize CRLF to LF."""
    return replace(strip_bom(decode_utf8(content)), lit("\r\n"), lit("\n"))


def is_in_collection(collection: str) -> Column:
    """Return a predicate matching files at any depth under the collection's top-level directory."""
    return col("path").startswith(f"{collection}/")


def filter_collection(files: DataFrame, collection: str) -> DataFrame:
    """Return the files under the collection's top-level directory."""
    return files.filter(is_in_collection(collection))


def load_collection(
    spark: SparkSession,
    data_dir: str,
    collection: str,
    folder: str | None = None,
    spread: bool = True,
) -> DataFrame:
    """Load a collection from ``folder`` if given, otherwise from the ``data_files`` table in ``data_dir``."""
    if folder is not None:
        return read_folder(spark, folder, prefix=f"{collection}/")
    return filter_collection(
        load_table(spark, data_dir, "data_files", spread), collection
    )
