"""Parsers for help articles and support tickets stored as text files: ``Key: value`` headers followed by free text.

The parsers return one row per file. Invalid files have a non-null ``reason`` so that the caller can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    col,
    get,
    split,
    transform,
    when,
)

from careloom.functions.expressions import ColumnOrName, null_if_empty
from careloom.functions.fields import extract_header_value, local_time
from careloom.functions.text import strip
from careloom.sources.files import decode_normalized_text


def _split_at_lines(text: ColumnOrName, *delimiter_lines: str) -> Column:
    """Split text at the first exact sequence of ``delimiter_lines``, returning a single part if there is no match."""
    return split(text, "(?dm)^" + "\n".join(delimiter_lines) + "$", 2)


def _quarantine_reason(
    parts: Column, record_id: Column, missing_delimiter_reason: str
) -> Column:
    return (
        when(parts.isNull(), "bad_encoding")
        .when(array_size(parts) < 2, missing_delimiter_reason)
        .when(record_id.isNull(), "no_id")
    )


def parse_articles(files: DataFrame) -> DataFrame:
    """Parse article files into typed rows. The first ``---`` line ends the header; later ones belong to the body."""
    parts = col("pieces")

    def get_header(key: str) -> Column:
        return extract_header_value(parts[0], key)

    tags = transform(split(get_header("Tags"), ","), lambda tag: strip(tag))
    return files.withColumn(
        "pieces", _split_at_lines(decode_normalized_text("content"), "---")
    ).select(
        "path",
        get_header("ID").alias("article_id"),
        get_header("Type").alias("article_type"),
        get_header("Category").alias("category"),
        get_header("Subcategory").alias("subcategory"),
        get_header("Title").alias("title"),
        array_distinct(array_remove(tags, "")).alias("tags"),
        local_time(get_header("Last Updated"), separators=" T").alias("last_updated"),
        local_time(get_header("Generated"), separators=" T").alias("generated_at"),
        strip(get(parts, 1)).alias("body"),
        "modified_at",
        _quarantine_reason(parts, get_header("ID"), "no_separator").alias("reason"),
    )


def parse_tickets(files: DataFrame) -> DataFrame:
    """Parse ticket files into typed rows with a description and a resolution, which is null for open tickets."""
    parts = col("pieces")
    sections = col("sections")

    def get_header(key: str) -> Column:
        return extract_header_value(parts[0], key)

    return (
        files.withColumn(
            "pieces",
            _split_at_lines(
                decode_normalized_text("content"), "---", "DESCRIPTION:", "---"
            ),
        )
        .withColumn(
            "sections", _split_at_lines(get(parts, 1), "---", "RESOLUTION:", "---")
        )
        .select(
            "path",
            get_header("Ticket ID").alias("ticket_id"),
            get_header("Customer ID").alias("customer_id"),
            get_header("Subscription ID").alias("subscription_id"),
            get_header("Category").alias("category"),
            get_header("Priority").alias("priority"),
            get_header("Status").alias("status"),
            local_time(get_header("Created")).alias("created_at"),
            get_header("Agent ID").alias("agent_id"),
            local_time(get_header("Resolved")).alias("resolved_at"),
            null_if_empty(strip(get(sections, 0))).alias("description"),
            null_if_empty(strip(get(sections, 1))).alias("resolution"),
            "modified_at",
            _quarantine_reason(parts, get_header("Ticket ID"), "no_description").alias(
                "reason"
            ),
        )
    )
