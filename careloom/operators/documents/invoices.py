"""Extract invoice fields and line items, reconcile totals, and build a register keyed by invoice number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    posexplode,
    transform,
    when,
)

from careloom.functions.elements import get_element_contents, full_text, table_cells
from careloom.functions.expressions import null_if_empty, size_or_zero
from careloom.functions.fields import (
    iso_date,
    extract_labelled_values,
    full_match_or_null,
    money,
)
from careloom.functions.prompts import prompt
from careloom.operators.core.relational import compute_once, latest_per_key
from careloom.operators.models.inference import Model
from careloom.operators.models.language import extract_fields, generate
from careloom.sources.storage import materialize

# Labels of the invoice fields to extract, and the cell values that identify a pricing table and its total row.
INVOICE_LABELS = (
    "Customer name",
    "Customer address",
    "Invoice number",
    "Invoice date",
    "Total amount",
)
PRICING_TABLE_HEADER = ["Item", "Qty", "Unit price", "Amount"]
TOTAL_ROW_LABEL = "Total"

SUMMARY_INSTRUCTION = (
    "Say in one sentence who was billed for what, when and how much.\n\n"
)


def _summary_from_fields() -> Column:
    sentence = concat_ws(
        " ",
        coalesce(
            concat(lit("Invoice "), "fields.invoice_number"),
            lit("An unnumbered invoice"),
        ),
        concat(lit("of "), "fields.invoice_date"),
        lit("bills"),
        coalesce("fields.customer_name", lit("an unnamed customer")),
        concat(lit("for "), "fields.total_amount"),
    )
    return when(col("full_text") != "", concat(sentence, lit(".")))


def enrich_invoices(
    parsed: DataFrame,
    extractor: Model | None = None,
    summarizer: Model | None = None,
    include_tables: bool = False,
) -> DataFrame:
    """Replace each parsed invoice's elements with its fields, a one-sentence summary, its text and its tables.

    By default, fields are extracted from labelled lines and fill a summary template. If given, ``extractor`` and
    ``summarizer`` are used instead, falling back to the default for invoices on which they fail. ``include_tables``
    adds tables to the text used by both the models and label-based extraction.
    """
    with_text = parsed.withColumns(
        {
            "full_text": full_text("elements", include_tables),
            "tables": get_element_contents("elements", "table"),
        }
    ).drop("elements")
    if extractor or summarizer:
        with_text = materialize(with_text)

    enriched = compute_once(
        with_text, fields=extract_labelled_values("full_text", INVOICE_LABELS)
    )
    text = null_if_empty("full_text")
    succeeded = col("error").isNull()
    if extractor:
        extracted = extract_fields(
            enriched, text, INVOICE_LABELS, extractor, output="extracted"
        )
        fields = when(succeeded, col("extracted")).otherwise(col("fields"))
        enriched = extracted.withColumn("fields", fields).drop("extracted", "error")

    enriched = enriched.withColumn("summary", _summary_from_fields())
    if summarizer:
        summarized = generate(
            enriched, prompt(SUMMARY_INSTRUCTION, text), summarizer, output="worded"
        )
        enriched = summarized.withColumn("summary", coalesce("worded", "summary"))

    detail_columns = ["summary", "full_text", "tables", "page_count", "parse_error"]
    return enriched.select(
        *with_text.drop(*detail_columns).columns, "fields.*", *detail_columns
    )


def _extract_pricing_lines() -> Column:
    """Return the four-cell rows of an invoice's pricing tables, excluding header and separator rows."""
    tables = F.filter(
        transform("tables", table_cells),
        lambda lines: lines[0] == lit(PRICING_TABLE_HEADER),
    )
    bodies = transform(tables, lambda lines: F.slice(lines, 3, array_size(lines)))
    return F.filter(
        flatten(bodies), lambda cells: array_size(cells) == len(PRICING_TABLE_HEADER)
    )


def _filter_item_lines(lines: Column) -> Column:
    return F.filter(lines, lambda cells: cells[0] != TOTAL_ROW_LABEL)


def extract_line_items(parsed: DataFrame) -> DataFrame:
    """Return one typed row per line item in the pricing tables of parsed invoices."""
    invoices = parsed.withColumn("tables", get_element_contents("elements", "table"))
    cells = col("cells")
    return invoices.select(
        "path",
        posexplode(_filter_item_lines(_extract_pricing_lines())).alias(
            "position", "cells"
        ),
    ).select(
        "path",
        (col("position") + 1).alias("line_no"),
        cells[0].alias("item"),
        full_match_or_null(cells[1], r"\d+").try_cast("int").alias("quantity"),
        money(cells[2]).alias("unit_price"),
        money(cells[3]).alias("amount"),
    )


def reconcile_totals(invoices: DataFrame) -> DataFrame:
    """Compare the sum of each invoice's line items with the total in its text, falling back to the table total."""
    lines = col("lines")
    total_line = get(F.filter(lines, lambda cells: cells[0] == TOTAL_ROW_LABEL), 0)
    with_amounts = compute_once(
        invoices.withColumn("lines", _extract_pricing_lines()),
        amounts=transform(_filter_item_lines(lines), lambda cells: money(cells[3])),
        in_text=money("total_amount", precision=14),
        in_table=money(total_line[3], precision=14),
    )
    items_total = aggregate(
        array_compact("amounts"),
        lit(None).cast("decimal(30,2)"),
        lambda acc, amount: (coalesce(acc, lit(0)) + amount).cast("decimal(30,2)"),
    )
    total_source = when(col("in_text").isNotNull(), "text").when(
        col("in_table").isNotNull(), "table"
    )
    totals_match = col("items_total") == col("stated_total")
    return with_amounts.select(
        "path",
        size_or_zero("amounts").alias("n_items"),
        items_total.try_cast("decimal(14,2)").alias("items_total"),
        coalesce("in_text", "in_table").alias("stated_total"),
        total_source.alias("total_source"),
    ).withColumn(
        "status",
        when(totals_match, "match")
        .when(~totals_match, "mismatch")
        .otherwise("incomplete"),
    )


def to_register_entries(invoices: DataFrame) -> DataFrame:
    """Convert enriched invoices to typed register entries, one per file."""
    return invoices.select(
        "invoice_number",
        "path",
        "customer_name",
        iso_date("invoice_date").alias("invoice_date"),
        money("total_amount").alias("total_amount"),
        lit(1).cast("bigint").alias("n_files"),
        "modified_at",
    )


def merge_register(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by invoice number, keeping the most recently modified file and summing ``n_files``."""
    return latest_per_key(
        entries, ["invoice_number"], ["modified_at", "path"], n_files=F.sum("n_files")
    )
