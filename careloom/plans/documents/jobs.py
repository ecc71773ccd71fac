"""Jobs that parse invoices, scanned documents and web pages.

Invoices are read from the ``data_files`` table, or from ``folder`` if provided. Scans are parsed from the document
model's logged responses. If a ``decoder`` is provided, it receives the bytes of scans with no logged response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careloom.functions.elements import get_element_contents, full_text
from careloom.functions.replies import parse_document_reply
from careloom.operators.documents import invoices, parsing
from careloom.operators.models.call_log import PARSER, get_successful_calls
from careloom.operators.models.inference import Backends, Model
from careloom.plans.inputs import load_invoices, load_parsed_invoices
from careloom.sources.folders import read_folder
from careloom.sources.sinks import Workspace
from careloom.sources.tables import load_table


def _load_parser_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_successful_calls(load_table(spark, data_dir, "endpoint_logs"), PARSER)


def _load_logged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_parser_calls(spark, data_dir).select(
        "call_id", parse_document_reply("body")["elements"].alias("elements")
    )


def parse_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    decoder: Backends | None = None,
) -> DataFrame:
    """Parse each invoice file into ordered, typed elements."""
    parsed_df = load_parsed_invoices(
        spark, data_dir, folder, Model.if_given(decoder, Workspace(spark, output_dir))
    )
    return parsing.explode_elements(parsed_df, "path", keep_empty=True)


def decode_scanned_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    decoder: Backends | None = None,
) -> DataFrame:
    """Parse all PDF, image and office files with a document model and persist each response.

    Without a ``decoder``, each file is reported as failed.
    """
    workspace = Workspace(spark, output_dir)
    files_df = (
        load_table(spark, data_dir, "data_files")
        if folder is None
        else read_folder(spark, folder)
    )
    documents_df = parsing.decode_scans(files_df, Model(decoder, workspace)).select(
        "path",
        get_element_contents("elements", "title").alias("titles"),
        full_text("elements").alias("full_text"),
        get_element_contents("elements", "table").alias("tables"),
        "page_count",
        "parse_error",
    )
    return workspace.publish("scanned_documents", documents_df)


def parse_html_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw web pages into ordered, typed text elements for use as a knowledge source."""
    pages_df = load_table(spark, data_dir, "pages", spread=True).select(
        "page_id", "html"
    )
    return parsing.explode_elements(parsing.parse_pages(pages_df), "page_id")


def document_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the document model's logged responses into one row per element."""
    return parsing.explode_elements(_load_logged_documents(spark, data_dir), "call_id")


def document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full text and tables from each logged document model response."""
    return _load_logged_documents(spark, data_dir).select(
        "call_id",
        full_text("elements").alias("full_text"),
        get_element_contents("elements", "table").alias("tables"),
    )


def document_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count, error and element counts for each logged document model response."""
    return parsing.get_reply_status(_load_parser_calls(spark, data_dir))


def invoice_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    decoder: Backends | None = None,
    extractor: Backends | None = None,
    summarizer: Backends | None = None,
) -> DataFrame:
    """Write each invoice's fields, one-sentence summary, full text and tables, along with any errors."""
    workspace = Workspace(spark, output_dir)
    parsed_df = load_parsed_invoices(
        spark, data_dir, folder, Model.if_given(decoder, workspace)
    )
    enriched_df = invoices.enrich_invoices(
        parsed_df,
        extractor=Model.if_given(extractor, workspace),
        summarizer=Model.if_given(summarizer, workspace),
    )
    return workspace.publish("invoices", enriched_df)


def invoice_line_items(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Extract typed line items from the pricing tables of all invoices."""
    return invoices.extract_line_items(load_parsed_invoices(spark, data_dir, folder))


def invoice_reconciliation(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Reconcile each invoice's stated total against its line items."""
    return invoices.reconcile_totals(load_invoices(spark, data_dir, folder))
