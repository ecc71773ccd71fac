"""Parse files and web pages into ordered, typed elements. Unparseable files are kept with a ``parse_error``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    col,
    lit,
    posexplode_outer,
    when,
)

from careloom.functions.elements import (
    failed_document,
    split_html_elements,
    decode_html_texts,
    markdown_document,
)
from careloom.functions.expressions import count_where
from careloom.functions.replies import parse_document_reply
from careloom.operators.core.relational import compute_once
from careloom.operators.models.call_log import missing_reply_error, with_reply
from careloom.operators.models.inference import Model
from careloom.sources.files import decode_utf8

TEXT_FILE_PATTERN = r"\.(?:md|txt)\z"
SCANNED_FILE_PATTERN = r"(?i)\.(?:pdf|jpe?g|png|docx?|pptx?)\z"


def _document_from_reply(body_col: str, error: Column) -> Column:
    parsed = when(error.isNull(), parse_document_reply(body_col))
    return coalesce(parsed, failed_document(coalesce(error, lit("bad_reply"))))


def parse_files(
    files: DataFrame, logged_replies: DataFrame, decoder: Model | None = None
) -> DataFrame:
    """Replace each file's content with ``elements``, ``page_count`` and ``parse_error``.

    Markdown and text files are parsed directly. Other files use the document model's reply from
    ``logged_replies``, falling back to ``decoder`` if none was logged.
    """
    is_text = col("path").rlike(TEXT_FILE_PATTERN)
    text_document = when(
        col("text").isNull(), failed_document(lit("bad_encoding"))
    ).otherwise(markdown_document("text"))
    # Decode before the join to avoid shuffling the binary content of scanned files.
    decoded = files.withColumn("text", when(is_text, decode_utf8("content")))
    replies = with_reply(
        decoded, when(~is_text, col("content")), logged_replies, decoder
    )
    document = when(is_text, text_document).otherwise(
        _document_from_reply("body", missing_reply_error("no_reply"))
    )
    return compute_once(replies, document=document).select(
        *files.drop("content").columns, "document.*"
    )


def decode_scans(files: DataFrame, decoder: Model) -> DataFrame:
    """Parse only the PDF, image and Office files, using ``decoder``. The output schema matches ``parse_files``."""
    replies = decoder.infer(
        files.filter(col("path").rlike(SCANNED_FILE_PATTERN)), col("content")
    )
    document = _document_from_reply("response", col("error"))
    return compute_once(replies, document=document).select(
        *files.drop("content").columns, "document.*"
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with the ``elements`` that contain visible text."""
    fragments = col("pieces")
    decoded = compute_once(pages, pieces=split_html_elements("html")).withColumn(
        "texts", decode_html_texts(fragments["content"])
    )
    elements = arrays_zip(
        fragments["element_type"].alias("element_type"), col("texts").alias("content")
    )
    visible_elements = F.filter(elements, lambda element: element["content"] != "")
    return decoded.select(
        *pages.drop("html").columns, visible_elements.alias("elements")
    )


def explode_elements(
    documents: DataFrame, key: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per element, numbered from 1. With ``keep_empty``, empty documents get one row numbered 0."""
    # An inner explode would make Catalyst filter on the array first, and so parse every document twice.
    exploded = documents.select(
        "*", posexplode_outer("elements").alias("position", "element")
    )
    numbered = exploded.withColumn("element_no", coalesce(col("position") + 1, lit(0)))
    elements = numbered.select(
        key, "element_no", "element.*", *documents.drop(key, "elements").columns
    )
    return elements if keep_empty else elements.filter(col("element_no") > 0)


def get_reply_status(calls: DataFrame) -> DataFrame:
    """Report JSON validity, parse error and content counts for each ``(call_id, body)`` document model reply."""
    document = col("document")
    return compute_once(calls, document=parse_document_reply("body")).select(
        "call_id",
        document.isNotNull().alias("valid_json"),
        "document.page_count",
        "document.parse_error",
        array_size(document["elements"]).alias("n_elements"),
        count_where(
            document["elements"], lambda element: element["element_type"] == "table"
        ).alias("n_tables"),
    )
