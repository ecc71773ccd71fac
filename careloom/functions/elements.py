"""Parse Markdown and HTML into ordered ``(element_type, content)`` arrays, and extract their text and tables."""

from __future__ import annotations

import html

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
    zip_with,
)

from careloom.functions.expressions import ColumnOrName, bind
from careloom.functions.text import collapse_whitespace, strip

# Element types included in a document's full text.
TEXT_ELEMENT_TYPES = ("title", "section_header", "text")

HEADING_PREFIX = "#{1,6} "
MARKDOWN_BLOCK = (
    rf"(?d){HEADING_PREFIX}.*|\|.*(?:\n\|.*)*+|.+(?:\n(?!{HEADING_PREFIX}|\|).+)*+"
)

# Matches from the end of a tag name through the closing bracket. Quoted attribute values may contain brackets.
_HTML_TAG_SUFFIX = r"""(?=[\s/>])(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_HTML_INVISIBLE = (
    rf"(?is:<(?:!--.*?(?:-->|\z)|(script|style){_HTML_TAG_SUFFIX}.*?(?:</\1\s*>|\z)))"
)
_HTML_HEAD = rf"(?is)<head{_HTML_TAG_SUFFIX}.*?(?:</head\s*>|(?=<body[\s/>])|\z)"
_HTML_BLOCK_START = (
    r"(?i:</?(?:h[1-6]|p|li|ul|div|nav|article|footer|table|body)[\s/>])"
)
_HTML_SPACING_TAG = rf"(?i)</?(?:br|td|th){_HTML_TAG_SUFFIX}"
_HTML_TAG_START = "<[/!?]?[A-Za-z]"
_HTML_TAG = rf"{_HTML_TAG_START}[^\s/>]*+{_HTML_TAG_SUFFIX}"
# These match a page up to the first unterminated tag, and a fragment up to the next block tag.
_HTML_WELL_FORMED_PREFIX = (
    rf"\A(?:[^<]++|{_HTML_INVISIBLE}|{_HTML_TAG}|(?!{_HTML_TAG_START})<)*+"
)
_HTML_FRAGMENT = (
    rf"(?:[^<]|{_HTML_TAG}|<)(?:[^<]++|(?!{_HTML_BLOCK_START})(?:{_HTML_TAG}|<))*+"
)


def _make_element(element_type: Column, content: Column) -> Column:
    return struct(element_type.alias("element_type"), content.alias("content"))


def markdown_document(text: ColumnOrName) -> Column:
    """Parse Markdown or plain text into ``struct<elements, page_count, parse_error>``. Form feeds delimit pages."""

    def parse_block(block: Column) -> Column:
        heading = regexp_replace(block, rf"\A{HEADING_PREFIX}", "")
        return (
            when(block.startswith("|"), _make_element(lit("table"), block))
            .when(block.startswith("# "), _make_element(lit("title"), heading))
            .when(
                block.rlike(rf"\A{HEADING_PREFIX}"),
                _make_element(lit("section_header"), heading),
            )
            .otherwise(_make_element(lit("text"), block))
        )

    def parse_pages(pages: Column) -> Column:
        lines = transform(
            split(array_join(pages, "\n"), "\n"), lambda line: strip(line)
        )
        blocks = regexp_extract_all(array_join(lines, "\n"), lit(MARKDOWN_BLOCK), 0)
        return struct(
            transform(blocks, parse_block).alias("elements"),
            array_size(pages).alias("page_count"),
            lit(None).cast("string").alias("parse_error"),
        )

    return bind(split(text, "\f"), parse_pages)


def failed_document(error: Column) -> Column:
    """Build a document struct for a parse failure, with only ``parse_error`` set."""
    return struct(
        lit(None)
        .cast("array<struct<element_type: string, content: string>>")
        .alias("elements"),
        lit(None).cast("int").alias("page_count"),
        error.alias("parse_error"),
    )


def split_html_elements(page: ColumnOrName) -> Column:
    """Split a page's visible content into elements at block tags, leaving HTML entities encoded.

    Both opening and closing block tags are boundaries, so an unclosed element ends at the next one. Everything from
    a tag with no closing bracket onward is treated as text; escaping it once avoids a scan to the end per ``<``.
    """

    def parse_fragment(fragment: Column) -> Column:
        element_type = bind(
            lower(regexp_extract(fragment, r"\A<(\w+)[\s/>]", 1)),
            lambda tag: when(tag == "h1", "title")
            .when(tag.isin("h2", "h3", "h4", "h5", "h6"), "section_header")
            .when(tag == "table", "table")
            .otherwise("text"),
        )
        return _make_element(
            element_type,
            regexp_replace(
                regexp_replace(fragment, _HTML_SPACING_TAG, " "), _HTML_TAG, ""
            ),
        )

    def escape_remainder(prefix: Column) -> Column:
        return concat(
            prefix, regexp_replace(substr(page, length(prefix) + 1), "<(?!!--)", "&lt;")
        )

    markup = bind(regexp_extract(page, _HTML_WELL_FORMED_PREFIX, 0), escape_remainder)
    visible_html = regexp_replace(
        regexp_replace(markup, _HTML_INVISIBLE, ""), _HTML_HEAD, ""
    )
    return transform(
        regexp_extract_all(visible_html, lit(_HTML_FRAGMENT), 0), parse_fragment
    )


def _unescape(lists: pa.Array) -> pa.Array:
    texts = [text and html.unescape(text) for text in lists.values.to_pylist()]
    return pa.ListArray.from_arrays(lists.offsets, pa.array(texts, pa.string()))


def decode_html_texts(texts: Column) -> Column:
    """Decode HTML entities once and collapse whitespace in each string of an array.

    Spark has no HTML decoder, so this uses an Arrow UDF. Only strings containing ``&`` are sent to Python.
    """
    escaped = transform(texts, lambda text: when(text.contains("&"), text))
    decoded = arrow_udf(_unescape, "array<string>")(escaped)
    return zip_with(
        decoded,
        texts,
        lambda unescaped, original: collapse_whitespace(coalesce(unescaped, original)),
    )


def get_element_contents(elements: ColumnOrName, *element_types: str) -> Column:
    """Return the contents of elements of the given types, preserving order and nulls."""
    return F.filter(
        elements, lambda element: element["element_type"].isin(*element_types)
    )["content"]


def full_text(elements: ColumnOrName, include_tables: bool = False) -> Column:
    """Concatenate a document's titles, headers and paragraphs with blank lines; empty if it has none."""
    element_types = (
        (*TEXT_ELEMENT_TYPES, "table") if include_tables else TEXT_ELEMENT_TYPES
    )
    return concat_ws("\n\n", get_element_contents(elements, *element_types))


def table_cells(table: ColumnOrName) -> Column:
    """Parse a pipe-delimited table into an array of rows, each an array of trimmed cells."""

    def split_cells(line: Column) -> Column:
        row_content = regexp_replace(line, r"\A\||\|\z", "")
        return transform(split(row_content, r"\|"), lambda cell: trim(cell))

    return transform(split(table, "\n"), split_cells)
