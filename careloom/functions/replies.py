"""Parsers for the various JSON response formats of speech, chat and document models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    flatten,
    get,
    is_variant_null,
    lit,
    lower,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
)

from careloom.functions.expressions import ColumnOrName, bind, null_if_empty
from careloom.functions.fields import field_name
from careloom.functions.json_values import (
    array_at,
    int_at,
    parse_json,
    string_at,
    text_at,
    value_at,
)
from careloom.functions.text import strip

_CHAT_CONTENT = "$.choices[0].message.content"


def _text_with_source(value: Column, source: str) -> Column:
    return struct(value.alias("text"), lit(source).alias("found_in"))


def _text_with_source_or_null(value: Column, source: str) -> Column:
    return bind(
        value, lambda text: when(text.isNotNull(), _text_with_source(text, source))
    )


def transcript_of(body: ColumnOrName) -> Column:
    """Extract ``struct<text, found_in>`` from a speech response's first prediction; null if there is none."""

    def extract_transcript(prediction: Column) -> Column:
        return coalesce(
            _text_with_source_or_null(string_at(prediction, "$.text"), "text"),
            _text_with_source_or_null(
                string_at(prediction, "$.transcript"), "transcript"
            ),
            _text_with_source_or_null(string_at(prediction), "string"),
            _text_with_source_or_null(to_json(prediction), "json"),
        )

    return bind(value_at(parse_json(body), "$.predictions[0]"), extract_transcript)


def _join_output_parts(response: Column) -> Column:
    contents = transform(
        array_at(response, "$.output"), lambda item: array_at(item, "$.content")
    )
    texts = transform(
        flatten(array_compact(contents)), lambda part: string_at(part, "$.text")
    )
    return array_join(array_remove(texts, ""), "\n")


def answer_of(body: ColumnOrName) -> Column:
    """Extract ``struct<text, found_in>`` from an assistant response. Unknown formats fall back to the raw body."""

    def extract_answer(raw: Column, response: Column) -> Column:
        content = string_at(response, _CHAT_CONTENT)
        has_content = content.isNotNull() | is_variant_null(
            value_at(response, _CHAT_CONTENT)
        )
        return coalesce(
            _text_with_source_or_null(
                null_if_empty(string_at(response, "$.output_text")), "output_text"
            ),
            _text_with_source_or_null(
                null_if_empty(_join_output_parts(response)), "output"
            ),
            when(has_content, _text_with_source(content, "choices")),
            _text_with_source(raw, "raw"),
        )

    return bind(
        body,
        lambda raw: bind(
            parse_json(raw), lambda response: extract_answer(raw, response)
        ),
    )


def extract_chat_content(body: ColumnOrName) -> Column:
    """Extract the message text from a chat completion; null for any other format."""
    return string_at(parse_json(body), _CHAT_CONTENT)


def parse_label(response: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the label that equals the response, ignoring case and surrounding whitespace; null if none does."""

    def match_label(normalized: Column) -> Column:
        return get(
            F.filter(
                lit(list(labels)), lambda label: strip(lower(label)) == normalized
            ),
            0,
        )

    return bind(strip(lower(response)), match_label)


def parse_fields(response: ColumnOrName, labels: Sequence[str]) -> Column:
    """Parse a response into a struct keyed by each label's ``field_name``; null if it is not a JSON object."""

    def extract_fields(parsed: Column) -> Column:
        values = (
            text_at(parsed, f"$.{name}").alias(name) for name in map(field_name, labels)
        )
        return when(schema_of_variant(parsed).startswith("OBJECT"), struct(*values))

    return bind(parse_json(response), extract_fields)


def parse_document_reply(body: ColumnOrName) -> Column:
    """Parse a document model response into ``struct<elements, page_count, parse_error>``; null for invalid JSON.

    ``elements`` is an ordered array of ``(element_type, content)``, or null if the response has no such array.
    """

    def parse_element(item: Column) -> Column:
        return struct(
            text_at(item, "$.type").alias("element_type"),
            text_at(item, "$.content").alias("content"),
        )

    def extract_document(response: Column) -> Column:
        document = struct(
            transform(array_at(response, "$.document.elements"), parse_element).alias(
                "elements"
            ),
            int_at(response, "$.document.page_count").alias("page_count"),
            text_at(response, "$.error_status").alias("parse_error"),
        )
        return when(response.isNotNull(), document)

    return bind(parse_json(body), extract_document)
