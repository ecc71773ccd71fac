"""Builders for model inputs: prompts, rendered templates and request payloads."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    base64,
    col,
    concat,
    concat_ws,
    lit,
    replace,
    struct,
    to_json,
    when,
)

from careloom.functions.expressions import ColumnOrName, as_column

# Request formats accepted by speech endpoints, in fallback order.
AUDIO_REQUEST_FORMATS = {
    "split_int": '{"dataframe_split":{"columns":[0],"data":[["<audio>"]]}}',
    "split_str": '{"dataframe_split":{"columns":["0"],"data":[["<audio>"]]}}',
    "inputs": '{"inputs":["<audio>"]}',
}
# Payload keys that chat endpoints accept for the message list, in fallback order.
CHAT_REQUEST_FORMATS = ("input", "messages")


def prompt(instruction: str, text: ColumnOrName) -> Column:
    """Prepend the instruction to the text verbatim; null if the text is null."""
    return concat(lit(instruction), text)


def fill_template(template: str, columns: Sequence[str]) -> Column:
    """Render a template, replacing ``{{column}}`` with the row's value for each of ``columns``.

    Nulls become empty strings, unknown placeholders are left unchanged, and substitution is not recursive.
    """
    replacements = {"{{" + name + "}}": col(name).cast("string") for name in columns}
    parts = re.split(r"(\{\{\w+\}\})", template)
    return concat_ws(
        "",
        *(replacements[part] if part in replacements else lit(part) for part in parts),
    )


def audio_request(content: ColumnOrName, shape: str) -> Column:
    """Build a JSON request in one of ``AUDIO_REQUEST_FORMATS``, encoding the audio as Base64 without line breaks."""
    prefix, suffix = AUDIO_REQUEST_FORMATS[shape].split("<audio>")
    return concat(lit(prefix), replace(base64(content), lit("\r\n")), lit(suffix))


def chat_request(text: ColumnOrName, shape: str) -> Column:
    """Build a JSON request in one of ``CHAT_REQUEST_FORMATS``, with the text as a single user message."""
    content = as_column(text)
    message = struct(lit("user").alias("role"), content.alias("content"))
    return when(content.isNotNull(), to_json(struct(array(message).alias(shape))))
