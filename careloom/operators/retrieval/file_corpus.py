"""Build knowledge sources from folders of raw files, with one document per file."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    length,
    lit,
    substr,
    substring,
    when,
)

from careloom.operators.documents.parsing import TEXT_FILE_PATTERN, parse_files
from careloom.operators.models.inference import Model
from careloom.operators.retrieval.corpus import KnowledgeSource
from careloom.sources.files import filter_collection

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def extract_file_texts(
    files: DataFrame, logged: DataFrame, decoder: Model | None = None
) -> DataFrame:
    """Return each file's ``path``, the ``text`` of all its elements, and a ``reason`` if it cannot be indexed.

    ``logged`` and ``decoder`` are passed through to ``parse_files``.
    """
    content = col("content")
    bom = lit(_BYTE_ORDER_MARK)
    has_bom = col("path").rlike(TEXT_FILE_PATTERN) & (
        substring(content, 1, len(_BYTE_ORDER_MARK)) == bom
    )
    content_without_bom = when(has_bom, substr(content, length(bom) + 1)).otherwise(
        content
    )
    parsed = parse_files(
        files.select("path", content_without_bom.alias("content")), logged, decoder
    )
    skip_reason = coalesce("parse_error", when(~col("text").rlike(r"\S"), "no_words"))
    texts = parsed.withColumn("text", concat_ws(" ", "elements.content"))
    return texts.select("path", "text", skip_reason.alias("reason"))


def build_file_sources(
    texts: DataFrame, collections: Iterable[str]
) -> dict[str, KnowledgeSource]:
    """Map each top-level folder name to a source of its indexable ``extract_file_texts`` rows."""
    indexable = texts.filter(isnull("reason"))
    return {
        name: KnowledgeSource(filter_collection(indexable, name), "path", ["text"])
        for name in collections
    }
