"""Combine named knowledge sources into one corpus and split it into overlapping chunks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    greatest,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)

from careloom.functions.elements import full_text
from careloom.functions.expressions import bind
from careloom.functions.text import words

CHUNK_WORDS = 200
CHUNK_OVERLAP = 40
DOCUMENT_KEY = ["source", "doc_id"]
CHUNK_KEY = [*DOCUMENT_KEY, "chunk_no"]


@dataclass(frozen=True)
class KnowledgeSource:
    """A document table with its ID column, text columns in concatenation order, and optional title column."""

    rows: DataFrame
    id_column: str
    text_columns: Sequence[str]
    title_column: str | None = None


def support_sources(
    articles: DataFrame, tickets: DataFrame
) -> dict[str, KnowledgeSource]:
    """Return the assistant's knowledge sources: knowledge base articles and support tickets."""
    return {
        "knowledge_base": KnowledgeSource(
            articles, "article_id", ["title", "body"], title_column="title"
        ),
        "support_tickets": KnowledgeSource(
            tickets, "ticket_id", ["description", "resolution"]
        ),
    }


def parsed_source(documents: DataFrame, id_column: str) -> KnowledgeSource:
    """Build a knowledge source from parsed web pages or files with an ``elements`` column."""
    texts = documents.select(
        id_column, full_text("elements", include_tables=True).alias("text")
    )
    return KnowledgeSource(texts, id_column, ["text"])


def combine_sources(sources: Mapping[str, KnowledgeSource]) -> DataFrame:
    """Union all sources into one ``(source, doc_id, title, text)`` row per document."""
    documents = (
        source.rows.select(
            lit(name).alias("source"),
            col(source.id_column).cast("string").alias("doc_id"),
            (col(source.title_column) if source.title_column else lit(None))
            .cast("string")
            .alias("title"),
            concat_ws(" ", *source.text_columns).alias("text"),
        )
        for name, source in sources.items()
    )
    return reduce(DataFrame.unionByName, documents)


def cut_into_chunks(
    corpus: DataFrame, size: int = CHUNK_WORDS, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Split documents into ``size``-word chunks that overlap by ``overlap``, omitting chunks with no new words."""
    if not 0 <= overlap < size:
        raise ValueError("The overlap must be at least 0 and less than the chunk size.")
    stride = size - overlap

    def chunk_words(all_words: Column) -> Column:
        last_start = greatest(array_size(all_words) - overlap, lit(1))
        starts = when(
            array_size(all_words) > 0, sequence(lit(1), last_start, lit(stride))
        )
        return transform(starts, lambda start: F.slice(all_words, start, size))

    passthrough_columns = corpus.drop("title", "text").columns
    chunks = corpus.select(
        *passthrough_columns,
        posexplode(bind(words("text"), chunk_words)).alias("chunk_no", "words"),
    )
    n_words = array_size("words")
    text = array_join("words", " ")
    return chunks.select(
        *passthrough_columns, "chunk_no", n_words.alias("n_words"), text.alias("text")
    )
