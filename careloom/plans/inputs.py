"""Derived inputs shared by jobs across multiple packages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careloom.operators.documents.invoices import enrich_invoices
from careloom.operators.documents.parsing import parse_files
from careloom.operators.models.call_log import PARSER, get_logged_replies
from careloom.operators.models.inference import Model
from careloom.operators.retrieval.corpus import KnowledgeSource, support_sources
from careloom.operators.retrieval.knowledge_index import KnowledgeIndex
from careloom.sources.files import INVOICES, load_collection
from careloom.sources.sinks import Workspace
from careloom.sources.tables import load_table, load_tables, tables_digest

KNOWLEDGE_INDEX = "knowledge_index"
KNOWLEDGE_TABLES = ("knowledge_base", "support_tickets")


def load_replies(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    """Load an endpoint's responses from the call log."""
    return get_logged_replies(load_table(spark, data_dir, "endpoint_logs"), endpoint)


def load_parsed_invoices(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    decoder: Model | None = None,
) -> DataFrame:
    """Load all invoice files with their parsed elements."""
    files_df = load_collection(spark, data_dir, INVOICES, folder).drop("modified_at")
    return parse_files(files_df, load_replies(spark, data_dir, PARSER), decoder)


def load_invoices(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load all invoice files with their extracted fields, text and tables."""
    return enrich_invoices(load_parsed_invoices(spark, data_dir, folder))


def load_knowledge(spark: SparkSession, data_dir: str) -> dict[str, KnowledgeSource]:
    """Load the help articles and tickets as knowledge sources."""
    return support_sources(
        *load_tables(spark, data_dir, *KNOWLEDGE_TABLES, spread=True)
    )


def current_index(data_dir: str, workspace: Workspace) -> KnowledgeIndex:
    """Return the workspace's knowledge index, building it if missing or refreshing it if its source tables changed.

    An index built from custom sources has no table digest, so the caller is responsible for refreshing it.
    """
    spark = workspace.spark
    index_folder = workspace.folder(KNOWLEDGE_INDEX)
    digest = tables_digest(spark, data_dir, *KNOWLEDGE_TABLES)
    if index_folder.latest() is None:
        return KnowledgeIndex.build(
            index_folder, load_knowledge(spark, data_dir), built_from=digest
        )
    if KnowledgeIndex.open(index_folder).built_from not in (None, digest):
        return KnowledgeIndex.synchronize(
            index_folder, load_knowledge(spark, data_dir), digest
        )
    return KnowledgeIndex.open(index_folder)
