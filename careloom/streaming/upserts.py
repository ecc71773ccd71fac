"""Streaming upserts into keyed tables.

State lives in the target table rather than executor memory, so keys never expire and late rows are never dropped.
Each batch writes only the keys it touches. See ``runner.start`` for ``interval``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from careloom.functions.text import sha256
from careloom.operators.core.relational import measured
from careloom.operators.documents.invoices import (
    enrich_invoices,
    merge_register,
    to_register_entries,
)
from careloom.operators.documents.parsing import parse_files
from careloom.operators.ingest.revisions import TICKET_KIND, DocumentTable
from careloom.operators.models.inference import Model
from careloom.operators.service.customers import latest_per_customer
from careloom.sources.sinks import AppendOnlyTable, UpsertTable, Workspace
from careloom.sources.storage import materialize
from careloom.streaming import runner


class LatestInteractions:
    """Maintains the latest interaction for each customer."""

    def __init__(self, workspace: Workspace) -> None:
        self.checkpoint = workspace.path("checkpoints", "latest_interactions")
        self.table = UpsertTable(
            workspace.folder("latest_interactions"), latest_per_customer
        )

    def follow(
        self, interactions: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that upserts interactions from the service queue stream."""
        self.table.declare(latest_per_customer(interactions).schema)
        return runner.start(interactions, self.checkpoint, self.table.upsert, interval)


class CurrentTickets:
    """Maintains the ticket table by applying revisions from ticket files."""

    def __init__(self, workspace: Workspace, initial_tickets: DataFrame) -> None:
        self.checkpoint = workspace.path("checkpoints", "support_tickets")
        self.table = DocumentTable(TICKET_KIND, workspace, initial_tickets)

    def follow(self, files: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that merges a stream of ticket files into the table."""
        return runner.start(
            files,
            self.checkpoint,
            lambda batch_df, _: self.table.merge_files(batch_df),
            interval,
        )


class InvoiceRegister:
    """Maintains one typed entry per invoice number and quarantines files without an invoice number."""

    def __init__(self, workspace: Workspace) -> None:
        self.checkpoint = workspace.path("checkpoints", "invoice_register")
        self.table = UpsertTable(workspace.folder("invoice_register"), merge_register)
        self.quarantine = AppendOnlyTable(
            workspace.spark, workspace.path("invoice_register_quarantine"), ["path"]
        )

    def follow(
        self,
        files: DataFrame,
        logged_replies: DataFrame,
        decoder: Model | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Parse and upsert a stream of invoice files, passing ``logged_replies`` and ``decoder`` to ``parse_files``."""
        replies = materialize(logged_replies)
        self.table.declare(
            to_register_entries(enrich_invoices(parse_files(files, replies))).schema
        )

        def upsert_invoices(batch_df: DataFrame, batch_id: int) -> None:
            content_hashes = measured(
                batch_df.select(sha256("content").alias("input_sha256"))
            )
            batch_replies = replies.join(content_hashes, "input_sha256", "left_semi")
            enriched_df = enrich_invoices(parse_files(batch_df, batch_replies, decoder))
            invoices = materialize(
                enriched_df.drop("customer_address", "summary", "full_text", "tables")
            )
            is_missing_number = col("invoice_number").isNull()
            reason = coalesce("parse_error", lit("no_invoice_number"))
            self.quarantine.append_if_any(
                invoices.filter(is_missing_number).select(
                    "path", reason.alias("reason")
                )
            )
            self.table.upsert(
                to_register_entries(invoices.filter(~is_missing_number)), batch_id
            )

        return runner.start(files, self.checkpoint, upsert_invoices, interval)
