"""Group tickets that reference each other, directly or transitively, into threads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    regexp_extract_all,
)

from careloom.operators.core.components import connected_components
from careloom.operators.core.relational import lookup
from careloom.sources.storage import materialize

TICKET_ID_PATTERN = r"TICK-\d+"


def group_into_threads(tickets: DataFrame) -> DataFrame:
    """Return each ticket with its thread's ID (lowest ticket ID), size, unresolved count and earliest creation time."""
    mentioned_ids = array_distinct(
        regexp_extract_all("description", lit(TICKET_ID_PATTERN), 0)
    )
    mentions = tickets.select(
        col("ticket_id").alias("a"), explode(mentioned_ids).alias("b")
    )
    edges = lookup(
        mentions, tickets.select(col("ticket_id").alias("b")), "b", "left_semi"
    )
    components = connected_components(edges).withColumnRenamed("node", "ticket_id")

    thread_members = materialize(
        tickets.select(
            "ticket_id", "created_at", col("resolution").isNull().alias("is_unresolved")
        )
        .join(components, "ticket_id", "left")
        .withColumn("component", coalesce("component", "ticket_id"))
    )
    threads = thread_members.groupBy("component").agg(
        F.min("ticket_id").alias("thread_id"),
        count("*").alias("n_tickets"),
        count_if("is_unresolved").alias("n_unresolved"),
        F.min("created_at").alias("opened_at"),
    )
    return lookup(
        thread_members.select("ticket_id", "component"), threads, "component"
    ).drop("component")
