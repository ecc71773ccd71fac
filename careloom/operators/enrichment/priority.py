"""Ticket triage: assign a validated priority from a stored reply, a model or keyword rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from careloom.functions.expressions import ColumnOrName
from careloom.functions.prompts import prompt
from careloom.functions.replies import extract_chat_content, parse_label
from careloom.functions.text import sha256
from careloom.operators.core.relational import lookup
from careloom.operators.enrichment.rules import with_label
from careloom.operators.models.inference import Model
from careloom.operators.models.language import choose_label

# Priority levels in ascending order, and the instruction used to generate the stored replies.
PRIORITIES = ("low", "medium", "high", "critical")
PRIORITY_INSTRUCTION = (
    "Analyze the support ticket and assign priority. The output must only be one word from this list: "
    "[low, medium, high, critical]. Do not add any extra text. Ticket: "
)


def build_priority_prompt(description: ColumnOrName) -> Column:
    """Build the prompt that asks a model for a ticket's priority."""
    return prompt(PRIORITY_INSTRUCTION, description)


def with_rule_priority(
    df: DataFrame, text: ColumnOrName, term_rules: DataFrame, output: str
) -> DataFrame:
    """Add the priority with the highest total keyword weight, defaulting to the lowest priority if none match."""
    labeled = with_label(df, text, term_rules, rules="priority")
    return labeled.select(
        *df.columns, coalesce("label", lit(PRIORITIES[0])).alias(output)
    )


def assign_priorities(
    tickets: DataFrame,
    logged_replies: DataFrame,
    term_rules: DataFrame,
    model: Model | None = None,
) -> DataFrame:
    """Return ``(ticket_id, ai_priority, origin, error)`` for every ticket.

    A reply in ``logged_replies`` takes precedence, even if it is invalid. Other tickets are classified by
    ``model``, or by the keyword rules if no model is given.
    """
    stored = logged_replies.select(
        "input_sha256",
        "call_id",
        parse_label(extract_chat_content("body"), PRIORITIES).alias("stored"),
    )
    hashed_tickets = tickets.select(
        "ticket_id", "description", sha256("description").alias("input_sha256")
    )
    is_stored = col("call_id").isNotNull()
    has_input = col("input_sha256").isNotNull()
    if model is None:
        # Rules are cheap enough to apply to all tickets, which keeps the descriptions out of the join.
        rule_priorities = with_rule_priority(
            hashed_tickets, "description", term_rules, output="fresh"
        )
        classified = lookup(rule_priorities, stored, "input_sha256").withColumn(
            "error", when(~has_input, "no_input")
        )
    else:
        prompts = when(~is_stored, build_priority_prompt("description"))
        classified = choose_label(
            lookup(hashed_tickets, stored, "input_sha256"),
            prompts,
            PRIORITIES,
            model,
            output="fresh",
        )

    stored_error = when(col("stored").isNull(), "invalid_reply")
    return classified.select(
        "ticket_id",
        when(is_stored, col("stored"))
        .when(has_input, col("fresh"))
        .alias("ai_priority"),
        when(is_stored, "stored")
        .when(has_input, "rules" if model is None else "model")
        .alias("origin"),
        when(is_stored, stored_error).otherwise(col("error")).alias("error"),
    )
