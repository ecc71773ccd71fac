"""Error code analysis: find previous fixes for a code and reported faults that have no ticket yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    format_string,
    max_by,
    when,
)

from careloom.functions.fields import ERROR_CODE_PREFIXES, error_codes
from careloom.functions.text import normalize_for_comparison
from careloom.operators.core.ordered import as_of_join
from careloom.operators.core.relational import lookup, top_per_key, select_distinct
from careloom.sources.storage import materialize

FAULT_CATEGORIES = ("device issue", "technical support")


def find_known_fixes(
    tickets: DataFrame, k: int = 3, prefixes: Sequence[str] = ERROR_CODE_PREFIXES
) -> DataFrame:
    """For each ticket and error code, find the last ``k`` other tickets with that code resolved before it was created."""
    is_resolved = col("resolution").isNotNull() & col("resolved_at").isNotNull()
    fixed_codes = when(
        is_resolved,
        array_union(coalesce("reported", array()), error_codes("resolution", prefixes)),
    )
    ticket_codes = materialize(
        tickets.withColumn("reported", error_codes("description", prefixes)).select(
            "ticket_id",
            "created_at",
            "resolved_at",
            "reported",
            fixed_codes.alias("fixed"),
        )
    )
    reports = ticket_codes.filter(col("created_at").isNotNull()).select(
        "ticket_id", "created_at", explode("reported").alias("error_code")
    )
    fixes = ticket_codes.select(
        explode("fixed").alias("error_code"),
        col("ticket_id").alias("fix_ticket_id"),
        col("resolved_at").alias("fix_resolved_at"),
    )
    # Fetch one extra candidate: a ticket whose resolved_at precedes its created_at can match itself.
    candidates = as_of_join(
        reports,
        fixes,
        key="error_code",
        fact_time="created_at",
        version_time="fix_resolved_at",
        tie_order=desc("fix_ticket_id"),
        count=k + 1,
        strictly_before=True,
    ).filter(col("fix_ticket_id") != col("ticket_id"))
    latest_fixes = top_per_key(candidates, ["ticket_id", "error_code"], ["recency"], k)
    resolutions = tickets.filter(is_resolved).select(
        col("ticket_id").alias("fix_ticket_id"), "resolution"
    )
    return lookup(latest_fixes, resolutions, "fix_ticket_id", "inner").select(
        "ticket_id",
        "error_code",
        "rank",
        "fix_ticket_id",
        "fix_resolved_at",
        "resolution",
    )


def find_unfiled_issues(
    interactions: DataFrame,
    tickets: DataFrame,
    categories: Sequence[str] = FAULT_CATEGORIES,
    prefixes: Sequence[str] = ERROR_CODE_PREFIXES,
) -> DataFrame:
    """Return one tracker issue per customer and reported error code missing from their ticket descriptions."""
    reports = select_distinct(
        interactions.filter(
            col("customer_id").isNotNull()
            & normalize_for_comparison("issue_category").isin(*categories)
        ),
        "interaction_id",
        "customer_id",
        "date_time",
        "issue_description",
        explode(error_codes("issue_description", prefixes)).alias("code"),
    )
    faults = reports.groupBy("customer_id", "code").agg(
        count("*").alias("n_reports"),
        F.min("date_time").alias("first_reported"),
        max_by("issue_description", "interaction_id").alias("body"),
    )
    filed_codes = tickets.select(
        "customer_id", explode(error_codes("description", prefixes)).alias("code")
    ).distinct()
    return faults.join(filed_codes, ["customer_id", "code"], "left_anti").select(
        concat_ws(":", "customer_id", "code").alias("issue_key"),
        "n_reports",
        "first_reported",
        format_string("%s reported by customer %s", "code", "customer_id").alias(
            "title"
        ),
        "body",
    )
