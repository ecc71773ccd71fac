"""Lookups and history aggregations over customer interactions. Customers are identified by exact name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    desc,
    lit,
    max_by,
    struct,
    when,
)

from careloom.functions.clock import to_calendar_date, run_date
from careloom.functions.text import normalize_for_comparison
from careloom.operators.core.relational import latest_per_key, select_distinct
from careloom.operators.service.policies import RETURN_POLICY, current_policy_terms


def is_return() -> Column:
    """Check whether an interaction is a return, normalizing case and whitespace in its category."""
    return normalize_for_comparison("issue_category") == "returns"


def agent_view(interactions: DataFrame) -> DataFrame:
    """Select the columns shown to agents, whose UI labels the interaction date ``purchase_date``."""
    return interactions.select(
        "interaction_id",
        to_calendar_date("date_time").alias("purchase_date"),
        "issue_category",
        "issue_description",
        "name",
    )


def filter_by_customer(interactions: DataFrame, user_name: str | None) -> DataFrame:
    """Return one customer's interactions. A null name matches no rows."""
    return interactions.filter(col("name") == lit(user_name))


def filter_named_customers(interactions: DataFrame) -> DataFrame:
    """Return interactions with a non-null customer name."""
    return interactions.filter(col("name").isNotNull())


def latest_interactions(interactions: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` most recent distinct interactions. Null timestamps sort last."""
    candidates = interactions if k == 1 else interactions.distinct()
    return candidates.orderBy(desc("date_time"), desc("interaction_id")).limit(k)


def latest_per_customer(interactions: DataFrame) -> DataFrame:
    """Return the latest interaction for each customer."""
    columns = (
        "name",
        "interaction_id",
        "date_time",
        "issue_category",
        "issue_description",
    )
    return latest_per_key(
        filter_named_customers(interactions).select(*columns),
        ["name"],
        ["date_time", "interaction_id"],
    )


def build_order_histories(
    interactions: DataFrame, today: date | None = None
) -> DataFrame:
    """Count interaction rows per customer and category, and add the run date.

    The count is named ``returns_last_12_months`` for compatibility with existing callers, although it covers
    all rows. Use ``count_trailing_returns`` for the actual number of returns in the last 12 months.
    """
    return (
        filter_named_customers(interactions)
        .groupBy("name", "issue_category")
        .agg(count("*").cast("int").alias("returns_last_12_months"))
        .withColumn("todays_date", run_date(today))
    )


def count_trailing_returns(
    interactions: DataFrame, as_of: date | None = None, months: int = 12
) -> DataFrame:
    """Count interactions and returns per customer in the ``months`` ending on ``as_of``, including zero counts."""
    interaction_date = to_calendar_date("date_time")
    end_date = run_date(as_of)
    in_period = (interaction_date > add_months(end_date, -months)) & (
        interaction_date <= end_date
    )
    # Rows outside the period only keep the customer in the output, so deduplicate them by name before the shuffle.
    deduplicated = select_distinct(
        filter_named_customers(interactions),
        "name",
        when(in_period, col("interaction_id")).alias("interaction_id"),
        when(in_period & is_return(), interaction_date).alias("return_day"),
    )
    return deduplicated.groupBy("name").agg(
        count("interaction_id").alias(f"interactions_last_{months}_months"),
        count("return_day").alias(f"returns_last_{months}_months"),
        F.max("return_day").alias("last_return_date"),
    )


def build_customer_contexts(
    interactions: DataFrame, policies: DataFrame, policy: str = RETURN_POLICY
) -> DataFrame:
    """Build one row per customer with the latest interaction, history counts and the current policy."""
    history = select_distinct(
        filter_named_customers(interactions),
        "interaction_id",
        "name",
        "issue_category",
        "date_time",
    )
    category_counts = history.groupBy("name", "issue_category").agg(
        count("*").alias("n"),
        F.max(struct("date_time", "interaction_id")).alias("newest"),
    )
    customer_counts = category_counts.groupBy("name").agg(
        F.sum("n").alias("n_interactions"),
        F.sum(when(is_return(), col("n")).otherwise(0)).alias("n_returns"),
        max_by("n", "newest").alias("n_same_category"),
    )
    # Fetch descriptions separately so they are shuffled once rather than at every aggregation level.
    latest = latest_per_customer(interactions)
    return (
        latest.join(customer_counts, "name")
        .withColumn("terms", current_policy_terms(policies, policy))
        .select(
            *latest.columns,
            "n_interactions",
            "n_returns",
            "n_same_category",
            "terms.policy_details",
            col("terms.last_updated").alias("policy_updated"),
        )
    )
