"""Service desk jobs: customer lookups, policies, return decisions, faults and ticket threads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from careloom.functions.clock import to_calendar_date
from careloom.operators.core.relational import select_distinct
from careloom.operators.service import (
    customers,
    faults,
    mentions,
    returns,
    threads,
    tools,
)
from careloom.operators.service.policies import RETURN_POLICY, join_policy_as_of
from careloom.plans.inputs import load_invoices
from careloom.sources.catalog import attach_data_dir
from careloom.sources.sinks import AppendOnlyTable, Workspace
from careloom.sources.tables import load_table, load_tables


def _load_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "cust_service_data")


def latest_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SQL table function ``get_latest_return()``, the queue's most recent interaction, and call it."""
    tools.register_tools(
        spark,
        attach_data_dir(spark, data_dir, ["cust_service_data"]),
        ["get_latest_return"],
    )
    return spark.sql("SELECT * FROM get_latest_return()")


def latest_customer_history(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Count interactions by issue category for the customer with the most recent interaction."""
    interactions = customers.filter_named_customers(_load_interactions(spark, data_dir))
    latest_name = customers.latest_interactions(interactions).select("name").scalar()
    return customers.build_order_histories(
        interactions.filter(col("name") == latest_name), today
    )


def customer_interactions(
    spark: SparkSession, data_dir: str, user_name: str | None = None
) -> DataFrame:
    """Return the agent-facing view of a customer's interactions, or no rows if ``user_name`` is not given."""
    return customers.agent_view(
        customers.filter_by_customer(_load_interactions(spark, data_dir), user_name)
    )


def order_history(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Register the SQL table function ``get_order_history(user_name)`` and return every customer's order history.

    The result is computed with a single aggregation. A ``LATERAL`` call over all names returns the same rows, but
    scans the interactions table three times.
    """
    tools.register_tools(
        spark,
        attach_data_dir(spark, data_dir, ["cust_service_data"]),
        ["get_order_history"],
        today,
    )
    return customers.build_order_histories(_load_interactions(spark, data_dir), today)


def named_customer_lookup(
    spark: SparkSession, data_dir: str, requests: DataFrame | None = None
) -> DataFrame:
    """Return the order history of each customer mentioned in a ``question``, using pending requests by default."""
    messages = (
        load_table(spark, data_dir, "support_requests")
        if requests is None
        else requests
    )
    return mentions.get_mentioned_customer_histories(
        messages, "request_id", "question", _load_interactions(spark, data_dir)
    )


def returns_trailing(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Count each customer's interactions and actual returns in the twelve months up to ``as_of`` (default: today)."""
    return customers.count_trailing_returns(_load_interactions(spark, data_dir), as_of)


def customer_context(
    spark: SparkSession, data_dir: str, policy: str = RETURN_POLICY
) -> DataFrame:
    """Build one row per customer with the latest interaction, history counts and the current return policy."""
    return customers.build_customer_contexts(
        _load_interactions(spark, data_dir),
        load_table(spark, data_dir, "policies"),
        policy,
    )


def return_policy_lookup(
    spark: SparkSession, data_dir: str, policy: str = RETURN_POLICY
) -> DataFrame:
    """Publish the SQL table function ``get_return_policy()``, a policy's current version, and call it."""
    tools.register_tools(
        spark,
        attach_data_dir(spark, data_dir, ["policies"]),
        ["get_return_policy"],
        policy=policy,
    )
    return spark.sql("SELECT * FROM get_return_policy()")


def policy_as_of(
    spark: SparkSession, data_dir: str, policy: str = RETURN_POLICY
) -> DataFrame:
    """Join each interaction to the policy version in effect on its date."""
    interaction_dates = select_distinct(
        _load_interactions(spark, data_dir),
        "interaction_id",
        to_calendar_date("date_time").alias("day"),
    )
    with_policy = join_policy_as_of(
        interaction_dates, load_table(spark, data_dir, "policies"), col("day"), policy
    )
    return with_policy.select("interaction_id", "policy_id", "valid_from", "valid_to")


def return_eligibility(
    spark: SparkSession, data_dir: str, policy: str = RETURN_POLICY
) -> DataFrame:
    """Determine each return's eligibility, fee and refund under the policy in effect at purchase."""
    return returns.decide_returns(
        _load_interactions(spark, data_dir),
        load_table(spark, data_dir, "policies"),
        policy,
    )


def customer_return_review(
    spark: SparkSession,
    data_dir: str,
    policy: str = RETURN_POLICY,
    folder: str | None = None,
) -> DataFrame:
    """Evaluate each customer's latest return using their invoice date, their history and the current policy."""
    invoices = load_invoices(spark, data_dir, folder)
    policies = load_table(spark, data_dir, "policies")
    return returns.review_latest_returns(
        _load_interactions(spark, data_dir), invoices, policies, policy
    )


def error_code_lookup(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find the ``k`` most recent prior resolutions for each error code in a ticket."""
    return faults.find_known_fixes(
        load_table(spark, data_dir, "support_tickets", spread=True), k
    )


def issue_outbox(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a tracker issue to the outbox for each reported fault not yet filed, and return the outbox."""
    reports, tickets = load_tables(
        spark, data_dir, "cust_service_data", "support_tickets", spread=True
    )
    outbox = AppendOnlyTable(
        spark, Workspace(spark, output_dir).path("issue_outbox"), keys=["issue_key"]
    )
    outbox.append(faults.find_unfiled_issues(reports, tickets))
    return outbox.read()


def ticket_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickets that reference each other into threads, so that each case appears once in a backlog."""
    return threads.group_into_threads(load_table(spark, data_dir, "support_tickets"))


def sql_tool_calls(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Register the four SQL tools and call them for all pending requests in a single statement.

    The tools read tables from ``namespace``, or from ``data_dir`` if no namespace is given.
    """
    tools.register_tools(
        spark, namespace or attach_data_dir(spark, data_dir, tools.TOOL_TABLES)
    )
    return tools.call_all_tools(load_table(spark, data_dir, "support_requests"))
