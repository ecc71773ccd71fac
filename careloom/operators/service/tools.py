"""Expose the assistant's data tools to agents and analysts as SQL table-valued functions.

The tools are defined in SQL so Catalyst can inline them: a ``LATERAL`` call over a table of names is rewritten as
joins and an aggregation. Spark only resolves table functions by unqualified name, so they are registered as
temporary functions once per session.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careloom.operators.documents.invoices import enrich_invoices
from careloom.operators.documents.parsing import parse_files
from careloom.operators.models.call_log import PARSER, get_logged_replies
from careloom.operators.service.policies import RETURN_POLICY
from careloom.sources.catalog import qualified_name, quote_text, scan_table
from careloom.sources.files import INVOICES, filter_collection

TOOL_TABLES = ("cust_service_data", "policies", "data_files", "endpoint_logs")
_INVOICE_VIEW = "careloom_invoice_details"


@dataclass(frozen=True)
class Tool:
    """A table function definition. ``query`` may use the ``{namespace}``, ``{today}`` and ``{policy}`` placeholders."""

    description: str
    parameters: str
    returns: str
    query: str


TOOLS = {
    "get_order_history": Tool(
        description="A customer's number of interactions in each issue category, with today's date.",
        parameters="user_name STRING",
        returns="returns_last_12_months INT, issue_category STRING, todays_date DATE",
        query="""
            SELECT CAST(count(*) AS INT), issue_category, {today}
            FROM {namespace}.cust_service_data
            WHERE name = user_name
            GROUP BY issue_category""",
    ),
    "get_latest_return": Tool(
        description="The most recent interaction in the service queue, whatever its category.",
        parameters="",
        returns="purchase_date DATE, issue_category STRING, issue_description STRING, name STRING",
        query="""
            SELECT to_date(date_time), issue_category, issue_description, name
            FROM {namespace}.cust_service_data
            ORDER BY date_time DESC NULLS LAST, interaction_id DESC
            LIMIT 1""",
    ),
    "get_return_policy": Tool(
        description="The newest version of the return policy.",
        parameters="",
        returns="policy_id BIGINT, policy STRING, policy_details STRING, last_updated DATE",
        query="""
            SELECT policy_id, policy, policy_details, last_updated
            FROM {namespace}.policies
            WHERE policy = {policy}
            ORDER BY last_updated DESC NULLS LAST, policy_id DESC
            LIMIT 1""",
    ),
    "get_invoice_details": Tool(
        description="Every invoice with its fields, summary, text and tables, or the reason why it is unreadable.",
        parameters="",
        returns=(
            "path STRING, customer_name STRING, customer_address STRING, invoice_number STRING, "
            "invoice_date STRING, total_amount STRING, summary STRING, full_text STRING, "
            "tables ARRAY<STRING>, page_count INT, parse_error STRING"
        ),
        query=f"SELECT * FROM {_INVOICE_VIEW}",
    ),
}

# The hash in each join condition lets Spark split skewed join keys (names with many requests); see ``lookup``.
_CALL_ALL_TOOLS = """
    WITH histories AS (
        SELECT asked.name, count(*) AS n_categories, sum(history.returns_last_12_months) AS n_interactions
        FROM (SELECT DISTINCT name FROM {requests}) AS asked
        JOIN LATERAL get_order_history(asked.name) AS history
        GROUP BY asked.name
    ),
    invoices AS (
        SELECT customer_name AS name, count(*) AS n_invoices FROM get_invoice_details() GROUP BY customer_name
    )
    SELECT
        request.request_id,
        coalesce(histories.n_categories, 0) AS n_categories,
        coalesce(histories.n_interactions, 0) AS n_interactions,
        coalesce(invoices.n_invoices, 0) AS n_invoices,
        (SELECT purchase_date FROM get_latest_return()) AS queue_head_date,
        (SELECT last_updated FROM get_return_policy()) AS policy_updated
    FROM {requests} AS request
    LEFT JOIN histories ON request.name = histories.name AND hash(request.name) = hash(histories.name)
    LEFT JOIN invoices ON request.name = invoices.name AND xxhash64(request.name) = xxhash64(invoices.name)
"""


def register_tools(
    spark: SparkSession,
    namespace: str,
    tool_names: Sequence[str] = tuple(TOOLS),
    today: date | None = None,
    policy: str = RETURN_POLICY,
) -> None:
    """Create or replace the given tools over the tables in ``namespace``. ``today`` defaults to the date at query time."""
    if "get_invoice_details" in tool_names:
        invoice_files = filter_collection(
            scan_table(spark, namespace, "data_files"), INVOICES
        )
        parser_responses = get_logged_replies(
            scan_table(spark, namespace, "endpoint_logs"), PARSER
        )
        enrich_invoices(
            parse_files(invoice_files.drop("modified_at"), parser_responses)
        ).createOrReplaceTempView(_INVOICE_VIEW)
    query_params = {
        "namespace": qualified_name(namespace),
        "today": (
            "current_date()"
            if today is None
            else f"DATE {quote_text(today.isoformat())}"
        ),
        "policy": quote_text(policy),
    }
    for name in tool_names:
        tool = TOOLS[name]
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({tool.parameters}) RETURNS TABLE ({tool.returns}) "
            f"COMMENT {quote_text(tool.description)} RETURN {tool.query.format(**query_params)}"
        )


def list_tools(spark: SparkSession) -> DataFrame:
    """List the tools with their parameters, return schemas and descriptions."""
    rows = [
        (name, tool.parameters, tool.returns, tool.description)
        for name, tool in TOOLS.items()
    ]
    return spark.createDataFrame(
        rows, "name string, parameters string, returns string, description string"
    )


def call_all_tools(requests: DataFrame) -> DataFrame:
    """Call the four registered tools for every request in one statement and summarize their results."""
    return requests.sparkSession.sql(_CALL_ALL_TOOLS, requests=requests)
