"""Policy article version history and detection of citations to versions that were not in effect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, lit

from careloom.operators.core.ordered import SlicedWindow, as_of_join
from careloom.operators.core.relational import lookup, select_distinct
from careloom.sources.storage import materialize


def _filter_policy_articles(articles: DataFrame) -> DataFrame:
    policies = articles.filter(col("article_type") == "Policy")
    valid_policies = policies.filter(
        col("title").isNotNull() & col("last_updated").isNotNull()
    )
    return valid_policies.select(
        "article_id", "title", col("last_updated").alias("valid_from")
    )


def build_version_history(articles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of policy articles, keyed by title, with ``valid_from`` and ``valid_to``."""
    window = SlicedWindow.by_range(
        _filter_policy_articles(articles), ["title"], ["valid_from", "article_id"]
    )
    versions = window.scan(
        running_sums={"version_no": lit(1)}, next_values={"valid_to": col("valid_from")}
    )
    return versions.select(
        "article_id",
        "title",
        col("version_no").cast("int").alias("version_no"),
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def check_citations(traces: DataFrame, articles: DataFrame) -> DataFrame:
    """Compare each retrieved policy article with the version in effect at the trace's timestamp."""
    versions = _filter_policy_articles(articles)
    retrieved = select_distinct(
        traces.filter(col("ts").isNotNull()),
        "trace_id",
        "ts",
        array_distinct("retrieved.doc_id").alias("doc_ids"),
    ).select("trace_id", "ts", explode("doc_ids").alias("doc_id"))
    citations = lookup(
        retrieved,
        versions.select(col("article_id").alias("doc_id"), "title"),
        "doc_id",
        "inner",
    )
    effective_versions = as_of_join(
        materialize(citations),
        versions,
        key="title",
        fact_time="ts",
        version_time="valid_from",
        tie_order="article_id",
    )
    is_stale = ~col("article_id").eqNullSafe(col("doc_id"))
    return effective_versions.select(
        "trace_id",
        "doc_id",
        col("article_id").alias("in_force_id"),
        is_stale.alias("is_stale"),
    )
