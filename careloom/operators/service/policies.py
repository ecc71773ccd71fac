"""Current and point-in-time lookups of versioned policies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    year,
)

from careloom.operators.core.relational import latest_per_key, measured

# Policy name shared by all versions of the device return policy.
RETURN_POLICY = "Device Return and Exchange Policy"

# Validity periods are bucketed by year for joins. Years outside this range are clamped to it.
_FIRST_YEAR, _LAST_YEAR = 1900, 2200


def get_current_policy(policies: DataFrame, policy: str = RETURN_POLICY) -> DataFrame:
    """Return the latest version of a policy, if any. Undated drafts are treated as oldest."""
    return (
        policies.filter(col("policy") == policy)
        .orderBy(desc("last_updated"), desc("policy_id"))
        .limit(1)
    )


def current_policy_terms(policies: DataFrame, policy: str = RETURN_POLICY) -> Column:
    """Return ``get_current_policy`` as a struct-valued scalar subquery, usable without a join; null if not found."""
    return get_current_policy(policies, policy).select(struct("*")).scalar()


def build_validity_periods(policies: DataFrame) -> DataFrame:
    """Return dated versions with ``valid_from`` and an exclusive ``valid_to``, which is null for the latest version.

    Versions with the same date are deduplicated by keeping the highest ID, leaving at most one row per policy and day.
    """
    dated_versions = policies.filter(col("last_updated").isNotNull()).withColumnRenamed(
        "last_updated", "valid_from"
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("policy").orderBy("valid_from")
    )
    return latest_per_key(
        dated_versions, ["policy", "valid_from"], ["policy_id"]
    ).withColumn("valid_to", valid_to)


def join_policy_as_of(
    facts: DataFrame, policies: DataFrame, as_of: Column, policy: str = RETURN_POLICY
) -> DataFrame:
    """Join each fact to the policy version in effect on ``as_of``. Policy columns are null before the first version.

    Each validity period is exploded into one row per year it spans. This turns the range join into an equi-join
    that compares each fact with only one year's versions.
    """

    def year_bucket(date_col: Column) -> Column:
        return greatest(least(year(date_col), lit(_LAST_YEAR)), lit(_FIRST_YEAR))

    valid_from = col("valid_from")
    valid_to = col("valid_to")
    periods = build_validity_periods(policies.filter(col("policy") == policy))
    periods_by_year = periods.withColumn(
        "_year", explode(sequence(year_bucket(valid_from), year_bucket(valid_to)))
    )
    join_condition = (
        (year_bucket(as_of) == col("_year"))
        & (as_of >= valid_from)
        & (valid_to.isNull() | (as_of < valid_to))
    )
    return facts.join(measured(periods_by_year), join_condition, "left").drop("_year")
