"""Return eligibility decisions. All limits and fees come from policy columns; a null limit means no limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_diff,
    greatest,
    last,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from careloom.functions.clock import to_calendar_date
from careloom.functions.fields import iso_date
from careloom.operators.core.relational import compute_once, lookup, select_distinct
from careloom.operators.service.customers import is_return
from careloom.operators.service.policies import (
    RETURN_POLICY,
    current_policy_terms,
    join_policy_as_of,
)
from careloom.sources.storage import materialize

LOOKBACK_DAYS = 365


def _customer_day_window() -> WindowSpec:
    """Build a per-customer window ordered by day.

    Expects one row per customer and day, which bounds the partition size even for skewed names.
    """
    return Window.partitionBy("name").orderBy(unix_date("day"))


def _prior_returns() -> Column:
    return coalesce(
        F.sum("n_returns").over(
            _customer_day_window().rangeBetween(-LOOKBACK_DAYS, -1)
        ),
        lit(0),
    )


def _return_decision(days_since_purchase: Column) -> Column:
    window_days = when(col("defective"), col("defective_window_days")).otherwise(
        col("window_days")
    )
    return (
        when(col("policy_id").isNull(), "no_policy")
        .when(days_since_purchase > window_days, "outside_window")
        .when(col("prior_returns") >= col("max_returns"), "too_many_returns")
        .otherwise("eligible")
    )


def decide_returns(
    interactions: DataFrame, policies: DataFrame, policy: str = RETURN_POLICY
) -> DataFrame:
    """Evaluate each return against the policy in effect at purchase, and compute the fee and refund if eligible."""
    dated_returns = interactions.filter(is_return()).withColumn(
        "day", to_calendar_date("date_time")
    )
    returns = materialize(
        select_distinct(
            dated_returns,
            "interaction_id",
            "name",
            "day",
            "purchased_on",
            "price",
            "defective",
        )
    )
    history = (
        returns.dropna(subset=["name", "day"])
        .groupBy("name", "day")
        .agg(count("*").alias("n_returns"))
        .select("name", "day", _prior_returns().alias("prior_returns"))
    )
    with_history = lookup(
        returns, history, ["name", "day"], row_id="interaction_id"
    ).fillna(0, ["prior_returns"])

    price = col("price")
    days_since_purchase = date_diff("day", "purchased_on")
    standard_fee = F.round(
        zeroifnull("fee_flat") + zeroifnull("fee_pct") * price / 100, 2
    )
    fee = when(col("defective"), 0).otherwise(standard_fee)
    is_refundable = (col("reason") == "eligible") & price.isNotNull()
    return (
        join_policy_as_of(with_history, policies, col("purchased_on"), policy)
        .withColumn(
            "reason",
            when(
                days_since_purchase >= 0, _return_decision(days_since_purchase)
            ).otherwise("invalid_dates"),
        )
        .select(
            "interaction_id",
            "prior_returns",
            "policy_id",
            "reason",
            when(is_refundable, fee).try_cast("decimal(12,2)").alias("fee"),
            when(is_refundable, greatest(price - fee, lit(0)))
            .try_cast("decimal(12,2)")
            .alias("refund"),
        )
    )


def review_latest_returns(
    interactions: DataFrame,
    invoices: DataFrame,
    policies: DataFrame,
    policy: str = RETURN_POLICY,
) -> DataFrame:
    """Evaluate each customer's latest return using the current policy and their latest invoice as of that day.

    ``invoices`` must have ``path`` and the raw extracted ``customer_name`` and ``invoice_date``. Returns and invoices
    are unioned into a single timeline with one row per customer and day, which avoids joining them.
    """
    returns = select_distinct(
        interactions.filter(is_return()),
        "name",
        to_calendar_date("date_time").alias("day"),
        struct("date_time", "interaction_id", "defective").alias("request"),
    )
    purchases = compute_once(
        invoices, name=col("customer_name"), day=iso_date("invoice_date")
    )
    daily_activity = (
        returns.unionByName(
            purchases.select("name", "day", "path"), allowMissingColumns=True
        )
        .dropna(subset=["name", "day"])
        .groupBy("name", "day")
        .agg(
            count("request").alias("n_returns"),
            F.max("request").alias("request"),
            F.min("path").alias("path"),
        )
    )

    invoice = struct(
        col("path").alias("invoice_path"), col("day").alias("invoice_date")
    )
    cumulative_window = _customer_day_window().rowsBetween(Window.unboundedPreceding, 0)
    latest_returns = daily_activity.withColumns(
        {
            "prior_returns": _prior_returns(),
            "invoice": last(
                when(col("path").isNotNull(), invoice), ignorenulls=True
            ).over(cumulative_window),
            "is_latest": col("request")
            == F.max("request").over(Window.partitionBy("name")),
        }
    ).filter("is_latest")

    days_since_invoice = date_diff("day", "invoice_date")
    return (
        latest_returns.withColumn("terms", current_policy_terms(policies, policy))
        .select("name", "day", "prior_returns", "request.*", "invoice.*", "terms.*")
        .select(
            "name",
            "interaction_id",
            "prior_returns",
            "invoice_path",
            "invoice_date",
            days_since_invoice.alias("days_since_invoice"),
            "policy_id",
            when(days_since_invoice.isNull(), "no_invoice")
            .otherwise(_return_decision(days_since_invoice))
            .alias("decision"),
        )
    )
