"""Skew-resistant window functions and as-of joins.

A standard window sorts all rows of a key in one task. Here, each key's rows are split into contiguous slices of
the sort order. Windows run within each slice, and values are carried across slice boundaries by an aggregate with
one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    min_by,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from careloom.functions.expressions import ColumnOrName
from careloom.operators.core.relational import lookup
from careloom.sources.storage import materialize

_KEY = "_key"
_SLICE = "_slice"


class _Scan(NamedTuple):
    """A slice-local result (``own``), the carry from other slices (``carried``), and a function to combine them."""

    own: Column
    carried: Column
    combine: Callable[[Column, Column], Column]


def _running_sum(
    value: Column, local_window: WindowSpec, carry_window: WindowSpec
) -> _Scan:
    return _Scan(
        own=F.sum(value).over(local_window.rowsBetween(Window.unboundedPreceding, 0)),
        carried=F.sum(F.sum(value)).over(
            carry_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def _next_value(
    value: Column, local_window: WindowSpec, carry_window: WindowSpec, sort_key: Column
) -> _Scan:
    # Wrap the value in a struct to distinguish a null value from a missing next row.
    wrapped = struct(value.alias("value"))
    return _Scan(
        own=lead(wrapped).over(local_window),
        carried=lead(min_by(wrapped, sort_key)).over(carry_window),
        combine=lambda local, carry: coalesce(local, carry)["value"],
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window whose rows are totally ordered within each key and tagged with a slice ID."""

    rows: DataFrame
    order: Sequence[ColumnOrName]

    @classmethod
    def by_value(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[ColumnOrName],
        slice_expr: Column,
    ) -> SlicedWindow:
        """Slice by an expression, which must be non-decreasing in ``order`` and have few rows per key and value."""
        return cls(df.withColumns({_KEY: struct(*keys), _SLICE: slice_expr}), order)

    @classmethod
    def by_range(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
    ) -> SlicedWindow:
        """Slice by range partitioning, which handles any skew. The result is materialised to keep slice IDs stable."""
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE, spark_partition_id()
        )
        return cls(materialize(partitioned).withColumn(_KEY, struct(*keys)), order)

    def scan(
        self,
        running_sums: dict[str, Column] | None = None,
        next_values: dict[str, Column] | None = None,
    ) -> DataFrame:
        """Add running sums that include the current row, and lead values from the next row.

        Lead values require an ascending sort order and are null for the last row of each key.
        """
        local_window = Window.partitionBy(_KEY, _SLICE).orderBy(*self.order)
        carry_window = Window.partitionBy(_KEY).orderBy(_SLICE)
        scans = {
            name: _running_sum(value, local_window, carry_window)
            for name, value in (running_sums or {}).items()
        }
        for name, value in (next_values or {}).items():
            scans[name] = _next_value(
                value, local_window, carry_window, struct(*self.order)
            )

        carry_columns = (
            scan.carried.alias(f"_carried_{name}") for name, scan in scans.items()
        )
        carries = self.rows.groupBy(_KEY, _SLICE).agg(*carry_columns)
        joined = self.rows.withColumns(
            {name: scan.own for name, scan in scans.items()}
        ).join(carries, [_KEY, _SLICE])
        combined = {
            name: scan.combine(col(name), col(f"_carried_{name}"))
            for name, scan in scans.items()
        }
        return joined.withColumns(combined).drop(*carries.columns)


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_time: str,
    version_time: str,
    tie_order: ColumnOrName,
    count: int = 1,
    strictly_before: bool = False,
) -> DataFrame:
    """Join each fact to the ``count`` latest versions of its key as of the fact's timestamp.

    ``recency`` ranks the matches from 1, and an unmatched fact keeps one row with null version columns. Among
    versions with equal timestamps, the last in ``tie_order`` is the latest. Timestamps must not be null, and the
    two sides must not share column names other than ``key``.

    Facts and versions are unioned into one timeline, where a running count gives each version a sequence number
    and each fact that of the preceding version. An equi-join on these numbers then produces only the output pairs.
    """
    version_columns = [name for name in versions.columns if name != key]
    timeline = facts.withColumns(
        {"_time": col(fact_time), "_is_version": lit(0)}
    ).unionByName(
        versions.withColumns({"_time": col(version_time), "_is_version": lit(1)}),
        allowMissingColumns=True,
    )
    row_type_order = asc("_is_version") if strictly_before else desc("_is_version")
    # The hash lets range partitioning split a large group of facts with the same timestamp across slices.
    order = ["_time", row_type_order, tie_order, xxhash64(*facts.columns)]
    window = SlicedWindow.by_range(timeline, [key], order)
    numbered = window.scan(running_sums={"_number": col("_is_version")})

    max_recency = greatest(least(col("_number"), lit(count)), lit(1)).cast("int")
    exploded_facts = (
        numbered.filter(col("_is_version") == 0)
        .withColumn("recency", explode(sequence(lit(1), max_recency)))
        .select(
            *facts.columns,
            "recency",
            (col("_number") - col("recency") + 1).alias("_number"),
        )
    )
    numbered_versions = numbered.filter(col("_is_version") == 1).select(
        key, "_number", *version_columns
    )
    return lookup(exploded_facts, numbered_versions, [key, "_number"]).select(
        *facts.columns, "recency", *version_columns
    )
