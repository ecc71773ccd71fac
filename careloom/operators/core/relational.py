"""Join, deduplication and ranking helpers shared by the domain operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    inline,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from careloom.functions.expressions import ColumnOrName
from careloom.sources import storage

# Broadcast join threshold, measured as the table's Parquet size.
BROADCAST_BYTES = 16 * 2**20

_KEY_HASH = "_key_hash"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    row_id: str | None = None,
) -> DataFrame:
    """Equi-join ``rows`` to ``table``, tolerating skewed join keys in ``rows``.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. A ``table``
    that was just aggregated on the join key does not, so all rows of a hot key would go to one task. Adding the
    key's hash to the join forces a shuffle of both sides. Spark then broadcasts the table if its runtime size
    allows, and splits skewed partitions otherwise. Rows whose first join key is null are salted by ``row_id``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = row_hash = xxhash64(*(col(key).cast("string") for key in join_keys))
    if row_id is not None:
        row_hash = when(col(join_keys[0]).isNull(), xxhash64(row_id)).otherwise(
            key_hash
        )
    joined = rows.withColumn(_KEY_HASH, row_hash).join(
        table.withColumn(_KEY_HASH, key_hash), [*join_keys, _KEY_HASH], how
    )
    return joined.drop(_KEY_HASH)


def measured(
    table: DataFrame,
    broadcast_bytes: int = BROADCAST_BYTES,
    broadcast_rows: int | None = None,
) -> DataFrame:
    """Write the narrow side of a join to shared scratch storage and add a join hint based on its size.

    Without a hint, Spark only learns that size once it is already shuffling the other side. Use this when that
    shuffle is too expensive: a small table is broadcast, and any other uses a sort-merge join. ``broadcast_rows``
    adds a row limit for highly compressible tables, whose size on disk understates their memory footprint.
    """
    spark = table.sparkSession
    path = storage.new_scratch_path(spark)
    stored_table = storage.stored(table, path)
    can_broadcast = storage.size_in_bytes(spark, path) <= broadcast_bytes
    if can_broadcast and broadcast_rows is not None:
        can_broadcast = stored_table.count() <= broadcast_rows
    return stored_table.hint("broadcast" if can_broadcast else "merge")


def estimate_num_partitions(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Return a partition count that splits ``total_size`` into partitions of at most ``max_partition_size``.

    Partitions may shrink to a tenth of that size to use idle cores. Spark sizes partitions by compressed bytes and
    never exceeds the session's shuffle partition count, so use this for rows that are many times larger in memory.
    """
    min_partitions = total_size / max_partition_size
    return max(
        1,
        math.ceil(min_partitions),
        min(spark.sparkContext.defaultParallelism, math.floor(10 * min_partitions)),
    )


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns behind an optimisation barrier so that expensive expressions are not recomputed.

    Catalyst inlines a projected column's expression into every filter and join condition that references it. It
    cannot inline through a generator, so these columns are evaluated once per row, at this point in the plan.
    """
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def select_distinct(rows: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``columns`` and deduplicate a log in which rows with the same ID are exact duplicates.

    ``columns`` must include the ID. Projecting first means that only the selected columns are shuffled.
    """
    return rows.select(*columns).distinct()


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], **aggs: Column
) -> DataFrame:
    """Return the latest row for each key according to ``order``, with nulls sorting lowest.

    ``aggs`` are aggregates over all rows of the key, which add or replace columns. This uses an aggregation rather
    than a window, so hot keys are partially aggregated before the shuffle and streaming DataFrames are supported.
    """
    value_columns = [
        name for name in rows.columns if name not in keys and name not in aggs
    ]
    latest = max_by(struct(*value_columns), struct(*order)).alias("_latest")
    aggregated = rows.groupBy(*keys).agg(
        latest, *(agg.alias(name) for name, agg in aggs.items())
    )
    return aggregated.select(*keys, "_latest.*", *aggs).select(
        *dict.fromkeys([*rows.columns, *aggs])
    )


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key with a 1-based ``rank``. Each task applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def preview(
    rows: DataFrame, n: int = 10, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the first ``n`` rows, for testing an expensive operation before a full run."""
    return (rows.orderBy(*order_by) if order_by else rows).limit(n)
