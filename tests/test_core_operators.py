"""Tests for the skew-resistant core operators, checked against plain Python reference results."""

import random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, md5, shiftright, when, zeroifnull

from careloom.operators.core.components import connected_components
from careloom.operators.core.ordered import SlicedWindow, as_of_join
from careloom.operators.core.relational import (
    compute_once,
    latest_per_key,
    lookup,
    measured,
    top_per_key,
)
from tests.helpers import collect_by_key, get_query_plan, collect_sorted_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
TINY_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def largest_partition_fraction(df):
    sizes = df.rdd.glom().map(len).collect()
    return max(sizes) / sum(sizes)


def test_lookup_splits_hot_key_that_skews_plain_join(spark):
    df = spark.range(0, 90_000, 1, 20).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    counts_df = df.groupBy("key").count()
    with settings(spark, TINY_PARTITIONS_CONF):
        assert largest_partition_fraction(df.join(counts_df, "key", "left")) > 1 / 3
        assert largest_partition_fraction(lookup(df, counts_df, "key")) < 1 / 10
        assert lookup(df, counts_df, "key").filter("count = 30000").count() == 30_000


def test_lookup_distributes_null_keys_across_partitions(spark):
    df = spark.range(0, 9_000, 1, 1).withColumn("key", when(col("id") < 10, col("id")))
    with settings(spark, TINY_PARTITIONS_CONF):
        joined_df = lookup(
            df,
            spark.range(5).select(col("id").alias("key"), lit(1).alias("hit")),
            "key",
            row_id="id",
        )
        assert largest_partition_fraction(joined_df) < 1 / 4
        assert collect_sorted_rows(joined_df.groupBy("hit").count()) == [
            (None, 8_995),
            (1, 5),
        ]


def test_measured_dataframe_is_broadcast_only_below_size_threshold(spark):
    df = spark.range(1000)
    assert "BroadcastHashJoin" in get_query_plan(
        df.join(measured(spark.range(10)), "id")
    )
    assert "SortMergeJoin" in get_query_plan(
        df.join(measured(spark.range(10), broadcast_bytes=1), "id")
    )


def test_latest_and_top_per_key_reduce_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    assert "partial_max_by" in get_query_plan(latest_per_key(df, ["key"], ["id"]))
    assert (
        "Partial"
        in get_query_plan(top_per_key(df, ["key"], ["id"], 3)).split("Exchange")[1]
    )


def test_compute_once_prevents_inlining_into_filters(spark):
    df = compute_once(spark.range(3), digest=md5(col("id").cast("string"))).filter(
        col("digest") > "a"
    )
    assert get_query_plan(df).count("md5") == 1


def test_scan_computes_running_sum_and_lead_across_slices(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), number, rng.choice([1, 5, None]))
        for number in range(300)
    ]
    expected = {}
    for key, number, _ in rows:
        group = [row for row in rows if row[0] == key]
        following = [value for _, i, value in group if i > number]
        expected[number] = (
            sum(value or 0 for _, i, value in group if i <= number),
            following[0] if following else None,
        )

    df = spark.createDataFrame(rows, "key string, number int, value int")
    with settings(spark, NO_COALESCE_CONF):
        range_window = SlicedWindow.by_range(df, ["key"], ["number"])
        assert largest_partition_fraction(range_window.rows) < 1 / 4
        for window in (
            range_window,
            SlicedWindow.by_value(df, ["key"], ["number"], shiftright("number", 3)),
        ):
            result_df = window.scan(
                {"total": zeroifnull("value")}, {"following": col("value")}
            )
            assert result_df.columns == [*df.columns, "total", "following"]
            assert collect_by_key(result_df, "number", "total", "following") == expected


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join_matches_brute_force_search(spark, strictly_before):
    rng = random.Random(2)
    facts, versions = (
        [
            (rng.choice("aaaab" + unmatched_key), rng.randrange(12), i)
            for i in range(120)
        ]
        for unmatched_key in "cd"
    )
    expected = []
    for key, time, fact in facts:
        earlier = [
            (since, version)
            for k, since, version in versions
            if k == key and since <= time - strictly_before
        ]
        latest = [version for _, version in sorted(earlier, reverse=True)[:3]] or [None]
        expected += [
            (fact, recency, version) for recency, version in enumerate(latest, start=1)
        ]

    with settings(spark, NO_COALESCE_CONF):
        joined_df = as_of_join(
            spark.createDataFrame(facts, "key string, time int, fact int"),
            spark.createDataFrame(versions, "key string, since int, version int"),
            key="key",
            fact_time="time",
            version_time="since",
            tie_order="version",
            count=3,
            strictly_before=strictly_before,
        )
        assert collect_sorted_rows(joined_df, "fact", "recency", "version") == expected


def test_as_of_join_distributes_facts_with_same_key_and_time(spark):
    facts_df = spark.range(8000).select(
        lit("hot").alias("key"), lit(5).alias("time"), "id"
    )
    versions_df = spark.createDataFrame(
        [("hot", 1, "v1")], "key string, since int, version string"
    )
    scan_patch = patch.object(
        SlicedWindow, "scan", autospec=True, side_effect=SlicedWindow.scan
    )
    with settings(spark, NO_COALESCE_CONF), scan_patch as scan_spy:
        joined_df = as_of_join(facts_df, versions_df, "key", "time", "since", "version")
    assert largest_partition_fraction(scan_spy.call_args.args[0].rows) < 1 / 4
    assert collect_sorted_rows(joined_df.groupBy("version").count()) == [("v1", 8000)]


def test_connected_components_are_exact_for_chains_cycles_and_stars(spark):
    nodes = [f"n{i}" for i in range(900)]
    random.Random(3).shuffle(nodes)
    chain = nodes[:500]
    cycle = nodes[500:600]
    star = nodes[600:898]
    pair = nodes[898:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *zip(cycle, cycle[1:] + cycle[:1], strict=True),
    ]
    edges += [(leaf, star[0]) for leaf in star] + [
        tuple(pair),
        tuple(reversed(pair)),
        ("alone", "alone"),
    ]

    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    nodes_by_component = {}
    for node, component in collect_by_key(components_df, "node", "component").items():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, (chain, cycle, star, pair))
    )
