"""Connected components by randomised contraction (after Boegeholz, Brand and Todor, 2018).

In each iteration, every node points to its neighbour with the lowest hash and takes the label of that neighbour or
of the node it points to, whichever hashes lower. Nodes with the same label are merged. This removes a constant
fraction of the nodes regardless of topology and collapses a star in one step, so a chain of any length converges
in a logarithmic number of iterations, each on a smaller graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from careloom.operators.core.relational import lookup, measured
from careloom.sources.storage import stored

_LINKS_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node that ``edges(a, b)`` connects to another node.

    Two nodes share a component if and only if a path connects them. The component ID is one of its node IDs.
    """
    remaining_edges = stored(_deduplicate_links(edges))
    mappings = []
    while n_edges := remaining_edges.count():
        n_partitions = -(-n_edges // _LINKS_PER_TASK)
        mapping = measured(
            _compute_contraction(remaining_edges, seed=len(mappings)).coalesce(
                n_partitions
            )
        )
        mappings.append(mapping)
        relabelled = _relabel_nodes(
            _relabel_nodes(remaining_edges, "a", mapping), "b", mapping
        )
        remaining_edges = stored(_deduplicate_links(relabelled).coalesce(n_partitions))
    if not mappings:
        return remaining_edges.toDF("node", "component")

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return stored(components)


def _deduplicate_links(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _compute_contraction(edges: DataFrame, seed: int) -> DataFrame:
    hashed = {
        side: struct(xxhash64(lit(seed), side).alias("hash"), col(side).alias("name"))
        for side in "ab"
    }
    directed_edges = (
        struct(col(src).alias("node"), hashed[dst].alias("next"))
        for src, dst in ("ab", "ba")
    )
    pointers = (
        edges.select(inline(array(*directed_edges)))
        .groupBy("node")
        .agg(F.min("next").alias("next"))
    )
    second_hops = pointers.select(
        col("node").alias("via"), col("next").alias("after_next")
    )
    joined = lookup(pointers.withColumn("via", col("next.name")), second_hops, "via")
    return joined.select("node", least("next", "after_next")["name"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup(
        df,
        mapping.select(col("node").alias(column), col("component").alias("_new")),
        column,
    )
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)
