"""Verification of candidate links between sets using exact Jaccard similarity.

``sets`` has columns ``node`` and ``shingles`` (sorted, distinct 64-bit hashes packed as bytes). Two sets are linked
if ``100 * intersection >= percent * union``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from careloom.llm.arrays import byte_view, list_array, offsets_to_row_indices
from careloom.operators.core.relational import lookup
from careloom.sources.storage import stored

# Approximate limit on the sets per side of a task's comparison. Each multiple of this many shingles counts as an extra set.
SETS_PER_BLOCK = 1_024

_MATRIX_COLUMNS = 2_048


def verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Filter ``pairs(a, b)`` to those whose sets meet the Jaccard similarity threshold."""

    @arrow_udf("boolean")
    def meets_threshold(left: pa.Array, right: pa.Array) -> pa.Array:
        results = []
        for left_set, right_set in zip(left, right, strict=True):
            merged = np.sort(
                np.frombuffer(left_set.as_py() + right_set.as_py(), np.uint64)
            )
            n_shared = np.count_nonzero(merged[1:] == merged[:-1])
            results.append(100 * n_shared >= percent * (len(merged) - n_shared))
        return pa.array(results, pa.bool_())

    for side in "ab":
        pairs = lookup(
            pairs,
            sets.select(col("node").alias(side), col("shingles").alias(f"of_{side}")),
            side,
        )
    return pairs.filter(meets_threshold("of_a", "of_b")).select("a", "b")


def find_links_between_components(
    members: DataFrame, sets: DataFrame, percent: int, block_sets: int
) -> DataFrame:
    """Return edges ``(a, b)`` that connect all components with linked members in the same family.

    ``members`` has columns ``family``, ``node``, ``component`` and ``n_shingles``. A family's largest component needs
    no self-comparison, so only the members outside it are compared, in blocks, against all members.
    """
    weighted = members.withColumn(
        "weight", (1 + col("n_shingles") / SETS_PER_BLOCK) / block_sets
    )
    candidates = stored(_prune_unlinkable_members(weighted, sets, percent))

    component_weights = candidates.groupBy("family", "component").agg(
        F.sum("weight").alias("weight")
    )
    families = component_weights.groupBy("family").agg(
        F.max(struct("weight", "component"))["component"].alias("main"),
        greatest(ceil(F.sum("weight") - F.max("weight")), lit(1)).alias("n_rows"),
        ceil(F.sum("weight")).alias("n_columns"),
        count("*").alias("n_components"),
    )
    multi_component_families = stored(families.filter(col("n_components") > 1))
    member_sets = (
        lookup(candidates, multi_component_families, "family", "inner")
        .join(sets, "node")
        .withColumns(
            {
                "own_row": when(
                    col("component") != col("main"), pmod(xxhash64("node"), "n_rows")
                ),
                "own_column": pmod(xxhash64("node"), "n_columns"),
            }
        )
    )

    def make_tile(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    row_tiles = transform(
        sequence(lit(0), col("n_columns") - 1),
        lambda column: make_tile(col("own_row"), column),
    )
    col_tiles = transform(
        sequence(lit(0), col("n_rows") - 1),
        lambda row: make_tile(row, col("own_column")),
    )
    tiles = member_sets.select(
        "*",
        inline(
            when(isnull("own_row"), col_tiles).otherwise(
                array_union(row_tiles, col_tiles)
            )
        ),
    )
    side_flags = [
        col(axis).eqNullSafe(col(f"own_{axis}")).alias(f"in_{axis}")
        for axis in ("row", "column")
    ]

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, percent)

    tile_members = tiles.select(
        "family", "row", "column", "component", "shingles", *side_flags
    )
    return tile_members.groupBy("family", "row", "column").applyInArrow(
        search, "a long, b long"
    )


def _prune_unlinkable_members(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Drop members of large families that cannot link to another component in the family.

    A link requires at least ``percent`` of a set's shingles to occur in other components. This check takes linear
    time and rules out sets that share only a passage, as well as two large groups of different texts. Only sets in
    large families are counted, so the result does not apply to small families, which are never pruned.
    """

    @arrow_udf("array<long>")
    def unpack_hashes(shingles: pa.Array) -> pa.Array:
        content, offsets = byte_view(shingles)
        return list_array(content.view(np.int64), offsets // 8)

    large_families = (
        members.groupBy("family")
        .agg(F.sum("weight").alias("total"))
        .filter(col("total") > 1)
    )
    to_check = lookup(members, large_families, "family", "left_semi")
    nodes = stored(to_check.select("node", "component", "n_shingles").distinct())
    if nodes.isEmpty():
        return members
    postings = nodes.join(sets, "node").select(
        "node", "component", explode(unpack_hashes("shingles")).alias("shingle")
    )
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("bridges")
    )
    shared_counts = (
        lookup(postings, shingle_flags.filter("bridges"), "shingle", "left_semi")
        .groupBy("node")
        .count()
    )
    unlinkable = nodes.join(shared_counts, "node", "left").filter(
        100 * zeroifnull("count") < percent * col("n_shingles")
    )
    return lookup(members, large_families, "family", "left_anti").unionByName(
        to_check.join(unlinkable, "node", "left_anti")
    )


def _search_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return a spanning forest of the links between a tile's rows and columns, giving fewer edges than input sets."""
    content, offsets = byte_view(tile["shingles"])
    sizes = np.diff(offsets) // 8
    component_ids, component_idx = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )
    rows, columns = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("in_row", "in_column")
    )
    n_shared = _intersection_sizes(content.view(np.uint64), offsets // 8, rows, columns)
    left, right = np.nonzero(
        100 * n_shared >= percent * (sizes[rows, None] + sizes[columns] - n_shared)
    )

    edges = component_idx[np.stack([rows[left], columns[right]])]
    parent = np.arange(len(component_ids))
    while ((roots := parent[edges])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    is_merged = parent != np.arange(len(component_ids))
    return pa.table(
        {"a": component_ids[is_merged], "b": component_ids[parent[is_merged]]}
    )


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices. Not valid for a set paired with itself."""
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    is_duplicate = np.append(False, sorted_shingles[1:] == sorted_shingles[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_idx = offsets_to_row_indices(offsets)[order[is_shared]]
    shingle_ids = np.cumsum(~is_duplicate[is_shared]) - 1

    n_shared = np.zeros((len(rows), len(columns)), np.int64)
    for first_id in range(0, shingle_ids.max(initial=-1) + 1, _MATRIX_COLUMNS):
        chunk = slice(*shingle_ids.searchsorted([first_id, first_id + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(offsets) - 1, shingle_ids[chunk][-1] - first_id + 1), np.float32
        )
        incidence[set_idx[chunk], shingle_ids[chunk] - first_id] = 1
        n_shared += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return n_shared
