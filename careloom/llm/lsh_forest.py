"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree assigns every set a label of MinHash digits and sorts the sets by label. Sets whose labels share the first
``min_depth`` digits form a region (LSH bucket). The probability that two sets with Jaccard similarity ``s`` share no
region in any tree is ``(1 - s ** min_depth) ** trees``, or 4 in 10 million at 0.85 with the default settings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    col,
    count,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    log2,
    lpad,
    pmod,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from careloom.llm.arrays import mix64, hash_multipliers, row_slices
from careloom.operators.core.relational import lookup
from careloom.sources.storage import stored

# Number of one-byte label digits beyond ``min_depth``. Together they fill one long.
_DEEP_DIGITS = 8
# The leaf prefix grows by one digit each time the region size doubles beyond this threshold.
_SETS_PER_LEAF = 64
# Near duplicates may have identical labels, so leaves are also salted into partitions of up to about this many sets.
_SETS_PER_LANE = 2_000
# Compute signatures in chunks of this many shingles so the arrays fit in the CPU cache.
_STRIDE = 100_000


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters: the number of trees and the minimum shared prefix length that indicates similarity."""

    trees: int = 20
    min_depth: int = 4

    def labels(
        self, sets: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the region hash and packed label suffix for each set and tree. Sets must be non-empty."""
        depth = self.min_depth + _DEEP_DIGITS
        multipliers = hash_multipliers(depth * self.trees).astype(np.uint32)
        minhashes = np.empty((len(multipliers), len(offsets) - 1), np.uint32)
        for rows in row_slices(offsets, _STRIDE):
            hashes = (sets[offsets[rows.start] : offsets[rows.stop]] >> 32).astype(
                np.uint32
            )
            starts = offsets[rows] - offsets[rows.start]
            permuted = np.empty_like(hashes)
            for digit, multiplier in zip(minhashes, multipliers, strict=True):
                np.minimum.reduceat(
                    np.multiply(hashes, multiplier, out=permuted),
                    starts,
                    out=digit[rows],
                )

        digits = minhashes.reshape(depth, self.trees, len(offsets) - 1)
        regions = mix64(np.arange(self.trees))[:, None]
        tails = np.uint64(0)
        for digit in digits[: self.min_depth]:
            regions = mix64(regions + digit)
        for digit in digits[self.min_depth :]:
            tails = tails << 8 | mix64(digit) & 255
        return regions.T.astype(np.int64), tails.T.astype(np.int64)


def place(nodes: DataFrame) -> DataFrame:
    """Index ``nodes(node, regions, tails)``, returning one row per node and region, excluding singleton regions.

    Each region is split into leaves at a depth based on its size: a sparse region is a single leaf, while a dense
    one may use the full label. ``before`` and ``after`` are the adjacent nodes in the leaf's sort order, each with
    ``depth``, the common prefix length beyond the region prefix. The region's ``hub`` is the member with the most
    collisions across all trees.
    """
    entries = nodes.select(
        "node", inline(arrays_zip("regions", "tails")).alias("region", "tail")
    )
    region_sizes = (
        entries.groupBy("region").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    leaf_depth = least(ceil(log2(col("size") / _SETS_PER_LEAF)), lit(_DEEP_DIGITS))
    leaf = substring(
        lpad(F.hex("tail"), 2 * _DEEP_DIGITS, "0"), 1, (2 * leaf_depth).cast("int")
    )
    salt = pmod(xxhash64("node", "region"), ceil(col("size") / _SETS_PER_LANE))
    leaf_window = Window.partitionBy("region", "leaf", "lane").orderBy("tail", "node")

    def get_neighbor(offset: int) -> Column:
        diff_bits = col("tail").bitwiseXOR(lag("tail", offset).over(leaf_window))
        depth = sum(
            (shiftrightunsigned(diff_bits, 8 * digit) == 0).cast("int")
            for digit in range(_DEEP_DIGITS)
        )
        return struct(
            depth.alias("depth"), lag("node", offset).over(leaf_window).alias("node")
        )

    salted = lookup(entries, region_sizes, "region", "inner").withColumns(
        {"leaf": leaf, "lane": salt}
    )
    ordered = salted.select(
        "node",
        "region",
        "size",
        get_neighbor(1).alias("before"),
        get_neighbor(-1).alias("after"),
    )
    members = stored(
        ordered.withColumn("n_met", F.sum("size").over(Window.partitionBy("node")))
    )
    hubs = members.groupBy("region").agg(F.max(struct("n_met", "node")).alias("hub"))
    return stored(
        lookup(members, hubs, "region", "inner").select(
            "node", "region", "before", "after", "hub"
        )
    )


def find_candidate_pairs(lsh_index: DataFrame) -> DataFrame:
    """Return distinct pairs ``(a, b)`` of each node and its longest-common-prefix neighbor on either side.

    Each neighbor comes from the tree with the longest common prefix. Edited copies are often more similar to their
    source than to each other, so each node is also paired with its highest-ranked hub.
    """
    best_candidates = (F.max(column)["node"] for column in ("before", "after", "hub"))
    candidates = lsh_index.groupBy("node").agg(
        array(*best_candidates).alias("partners")
    )
    pairs = candidates.select("node", explode("partners").alias("partner")).filter(
        col("node") != col("partner")
    )
    return pairs.select(
        least("node", "partner").alias("a"), greatest("node", "partner").alias("b")
    ).distinct()
