"""Upper bounds on a sum of IDF times weight, derived from a single term shared by a query and a chunk.

Terms are ordered by ascending IDF, and each row describes its term's tail: the term itself and the more frequent
terms of the same query or chunk. Every term that a pair shares is in both tails of its rarest shared term, so that
term's bound is enough to keep or prune the pair (based on MaxScore; Turtle and Flood, 1995). A tail is summarized by
its total IDF or maximum weight, and by a term bitmap that bounds the overlap (Sandes, Teodoro and Melo, 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    sequence,
)

from careloom.operators.core.relational import lookup
from careloom.operators.retrieval.corpus import CHUNK_KEY

# Weights are quantized down to this many levels, which turns a minimum-weight predicate into an equi-join key.
_LEVELS = 32
_BITMAP_LONGS = 2


def with_query_bounds(query_terms: DataFrame) -> DataFrame:
    """Add each tail's total IDF, second-highest IDF and term bitmap to ``query_terms(search, term, idf)``."""
    tail_window = _tail_window("search")
    return query_terms.withColumns(
        {
            "tail_idf": F.sum("idf").over(tail_window),
            "next_idf": lag("idf", default=0.0).over(_idf_window("search")),
            "asked_bitmap": _term_bitmap(tail_window),
        }
    )


def with_posting_bounds(postings: DataFrame) -> DataFrame:
    """Return postings with ``impact`` (``idf * weight``) and their tail's maximum weight (``peak``) and bitmap."""
    tail_window = _tail_window(*CHUNK_KEY)
    return postings.select(
        *CHUNK_KEY,
        "term",
        (col("idf") * col("weight")).alias("impact"),
        F.max("weight").over(tail_window).alias("peak"),
        _term_bitmap(tail_window).alias("held_bitmap"),
    )


def find_candidate_pairs(
    query_terms: DataFrame, postings: DataFrame, max_weight: float
) -> DataFrame:
    """Return at least one row for every query-chunk pair whose score reaches the query's threshold, ``floor``.

    A query term is joined only to postings whose ``peak`` is high enough for its tail to reach the threshold. This
    prunes most postings of a frequent term and spreads the rest over several join keys.
    """

    def quantize_weight(weight: Column) -> Column:
        return floor(weight * _LEVELS / max_weight)

    min_level = quantize_weight(col("floor") / col("tail_idf"))
    probes = query_terms.filter(min_level <= _LEVELS).withColumn(
        "level", explode(sequence(min_level, lit(_LEVELS)))
    )
    matches = lookup(
        postings.withColumn("level", quantize_weight(col("peak"))),
        probes,
        ["term", "level"],
        "inner",
    )

    max_other_terms = _overlap_upper_bound(col("asked_bitmap"), col("held_bitmap")) - 1
    other_idf = least(col("tail_idf") - col("idf"), max_other_terms * col("next_idf"))
    return matches.filter(
        col("impact") + other_idf * col("peak") >= col("floor")
    ).select("search", *CHUNK_KEY)


def _idf_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy("idf", "term")


def _tail_window(*partition_cols: str) -> WindowSpec:
    return _idf_window(*partition_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _term_bitmap(window: WindowSpec) -> Column:
    """Build an array of the window's term count followed by bitmap longs in which each term sets one bit."""
    bit = f"int(pmod(xxhash64(term), {64 * _BITMAP_LONGS}))"
    masks = (
        expr(f"if({bit} div 64 = {i}, shiftleft(1L, {bit} % 64), 0L)")
        for i in range(_BITMAP_LONGS)
    )
    return array(
        count("*").over(window), *(bit_or(mask).over(window) for mask in masks)
    )


def _overlap_upper_bound(left: Column, right: Column) -> Column:
    """Bound the number of shared terms: the bits set in both bitmaps plus the smaller hash collision count."""
    word_indices = range(1, _BITMAP_LONGS + 1)
    collisions = (
        bitmap[0] - sum(bit_count(bitmap[i]) for i in word_indices)
        for bitmap in (left, right)
    )
    return sum(bit_count(left[i].bitwiseAND(right[i])) for i in word_indices) + least(
        *collisions
    )
