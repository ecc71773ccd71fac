"""What all searches share: the column that is searched by, and how scored pairs are ranked."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor

from careloom.operators.core.relational import top_per_key

FEATURES = "features"
# Scores are compared at six decimal places, so that the order of a sum cannot decide a rank.
SCORE_SCALE = 1e6


def quantize_scores(scores: np.ndarray | float) -> np.ndarray:
    """Scores as the whole numbers by which they are ranked."""
    return np.floor(scores * SCORE_SCALE + 0.5)


def quantized_score_column() -> Column:
    """``comparable`` for the ``score`` column."""
    return floor(col("score") * SCORE_SCALE + 0.5)


def best_per_query(
    scored: DataFrame, query_key: list[str], item_key: list[str], k: int
) -> DataFrame:
    """Query key, ``rank``, item key and ``score`` of the ``k`` best scored pairs of each query."""
    pairs = scored.select(*query_key, *item_key, "score")
    best = top_per_key(
        pairs, query_key, [quantized_score_column().desc(), *item_key], k
    )
    return best.select(*query_key, "rank", *item_key, "score")
