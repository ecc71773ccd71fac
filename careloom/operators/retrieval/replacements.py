"""Tombstones that let a refreshed index exclude stale rows at read time without rewriting them.

Each row records the version that added it in ``added_in``. The ``REPLACED`` table lists replaced keys, with the
version that replaced them in ``replaced_in``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from careloom.sources.versioned import Version

REPLACED = "replaced"


def exclude_replaced(df: DataFrame, version: Version) -> DataFrame:
    """Filter out rows that were replaced after the version that added them."""
    if REPLACED in version.folders:
        tombstones = version.read(REPLACED)
        key_conditions = [
            df[column] == tombstones[column]
            for column in tombstones.drop("replaced_in").columns
        ]
        df = df.join(
            tombstones,
            [*key_conditions, col("added_in") < col("replaced_in")],
            "left_anti",
        )
    return df.drop("added_in")
