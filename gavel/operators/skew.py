"""Joins that spread the rows of one heavily used key over several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_spread(rows: DataFrame, side: DataFrame, key: str, side_key: str, how: str) -> DataFrame:
    """Join ``rows`` to ``side``, which has at most one row per key and comes from an aggregate.

    Adaptive execution splits an oversized partition by its measured size, so
    the number of tasks for a heavily used key follows its number of rows.  It
    only does so where both sides are shuffled for the join itself.  An aggregate already lies
    by key and would be joined as it is; dealing its few rows out once more makes Spark shuffle them.
    """
    dealt = side.repartition(F.xxhash64(side_key))
    return rows.join(dealt, rows[key] == dealt[side_key], how)
