"""Joins against small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a dimension side may have and still be copied to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count stops at ``max_rows + 1``.  A larger side is left to the planner,
    which joins it by shuffling both sides (and splits skewed partitions when
    adaptive execution is on).
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
