"""Top-k per group.

``row_number() <= n`` over a partitioned window is planned by Spark with a
WindowGroupLimit before the shuffle, so each map task keeps at most ``n`` rows
per group: a group that holds a large share of the rows does not land whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered from 1."""
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))
