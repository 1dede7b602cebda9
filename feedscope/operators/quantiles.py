"""Exact nearest-rank percentiles that tolerate skewed groups.

Values are first counted per (group, value), which map-side aggregation shrinks
to the distinct values of each group; only those counts are ordered per group.
A group holding a large share of the rows therefore never sorts its rows in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                             quantiles: dict[str, float]) -> DataFrame:
    """Per group: ``n``, ``max_value`` and, for each named q, the smallest value v such that at
    least ``ceil(q * n)`` rows have a value <= v.  NULL values are skipped."""
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    totals = Window.partitionBy(*group_cols)
    cum = (counts.withColumn("_cum", F.sum("_c").over(w))
                 .withColumn("_n", F.sum("_c").over(totals)))
    picks = [F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") * F.lit(q)), F.col(value_col))).alias(name)
             for name, q in quantiles.items()]
    return cum.groupBy(*group_cols).agg(F.max("_n").alias("n"), F.max(value_col).alias("max_value"), *picks)
