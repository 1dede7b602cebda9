"""Small summaries that can be merged: likes by clock hour, terms by day.

A summary is written once, from the rows of its hour or day.  Any range of
hours or days is then answered by merging its summaries, without those rows.
The order of merging doesn't matter, and a summary's size is bounded however
many rows it covers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.text import tokens

#: Size of a likes summary; ranks are off by about 0.15 % of the rows.
LIKES_SKETCH_SIZE = 2_000
#: Terms a day's summary follows; counts are off by at most 0.011 % of the occurrences.
TRACKED_TERMS = 24_576


def likes_by_hour(history: DataFrame) -> DataFrame:
    """``hour, rows, sketch`` of history rows (``time, likes``); NULL likes are left out."""
    return (history.where(F.col("likes").isNotNull()).groupBy(F.date_trunc("hour", "time").alias("hour"))
            .agg(F.count("*").alias("rows"), F.kll_sketch_agg_bigint("likes", LIKES_SKETCH_SIZE).alias("sketch")))


def merged_likes(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """The summaries of each group ``by`` as one, again with ``rows, sketch``."""
    return summaries.groupBy(*by).agg(F.sum("rows").alias("rows"),
                                      F.kll_merge_agg_bigint("sketch", LIKES_SKETCH_SIZE).alias("sketch"))


def with_likes_quantiles(summaries: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """Summaries with the likes at each named quantile in place of the sketch."""
    return summaries.select(*[c for c in summaries.columns if c != "sketch"], *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).cast("int").alias(name) for name, q in quantiles.items()])


def terms_by_day(posts: DataFrame) -> DataFrame:
    """``day, total, sketch`` of decoded posts: all occurrences of terms in the day's
    texts, repeated posts included, and the most frequent terms."""
    terms = (posts.where(F.col("text").isNotNull() & F.col("timestamp").isNotNull())
             .select(F.to_date("timestamp").alias("day"), F.explode(tokens(F.col("text"))).alias("term")))
    return terms.groupBy("day").agg(F.count("*").alias("total"),
                                    F.expr(f"approx_top_k_accumulate(term, {TRACKED_TERMS})").alias("sketch"))


def frequent_terms(summaries: DataFrame, by: Sequence[str], n: int = 20) -> DataFrame:
    """The ``n`` most frequent terms of each group ``by``: ``term, approx_count, total``."""
    merged = summaries.groupBy(*by).agg(F.sum("total").alias("total"),
                                        F.expr(f"approx_top_k_combine(sketch, {TRACKED_TERMS})").alias("sketch"))
    return (merged.select(*by, "total", F.explode(F.expr(f"approx_top_k_estimate(sketch, {n})")).alias("found"))
            .select(*by, F.col("found.item").alias("term"), F.col("found.count").alias("approx_count"), "total"))
