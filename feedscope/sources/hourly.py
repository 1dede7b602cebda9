"""The hourly engagement report kept up to date from newly inserted history rows.

Stored per hour are sums and counts to which later rows can be added, by day
(see ``feedscope.sources.days``).  The greatest row id counted is recorded in
the same commit as the hours, so a stopped run is neither lost nor counted
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators.history import with_parsed_time
from feedscope.sources import days


def add_new_rows(spark: SparkSession, path: str, history: DataFrame) -> int | None:
    """Add history rows with a greater ``row_id`` than any counted so far to the
    hours stored at ``path``; return the greatest id now counted.

    Rows without a valid time are passed over.  Only days that new rows fall on
    are read and written.
    """
    counted = days.last_mark(spark, path)
    new = history if counted is None else history.where(F.col("row_id") > counted)
    greatest = new.agg(F.max("row_id")).first()[0]
    if greatest is None:
        return counted
    # Rows inserted meanwhile belong to the next run.
    rows = with_parsed_time(new.where(F.col("row_id") <= greatest)).groupBy(F.date_trunc("hour", "time").alias("hour")).agg(
        F.count("text").alias("post_count"), F.sum("likes").alias("likes_sum"), F.count("likes").alias("likes_count"),
        F.max("likes").alias("max_likes"), F.min("likes").alias("min_likes")).withColumn("day", F.to_date("hour"))
    touched = days.distinct_days(rows)
    present = days.read_days(spark, path, touched)
    if present is not None:
        total = lambda c: F.sum(c).alias(c)
        rows = rows.unionByName(present).groupBy("day", "hour").agg(
            total("post_count"), total("likes_sum"), total("likes_count"), F.max("max_likes").alias("max_likes"),
            F.min("min_likes").alias("min_likes"))
    days.replace_days(spark, path, rows, touched, mark=greatest)
    return greatest


def read_hourly_results(spark: SparkSession, path: str) -> DataFrame:
    """The report from the stored hours, one row per hour with a row."""
    hours = days.read_days(spark, path)
    if hours is None:
        raise FileNotFoundError(path)
    return hours.select("hour", "post_count", (F.col("likes_sum") / F.nullif("likes_count", F.lit(0))).alias("avg_likes"),
                        "max_likes", "min_likes")
