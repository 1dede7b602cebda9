"""Analyses of the history table: cleaning, the hourly report and its variants."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators import history as H
from feedscope.operators import summaries
from feedscope.plans.common import DEFAULT_AS_OF, table
from feedscope.session import stored, work_path

log = logging.getLogger(__name__)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "post_history")


def clean_history_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with a valid creation time: row_id, text, likes, time."""
    return H.with_parsed_time(_history(spark, data_dir))


def recent_history(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                   until: dt.datetime | None = None) -> DataFrame:
    """History rows of the last day before ``as_of`` (no upper bound unless ``until``)."""
    return H.recent_history(_history(spark, data_dir), as_of, until=until)


def report_input_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row audit of the hourly report's input."""
    return H.input_status(_history(spark, data_dir))


def hourly_engagement_report(spark: SparkSession, data_dir: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Post count and mean/max/min likes per clock hour over the last day before
    ``as_of``: read the history table, record the input status, write the
    report ordered by hour and return it."""
    from feedscope.plans.jobs import run_hourly_report
    out = work_path(spark, "hourly_engagement_report")
    status = run_hourly_report(_history(spark, data_dir), out, as_of)
    log.info("hourly report input: %s rows read, %s valid, %s",
             status.rows_read, status.valid_rows, status.status)
    return spark.read.parquet(out).orderBy("hour")


def hourly_report_backfill(spark: SparkSession, data_dir: str,
                           first_as_of: dt.datetime = dt.datetime(2026, 2, 3),
                           last_as_of: dt.datetime = dt.datetime(2026, 3, 2)) -> DataFrame:
    """The hourly report for every whole-hour as_of in a range, bounded above at each as_of."""
    needed = H.recent_history(_history(spark, data_dir), first_as_of, until=last_as_of)
    return H.hourly_report_backfill(needed, first_as_of, last_as_of)


def hour_over_hour_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts with empty hours filled and their 1-hour and 24-hour change."""
    return H.hour_over_hour_change(H.with_parsed_time(_history(spark, data_dir)))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean likes per weekday and hour of day."""
    return H.weekday_hour_profile(H.with_parsed_time(_history(spark, data_dir)))


def history_dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (text, time) post with its first, latest and max likes."""
    return H.history_dedup_posts(H.with_parsed_time(_history(spark, data_dir)))


def approx_likes_quantiles_hourly(spark: SparkSession, data_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of likes per hour (rank error about 1/accuracy)."""
    cleaned = H.with_parsed_time(_history(spark, data_dir)).where(F.col("likes").isNotNull())
    q = F.percentile_approx("likes", [0.5, 0.9], accuracy)
    return (cleaned.groupBy(F.date_trunc("hour", "time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("hour", "rows", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def likes_quantiles_any_range(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Median and 90th percentile of likes over the ``days`` days that end with each
    day, from one stored summary per clock hour."""
    hours = stored(summaries.likes_by_hour(H.with_parsed_time(_history(spark, data_dir))),
                   work_path(spark, "likes_summaries"))
    daily = summaries.merged_likes(hours.withColumn("day", F.to_date("hour")), ["day"])
    # Each day's summary takes part in the ranges that end with it or soon after.
    ends = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("range_end")
    ranges = summaries.merged_likes(daily.select(ends, "rows", "sketch"), ["range_end"])
    ended = ranges.join(hours.select(F.to_date("hour").alias("range_end")).distinct(), "range_end", "left_semi")
    return (summaries.with_likes_quantiles(ended, {"p50": 0.5, "p90": 0.9})
            .select(F.date_sub("range_end", days - 1).alias("range_start"), "range_end", "rows", "p50", "p90"))
