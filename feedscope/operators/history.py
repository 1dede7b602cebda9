"""Operators over the insert-only history table and the hourly report.

History rows keep creation times as text.  Reports parse them leniently, drop
rows without a valid time and bucket by clock hour.  Repeated rows (sightings
of the same post) each count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.times import parse_stored_time
from feedscope.session import checkpoint_root

HOUR = dt.timedelta(hours=1)
DAY = dt.timedelta(days=1)


def with_parsed_time(history: DataFrame, keep_invalid: bool = False) -> DataFrame:
    """``row_id, text, likes, time``; rows whose time does not parse are dropped
    unless ``keep_invalid``, in which case their time is NULL."""
    df = history.select("row_id", "text", "likes",
                        parse_stored_time(F.col("timestamp")).alias("time"))
    return df if keep_invalid else df.where(F.col("time").isNotNull())


def _day_text(value: dt.datetime) -> str:
    return value.strftime("%Y-%m-%d")


def recent_history(history: DataFrame, as_of: dt.datetime, lookback: dt.timedelta = DAY,
                   until: dt.datetime | None = None) -> DataFrame:
    """History rows with ``time >= as_of - lookback`` (inclusive), optionally
    ``time <= until``; with no ``until`` there is no upper bound.

    A coarse test on the stored text runs first so the scan can skip row
    groups: any valid time at or after the cutoff is stored as text that sorts
    at or after the cutoff's date, and any valid time at or before ``until``
    sorts before the next day's date.  The exact bound is applied after parsing.
    """
    cutoff = as_of - lookback
    stored = F.col("timestamp")
    pre = stored >= F.lit(_day_text(cutoff))
    if until is not None:
        pre = pre & (stored < F.lit(_day_text(until + DAY)))
    parsed = with_parsed_time(history.where(pre))
    keep = F.col("time") >= F.lit(cutoff)
    if until is not None:
        keep = keep & (F.col("time") <= F.lit(until))
    return parsed.where(keep)


def input_status(history: DataFrame) -> DataFrame:
    """One-row audit of the report input: rows read, rows with a valid time, status.

    status is ``no_data`` for empty input, ``no_valid_data`` when no row has a
    valid time, else ``ok``.  An empty input still yields the one row.
    """
    counts = history.agg(F.count(F.lit(1)).alias("rows_read"),
                         F.count(parse_stored_time(F.col("timestamp"))).alias("valid_rows"))
    status = (F.when(F.col("rows_read") == 0, F.lit("no_data"))
              .when(F.col("valid_rows") == 0, F.lit("no_valid_data"))
              .otherwise(F.lit("ok")))
    return counts.select("rows_read", "valid_rows", status.alias("status"))


def likes_measures(likes: Column) -> list[Column]:
    """Mean, max and min likes over non-NULL values; NULL when there are none."""
    return [F.avg(likes).alias("avg_likes"), F.max(likes).alias("max_likes"),
            F.min(likes).alias("min_likes")]


def hourly_metrics(posts: DataFrame, time_col: str = "time", text_col: str = "text",
                   likes_col: str = "likes", by: tuple[str, ...] = ()) -> DataFrame:
    """Per clock hour (and ``by`` columns): post count (non-NULL text) and likes measures."""
    return (posts.groupBy(*by, F.date_trunc("hour", F.col(time_col)).alias("hour"))
            .agg(F.count(text_col).alias("post_count"), *likes_measures(F.col(likes_col))))


def hourly_engagement_report(history: DataFrame, as_of: dt.datetime,
                             lookback: dt.timedelta = DAY,
                             until: dt.datetime | None = None) -> DataFrame:
    """The hourly engagement report over the last day before ``as_of``, by hour."""
    recent = recent_history(history, as_of, lookback, until)
    return hourly_metrics(recent).orderBy("hour")


def hourly_report_backfill(cleaned: DataFrame, first_as_of: dt.datetime,
                           last_as_of: dt.datetime, lookback: dt.timedelta = DAY) -> DataFrame:
    """The hourly report re-run for every whole-hour ``as_of`` in a range, each
    bounded above at its ``as_of``.

    Rows are pre-aggregated per hour bucket, split by whether the time is
    exactly on the hour, before fanning out: a row at ``t`` in hour ``h``
    belongs to every ``as_of`` from ``t`` (rounded up to the hour) to
    ``h + lookback``, so each bucket fans out to 24 or 25 report runs and no
    row is copied per run.
    """
    if lookback % HOUR:
        raise ValueError("lookback must be whole hours")
    hour = F.date_trunc("hour", F.col("time"))
    buckets = (cleaned.withColumn("hour", hour)
               .groupBy("hour", (F.col("time") == F.col("hour")).alias("on_hour"))
               .agg(F.count("text").alias("post_count"),
                    F.sum("likes").alias("likes_sum"),
                    F.count("likes").alias("likes_n"),
                    F.max("likes").alias("max_likes"),
                    F.min("likes").alias("min_likes")))
    lookback_expr = F.make_dt_interval(F.lit(0), F.lit(int(lookback / HOUR)))
    first = F.when(F.col("on_hour"), F.col("hour")).otherwise(F.col("hour") + F.expr("INTERVAL 1 HOUR"))
    runs = buckets.withColumn(
        "as_of", F.explode(F.sequence(first, F.col("hour") + lookback_expr, F.expr("INTERVAL 1 HOUR"))))
    runs = runs.where((F.col("as_of") >= F.lit(first_as_of)) & (F.col("as_of") <= F.lit(last_as_of)))
    return (runs.groupBy("as_of", "hour")
            .agg(F.sum("post_count").alias("post_count"),
                 F.try_divide(F.sum("likes_sum"), F.sum("likes_n")).alias("avg_likes"),
                 F.max("max_likes").alias("max_likes"),
                 F.min("min_likes").alias("min_likes")))


def hour_over_hour_change(cleaned: DataFrame) -> DataFrame:
    """Hourly post counts with empty hours filled, and their change against the
    previous hour and the same hour a day earlier.

    The filled hours come from the covered time span (one row per hour), and
    the shifted counts are equi-joins on the hour, so no step sorts the whole
    series in one task.
    """
    hourly = (cleaned.groupBy(F.date_trunc("hour", "time").alias("hour"))
              .agg(F.count("text").alias("post_count"), F.avg("likes").alias("avg_likes")))
    # One row per hour, read by several branches: written once to the checkpoint folder.
    checkpoint_root(cleaned.sparkSession)
    hourly = hourly.checkpoint()
    span = hourly.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    filled = (hours.join(hourly, "hour", "left")
              .select("hour", F.coalesce("post_count", F.lit(0)).alias("post_count"), "avg_likes")
              .checkpoint())
    prev_1h = filled.select((F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"),
                            F.col("post_count").alias("prev_1h"))
    prev_24h = filled.select((F.col("hour") + F.expr("INTERVAL 24 HOURS")).alias("hour"),
                             F.col("post_count").alias("prev_24h"))
    return (filled.join(prev_1h, "hour", "left").join(prev_24h, "hour", "left")
            .select("hour", "post_count", "avg_likes",
                    (F.col("post_count") - F.col("prev_1h")).alias("change_1h"),
                    (F.col("post_count") - F.col("prev_24h")).alias("change_24h")))


def weekday_hour_profile(cleaned: DataFrame) -> DataFrame:
    """Rows and mean likes per ISO weekday (1 = Monday) and hour of day, UTC."""
    weekday = (F.dayofweek("time") + F.lit(5)) % F.lit(7) + F.lit(1)
    return (cleaned.groupBy(weekday.cast("int").alias("weekday"),
                            F.hour("time").cast("int").alias("hour_of_day"))
            .agg(F.count("text").alias("posts"), F.avg("likes").alias("avg_likes")))


def history_dedup_posts(cleaned: DataFrame) -> DataFrame:
    """One row per post (text, time): sightings, first and latest likes, max likes.

    NULL text groups with NULL text.  first and latest follow row_id.
    """
    return (cleaned.groupBy("text", "time")
            .agg(F.count(F.lit(1)).alias("sightings"),
                 F.min_by("likes", "row_id").alias("first_likes"),
                 F.max_by("likes", "row_id").alias("latest_likes"),
                 F.max("likes").alias("max_likes")))
