"""Operators over the listing fetcher's attempts (poll runs) and their landings.

Sequence questions ("the previous successful fetch of this channel") are
answered within (channel, day) buckets, and the last value of earlier days is
carried in from a one-row-per-channel-and-day summary.  A busy channel is thus
spread over its days instead of being ordered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.times import epoch_to_timestamp, minutes_between
from feedscope.operators.posts import distinct_sightings
from feedscope.session import checkpoint_root

OK = "ok"


def _bucketed(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("_day", F.to_date(time_col))


def previous_value(df: DataFrame, key: str, time_col: str, tiebreak: str, value: str,
                   out: str) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same ``key`` in
    (time, tiebreak) order, NULL for the first row."""
    checkpoint_root(df.sparkSession)
    df = _bucketed(df, time_col)
    in_day = Window.partitionBy(key, "_day").orderBy(time_col, tiebreak)
    # Read twice below (the day summary and the carry join): computed once.
    df = (df.withColumn("_lag", F.lag(value).over(in_day))
          .withColumn("_first", F.row_number().over(in_day) == 1)
          .checkpoint())
    last_of_day = (df.groupBy(key, "_day")
                   .agg(F.max_by(value, F.struct(time_col, tiebreak)).alias("_last")))
    days = Window.partitionBy(key).orderBy("_day")
    carry = last_of_day.withColumn("_carry", F.lag("_last").over(days)).select(key, "_day", "_carry")
    return (df.join(carry, [key, "_day"], "left")
            .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_lag", "_carry", "_first", "_day"))


def poll_health(polls: DataFrame) -> DataFrame:
    """Daily attempts, outcomes, error rate and longest gap between successful
    fetches, per channel (the gap is measured within the day)."""
    day = F.to_date("started_at").alias("day")
    counts = (polls.groupBy("channel", day)
              .agg(F.count(F.lit(1)).alias("attempts"),
                   F.count(F.when(F.col("status") == OK, True)).alias("ok"),
                   F.count(F.when(F.col("status") == "error", True)).alias("errors"),
                   F.count(F.when(F.col("status") == "timeout", True)).alias("timeouts"),
                   F.count(F.when(F.col("status") == "rate_limited", True)).alias("rate_limited")))
    oks = polls.where(F.col("status") == OK).withColumn("day", F.to_date("started_at"))
    in_day = Window.partitionBy("channel", "day").orderBy("started_at", "poll_id")
    gaps = (oks.withColumn("_gap", minutes_between(F.col("started_at"),
                                                   F.lag("started_at").over(in_day)))
            .groupBy("channel", "day").agg(F.max("_gap").alias("max_gap_minutes")))
    return (counts.join(gaps, ["channel", "day"], "left")
            .select("channel", "day", "attempts", "ok", "errors", "timeouts", "rate_limited",
                    ((F.col("attempts") - F.col("ok")) / F.col("attempts")).alias("error_rate"),
                    "max_gap_minutes"))


def _max_earlier(df: DataFrame, key: str, time_col: str, value: Column, out: str) -> DataFrame:
    """Add ``out`` = max of ``value`` over the key's rows with a strictly earlier time."""
    df = _bucketed(df, time_col).withColumn("_t", F.unix_micros(time_col)).withColumn("_v", value)
    earlier = Window.partitionBy(key, "_day").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    checkpoint_root(df.sparkSession)
    df = df.withColumn("_in_day", F.max("_v").over(earlier)).checkpoint()
    daily = df.groupBy(key, "_day").agg(F.max("_v").alias("_dmax"))
    prior = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = daily.withColumn("_carry", F.max("_dmax").over(prior)).select(key, "_day", "_carry")
    return (df.join(carry, [key, "_day"], "left")
            .withColumn(out, F.greatest("_in_day", "_carry"))
            .drop("_t", "_v", "_in_day", "_carry", "_day"))


def ingest_gaps(polls: DataFrame, min_gap: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Stretches longer than ``min_gap`` between consecutive successful fetches
    of a channel, with the failed attempts strictly inside them."""
    oks = polls.where(F.col("status") == OK).select("channel", "poll_id", "started_at")
    paired = previous_value(oks, "channel", "started_at", "poll_id", "started_at", "gap_start")
    minutes = minutes_between(F.col("started_at"), F.col("gap_start"))
    gaps = (paired.where(F.col("gap_start").isNotNull())
            .withColumn("gap_minutes", minutes)
            .where(F.col("gap_minutes") > min_gap.total_seconds() / 60.0)
            .select("channel", "gap_start", F.col("started_at").alias("gap_end"), "gap_minutes")
            .checkpoint())
    failed = _max_earlier(polls.select("channel", "started_at", "status"), "channel", "started_at",
                          F.when(F.col("status") == OK, F.col("started_at")), "prev_ok")
    failed = failed.where(F.col("status") != OK).select("channel", F.col("prev_ok").alias("gap_start"),
                                                        F.col("started_at").alias("failed_at"))
    inside = (failed.join(gaps.select("channel", "gap_start", "gap_end"), ["channel", "gap_start"])
              .where(F.col("failed_at") < F.col("gap_end"))
              .groupBy("channel", "gap_start").agg(F.count(F.lit(1)).alias("failed_attempts")))
    return (gaps.join(inside, ["channel", "gap_start"], "left")
            .select("channel", "gap_start", "gap_end", "gap_minutes",
                    F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts")))


def landed_per_poll(sightings: DataFrame) -> DataFrame:
    """Per poll_id: distinct posts landed, and those with a creation time with
    their oldest and newest creation time (epoch seconds)."""
    created = F.col("created_utc")
    return (distinct_sightings(sightings, ["poll_id", "post_id", "created_utc"]).groupBy("poll_id")
            .agg(F.countDistinct("post_id").alias("landed"),
                 F.countDistinct(F.when(created.isNotNull(), F.col("post_id"))).alias("posts"),
                 F.min(created).alias("oldest"), F.max(created).alias("newest")))


def possible_missed_posts(polls: DataFrame, sightings: DataFrame, limit: int = 10) -> DataFrame:
    """Successful fetches that returned a full listing whose oldest post is newer
    than anything the channel's previous fetch saw: posts may have been pushed
    out unseen.  The previous fetch started strictly earlier; of several at one
    time the one that saw the newest post counts."""
    oks = polls.where(F.col("status") == OK).select("poll_id", "channel", "started_at")
    landed = oks.join(landed_per_poll(sightings), "poll_id")
    with_prev = _max_earlier(landed, "channel", "started_at", F.struct("started_at", "newest"), "previous").withColumn(
        "previous_newest", F.col("previous.newest"))
    flagged = with_prev.where((F.col("posts") >= limit) & (F.col("oldest") > F.col("previous_newest")))
    return flagged.select("poll_id", "channel", "started_at", "posts",
                          epoch_to_timestamp(F.col("oldest")).alias("oldest"),
                          epoch_to_timestamp(F.col("previous_newest")).alias("previous_newest"))


def poll_reconciliation(polls: DataFrame, sightings: DataFrame) -> DataFrame:
    """Successful fetches whose reported count differs from the posts that
    landed, and landings whose poll is not a successful fetch."""
    oks = polls.where(F.col("status") == OK).select("poll_id", "channel", "started_at", "returned")
    landed = landed_per_poll(sightings).select("poll_id", "landed")
    joined = oks.join(landed, "poll_id", "full_outer").withColumn("landed", F.coalesce("landed", F.lit(0)))
    # Landings of an unknown or failed poll have no returned count either.
    off = F.col("returned").isNull() | (F.col("returned") != F.col("landed"))
    return (joined.where(off)
            .select("poll_id", "channel", "started_at", "returned",
                    F.col("landed").cast("bigint").alias("landed"),
                    (F.col("returned") - F.col("landed")).cast("bigint").alias("missing")))


def hourly_volume_anomalies(sightings: DataFrame, history_hours: int = 24,
                            threshold: float = 3.0) -> DataFrame:
    """Hours whose sighting count is more than ``threshold`` standard deviations
    from the mean of the preceding ``history_hours`` hours (empty hours count 0).

    Each hour's count is sent to the ``history_hours`` hours that follow it and
    aggregated there, so the rolling statistics need no ordered window.
    """
    hour = F.date_trunc("hour", "fetched_at")
    checkpoint_root(sightings.sparkSession)
    counts = (distinct_sightings(sightings, ["fetched_at"]).groupBy(hour.alias("hour"))
              .agg(F.count(F.lit(1)).alias("sightings")).checkpoint())
    span = counts.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    filled = (hours.join(counts, "hour", "left")
              .select("hour", F.coalesce("sightings", F.lit(0)).alias("sightings")).checkpoint())
    ahead = F.sequence(F.lit(1), F.lit(history_hours))
    sent = (filled.select("hour", "sightings", F.explode(ahead).alias("_k"))
            .select((F.col("hour") + F.make_dt_interval(F.lit(0), F.col("_k"))).alias("hour"),
                    F.col("sightings").alias("earlier")))
    stats = (sent.groupBy("hour")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("earlier").alias("mean"),
                  F.stddev_pop("earlier").alias("std"))
             .where(F.col("_n") == history_hours))
    z = (F.col("sightings") - F.col("mean")) / F.col("std")
    return (filled.join(stats, "hour")
            .where(F.col("std") > 0)
            .withColumn("z", z)
            .where(F.abs("z") > threshold)
            .select("hour", "sightings", "mean", "std", "z"))
