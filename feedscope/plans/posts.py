"""Analyses of landed submission sightings: post state, rankings and audits."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.text import channel_key, tokens
from feedscope.functions.times import epoch_to_timestamp
from feedscope.operators import posts as P
from feedscope.operators import quality as Q
from feedscope.operators.history import hourly_metrics
from feedscope.operators.quantiles import nearest_rank_percentiles
from feedscope.operators.ranking import top_n_per_group
from feedscope.plans.common import DEFAULT_AS_OF, table
from feedscope.session import work_path
from feedscope.sources.tables import read_table


def _sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "submission_polls")


def _state(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.post_state(_sightings(spark, data_dir))


def submission_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed record with the declared schema, values unaltered."""
    return read_table(spark, data_dir, "submission_polls")


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sighting reduced to a post (text, likes, whole-second timestamp)."""
    return P.normalize_posts(_sightings(spark, data_dir))


def newest_posts(spark: SparkSession, data_dir: str, n: int = 10,
                 channels: Sequence[str] | None = None) -> DataFrame:
    """The newest ``n`` distinct posts of each chosen channel."""
    return P.newest_posts(_sightings(spark, data_dir), n, channels)


def latest_post_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post: latest score, first and last fetch, sightings."""
    return _state(spark, data_dir)


def score_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score gain per post between its first and last scored sightings."""
    return P.score_growth(_sightings(spark, data_dir)).drop("first_seen")


def rising_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's five fastest-rising posts per day."""
    return P.rising_posts(P.score_growth(_sightings(spark, data_dir)))


def top_posts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's ten highest-scoring posts per day of creation."""
    return P.top_posts_daily(_state(spark, data_dir))


def channel_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily posts, sightings, authors and engagement per known channel."""
    return P.channel_daily_summary(_state(spark, data_dir), table(spark, data_dir, "channels"))


def channel_weekly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly top twenty channels by posts created."""
    return P.channel_weekly_ranking(_state(spark, data_dir))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's five most prolific authors."""
    return P.top_authors(_state(spark, data_dir))


def late_sighting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and day, posts first fetched late and the worst delay."""
    return P.late_sighting_report(_state(spark, data_dir))


def score_percentiles_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, nearest-rank median and 90th percentile of posts' best scores."""
    pct = nearest_rank_percentiles(_state(spark, data_dir), ["channel"], "max_score",
                                   {"p50": 0.5, "p90": 0.9})
    return pct.select("channel", F.col("n").alias("posts"), "p50", "p90",
                      F.col("max_value").alias("max_score"))


def hourly_report_by_channel(spark: SparkSession, data_dir: str,
                             as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The hourly engagement report per channel over sightings of the last day."""
    posts = (P.distinct_sightings(_sightings(spark, data_dir), ["channel", "title", "score", "created_utc"])
             .where(F.col("created_utc").isNotNull())
             .select(channel_key(F.col("channel")).alias("channel"),
                     F.col("title").alias("text"), F.col("score").alias("likes"),
                     epoch_to_timestamp(F.col("created_utc")).alias("time"))
             .where(F.col("time") >= F.lit(as_of - dt.timedelta(days=1))))
    return hourly_metrics(posts, by=("channel",))


def duplicate_landing_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each distinct landed record once and read the written records back."""
    out = work_path(spark, "distinct_sightings")
    P.distinct_sightings(_sightings(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def submission_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid records and quarantined records with their reason, then
    return every distinct record with its channel key and reason (NULL when valid)."""
    path = work_path(spark, "submission_validation")
    Q.split_submissions(_sightings(spark, data_dir), table(spark, data_dir, "channels"), path)
    return spark.read.parquet(path).select("sighting_id", "post_id", "channel_key", "reason")


def submission_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten named data-quality counts over the landed records."""
    return Q.submission_quality_audit(_sightings(spark, data_dir), table(spark, data_dir, "channels"))


def approx_distinct_posts_hourly(spark: SparkSession, data_dir: str, log_buckets: int = 14) -> DataFrame:
    """Per channel and fetch hour: exact sightings and estimated distinct posts.

    A HyperLogLog sketch counts small hours exactly; its standard error for
    large ones is 0.8 % with 2**14 buckets.
    """
    df = P.distinct_sightings(_sightings(spark, data_dir), ["channel", "fetched_at", "post_id"])
    return (df.groupBy(channel_key(F.col("channel")).alias("channel"),
                       F.date_trunc("hour", "fetched_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("sightings"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("post_id", log_buckets)).alias("approx_posts")))


def top_terms_daily(spark: SparkSession, data_dir: str, n: int = 10,
                    min_length: int = 3) -> DataFrame:
    """Each day's ``n`` most used title terms, counted once per post."""
    posts = (P.post_catalog(_sightings(spark, data_dir))
             .where(F.col("title").isNotNull() & F.col("created").isNotNull()))
    terms = (posts.select(F.to_date("created").alias("day"), "post_id",
                          F.explode(F.array_distinct(tokens(F.col("title")))).alias("term"))
             .where(F.length("term") >= min_length))
    counts = terms.groupBy("day", "term").agg(F.count(F.lit(1)).alias("posts_with_term"))
    ranked = top_n_per_group(counts, ["day"], [F.col("posts_with_term").desc(), F.col("term").asc()], n)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "term", "posts_with_term")


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels that share authors, to find further channels worth following."""
    return P.audience_overlap(_sightings(spark, data_dir))
