"""Operators over landed submission sightings.

A sighting is one appearance of a submission in a listing fetch.  Records can
land twice (same ``sighting_id``, identical row); a post is seen in several
fetches with a changing score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.functions.text import channel_key
from feedscope.functions.times import epoch_to_timestamp, minutes_between
from feedscope.operators.ranking import top_n_per_group


def distinct_sightings(sightings: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop records that landed more than once, keeping ``sighting_id`` and
    ``columns`` (all columns when None).

    Copies of a record are identical, so a distinct over the id and the needed
    columns removes exactly the copies.  It plans as a hash aggregation over
    only those columns, where a deduplication that keeps the first value of
    every other column would sort the rows.
    """
    if columns is None:
        return sightings.distinct()
    return sightings.select("sighting_id", *[c for c in columns if c != "sighting_id"]).distinct()


def normalize_posts(sightings: DataFrame) -> DataFrame:
    """Reduce each sighting to a post: title as text, score as likes,
    creation time as a whole-second UTC timestamp (the fraction is cut)."""
    return sightings.select(
        "post_id", "channel",
        F.col("title").alias("text"),
        F.col("score").alias("likes"),
        epoch_to_timestamp(F.col("created_utc")).alias("timestamp"),
        "fetched_at")


def _latest(value: Column) -> Column:
    """``value`` of the latest sighting: greatest fetched_at, then sighting_id."""
    return F.max_by(value, F.struct("fetched_at", "sighting_id"))


def post_state(sightings: DataFrame) -> DataFrame:
    """One row per post from its distinct sightings.

    channel is the channel key; created the creation time (NULL if NULL in every
    sighting); score and num_comments those of the latest sighting, even if NULL;
    max_score the greatest non-NULL score.
    """
    latest = _latest(F.struct("score", "num_comments"))
    needed = ["post_id", "channel", "title", "author", "created_utc", "fetched_at", "score", "num_comments"]
    return (distinct_sightings(sightings, needed)
            .groupBy("post_id")
            .agg(F.max(channel_key(F.col("channel"))).alias("channel"),
                 F.max("title").alias("title"),
                 F.max("author").alias("author"),
                 F.max(epoch_to_timestamp(F.col("created_utc"))).alias("created"),
                 F.count(F.lit(1)).alias("sightings"),
                 F.min("fetched_at").alias("first_seen"),
                 F.max("fetched_at").alias("last_seen"),
                 latest.alias("_latest"),
                 F.max("score").alias("max_score"))
            .select("post_id", "channel", "title", "author", "created", "sightings",
                    "first_seen", "last_seen",
                    F.col("_latest.score").alias("score"),
                    F.col("_latest.num_comments").alias("num_comments"),
                    "max_score"))


def post_catalog(sightings: DataFrame) -> DataFrame:
    """One row per distinct post: channel key, title, creation time and final score.

    The final score is the score of the latest sighting among those with a
    non-NULL score.  Records that landed twice change none of these values.
    """
    scored = F.when(F.col("score").isNotNull(), F.struct("fetched_at", "sighting_id"))
    return (sightings.groupBy("post_id")
            .agg(F.max(channel_key(F.col("channel"))).alias("channel"),
                 F.max("title").alias("title"),
                 F.max(epoch_to_timestamp(F.col("created_utc"))).alias("created"),
                 F.max_by("score", scored).alias("final_score")))


def newest_posts(sightings: DataFrame, n: int = 10,
                 channels: Sequence[str] | None = None) -> DataFrame:
    """The newest ``n`` distinct posts of each channel key, as its listing would show them.

    Posts are ranked by creation time, then greater post_id; posts without a
    creation time are skipped.  likes is the score of the post's latest sighting.
    Records that landed twice change none of these values.
    """
    df = sightings.withColumn("channel", channel_key(F.col("channel")))
    if channels is not None:
        df = df.where(F.col("channel").isin([c.strip().lower() for c in channels]))
    latest = _latest(F.struct("title", "score"))
    per_post = (df.groupBy("channel", "post_id")
                  .agg(F.max(epoch_to_timestamp(F.col("created_utc"))).alias("timestamp"),
                       latest.alias("_latest"))
                  .where(F.col("timestamp").isNotNull()))
    ranked = top_n_per_group(per_post, ["channel"],
                             [F.col("timestamp").desc(), F.col("post_id").desc()], n)
    return ranked.select("channel", F.col("rank").cast("int").alias("rank"), "post_id",
                         F.col("_latest.title").alias("text"),
                         F.col("_latest.score").alias("likes"), "timestamp")


def score_growth(sightings: DataFrame) -> DataFrame:
    """Score gain of each post between its first and last scored sightings.

    Only sightings with a score count; a post needs two at different fetch
    times.  first_seen is the fetch time of the first scored sighting.
    Records that landed twice change none of these values.
    """
    order = F.struct("fetched_at", "sighting_id")
    per_post = (sightings.where(F.col("score").isNotNull())
                .groupBy("post_id")
                .agg(F.max(channel_key(F.col("channel"))).alias("channel"),
                     F.min_by(F.struct("score", "fetched_at"), order).alias("_first"),
                     F.max_by(F.struct("score", "fetched_at"), order).alias("_last")))
    minutes = minutes_between(F.col("_last.fetched_at"), F.col("_first.fetched_at"))
    gain = F.col("_last.score").cast("bigint") - F.col("_first.score").cast("bigint")
    return (per_post.where(F.col("_last.fetched_at") > F.col("_first.fetched_at"))
            .select("post_id", "channel",
                    F.col("_first.score").alias("first_score"),
                    F.col("_last.score").alias("last_score"),
                    gain.alias("gain"),
                    minutes.alias("minutes"),
                    (gain / minutes * F.lit(60.0)).alias("gain_per_hour"),
                    F.col("_first.fetched_at").alias("first_seen")))


def rising_posts(growth: DataFrame, n: int = 5) -> DataFrame:
    """Each channel's ``n`` fastest-rising posts per day of first scored sighting."""
    df = growth.withColumn("day", F.to_date("first_seen"))
    ranked = top_n_per_group(df, ["channel", "day"],
                             [F.col("gain_per_hour").desc(), F.col("post_id").asc()], n)
    return ranked.select("channel", "day", F.col("rank").cast("int").alias("rank"),
                         "post_id", "gain_per_hour", "last_score")


def top_posts_daily(state: DataFrame, n: int = 10) -> DataFrame:
    """Each channel's ``n`` highest-scoring posts per day of creation."""
    df = (state.where(F.col("created").isNotNull() & F.col("max_score").isNotNull())
               .withColumn("day", F.to_date("created")))
    ranked = top_n_per_group(df, ["channel", "day"],
                             [F.col("max_score").desc(), F.col("post_id").asc()], n)
    return ranked.select("channel", "day", F.col("rank").cast("int").alias("rank"),
                         "post_id", "title", "max_score")


def _real_author() -> Column:
    return F.col("author").isNotNull() & (F.col("author") != F.lit("[deleted]"))


def channel_daily_summary(state: DataFrame, channels: DataFrame) -> DataFrame:
    """Daily activity per known channel: posts, sightings, authors, engagement.

    Posts of channels missing from ``channels`` are left out.  ``channels`` is
    a dimension table; the planner broadcasts it when its size allows.
    """
    names = channels.select(channel_key(F.col("name")).alias("channel"),
                            F.col("name").alias("channel_name"), "subscribers")
    daily = (state.where(F.col("created").isNotNull())
             .withColumn("day", F.to_date("created"))
             .groupBy("channel", "day")
             .agg(F.count(F.lit(1)).alias("posts"),
                  F.sum("sightings").alias("sightings"),
                  F.countDistinct(F.when(_real_author(), F.col("author"))).alias("authors"),
                  F.avg("max_score").alias("avg_score"),
                  F.sum(F.coalesce(F.col("num_comments"), F.lit(0))).alias("comments")))
    joined = daily.join(names, "channel")
    per_1k = F.when(F.col("subscribers") != 0,
                    F.col("posts") * F.lit(1000.0) / F.col("subscribers"))
    return joined.select(F.col("channel_name").alias("channel"), "day", "posts",
                         F.col("sightings").cast("bigint").alias("sightings"),
                         "authors", "avg_score",
                         F.col("comments").cast("bigint").alias("comments"),
                         per_1k.alias("posts_per_1k_subscribers"))


def channel_weekly_ranking(state: DataFrame, n: int = 20) -> DataFrame:
    """Weekly leaderboard of the ``n`` channels with most posts created that week."""
    weekly = (state.where(F.col("created").isNotNull())
              .withColumn("week_start", F.to_date(F.date_trunc("week", "created")))
              .groupBy("week_start", "channel")
              .agg(F.count(F.lit(1)).alias("posts"),
                   F.coalesce(F.sum("max_score"), F.lit(0)).cast("bigint").alias("total_score")))
    ranked = top_n_per_group(weekly, ["week_start"],
                             [F.col("posts").desc(), F.col("total_score").desc(),
                              F.col("channel").asc()], n)
    return ranked.select("week_start", F.col("rank").cast("int").alias("rank"),
                         "channel", "posts", "total_score")


def top_authors(state: DataFrame, n: int = 5) -> DataFrame:
    """Each channel's ``n`` most prolific authors (deleted and unknown authors excluded)."""
    per_author = (state.where(_real_author())
                  .groupBy("channel", "author")
                  .agg(F.count(F.lit(1)).alias("posts"),
                       F.coalesce(F.sum("max_score"), F.lit(0)).cast("bigint").alias("total_score")))
    ranked = top_n_per_group(per_author, ["channel"],
                             [F.col("posts").desc(), F.col("total_score").desc(),
                              F.col("author").asc()], n)
    return ranked.select("channel", F.col("rank").cast("int").alias("rank"),
                         "author", "posts", "total_score")


def late_sighting_report(state: DataFrame, late_after_minutes: float = 20.0) -> DataFrame:
    """Per channel and day of creation: posts, posts first fetched late, worst delay."""
    delay = minutes_between(F.col("first_seen"), F.col("created"))
    return (state.where(F.col("created").isNotNull())
            .select("channel", F.to_date("created").alias("day"), delay.alias("delay"))
            .groupBy("channel", "day")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(F.col("delay") > late_after_minutes, True)).alias("late_posts"),
                 F.max("delay").alias("max_delay_minutes")))


def audience_overlap(sightings: DataFrame) -> DataFrame:
    """Authors that each pair of channels shares, for pairs that share any.

    Authors with the same set of channels are counted together before pairs
    are formed, so the pairs grow with the kinds of audience, not with authors.
    """
    active = (sightings.where(F.col("author").isNotNull() & (F.col("author") != "[deleted]") & F.col("channel").isNotNull())
              .groupBy("author").agg(F.array_sort(F.collect_set(channel_key(F.col("channel")))).alias("channels")))
    audiences = active.groupBy("channels").agg(F.count("*").alias("authors"))
    one = audiences.select("channels", "authors", F.explode("channels").alias("channel_a"))
    # A channel paired with itself gives its own number of authors.
    pairs = (one.select("channel_a", "authors", F.explode("channels").alias("channel_b"))
             .where("channel_a <= channel_b")
             .groupBy("channel_a", "channel_b").agg(F.sum("authors").alias("shared_authors")))
    own = pairs.where("channel_a = channel_b")
    a = own.select("channel_a", F.col("shared_authors").alias("authors_a"))
    b = own.select("channel_b", F.col("shared_authors").alias("authors_b"))
    union = F.col("authors_a") + F.col("authors_b") - F.col("shared_authors")
    return (pairs.where("channel_a < channel_b").join(a, "channel_a").join(b, "channel_b")
            .select("channel_a", "channel_b", "shared_authors", "authors_a", "authors_b",
                    (F.col("shared_authors") / union).alias("jaccard")))
