"""Sentiment analyses: scoring, the SQL function, channel sentiment and the scorer's checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions.sentiment import polarity_matched, register_sentiment, sentiment
from feedscope.functions.text import tokens
from feedscope.functions.times import epoch_to_timestamp
from feedscope.operators import posts as P
from feedscope.operators.history import likes_measures, recent_history
from feedscope.plans.common import DEFAULT_AS_OF
from feedscope.operators.joins import broadcast_if_small
from feedscope.operators.ranking import top_n_per_group
from feedscope.operators.windows import sliding_metrics
from feedscope.plans.common import lexicon, table


def _scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts with channel key, title, creation time, final score and sentiment."""
    posts = P.post_catalog(table(spark, data_dir, "submission_polls"))
    return posts.withColumn("sentiment", sentiment(lexicon(spark, data_dir), "title"))


def current_labels(labels: DataFrame) -> DataFrame:
    """Each labelled post's current label: latest labeled_at, then greater label_id."""
    return (labels.groupBy("post_id")
            .agg(F.max_by("label", F.struct("labeled_at", "label_id")).alias("label")))


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity in [-1, 1] of each distinct post's title."""
    return _scored_posts(spark, data_dir).select("post_id", "sentiment")


def sentiment_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``sentiment(text)`` as a SQL function and apply it in SQL to the history table."""
    register_sentiment(spark, lexicon(spark, data_dir))
    table(spark, data_dir, "post_history").createOrReplaceTempView("post_history")
    return spark.sql("SELECT row_id, sentiment(text) AS sentiment FROM post_history")


def sentiment_by_channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean sentiment per channel over distinct posts, with positive and negative shares."""
    posts = _scored_posts(spark, data_dir).where(F.col("created").isNotNull())
    scored = F.count("sentiment")
    return (posts.groupBy("channel", F.to_date("created").alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.avg("sentiment").alias("avg_sentiment"),
                 F.try_divide(F.count(F.when(F.col("sentiment") > 0, True)), scored).alias("positive_share"),
                 F.try_divide(F.count(F.when(F.col("sentiment") < 0, True)), scored).alias("negative_share")))


def _sign_label(score) -> F.Column:
    return (F.when(score > 0, F.lit("positive")).when(score < 0, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def sentiment_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of human labels against the sign of the lexicon score."""
    posts = _scored_posts(spark, data_dir).where(F.col("title").isNotNull())
    labelled = current_labels(table(spark, data_dir, "sentiment_labels")).join(posts, "post_id")
    return (labelled.groupBy("label", _sign_label(F.col("sentiment")).alias("predicted"))
            .agg(F.count(F.lit(1)).alias("posts")))


def sentiment_engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, Pearson correlation of post sentiment with final score."""
    posts = (_scored_posts(spark, data_dir)
             .where(F.col("sentiment").isNotNull() & F.col("final_score").isNotNull())
             .withColumn("final", F.col("final_score").cast("double")))
    varied = (F.stddev_pop("sentiment") > 0) & (F.stddev_pop("final") > 0) & (F.count(F.lit(1)) >= 2)
    return (posts.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.when(varied, F.try_divide(F.covar_pop("sentiment", "final"),
                                             F.stddev_pop("sentiment") * F.stddev_pop("final")))
                 .alias("correlation")))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, how many distinct titled posts contain a polarity term."""
    lex = lexicon(spark, data_dir)
    posts = (P.post_catalog(table(spark, data_dir, "submission_polls"))
             .where(F.col("title").isNotNull())
             .withColumn("tokens", tokens(F.col("title")))
             .withColumn("matched", polarity_matched(lex, "tokens")))
    return (posts.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count(F.when(F.col("matched"), True)).alias("matched_posts"))
            .withColumn("coverage", F.col("matched_posts") / F.col("posts")))


def extreme_posts_daily(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each day's ``n`` most positive and ``n`` most negative posts."""
    posts = (_scored_posts(spark, data_dir).where(F.col("created").isNotNull())
             .withColumn("day", F.to_date("created")))
    polar = (posts.where(F.col("sentiment") != 0)
             .withColumn("polarity", F.when(F.col("sentiment") > 0, F.lit("positive"))
                         .otherwise(F.lit("negative")))
             .withColumn("_strength", F.abs("sentiment")))
    ranked = top_n_per_group(polar, ["day", "polarity"],
                             [F.col("_strength").desc(), F.col("final_score").desc_nulls_last(),
                              F.col("post_id").asc()], n)
    return ranked.select("day", "polarity", F.col("rank").cast("int").alias("rank"),
                         "post_id", "channel", "title", "sentiment")


def sliding_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch 5-minute windows sliding by 1 minute over normalised sightings."""
    lex = lexicon(spark, data_dir)
    sightings = P.distinct_sightings(table(spark, data_dir, "submission_polls"),
                                     ["created_utc", "score", "title"])
    posts = sightings.select(epoch_to_timestamp(F.col("created_utc")).alias("timestamp"),
                             F.col("score").alias("likes"),
                             sentiment(lex, "title").alias("sentiment"))
    return sliding_metrics(posts)


def hourly_sentiment_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The hourly engagement report over the last day of the history table with
    the hour's mean sentiment, as the live window metrics carry it."""
    lex = lexicon(spark, data_dir)
    recent = recent_history(table(spark, data_dir, "post_history"), as_of)
    scored = recent.withColumn("sentiment", sentiment(lex, "text"))
    return (scored.groupBy(F.date_trunc("hour", "time").alias("hour"))
            .agg(F.count("text").alias("post_count"), F.avg("sentiment").alias("avg_sentiment"),
                 *likes_measures(F.col("likes")))
            .orderBy("hour"))


def subject_sentiment_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each subject, a title word that isn't itself a scoring term, is spoken of per
    week, beside its mean sentiment of the week before."""
    posts = _scored_posts(spark, data_dir).where(F.col("title").isNotNull() & F.col("created").isNotNull())
    terms = table(spark, data_dir, "sentiment_lexicon").select(F.lower("term").alias("subject")).distinct()
    score = F.col("sentiment")
    weeks = (posts.select(F.to_date(F.date_trunc("week", "created")).alias("week_start"), "sentiment",
                          F.explode(F.array_distinct(tokens(F.col("title")))).alias("subject"))
             .where(F.length("subject") >= 3).join(broadcast_if_small(terms), "subject", "left_anti")
             .groupBy("week_start", "subject")
             .agg(F.count("*").alias("posts"), F.avg(score).alias("avg_sentiment"),
                  F.count_if(score > 0).alias("positive_posts"), F.count_if(score < 0).alias("negative_posts")))
    # A subject has one row per week here.
    week_before = Window.partitionBy("subject").orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    return weeks.withColumn("previous_avg_sentiment", F.max("avg_sentiment").over(week_before))
