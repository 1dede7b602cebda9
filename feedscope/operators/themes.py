"""Themes of discussion: a topic model of post titles, and its themes by day."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions.text import tokens


def _title_words(posts: DataFrame) -> DataFrame:
    return posts.where(F.col("title").isNotNull()).withColumn("_words", tokens(F.col("title")))


def fit_themes(posts: DataFrame, themes: int = 10, vocabulary: int = 20_000, min_posts: int = 5,
               batch_posts: int = 1_000, rounds: int = 40, seed: int = 7) -> PipelineModel | None:
    """Learn ``themes`` themes from the titles of ``posts``; None without a usable word.

    Words in fewer than ``min_posts`` titles are left out, and the ``vocabulary``
    most frequent others are kept, so the model's size doesn't grow with the
    posts.  Each round learns from about ``batch_posts`` posts drawn from all.
    """
    words = _title_words(posts).select("_words").persist()
    try:
        count = words.count()
        often = (words.select(F.explode(F.array_distinct("_words")).alias("word")).groupBy("word").count()
                 .where(F.col("count") >= min_posts).limit(1).count())
        if not often:
            return None
        return Pipeline(stages=[
            StopWordsRemover(inputCol="_words", outputCol="_kept"),
            CountVectorizer(inputCol="_kept", outputCol="_counts", vocabSize=vocabulary, minDF=min_posts),
            LDA(featuresCol="_counts", topicDistributionCol="_weights", k=themes, maxIter=rounds, optimizer="online",
                subsamplingRate=min(1.0, batch_posts / count), seed=seed)]).fit(words)
    finally:
        words.unpersist()


def theme_terms(model: PipelineModel, n: int = 8) -> DataFrame:
    """``theme, terms``: each theme's ``n`` most telling words, first the most telling."""
    vocabulary = model.stages[1].vocabulary
    described = model.stages[2].describeTopics(n).collect()  # one row per theme
    rows = [(int(r.topic), [vocabulary[i] for i in r.termIndices]) for r in described]
    return model.stages[2].describeTopics(1).sparkSession.createDataFrame(rows, "theme int, terms array<string>")


def theme_shares(model: PipelineModel, posts: DataFrame, before: int = 7) -> DataFrame:
    """``day, theme, posts, share, trend`` of posts (``title, created``).

    A post counts for each theme by the theme's weight in its title, so a day's
    shares add up to one.  Posts without a known word are left out.  ``trend`` is
    the share less its mean over the days with posts among the ``before`` days
    before; NULL if there are none.
    """
    weighed = model.transform(_title_words(posts.where(F.col("created").isNotNull())))
    weights = vector_to_array("_weights")
    days = (weighed.select(F.to_date("created").alias("day"), F.posexplode(weights).alias("theme", "weight"))
            .groupBy("day", "theme").agg(F.sum("weight").alias("posts")).where("posts > 0"))
    total = F.sum("posts").over(Window.partitionBy("day"))
    # One row per day and theme.
    earlier = Window.partitionBy("theme").orderBy(F.unix_date("day")).rangeBetween(-before, -1)
    return (days.withColumn("share", F.col("posts") / total)
            .withColumn("trend", F.col("share") - F.avg("share").over(earlier)))
