"""Learned and similarity analyses: reposts, the label classifier, lexicon
weights and the final-score forecast."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators import models as M
from feedscope.operators.posts import post_catalog
from feedscope.operators.reposts import repost_clusters as clusters
from feedscope.operators.reposts import repost_pairs
from feedscope.operators.themes import fit_themes, theme_shares, theme_terms
from feedscope.plans.common import lexicon, table
from feedscope.plans.sentiment import current_labels
from feedscope.session import stored, work_path

log = logging.getLogger(__name__)


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_catalog(table(spark, data_dir, "submission_polls"))


def repost_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of posts whose titles are near copies (word-set Jaccard >= 0.8)."""
    return repost_pairs(_posts(spark, data_dir))


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of reposted titles: connected components of the near-copy graph."""
    return clusters(_posts(spark, data_dir))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _posts(spark, data_dir).where(F.col("title").isNotNull()).select("post_id", "title")
    return current_labels(table(spark, data_dir, "sentiment_labels")).join(posts, "post_id")


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every titled post positive, neutral or negative with a classifier
    trained on human labels outside the held-out split; logs held-out accuracy."""
    lex = lexicon(spark, data_dir)
    labelled = _labelled(spark, data_dir).cache()
    model, labels = M.train_sentiment_classifier(labelled, lex)
    posts = _posts(spark, data_dir).where(F.col("title").isNotNull()).select("post_id", "title")
    predictions = M.classify_titles(model, labels, posts, lex)
    # Accuracy needs predictions for the labelled posts only.
    labelled_predictions = M.classify_titles(model, labels, labelled.select("post_id", "title"), lex)
    quality = M.held_out_accuracy(labelled_predictions, labelled).first()
    log.info("sentiment classifier held-out accuracy %s (majority share %s, %s posts)",
             quality.accuracy, quality.majority_share, quality.held_out_posts)
    return predictions


def sentiment_classifier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the classifier next to the majority-label share."""
    lex = lexicon(spark, data_dir)
    labelled = _labelled(spark, data_dir).cache()
    model, labels = M.train_sentiment_classifier(labelled, lex)
    predictions = M.classify_titles(model, labels, labelled.select("post_id", "title"), lex)
    return M.held_out_accuracy(predictions, labelled)


def lexicon_weight_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity weights learned per term from human labels, beside the lexicon's."""
    return M.learn_lexicon_weights(_labelled(spark, data_dir), table(spark, data_dir, "sentiment_lexicon"))


def final_score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's final score predicted from its first sighting."""
    features = M.forecast_features(table(spark, data_dir, "submission_polls"),
                                   table(spark, data_dir, "channels"), lexicon(spark, data_dir)).cache()
    model = M.fit_score_forecast(features)
    return M.forecast_scores(model, features)


def forecast_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the final-score forecast against predicting no change."""
    return M.forecast_error(final_score_forecast(spark, data_dir))


def discussion_themes(spark: SparkSession, data_dir: str, themes: int = 10) -> DataFrame:
    """Themes learned from all post titles: per day and theme its share of the posts, how
    that compares with the week before, and the theme's most telling words."""
    posts = stored(_posts(spark, data_dir).select("title", "created"), work_path(spark, "discussion_themes"))
    model = fit_themes(posts, themes)
    if model is None:
        return spark.createDataFrame([], "day date, theme int, terms array<string>, posts double, share double, trend double")
    return (theme_shares(model, posts).join(F.broadcast(theme_terms(model)), "theme")
            .select("day", "theme", "terms", "posts", "share", "trend"))
