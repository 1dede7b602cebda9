"""Learned analyses: held-out quality of the label classifier, forecast
against predicting no change, learned lexicon weights."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedscope.plans import models
from tests.conftest import data_dir


def test_classifier_beats_the_majority_label_on_held_out_posts(spark):
    quality = models.sentiment_classifier_quality(spark, data_dir("sf0.1")).first()
    assert quality.held_out_posts >= 200
    assert quality.accuracy >= 0.55
    assert quality.accuracy >= quality.majority_share + 0.08


def test_classifier_labels_every_titled_post_by_title(spark, sf001):
    predicted = models.sentiment_classifier(spark, sf001)
    assert {r.predicted for r in predicted.select("predicted").distinct().collect()} <= {
        "positive", "neutral", "negative"}
    from feedscope.operators.posts import post_catalog
    from feedscope.sources.tables import read_table
    posts = post_catalog(read_table(spark, sf001, "submission_polls")).where("title IS NOT NULL")
    joined = posts.join(predicted, "post_id")
    assert joined.count() == posts.count() == predicted.count()
    per_title = joined.groupBy("title").agg(F.countDistinct("predicted").alias("n"))
    assert per_title.where("n > 1").count() == 0


def test_forecast_beats_no_change(spark):
    error = models.forecast_quality(spark, data_dir("sf0.1")).first()
    assert error.mae < error.no_change_mae
    assert error.log_rmse < error.no_change_log_rmse
    assert error.growth_correlation > 0


def test_learned_weights_agree_in_sign_with_strong_lexicon_terms(spark):
    learned = models.lexicon_weight_learning(spark, data_dir("sf0.1"))
    strong = learned.where("kind = 'polarity' AND abs(current_weight) >= 60 AND posts >= 20").collect()
    assert strong
    agree = sum(1 for r in strong if (r.learned_weight > 0) == (r.current_weight > 0))
    assert agree >= 0.8 * len(strong)
