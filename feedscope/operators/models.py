"""Models fitted on Spark: the title sentiment classifier, lexicon weight
learning from human labels, and the final-score forecast.

Features are built with Spark SQL functions and fitted with Spark ML, so
training and scoring run as distributed jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.sentiment import Lexicon, sentiment
from feedscope.functions.text import channel_key, tokens
from feedscope.functions.times import epoch_to_timestamp, minutes_between


def held_out(post_id) -> F.Column:
    """Posts kept out of training to measure accuracy: post_id % 5 == 0."""
    return (post_id % F.lit(5)) == 0


def _title_features(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    return (df.withColumn("_tokens", F.coalesce(tokens(F.col("title")), F.array().cast("array<string>")))
            .withColumn("_sentiment", F.coalesce(sentiment(lexicon, "title"), F.lit(0.0)).cast("double"))
            .withColumn("_positive", (F.col("_sentiment") > 0).cast("double"))
            .withColumn("_negative", (F.col("_sentiment") < 0).cast("double")))


def sentiment_classifier_pipeline(num_features: int = 1 << 16, reg: float = 0.02) -> Pipeline:
    """Hashed title tokens plus the lexicon score, into multinomial logistic regression."""
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)
    assembled = VectorAssembler(inputCols=["_tf", "_sentiment", "_positive", "_negative"],
                                outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", family="multinomial",
                            regParam=reg, elasticNetParam=0.0, maxIter=50, tol=1e-5)
    return Pipeline(stages=[tf, assembled, lr])


def train_sentiment_classifier(labelled: DataFrame, lexicon: Lexicon):
    """Fit on labelled titles outside the held-out split; returns (model, labels)."""
    train = _title_features(labelled.where(~held_out(F.col("post_id"))), lexicon).cache()
    indexer = StringIndexer(inputCol="label", outputCol="_label", stringOrderType="alphabetAsc",
                            handleInvalid="skip").fit(train)
    model = sentiment_classifier_pipeline().fit(indexer.transform(train))
    return model, indexer.labels


def classify_titles(model, labels, posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``post_id, predicted`` for every post; equal titles get equal predictions."""
    featured = _title_features(posts, lexicon)
    scored = model.transform(featured)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_label.transform(scored).select("post_id", "predicted")


def held_out_accuracy(predictions: DataFrame, labelled: DataFrame) -> DataFrame:
    """Accuracy on the held-out split, next to the majority-label baseline."""
    test = labelled.where(held_out(F.col("post_id"))).join(predictions, "post_id")
    # The most common training label (one of a handful of label values).
    major = (labelled.where(~held_out(F.col("post_id"))).groupBy("label").count()
             .orderBy(F.col("count").desc(), F.col("label")).first())
    major_label = major.label if major else None
    return test.agg(F.count(F.lit(1)).alias("held_out_posts"),
                    F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"),
                    F.avg((F.col("label") == F.lit(major_label)).cast("double")).alias("majority_share"))


def learn_lexicon_weights(labelled: DataFrame, lexicon_df: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Per term of labelled titles: a polarity weight in hundredths from the
    smoothed log-odds of positive against negative labels of posts containing it.

    ``learned_weight = round(100 * tanh(log_odds / 2))``; terms already in the
    lexicon keep their kind and current weight beside the learned one.  Every
    term of the titles and of the lexicon has a row; ``posts`` tells how much a
    weight rests on.
    """
    per_post = (labelled.where(F.col("title").isNotNull())
                .select("post_id", "label", F.explode(F.array_distinct(tokens(F.col("title")))).alias("term")))
    counts = (per_post.groupBy("term")
              .agg(F.count(F.lit(1)).alias("posts"),
                   F.count(F.when(F.col("label") == "positive", True)).alias("positive_posts"),
                   F.count(F.when(F.col("label") == "negative", True)).alias("negative_posts"),
                   F.count(F.when(F.col("label") == "neutral", True)).alias("neutral_posts")))
    log_odds = (F.log(F.col("positive_posts") + F.lit(smoothing))
                - F.log(F.col("negative_posts") + F.lit(smoothing)))
    learned = F.round(F.lit(100.0) * F.tanh(log_odds / F.lit(2.0))).cast("int")
    lex = lexicon_df.select(F.lower("term").alias("term"), "kind", F.col("weight").alias("current_weight"))
    joined = counts.join(lex, "term", "full_outer")
    return (joined.select("term", F.coalesce("kind", F.lit("candidate")).alias("kind"), "current_weight",
                    F.when(F.col("posts").isNotNull(), learned).alias("learned_weight"),
                    F.coalesce("posts", F.lit(0)).alias("posts"),
                    F.coalesce("positive_posts", F.lit(0)).alias("positive_posts"),
                    F.coalesce("negative_posts", F.lit(0)).alias("negative_posts"),
                    F.coalesce("neutral_posts", F.lit(0)).alias("neutral_posts")))


FORECAST_FEATURES = ["first_score", "age_minutes", "first_comments", "first_ratio",
                     "created_hour", "title_sentiment", "title_words", "log_subscribers"]


def forecast_features(sightings: DataFrame, channels: DataFrame, lexicon: Lexicon) -> DataFrame:
    """One row per post: features of its first sighting with a score, and its final score."""
    scored = F.when(F.col("score").isNotNull(), F.struct("fetched_at", "sighting_id"))
    first = F.min_by(F.struct("score", "num_comments", "upvote_ratio", "fetched_at"), scored)
    per_post = (sightings.groupBy("post_id")
                .agg(F.max(channel_key(F.col("channel"))).alias("channel"), F.max("title").alias("title"),
                     F.max(epoch_to_timestamp(F.col("created_utc"))).alias("created"),
                     first.alias("_first"), F.max_by("score", scored).alias("final_score")))
    subs = channels.select(channel_key(F.col("name")).alias("channel"), "subscribers")
    df = per_post.join(subs, "channel", "left")
    return df.select(
        "post_id", "channel", "final_score",
        F.col("_first.score").cast("double").alias("first_score"),
        F.coalesce(minutes_between(F.col("_first.fetched_at"), F.col("created")), F.lit(0.0)).alias("age_minutes"),
        F.coalesce(F.col("_first.num_comments"), F.lit(0)).cast("double").alias("first_comments"),
        F.coalesce(F.col("_first.upvote_ratio"), F.lit(0.5)).alias("first_ratio"),
        F.coalesce(F.hour("created"), F.lit(12)).cast("double").alias("created_hour"),
        F.coalesce(sentiment(lexicon, "title"), F.lit(0.0)).cast("double").alias("title_sentiment"),
        F.coalesce(F.size(tokens(F.col("title"))), F.lit(0)).cast("double").alias("title_words"),
        F.log1p(F.coalesce(F.col("subscribers"), F.lit(0)).cast("double")).alias("log_subscribers"))


def _signed_log(x) -> F.Column:
    return F.signum(x) * F.log1p(F.abs(x))


def _signed_exp(x) -> F.Column:
    return F.signum(x) * F.expm1(F.abs(x))


def fit_score_forecast(features: DataFrame, max_iter: int = 30, max_depth: int = 4):
    """Gradient-boosted trees on the growth from the first score, on a signed
    log scale (scores span orders of magnitude), trained outside the held-out
    split.  Absolute error is fitted: its best answer, the median, is the same
    on the log scale and on that of the scores."""
    train = (features.where(~held_out(F.col("post_id")) & F.col("final_score").isNotNull()
                            & F.col("first_score").isNotNull())
             .withColumn("_target", _signed_log(F.col("final_score")) - _signed_log(F.col("first_score"))))
    assembler = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="_features", handleInvalid="keep")
    gbt = GBTRegressor(featuresCol="_features", labelCol="_target", maxIter=max_iter,
                       maxDepth=max_depth, lossType="absolute", seed=7)
    return Pipeline(stages=[assembler, gbt]).fit(train.cache())


def forecast_scores(model, features: DataFrame) -> DataFrame:
    """Predicted final score for every post that ever had a score."""
    scored = model.transform(features.where(F.col("first_score").isNotNull()))
    predicted = _signed_exp(_signed_log(F.col("first_score")) + F.col("prediction"))
    return scored.select("post_id", "channel", F.col("first_score").cast("int").alias("first_score"),
                         predicted.alias("predicted_final_score"), "final_score",
                         held_out(F.col("post_id")).alias("held_out"))


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """Held-out errors of the forecast against predicting no change: mean
    absolute error, root mean squared error on the signed log scale, and the
    correlation of predicted with actual growth."""
    test = forecasts.where(F.col("held_out") & F.col("final_score").isNotNull())
    actual = _signed_log(F.col("final_score"))
    predicted = _signed_log(F.col("predicted_final_score"))
    first = _signed_log(F.col("first_score"))
    return test.agg(
        F.count(F.lit(1)).alias("held_out_posts"),
        F.avg(F.abs(F.col("predicted_final_score") - F.col("final_score"))).alias("mae"),
        F.avg(F.abs(F.col("first_score") - F.col("final_score"))).alias("no_change_mae"),
        F.sqrt(F.avg(F.pow(predicted - actual, 2))).alias("log_rmse"),
        F.sqrt(F.avg(F.pow(first - actual, 2))).alias("no_change_log_rmse"),
        F.corr(predicted - first, actual - first).alias("growth_correlation"))

