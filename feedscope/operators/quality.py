"""Validation and data-quality checks of landed submission records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.text import channel_key
from feedscope.functions.times import epoch_seconds
from feedscope.operators.joins import broadcast_if_small
from feedscope.operators.posts import distinct_sightings

# Rejection reasons, in the order they are tested.
VALIDATION_REASONS = ("unknown_channel", "missing_created")


def known_channels(channels: DataFrame) -> DataFrame:
    """Distinct canonical channel names of a channels table (a small dimension)."""
    return channels.select(channel_key(F.col("name")).alias("channel_key")).distinct()


def validate_submissions(sightings: DataFrame, channels: DataFrame,
                         columns: list[str] | None = None) -> DataFrame:
    """Each distinct sighting with its channel key and rejection reason (NULL when valid).

    A record is valid when its channel key is a known channel name and its
    creation time is present.  NULL title, score, author or upvote ratio do not
    make a record invalid.
    """
    names = broadcast_if_small(known_channels(channels).withColumn("_known", F.lit(True)))
    kept = None if columns is None else ["post_id", "channel", "created_utc", *columns]
    keyed = (distinct_sightings(sightings, kept)
             .withColumn("channel_key", channel_key(F.col("channel"))))
    joined = keyed.join(names, "channel_key", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_channel"))
              .when(F.col("created_utc").isNull(), F.lit("missing_created")))
    return joined.withColumn("reason", reason).drop("_known")


def split_submissions(sightings: DataFrame, channels: DataFrame, path: str) -> None:
    """Write each distinct record once under ``outcome=valid`` or
    ``outcome=quarantine`` (with its reason) of one Parquet folder."""
    checked = validate_submissions(sightings, channels)
    outcome = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    (checked.withColumn("outcome", outcome).drop("_known")
     .write.mode("overwrite").partitionBy("outcome").parquet(path))


def submission_quality_audit(sightings: DataFrame, channels: DataFrame,
                             late_after_minutes: float = 20.0) -> DataFrame:
    """Ten named data-quality counts over landed submission records.

    repeated_landing counts surplus copies; every other check counts distinct
    sighting records, and late_first_sighting counts one record per post whose
    first fetch came over ``late_after_minutes`` after creation.  Copies are
    counted in the same aggregation that removes them.
    """
    # Copies are identical, so grouping by the id and the checked columns counts them
    # with a hash aggregation.
    checked_columns = ["post_id", "channel", "title", "score", "upvote_ratio", "created_utc", "fetched_at"]
    landed = (sightings.groupBy("sighting_id", *checked_columns)
              .agg(F.count(F.lit(1)).alias("_copies")))
    names = broadcast_if_small(known_channels(channels).withColumn("_known", F.lit(True)))
    checked = (landed.withColumn("channel_key", channel_key(F.col("channel")))
               .join(names, "channel_key", "left"))
    created = F.col("created_utc")
    flags = {
        "null_title": F.col("title").isNull(),
        "null_score": F.col("score").isNull(),
        "null_created": created.isNull(),
        "null_upvote_ratio": F.col("upvote_ratio").isNull(),
        "negative_score": F.col("score") < 0,
        "noncanonical_channel": F.col("channel") != F.col("channel_key"),
        "unknown_channel": F.col("_known").isNull(),
        "created_after_fetch": created > epoch_seconds(F.col("fetched_at")),
    }
    # Records, then posts, then one row: every count in one pass over the records.
    per_post = (checked.groupBy("post_id")
                .agg(F.sum(F.col("_copies") - F.lit(1)).alias("repeated_landing"),
                     *[F.count(F.when(c, True)).alias(k) for k, c in flags.items()],
                     F.min("fetched_at").alias("first_seen"),
                     F.max(created).alias("created")))
    late = epoch_seconds(F.col("first_seen")) - F.col("created") > 60 * late_after_minutes
    names_in_order = ["repeated_landing", *flags, "late_first_sighting"]
    totals = per_post.agg(F.sum("repeated_landing").alias("repeated_landing"),
                          *[F.sum(k).alias(k) for k in flags],
                          F.count(F.when(late, True)).alias("late_first_sighting"))
    pairs = ", ".join(f"'{k}', CAST(coalesce({k}, 0) AS BIGINT)" for k in names_in_order)
    return totals.selectExpr(f"stack({len(names_in_order)}, {pairs}) AS (check, rows)")

