"""Keep each channel's newest posts up to date from the stream of sightings.

After every micro-batch the stored table is replaced by a new version (one
folder per batch id).  Ranking is by creation time, which never changes, so a
post that has fallen out of a channel's newest ``n`` can never return: the
state is the current top ``n`` per channel plus the batch, never all posts.
Posts seen only without a creation time stay beside them without a rank, as
another sighting may bring the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedscope.functions.text import channel_key
from feedscope.functions.times import epoch_to_timestamp
from feedscope.operators.ranking import top_n_per_group

NEWEST_COLUMNS = ["channel", "rank", "post_id", "text", "likes", "timestamp"]


def _candidates(sightings: DataFrame) -> DataFrame:
    latest = F.struct("fetched_at", "sighting_id", F.col("title").alias("text"),
                      F.col("score").alias("likes"))
    return (sightings.groupBy(channel_key(F.col("channel")).alias("channel"), "post_id")
            .agg(F.max(epoch_to_timestamp(F.col("created_utc"))).alias("timestamp"),
                 F.max_by(latest, F.struct("fetched_at", "sighting_id")).alias("latest")))


def refresh_newest(previous: DataFrame | None, batch: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` per channel after merging a batch of sightings into ``previous``."""
    cand = _candidates(batch)
    if previous is not None:
        cand = cand.unionByName(previous.select("channel", "post_id", "timestamp", "latest"))
    merged = (cand.groupBy("channel", "post_id")
              .agg(F.max("timestamp").alias("timestamp"),
                   F.max_by("latest", F.struct(F.col("latest.fetched_at"), F.col("latest.sighting_id")))
                   .alias("latest")))
    ranked = top_n_per_group(merged.where(F.col("timestamp").isNotNull()), ["channel"],
                             [F.col("timestamp").desc(), F.col("post_id").desc()], n)
    return ranked.unionByName(merged.where(F.col("timestamp").isNull()), allowMissingColumns=True)


def _latest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    try:
        stored = spark.read.parquet(path)
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise
    if before is not None:
        stored = stored.where(F.col("version") < before)
    top = stored.agg(F.max("version")).collect()[0][0]
    if top is None:
        return None
    return stored.where(F.col("version") == top).drop("version")


class NewestPostsBatch:
    """The ``foreachBatch`` body: merge the batch and store a new version."""

    def __init__(self, path: str, n: int = 10):
        self.path = path
        self.n = n

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = _latest_version(spark, self.path, before=batch_id)
        refreshed = refresh_newest(previous, batch, self.n)
        refreshed.write.mode("overwrite").parquet(f"{self.path}/version={batch_id}")


def start_newest_posts(sightings: DataFrame, path: str, checkpoint: str, n: int = 10,
                       available_now: bool = True,
                       processing_time: str = "1 minute") -> StreamingQuery:
    writer = (sightings.writeStream.foreachBatch(NewestPostsBatch(path, n))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The stored newest-posts table (its latest version)."""
    latest = _latest_version(spark, path)
    if latest is None:
        raise FileNotFoundError(path)
    return latest.where(F.col("rank").isNotNull()).select("channel", F.col("rank").cast("int").alias("rank"), "post_id",
                         F.col("latest.text").alias("text"), F.col("latest.likes").alias("likes"),
                         "timestamp")
