"""Ingest of landed submission records: validate, normalise, publish and store.

Each micro-batch fans out to three sinks through ``foreachBatch``:

* the topic, one keyless JSON message per valid sighting (at least once: a
  retried batch republishes);
* the history table, one folder per fetch date and batch id, replaced when a
  batch is retried, so every valid sighting is stored exactly once;
* the quarantine, with the reason each rejected record failed.

A record that landed before is dropped, however late its copy arrives: each
batch looks up its sighting ids among those stored for the same fetch dates.
Copies carry the same fetch time, so no other date is listed or read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedscope.functions.messages import encode_posts
from feedscope.functions.text import channel_key
from feedscope.functions.times import STORED_TIME_FORMAT, epoch_to_timestamp
from feedscope.operators.joins import broadcast_if_small
from feedscope.operators.quality import known_channels
from feedscope.sources.topic import write_topic

INGESTED_COLUMNS = ["sighting_id", "channel", "text", "likes", "timestamp"]


def validated(records: DataFrame, channels: DataFrame) -> DataFrame:
    """Records with channel key, normalised post fields and rejection reason."""
    names = known_channels(channels).withColumn("_known", F.lit(True))
    keyed = records.withColumn("channel_key", channel_key(F.col("channel")))
    joined = keyed.join(broadcast_if_small(names), "channel_key", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_channel"))
              .when(F.col("created_utc").isNull(), F.lit("missing_created")))
    return joined.select(
        "sighting_id", "post_id", "channel_key", F.to_date("fetched_at").alias("fetch_date"),
        F.col("channel_key").alias("channel"),
        F.col("title").alias("text"), F.col("score").alias("likes"),
        epoch_to_timestamp(F.col("created_utc")).alias("timestamp"),
        reason.alias("reason"))


def stored_ids(spark: SparkSession, path: str, batch_id: int, dates: list[dt.date]) -> DataFrame | None:
    """Sighting ids that other batches stored for these fetch dates; None before the first write.

    Only the folders of these dates are listed.
    """
    folders = ",".join(str(d or "__HIVE_DEFAULT_PARTITION__") for d in dates)
    try:
        stored = (spark.read.schema("sighting_id long, fetch_date date, batch_id long").option("basePath", path)
                  .parquet(f"{path}/fetch_date={{{folders}}}"))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return stored.where(F.col("batch_id") != batch_id).select("sighting_id")


class IngestBatch:
    """The ``foreachBatch`` body of the ingest job."""

    def __init__(self, history_path: str, quarantine_path: str, topic_location: str,
                 topic: str, topic_format: str = "parquet"):
        self.history_path = history_path
        self.quarantine_path = quarantine_path
        self.topic_location = topic_location
        self.topic = topic
        self.topic_format = topic_format

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.distinct().persist()
        new = batch
        try:
            dates = [r[0] for r in batch.select("fetch_date").distinct().collect()]
            for path in (self.history_path, self.quarantine_path):
                known = stored_ids(batch.sparkSession, path, batch_id, dates)
                if known is not None:
                    new = new.join(known, "sighting_id", "left_anti")
            valid = new.where(F.col("reason").isNull()).select(*INGESTED_COLUMNS, "fetch_date")
            write_topic(encode_posts(valid), self.topic_location, self.topic, self.topic_format)
            self.published(batch_id)
            self._store(valid, self.history_path, batch_id)
            self._store(new.where(F.col("reason").isNotNull())
                        .select("sighting_id", "post_id", "channel_key", "reason", "fetch_date"),
                        self.quarantine_path, batch_id)
        finally:
            batch.unpersist()

    @staticmethod
    def _store(rows: DataFrame, path: str, batch_id: int) -> None:
        """Write a batch's own folders, replacing what a stopped attempt left there."""
        (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("fetch_date", "batch_id").parquet(path))

    def published(self, batch_id: int) -> None:
        """Called between the topic and the history table; a drill can stop the job here."""


def start_ingest(records: DataFrame, channels: DataFrame, history_path: str,
                 quarantine_path: str, topic_location: str, topic: str, checkpoint: str,
                 topic_format: str = "parquet", available_now: bool = True,
                 processing_time: str = "1 minute", sink: type[IngestBatch] = IngestBatch) -> StreamingQuery:
    """Start the ingest stream over landed ``records`` (a streaming DataFrame)."""
    stream = validated(records, channels)
    writer = (stream.writeStream
              .foreachBatch(sink(history_path, quarantine_path, topic_location, topic,
                                        topic_format))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def read_history_store(spark: SparkSession, history_path: str) -> DataFrame:
    """The ingested history rows (all committed batches)."""
    schema = "sighting_id long, channel string, text string, likes int, timestamp timestamp"
    return spark.read.schema(schema).parquet(history_path).select(*INGESTED_COLUMNS)


def as_history_table(ingested: DataFrame) -> DataFrame:
    """Ingested rows with the columns of the history table, which the reports read."""
    return ingested.select(F.col("sighting_id").alias("row_id"), "text", "likes",
                           F.date_format("timestamp", STORED_TIME_FORMAT).alias("timestamp"))


class IngestStopped(Exception):
    """Raised by a drill that stops the ingest between its two writes."""


class StoppingBatch(IngestBatch):
    """An ingest that stops once posts are on the topic but not in the history table."""

    def published(self, batch_id: int) -> None:
        raise IngestStopped(f"stopped in batch {batch_id}, between topic and history")


def arrival_counts(expected: DataFrame, arrived: DataFrame) -> DataFrame:
    """``valid, missing, once, repeated``: how often the rows of ``expected`` arrived.

    Both have the same columns.  Equal rows count one by one: two expected and
    two arrived are two that arrived once.  Arrivals of equal rows are taken as
    spread evenly among them.
    """
    sides = expected.withColumn("_due", F.lit(1)).unionByName(arrived.withColumn("_due", F.lit(0)))
    due, came = F.sum("_due"), F.sum(1 - F.col("_due"))
    groups = sides.groupBy(*expected.columns).agg(due.alias("due"), came.alias("came")).where("due > 0")
    missing = F.greatest(F.col("due") - F.col("came"), F.lit(0))
    repeated = F.least(F.col("due"), F.greatest(F.col("came") - F.col("due"), F.lit(0)))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    return groups.agg(total("due").alias("valid"), total(missing).alias("missing"),
                      total(F.col("due") - missing - repeated).alias("once"), total(repeated).alias("repeated"))
