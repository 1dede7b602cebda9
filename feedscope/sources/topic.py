"""The message topic as a source and a sink.

On a cluster the topic is Kafka (``fmt="kafka"``: the deployment must put the
Kafka connector for its Spark version on the classpath).  The same code runs on
a file-backed topic: a Parquet folder whose rows carry the Kafka source's
columns (topic, partition, offset, timestamp, timestamp_type, key, value).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators.joins import broadcast_if_small
from feedscope.schemas import TOPIC_ROW
from feedscope.session import use_utc
from feedscope.sources.tables import stream_files

KAFKA = "kafka"

# A topic has a bounded number of partitions; start offsets are resolved per
# partition and handed to the source as one small map.
MAX_TOPIC_PARTITIONS = 100_000


def read_topic_stream(spark: SparkSession, location: str, topic: str | None = None,
                      fmt: str = "parquet", starting_offsets: dict[int, int] | None = None,
                      max_files_per_trigger: int | None = None,
                      kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to the topic from its earliest offset (or ``starting_offsets``).

    For Kafka ``location`` is the bootstrap servers; otherwise it is the
    folder (or file) of the file-backed topic.
    """
    use_utc(spark)
    if fmt == KAFKA:
        if topic is None:
            raise ValueError("a Kafka topic name is required")
        start = "earliest"
        if starting_offsets is not None:
            start = json.dumps({topic: {str(p): int(o) for p, o in starting_offsets.items()}})
        reader = (spark.readStream.format(KAFKA)
                  .option("kafka.bootstrap.servers", location)
                  .option("subscribe", topic)
                  .option("startingOffsets", start))
        for key, value in (kafka_options or {}).items():
            reader = reader.option(key, value)
        return reader.load()
    stream = stream_files(spark, location, TOPIC_ROW, fmt=fmt,
                          max_files_per_trigger=max_files_per_trigger)
    return _from_offsets(stream, spark, starting_offsets)


def _from_offsets(df: DataFrame, spark: SparkSession,
                  starting_offsets: dict[int, int] | None) -> DataFrame:
    if starting_offsets is None:
        return df
    if len(starting_offsets) > MAX_TOPIC_PARTITIONS:
        raise ValueError("more topic partitions than a start-offset map can hold")
    starts = spark.createDataFrame(sorted(starting_offsets.items()), "partition int, start_offset long")
    return (df.join(F.broadcast(starts), "partition")
              .where(F.col("offset") >= F.col("start_offset")).drop("start_offset"))


def start_offsets_at(topic_rows: DataFrame, start_time) -> DataFrame:
    """Per partition, the first offset whose send time is at or after ``start_time``.

    Send times never fall as offsets rise within a partition, so every later
    offset is at or after ``start_time`` too.  A partition without such a
    message starts at its end: nothing of it is read again.
    """
    late = F.when(F.col("timestamp") >= F.lit(start_time), F.col("offset"))
    return topic_rows.groupBy("partition").agg(
        F.coalesce(F.min(late), F.max("offset") + 1).alias("start_offset"))


def replay_from(topic_rows: DataFrame, start_time) -> DataFrame:
    """Topic rows from each partition's start offset for ``start_time`` to the end."""
    starts = start_offsets_at(topic_rows, start_time)
    # One row per topic partition: broadcast once its size is checked.
    return (topic_rows.join(broadcast_if_small(starts, MAX_TOPIC_PARTITIONS), "partition")
            .where(F.col("offset") >= F.col("start_offset")).drop("start_offset"))


def resolve_start_offsets(topic_rows: DataFrame, start_time) -> dict[int, int]:
    """Start offsets per partition as a map, for a source's starting-offsets option."""
    rows = start_offsets_at(topic_rows, start_time).limit(MAX_TOPIC_PARTITIONS + 1).collect()
    if len(rows) > MAX_TOPIC_PARTITIONS:
        raise ValueError("more topic partitions than a start-offset map can hold")
    return {int(r.partition): int(r.start_offset) for r in rows}


def write_topic(df: DataFrame, location: str, topic: str, fmt: str = "parquet",
                kafka_options: dict[str, str] | None = None) -> None:
    """Publish ``key, value`` rows (batch) to the topic.

    Kafka assigns partitions and offsets.  The file-backed topic appends a
    Parquet batch whose rows carry the topic name and the write time; its
    offsets are not assigned.
    """
    if fmt == KAFKA:
        writer = (df.select("key", "value").write.format(KAFKA)
                  .option("kafka.bootstrap.servers", location).option("topic", topic))
        for key, value in (kafka_options or {}).items():
            writer = writer.option(key, value)
        writer.save()
        return
    (file_topic_rows(df, topic).write.mode("append").format(fmt).save(location))


def file_topic_rows(df: DataFrame, topic: str) -> DataFrame:
    """``key, value`` rows shaped as file-backed topic rows."""
    return df.select(F.lit(topic).alias("topic"),
                     F.lit(None).cast("int").alias("partition"),
                     F.lit(None).cast("long").alias("offset"),
                     F.current_timestamp().alias("timestamp"),
                     F.lit(0).alias("timestamp_type"),
                     F.col("key").cast("binary").alias("key"),
                     F.col("value").cast("binary").alias("value"))
