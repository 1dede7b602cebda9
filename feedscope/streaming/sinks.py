"""Sinks for streaming queries and how to read their final state.

Update-mode results are kept as an update log: each micro-batch's changed
rows are written under ``batch_id=<id>`` of a Parquet folder, replacing that
folder if the batch is retried, so a retry never doubles a batch.  A key's
final value is its row from the greatest batch id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def update_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that writes each batch's rows to its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(path, batch_id))
    return write


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Final state of an update log: each key's row from its greatest batch id."""
    log = spark.read.parquet(path)
    values = [c for c in (columns or log.columns) if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return (log.groupBy(*keys).agg(latest.alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]))


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; raise its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def start_update_log(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Run an aggregating stream in update mode into an update log at ``path``."""
    writer = (df.writeStream.outputMode("update").foreachBatch(update_log_writer(path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def start_files(df: DataFrame, path: str, checkpoint: str, mode: str = "append",
                available_now: bool = True, processing_time: str | None = None,
                fmt: str = "parquet") -> StreamingQuery:
    """Run a stream into a file sink; the sink's log makes each file land once."""
    writer = (df.writeStream.outputMode(mode).format(fmt).option("path", path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def start_complete_log(df: DataFrame, path: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run an aggregating stream in complete mode; each batch writes the whole result."""
    writer = (df.writeStream.outputMode("complete").foreachBatch(update_log_writer(path))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def latest_complete(spark: SparkSession, path: str) -> DataFrame:
    """The most recent complete result written by ``start_complete_log``."""
    log = spark.read.parquet(path)
    last = log.agg(F.max("batch_id")).collect()[0][0]
    return log.where(F.col("batch_id") == last).drop("batch_id")


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None = None):
    """Start streams inside this block with ``partitions`` state partitions.

    A stream fixes its number of state partitions when its checkpoint is first
    created, from ``spark.sql.shuffle.partitions``.  Where that is not set,
    each of the cluster's task slots gets one.  The session's setting is
    restored on exit.
    """
    key = "spark.sql.shuffle.partitions"
    partitions = partitions or int(spark.conf.getAll.get(key, spark.sparkContext.defaultParallelism))
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield partitions
    finally:
        spark.conf.set(key, previous)
