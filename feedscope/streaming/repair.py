"""Put the stored history right after the fact: add posts that an outage kept
out of it, and take out posts that their authors have deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.messages import decode_posts
from feedscope.session import stored
from feedscope.streaming.ingest import INGESTED_COLUMNS, read_history_store

POST_COLUMNS = ["text", "likes", "timestamp"]
_PARTITIONS = ["fetch_date", "batch_id"]
_STORED = "sighting_id long, channel string, text string, likes int, timestamp timestamp, fetch_date date, batch_id long"


def missing_posts(published: DataFrame, history: DataFrame) -> DataFrame:
    """``text, likes, timestamp, missing``: posts published more often than stored, and how many more times.

    Posts are equal if all three values are; NULL equals NULL.
    """
    both = (published.select(*POST_COLUMNS, F.lit(1).alias("n"))
            .unionByName(history.select(*POST_COLUMNS, F.lit(-1).alias("n"))))
    return both.groupBy(*POST_COLUMNS).agg(F.sum("n").alias("missing")).where("missing > 0")


def add_missing_posts(spark: SparkSession, topic_rows: DataFrame, history_path: str, work: str) -> DataFrame:
    """Append to the history what only the topic holds, and return it as ``missing_posts`` does.

    Messages without a valid time are no posts.  What is missing follows from
    the two stores alone, so a second run adds nothing, and one after a stop adds
    the rest.  Messages carry no sighting id, so the added rows have none, nor a
    channel.  A message that was published twice counts as two posts.
    ``work`` is a new folder for the list of missing posts.
    """
    published = decode_posts(topic_rows).where(F.col("timestamp").isNotNull())
    found = stored(missing_posts(published, read_history_store(spark, history_path)), work)
    copies = found.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "missing")))
    (copies.select(F.lit(None).cast("long").alias("sighting_id"), F.lit(None).cast("string").alias("channel"), *POST_COLUMNS,
                   F.lit(None).cast("date").alias("fetch_date"), F.lit(-1).cast("long").alias("batch_id"))
     .write.mode("append").partitionBy(*_PARTITIONS).parquet(history_path))
    return found


def remove_posts(spark: SparkSession, history_path: str, deleted: DataFrame, work: str) -> None:
    """Remove stored rows whose ``text`` and ``timestamp`` are those of a row of ``deleted``.

    Rows without a text stay.  Only partitions that hold such rows are written
    again; their other rows are kept in ``work``, a new folder, until then, and the
    removed ones are copied nowhere.  Don't run it beside an ingest into the same table.
    """
    rows = spark.read.schema(_STORED).parquet(history_path)
    gone = deleted.select("text", "timestamp").where(F.col("text").isNotNull()).distinct()
    # One row per folder of the table.
    touched = rows.join(gone, ["text", "timestamp"], "left_semi").select(*_PARTITIONS).distinct().collect()
    if not touched:
        return
    folders = {(r.fetch_date, r.batch_id): f"{history_path}/fetch_date={r.fetch_date or '__HIVE_DEFAULT_PARTITION__'}"
               f"/batch_id={r.batch_id}" for r in touched}
    affected = spark.read.schema(_STORED).option("basePath", history_path).parquet(*folders.values())
    kept = stored(affected.join(gone, ["text", "timestamp"], "left_anti").select(*INGESTED_COLUMNS, *_PARTITIONS), work)
    filled = {tuple(r) for r in kept.select(*_PARTITIONS).distinct().collect()}
    kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*_PARTITIONS).parquet(history_path)
    for key in folders.keys() - filled:
        # Nothing is left of this folder, so the write above passed it over.
        kept.select(*INGESTED_COLUMNS).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folders[key])
