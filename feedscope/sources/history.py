"""The history store: post rows partitioned by UTC date, and incremental loads.

The store is Parquet partitioned by load and ``date``.  A write adds its rows
under its load id.  Writing a load again replaces that load only, so a rerun
leaves the store unchanged, and reads that filter on ``date`` list and
open only those partitions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators.history import with_parsed_time

HISTORY_STORE_COLUMNS = ["row_id", "text", "likes", "time", "date"]


def write_history_store(rows: DataFrame, path: str, load_id: str) -> None:
    """Add ``row_id, text, likes, time`` rows as one load, partitioned by the UTC date of time.

    ``load_id`` names the load.  Rows of other loads stay; writing a load again replaces it.
    Rows of one date go to one task, or to several where there are many.
    """
    (rows.withColumn("date", F.to_date("time"))
     .hint("rebalance", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("date").parquet(f"{path.rstrip('/')}/load={load_id}"))


def read_history_store(spark: SparkSession, path: str,
                       dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Read the store back, only the given dates when ``dates`` is set."""
    df = spark.read.parquet(path)
    if dates is not None:
        df = df.where(F.col("date").isin(list(dates)))
    return df.select(*HISTORY_STORE_COLUMNS)


# Incremental copy of the insert-only history table.

def _commits(path: str) -> str:
    return f"{path.rstrip('/')}/commits"


def _rows(path: str) -> str:
    return f"{path.rstrip('/')}/rows"


def loaded_high_water(spark: SparkSession, target_path: str) -> int | None:
    """The greatest row_id recorded as loaded into the downstream table, or None."""
    try:
        commits = spark.read.parquet(_commits(target_path))
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise
    return commits.agg(F.max("max_row_id")).collect()[0][0]


def load_new_history_rows(spark: SparkSession, source: DataFrame, target_path: str) -> int:
    """Copy source rows newer than the recorded high-water mark; return rows copied.

    Each run writes its rows to a folder named by its first row id and then
    records the new high-water mark.  A run stopped before recording is redone
    from the same mark and replaces its own folder, so no row is copied twice.
    Times are parsed leniently; rows with an invalid time keep a NULL time.
    """
    high = loaded_high_water(spark, target_path)
    start = 0 if high is None else high + 1
    new = source.where(F.col("row_id") >= start) if high is not None else source
    batch_path = f"{_rows(target_path)}/load_from={start}"
    with_parsed_time(new, keep_invalid=True).write.mode("overwrite").parquet(batch_path)
    written = spark.read.parquet(batch_path).agg(F.count(F.lit(1)).alias("n"),
                                                 F.max("row_id").alias("max_row_id")).collect()[0]
    if written.n:
        (spark.createDataFrame([(start, int(written.max_row_id), int(written.n))],
                               "first_row_id long, max_row_id long, rows long")
         .write.mode("overwrite").parquet(f"{_commits(target_path)}/load_from={start}"))
    return int(written.n)


def read_loaded_history(spark: SparkSession, target_path: str) -> DataFrame:
    """The downstream copy: row_id, text, likes, time."""
    return spark.read.parquet(_rows(target_path)).select("row_id", "text", "likes", "time")


# The history table in a relational database, through Spark's JDBC source.

def read_history_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                      lower_row_id: int, upper_row_id: int, num_partitions: int) -> DataFrame:
    """Read the history table in ``num_partitions`` parallel ranges of row_id.

    Filters on the result (for example the lookback on ``timestamp``) are sent
    to the database.
    """
    return spark.read.jdbc(url, table, column="row_id", lowerBound=lower_row_id,
                           upperBound=upper_row_id, numPartitions=num_partitions,
                           properties=properties)


def append_history_jdbc(posts: DataFrame, url: str, table: str, properties: dict[str, str],
                        batch_size: int = 10_000) -> None:
    """Append ``text, likes, timestamp`` rows, one connection per partition and
    ``batch_size`` rows per round trip.  Plain appends can repeat on a retried task."""
    (posts.select("text", "likes", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss").alias("timestamp"))
     .write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=properties))
