"""Jobs that write stores: the history store, incremental copies and ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators.history import hourly_metrics, with_parsed_time
from feedscope.plans.common import DEFAULT_AS_OF, lexicon, table
from feedscope.plans.jobs import run_hourly_report
from feedscope.session import stored, work_path
from feedscope.sources.history import (load_new_history_rows, read_history_store,
                                       read_loaded_history, write_history_store)
from feedscope.sources.tables import stream_table
from feedscope.sources.topic import read_topic_stream
from feedscope.functions.messages import decode_posts
from feedscope.schemas import TOPIC_ROW
from feedscope.streaming.ingest import StoppingBatch, arrival_counts, as_history_table, start_ingest, validated
from feedscope.streaming.ingest import read_history_store as read_ingested
from feedscope.streaming.live import WINDOW_KEY, live_window_metrics
from feedscope.streaming.repair import remove_posts
from feedscope.streaming.sinks import latest_per_key, run_available, start_update_log, state_partitions

TOPIC_NAME = "social_posts"


def history_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store cleaned history rows partitioned by date (twice: the rerun changes
    nothing) and read the store back."""
    path = work_path(spark, "history_store")
    cleaned = with_parsed_time(table(spark, data_dir, "post_history"))
    write_history_store(cleaned, path, "all")
    write_history_store(cleaned, path, "all")
    return read_history_store(spark, path)


def history_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the history table downstream incrementally; a second run finds nothing new."""
    target = work_path(spark, "history_copy")
    source = table(spark, data_dir, "post_history")
    load_new_history_rows(spark, source, target)
    load_new_history_rows(spark, source, target)
    return read_loaded_history(spark, target)


def _ingest_all(spark: SparkSession, data_dir: str, base: str) -> None:
    """Ingest all landed submissions into the stores under ``base``."""
    records = stream_table(spark, data_dir, "submission_polls")
    with state_partitions(spark):
        query = start_ingest(records, table(spark, data_dir, "channels"),
                             history_path=f"{base}/history", quarantine_path=f"{base}/quarantine",
                             topic_location=f"{base}/topic", topic=TOPIC_NAME,
                             checkpoint=f"{base}/checkpoint")
        run_available(query)


def submission_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed submissions through validation to the topic and the history table;
    return the history rows."""
    base = work_path(spark, "submission_ingest")
    _ingest_all(spark, data_dir, base)
    return read_ingested(spark, f"{base}/history")


def ingested_hourly_report(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Ingest all landed submissions, then write the hourly engagement report on
    what the ingest stored, and return it by hour."""
    history = as_history_table(submission_ingest(spark, data_dir))
    out = work_path(spark, "ingested_hourly_report")
    run_hourly_report(history, out, as_of)
    return spark.read.parquet(out).orderBy("hour")


def ingest_restart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the ingest when posts are on the topic but not yet in the history table,
    resume it from its checkpoint, and count per sink how often each valid sighting arrived."""
    base = work_path(spark, "ingest_restart_audit")
    channels = table(spark, data_dir, "channels")

    def ingest(**options) -> None:
        with state_partitions(spark):
            run_available(start_ingest(stream_table(spark, data_dir, "submission_polls"), channels, f"{base}/history",
                                       f"{base}/quarantine", f"{base}/topic", TOPIC_NAME, f"{base}/checkpoint", **options))

    try:
        ingest(sink=StoppingBatch)
    except StreamingQueryException as error:
        if "IngestStopped" not in str(error):
            raise
    ingest()
    valid = (validated(table(spark, data_dir, "submission_polls"), channels).where(F.col("reason").isNull())
             .select("sighting_id", "text", "likes", "timestamp").distinct())
    published = decode_posts(spark.read.schema(TOPIC_ROW).parquet(f"{base}/topic"))
    topic = arrival_counts(valid.drop("sighting_id"), published)
    history = arrival_counts(valid.select("sighting_id"), read_ingested(spark, f"{base}/history").select("sighting_id"))
    return topic.select(F.lit("topic").alias("sink"), "*").unionByName(history.select(F.lit("history").alias("sink"), "*"))


def live_report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed submissions, compute the live metrics from the topic and the hourly
    report from the history table, and compare the two per clock hour.

    Of the sliding windows, those that start every five minutes cover an hour
    without overlap.  Posts without a title count in the live metrics only.
    """
    base = work_path(spark, "live_report_reconciliation")
    _ingest_all(spark, data_dir, base)
    metrics = live_window_metrics(read_topic_stream(spark, f"{base}/topic"), lexicon(spark, data_dir))
    with state_partitions(spark):
        run_available(start_update_log(metrics, f"{base}/live", f"{base}/live_checkpoint"))
    live = (latest_per_key(spark, f"{base}/live", WINDOW_KEY).where(F.minute("window_start") % 5 == 0)
            .groupBy(F.date_trunc("hour", "window_start").alias("hour"))
            .agg(F.sum("post_count").alias("live_posts"), F.max("max_likes").alias("live_max_likes"),
                 F.min("min_likes").alias("live_min_likes")))
    history = with_parsed_time(as_history_table(read_ingested(spark, f"{base}/history")))
    untitled = history.groupBy(F.date_trunc("hour", "time").alias("hour")).agg(F.count_if(F.col("text").isNull()).alias("untitled"))
    report = hourly_metrics(history).join(untitled, "hour").select(
        "hour", F.col("post_count").alias("report_posts"), "untitled", F.col("max_likes").alias("report_max_likes"),
        F.col("min_likes").alias("report_min_likes"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    both = live.join(report, "hour", "full_outer").withColumns({c: zero(F.col(c)) for c in ("live_posts", "report_posts", "untitled")})
    agree = ((F.col("live_posts") == F.col("report_posts") + F.col("untitled"))
             & F.col("live_max_likes").eqNullSafe(F.col("report_max_likes"))
             & F.col("live_min_likes").eqNullSafe(F.col("report_min_likes")))
    return both.select("hour", "live_posts", "report_posts", "untitled", "live_max_likes", "report_max_likes",
                       "live_min_likes", "report_min_likes", agree.alias("agree"))


def deleted_post_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed submissions, then remove from the history table the posts whose
    author has deleted them; return the table's rows per day before and after.

    A post is deleted once a sighting shows its author as ``[deleted]``.
    """
    base = work_path(spark, "deleted_post_purge")
    _ingest_all(spark, data_dir, base)

    def rows_by_day(name: str) -> DataFrame:
        return read_ingested(spark, f"{base}/history").groupBy(F.to_date("timestamp").alias("day")).agg(F.count("*").alias(name))

    before = stored(rows_by_day("rows_before"), f"{base}/before")
    sightings = table(spark, data_dir, "submission_polls")
    ids = sightings.where(F.col("author") == "[deleted]").select("post_id").distinct()
    valid = validated(sightings, table(spark, data_dir, "channels")).where(F.col("reason").isNull())
    remove_posts(spark, f"{base}/history", valid.join(ids, "post_id", "left_semi"), f"{base}/kept")
    after = F.coalesce("rows_after", F.lit(0).cast("long"))
    return before.join(rows_by_day("rows_after"), "day", "left").select(
        "day", "rows_before", (F.col("rows_before") - after).alias("removed"), after.alias("rows_after"))
