"""Streaming analyses over the topic and the landed submissions.

Each function runs its stream over everything available (``availableNow``)
into sinks under a fresh folder of the shared checkpoint root, then returns the
sink's final state as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.messages import decode_posts, encode_posts
from feedscope.functions.text import channel_key
from feedscope.operators.posts import normalize_posts
from feedscope.plans.common import lexicon, table
from feedscope.session import work_path
from feedscope.sources.tables import stream_table, table_path
from feedscope.sources.topic import read_topic_stream, write_topic
from feedscope.streaming import live
from feedscope.streaming.newest import read_newest, start_newest_posts
from feedscope.streaming.sinks import (latest_complete, latest_per_key, run_available,
                                       start_complete_log, start_files, start_update_log,
                                       state_partitions)

TOPIC_NAME = "social_posts"


def _topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic_stream(spark, table_path(data_dir, "topic_messages"))


def _update_log(spark: SparkSession, stream: DataFrame, name: str, keys: list[str]) -> DataFrame:
    base = work_path(spark, name)
    with state_partitions(spark):
        run_available(start_update_log(stream, f"{base}/updates", f"{base}/checkpoint"))
    return latest_per_key(spark, f"{base}/updates", keys)


def _appended(spark: SparkSession, stream: DataFrame, name: str, mode: str = "append") -> DataFrame:
    base = work_path(spark, name)
    with state_partitions(spark):
        run_available(start_files(stream, f"{base}/out", f"{base}/checkpoint", mode=mode))
    return spark.read.parquet(f"{base}/out")


def live_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live 5-minute sliding windows on the topic; each window's last update."""
    stream = live.live_window_metrics(_topic_stream(spark, data_dir), lexicon(spark, data_dir))
    return _update_log(spark, stream, "live_window_metrics", live.WINDOW_KEY)


def window_metrics_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed sliding windows of the live metrics, each written once in append mode."""
    stream = live.live_window_metrics(_topic_stream(spark, data_dir), lexicon(spark, data_dir))
    return _appended(spark, stream, "window_metrics_append")


def sliding_metrics_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live sliding windows per channel carried in the message body."""
    stream = live.live_window_metrics(_topic_stream(spark, data_dir), lexicon(spark, data_dir),
                                      by_channel=True)
    return _update_log(spark, stream, "sliding_metrics_by_channel", ["channel", "window_start"])


def stream_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly likes report on tumbling hours, appended once each hour closes."""
    stream = live.hourly_report_stream(_topic_stream(spark, data_dir))
    return _appended(spark, stream, "stream_hourly_report")


def stream_distinct_posts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live hourly message count and estimated distinct posts."""
    stream = live.distinct_posts_hourly(_topic_stream(spark, data_dir))
    return _update_log(spark, stream, "stream_distinct_posts_hourly", live.HOUR_KEY)


def stream_channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session windows of channel activity that close after 30 quiet minutes.

    Complete mode reports every session, open ones included, once the input
    is exhausted; a long-running job would use append mode to emit sessions
    as the watermark closes them.
    """
    stream = live.channel_sessions(_topic_stream(spark, data_dir))
    base = work_path(spark, "stream_channel_sessions")
    with state_partitions(spark):
        run_available(start_complete_log(stream, f"{base}/results", f"{base}/checkpoint"))
    return latest_complete(spark, f"{base}/results")


def channel_sliding_sessions_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of channel activity, each appended once the watermark has closed it.

    The stream is stopped and started again from its checkpoint, as a deployment
    would be; sessions still open stay in its state.
    """
    base = work_path(spark, "channel_sliding_sessions_append")
    for _ in range(2):
        with state_partitions(spark):
            run_available(start_files(live.channel_sessions(_topic_stream(spark, data_dir)), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out")


def stream_dedup_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sighting stream reduced to one row per post within a 1-hour watermark."""
    sightings = stream_table(spark, data_dir, "submission_polls")
    deduped = (sightings.withWatermark("fetched_at", "1 hour")
               .dropDuplicatesWithinWatermark(["post_id"])
               .select("post_id", channel_key(F.col("channel")).alias("channel"), "title",
                       "score", "fetched_at"))
    return _appended(spark, deduped, "stream_dedup_sightings")


def stream_newest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's newest ten posts, refreshed after every micro-batch of sightings."""
    base = work_path(spark, "stream_newest_posts")
    sightings = stream_table(spark, data_dir, "submission_polls")
    with state_partitions(spark):
        run_available(start_newest_posts(sightings, f"{base}/newest", f"{base}/checkpoint"))
    return read_newest(spark, f"{base}/newest")


def scored_messages_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded topic messages with sentiment, appended exactly once to a table."""
    scored = live.scored_posts(_topic_stream(spark, data_dir), lexicon(spark, data_dir),
                               keep=("partition", "offset"))
    return _appended(spark, scored, "scored_messages_sink")


def topic_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish normalised posts to a topic, read it back as a stream and decode it."""
    base = work_path(spark, "topic_roundtrip")
    posts = normalize_posts(table(spark, data_dir, "submission_polls"))
    write_topic(encode_posts(posts), f"{base}/topic", TOPIC_NAME)
    decoded = decode_posts(read_topic_stream(spark, f"{base}/topic"))
    return _appended(spark, decoded, "topic_roundtrip_read")
