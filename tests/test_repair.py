"""Repairs of the stored history, and delivery times, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedscope.functions.messages import encode_posts
from feedscope.session import work_path
from feedscope.sources.topic import file_topic_rows
from feedscope.streaming.delivery import delivery_report
from feedscope.streaming.ingest import read_history_store
from feedscope.streaming.repair import add_missing_posts, remove_posts

AT = dt.datetime(2026, 2, 10, 8)
HISTORY = "sighting_id long, channel string, text string, likes int, timestamp timestamp, fetch_date date, batch_id long"


def _history(spark, path, rows):
    (spark.createDataFrame([(i, "c", text, likes, at, day, batch) for i, (text, likes, at, day, batch) in enumerate(rows)], HISTORY)
     .write.partitionBy("fetch_date", "batch_id").parquet(path))


def _posts(spark, path):
    return sorted(((r.text, r.likes, r.timestamp) for r in read_history_store(spark, path).collect()), key=repr)


def test_missing_posts_are_added_once(spark):
    base, day = work_path(spark, "test_repair"), AT.date()
    stored = [("a", 1, AT), (None, 2, AT)]
    published = [*stored, ("a", 1, AT), ("a", 1, AT), ("A", 1, AT), (None, None, AT), (None, None, AT)]
    _history(spark, f"{base}/history", [(*p, day, 0) for p in stored])
    topic = file_topic_rows(encode_posts(spark.createDataFrame(published, "text string, likes int, timestamp timestamp")), "posts")
    damaged = topic.limit(1).withColumn("value", F.lit("{").cast("binary"))
    topic = topic.unionByName(damaged)
    found = add_missing_posts(spark, topic, f"{base}/history", f"{base}/first").collect()
    assert {(r.text, r.likes, r.missing) for r in found} == {("a", 1, 2), ("A", 1, 1), (None, None, 2)}
    assert _posts(spark, f"{base}/history") == sorted(published, key=repr)
    assert add_missing_posts(spark, topic, f"{base}/history", f"{base}/second").count() == 0
    assert _posts(spark, f"{base}/history") == sorted(published, key=repr)


def test_removed_posts_leave_the_rest_as_it_was(spark):
    base, day, later = work_path(spark, "test_purge"), AT.date(), AT + dt.timedelta(hours=1)
    _history(spark, f"{base}/history", [
        ("gone", 1, AT, day, 0), ("gone", 2, AT, day, 1), ("gone", 1, later, day, 1), (None, 1, AT, day, 1),
        ("gone", 3, AT, None, 1), ("stays", 1, AT, dt.date(2026, 2, 11), 0)])
    untouched = f"{base}/history/fetch_date=2026-02-11/batch_id=0"
    files = sorted(f.path for f in spark.read.format("binaryFile").load(untouched).select("path").collect())
    deleted = spark.createDataFrame([("gone", AT), ("gone", AT), (None, AT)], "text string, timestamp timestamp")
    expected = sorted([("gone", 1, later), (None, 1, AT), ("stays", 1, AT)], key=repr)
    for run in ("first", "second"):
        remove_posts(spark, f"{base}/history", deleted, f"{base}/{run}")
        assert _posts(spark, f"{base}/history") == expected
    assert sorted(f.path for f in spark.read.format("binaryFile").load(untouched).select("path").collect()) == files


def test_delivery_report_counts_each_sighting_once(spark):
    sightings = spark.createDataFrame([(1, " A ", AT), (1, " A ", AT), (2, "a", AT), (3, "b", AT)],
                                      "sighting_id long, channel string, fetched_at timestamp")
    delivered = spark.createDataFrame([(1, 30), (1, 30), (1, 90)], "sighting_id long, delay_seconds long")
    got = {r.channel: tuple(r)[2:] for r in delivery_report(sightings, delivered).collect()}
    assert got == {"a": (2, 1, 1, 30.0, 30), "b": (1, 0, 1, None, None)}
