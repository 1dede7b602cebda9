"""Streaming behaviour: window updates per micro-batch, late data, append mode, restarts."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import time

from feedscope.functions.sentiment import Lexicon
from feedscope.streaming.newest import refresh_newest

EMPTY = Lexicon()
D = dt.datetime(2024, 1, 1)

# Event times (and likes) of four micro-batches of 2024-01-01, made up for the test.
BATCHES = [
    [("12:00:30", 10), ("12:01:00", 20)],
    [("12:20:00", 5)],
    [("12:20:00", 7)],
    [("12:02:00", 99), ("12:07:30", 1), ("12:15:00", 3)],
]


def _write_batch(spark, folder, index, rows):
    values = [bytearray(json.dumps({"text": "t", "likes": likes, "timestamp": f"2024-01-01 {t}"}).encode())
              for t, likes in rows]
    df = spark.createDataFrame([(v,) for v in values], "value binary").selectExpr(
        "'social_posts' AS topic", "0 AS partition", "CAST(NULL AS long) AS offset",
        "current_timestamp() AS timestamp", "0 AS timestamp_type", "CAST(NULL AS binary) AS key", "value")
    df.coalesce(1).write.parquet(f"{folder}/b{index:03d}")
    stamp = time.time() - 1000 + index
    for path in glob.glob(f"{folder}/b{index:03d}/*.parquet"):
        os.utime(path, (stamp, stamp))


def _at(hhmm):
    h, m = map(int, hhmm.split(":"))
    return D.replace(hour=h, minute=m)


def test_newest_posts_wait_for_a_creation_time(spark):
    # One post made up for the test; its later sighting arrives first and has no creation time.
    schema = ("sighting_id long, post_id long, channel string, title string, score int, created_utc double, "
              "fetched_at timestamp")
    later = spark.createDataFrame([(2, 1, "a", "t", 50, None, D.replace(hour=2))], schema)
    earlier = spark.createDataFrame([(1, 1, "a", "t", 5, 1704067200.0, D.replace(hour=1))], schema)
    waiting = refresh_newest(None, later)
    assert [r["rank"] for r in waiting.collect()] == [None]
    assert [(r["rank"], r.latest.likes, r.timestamp) for r in refresh_newest(waiting, earlier).collect()] == [(1, 50, D)]


def test_window_counts_sum_to_five_per_post(spark, sf001):
    from feedscope.plans.sentiment import sliding_window_metrics
    from feedscope.operators.posts import distinct_sightings
    from feedscope.sources.tables import read_table
    windows = sliding_window_metrics(spark, sf001).agg({"post_count": "sum"}).collect()[0][0]
    rows = distinct_sightings(read_table(spark, sf001, "submission_polls")).where("created_utc IS NOT NULL").count()
    assert windows == 5 * rows
