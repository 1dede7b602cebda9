"""Replay from a start time, and sessions at the edge of their gap."""

from __future__ import annotations

import datetime as dt

from feedscope.schemas import TOPIC_ROW
from feedscope.session import work_path
from feedscope.sources.topic import read_topic_stream, resolve_start_offsets
from feedscope.streaming.sinks import run_available, start_files

NOON = dt.datetime(2026, 2, 10, 12)


def _topic(spark, rows):
    """Invented topic rows of (partition, offset, minutes after noon)."""
    body = lambda m: f'{{"text": "a", "likes": 1, "timestamp": "{NOON + dt.timedelta(minutes=m)}", "channel": "c"}}'.encode()
    return spark.createDataFrame([("t", p, o, NOON + dt.timedelta(minutes=m), 0, None, bytearray(body(m)))
                                  for p, o, m in rows], TOPIC_ROW)


def _replayed(spark, topic, start):
    base = work_path(spark, "test_replay")
    topic.write.parquet(f"{base}/topic")
    stream = read_topic_stream(spark, f"{base}/topic", starting_offsets=resolve_start_offsets(topic, start))
    run_available(start_files(stream.select("partition", "offset"), f"{base}/out", f"{base}/checkpoint"))
    return sorted(tuple(r) for r in spark.read.schema("partition int, offset long").parquet(f"{base}/out").collect())


def test_replay_past_the_end_reads_nothing(spark):
    topic = _topic(spark, [(0, 0, 0), (0, 1, 5), (1, 0, 1)])
    assert _replayed(spark, topic, NOON + dt.timedelta(days=1)) == []


def test_replay_where_one_partition_has_ended(spark):
    topic = _topic(spark, [(0, 0, 0), (0, 1, 5), (1, 0, 1)])
    assert _replayed(spark, topic, NOON + dt.timedelta(minutes=3)) == [(0, 1)]
