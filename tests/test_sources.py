"""Sources: a streamed scan equals a batch scan; the stream state-partition
setting is restored after a run."""

from __future__ import annotations

from feedscope.plans.posts import submission_scan
from feedscope.session import work_path
from feedscope.sources.tables import read_table, stream_table
from feedscope.streaming.sinks import run_available, start_files, state_partitions


def test_streamed_scan_equals_batch_scan(spark, odd):
    base = work_path(spark, "test_scan")
    run_available(start_files(stream_table(spark, odd, "submission_polls"), f"{base}/out", f"{base}/checkpoint"))
    streamed = spark.read.parquet(f"{base}/out")
    batch = submission_scan(spark, odd)
    assert streamed.schema == batch.schema
    assert streamed.count() == batch.count() == read_table(spark, odd, "submission_polls").count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_state_partitions_restore_the_session_setting(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with state_partitions(spark, 3) as n:
        assert n == 3 and spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
