"""Ingest fan-out: valid sightings reach the history table exactly once across
stops, restarts and retried batches, and the topic at least once."""

from __future__ import annotations

import glob
import os
import time

from pyspark.sql import functions as F

from feedscope.functions.messages import decode_posts
from feedscope.schemas import SUBMISSION
from feedscope.session import work_path
from feedscope.sources.tables import read_table, stream_files
from feedscope.streaming.ingest import IngestBatch, read_history_store, start_ingest, validated
from feedscope.streaming.sinks import run_available


def _land(df, folder, index):
    df.coalesce(1).write.parquet(f"{folder}/f{index:03d}")
    stamp = time.time() - 1000 + index
    for path in glob.glob(f"{folder}/f{index:03d}/*.parquet"):
        os.utime(path, (stamp, stamp))


def _run(spark, base, channels):
    records = stream_files(spark, f"{base}/landing/*/*.parquet", SUBMISSION, max_files_per_trigger=1)
    run_available(start_ingest(records, channels, f"{base}/history", f"{base}/quarantine",
                               f"{base}/topic", "social_posts", f"{base}/checkpoint"))


def test_restart_delivers_each_valid_sighting_once(spark, odd):
    base = work_path(spark, "test_ingest")
    sightings = read_table(spark, odd, "submission_polls")
    channels = read_table(spark, odd, "channels")
    day = F.to_date("fetched_at")
    days = sorted(r.d for r in sightings.select(day.alias("d")).distinct().collect())
    cut = days[len(days) // 2]
    _land(sightings.where(day < cut), f"{base}/landing", 0)
    _run(spark, base, channels)
    # After the stop: the rest lands, plus copies of records landed just before.
    _land(sightings.where(day >= cut), f"{base}/landing", 1)
    _land(sightings.where(day >= cut).limit(50), f"{base}/landing", 2)
    _run(spark, base, channels)
    history = read_history_store(spark, base + "/history")
    expected = (validated(sightings.dropDuplicates(["sighting_id"]), channels)
                .where("reason IS NULL").select("sighting_id"))
    assert history.count() == expected.count()
    assert history.select("sighting_id").distinct().count() == expected.count()
    assert history.join(expected, "sighting_id", "left_anti").count() == 0
    published = decode_posts(spark.read.parquet(f"{base}/topic")).count()
    assert published >= expected.count()
    quarantined = spark.read.parquet(f"{base}/quarantine")
    assert quarantined.select("sighting_id").distinct().count() + expected.count() == \
        sightings.select("sighting_id").distinct().count()


def test_retried_batch_replaces_its_history_folder(spark, odd):
    base = work_path(spark, "test_ingest_retry")
    sightings = read_table(spark, odd, "submission_polls")
    batch = validated(sightings.limit(200), read_table(spark, odd, "channels"))
    sink = IngestBatch(f"{base}/history", f"{base}/quarantine", f"{base}/topic", "social_posts")
    sink(batch, 7)
    first = read_history_store(spark, f"{base}/history").count()
    sink(batch, 7)
    assert read_history_store(spark, f"{base}/history").count() == first


def test_late_record_in_a_later_batch_is_stored_once(spark, odd):
    base = work_path(spark, "test_ingest_late")
    channels = read_table(spark, odd, "channels")
    sightings = (validated(read_table(spark, odd, "submission_polls"), channels).where("reason IS NULL")
                 .select("sighting_id").join(read_table(spark, odd, "submission_polls"), "sighting_id")
                 .dropDuplicates(["sighting_id"]).select(*[f.name for f in SUBMISSION.fields]))
    ordered = sightings.orderBy(F.col("fetched_at").desc()).limit(3000).orderBy("fetched_at").cache()
    last, first = ordered.orderBy(F.col("fetched_at").desc()).limit(5), ordered.limit(5)
    _land(last, f"{base}/landing", 0)
    _land(first, f"{base}/landing", 1)  # fetched long before the records already stored
    _run(spark, base, channels)
    _land(last.union(first), f"{base}/landing", 2)
    _run(spark, base, channels)
    assert first.agg(F.max("fetched_at")).first()[0] < last.agg(F.min("fetched_at")).first()[0]
    stored = [r[0] for r in read_history_store(spark, f"{base}/history").select("sighting_id").collect()]
    assert sorted(stored) == sorted(r.sighting_id for r in last.union(first).collect())
