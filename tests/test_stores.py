"""Stores: history round trip laws, incremental copies with a stop, post-state merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedscope.operators.history import with_parsed_time
from feedscope.operators.posts import post_state
from feedscope.operators.state import merge_sightings, read_post_state
from feedscope.session import work_path
from feedscope.sources.history import (load_new_history_rows, read_history_store, read_loaded_history,
                                       write_history_store)
from feedscope.sources.tables import read_table


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_history_store_round_trip(spark, odd):
    path = work_path(spark, "test_history_store")
    cleaned = with_parsed_time(read_table(spark, odd, "post_history"))
    write_history_store(cleaned, path, "all")
    first = _sorted(read_history_store(spark, path).collect())
    expected = _sorted(cleaned.withColumn("date", F.to_date("time")).collect())
    assert first == expected
    write_history_store(cleaned, path, "all")
    assert _sorted(read_history_store(spark, path).collect()) == first
    day = dt.date(2026, 2, 10)
    only = read_history_store(spark, path, [day])
    assert _sorted(only.collect()) == [r for r in expected if r[4] == day]
    plan = only._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "date" in plan


def test_incremental_load_resumes_without_gaps_or_duplicates(spark, odd):
    source = read_table(spark, odd, "post_history")
    target = work_path(spark, "test_history_copy")
    bounds = [r[0] for r in source.selectExpr("percentile_approx(row_id, array(0.3, 0.6))").collect()][0]
    # The table grows in three steps; the middle run is repeated as if it stopped before recording.
    load_new_history_rows(spark, source.where(F.col("row_id") <= bounds[0]), target)
    load_new_history_rows(spark, source.where(F.col("row_id") <= bounds[1]), target)
    spark.read.parquet(f"{target}/commits").count()
    load_new_history_rows(spark, source, target)
    load_new_history_rows(spark, source, target)
    loaded = read_loaded_history(spark, target)
    assert loaded.count() == source.count()
    assert loaded.select("row_id").distinct().count() == source.count()
    expected = _sorted(with_parsed_time(source, keep_invalid=True).collect())
    assert _sorted(loaded.collect()) == expected


def test_rerun_of_an_unrecorded_load_replaces_its_rows(spark, odd):
    source = read_table(spark, odd, "post_history")
    target = work_path(spark, "test_history_copy_stop")
    load_new_history_rows(spark, source.where("row_id <= 100"), target)
    # Rows written by a run that stopped before recording its high-water mark.
    half = with_parsed_time(source.where("row_id > 100 AND row_id <= 150"), keep_invalid=True)
    half.write.mode("overwrite").parquet(f"{target}/rows/load_from=101")
    load_new_history_rows(spark, source, target)
    assert read_loaded_history(spark, target).count() == source.count()


def test_post_state_merge_is_order_free_and_idempotent(spark, odd):
    sightings = read_table(spark, odd, "submission_polls")
    path = work_path(spark, "test_post_state")
    day = F.to_date("fetched_at")
    days = sorted(r.d for r in sightings.select(day.alias("d")).distinct().collect())
    cut1, cut2 = days[len(days) // 3], days[2 * len(days) // 3]
    parts = [sightings.where(day >= cut2), sightings.where(day < cut1),
             sightings.where((day >= cut1) & (day < cut2))]
    for part in parts:
        merge_sightings(spark, path, part)
    merge_sightings(spark, path, parts[0])
    got = _sorted(read_post_state(spark, path).collect())
    assert got == _sorted(post_state(sightings).collect())


def test_post_state_merge_reads_its_batch_once(spark):
    at = dt.datetime(2026, 2, 10, 8)
    rows = [(k, k // 2, "news", "Made-up title", "someone", 1770710400.0, at, k, 0) for k in range(20)]
    batch = spark.createDataFrame(rows, "sighting_id long, post_id long, channel string, title string, author string, "
                                        "created_utc double, fetched_at timestamp, score int, num_comments int")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(title):
        read.add(1)
        return title
    path = work_path(spark, "test_post_state_reads")
    for _ in range(2):
        merge_sightings(spark, path, batch.withColumn("title", counted("title")))
    assert read.value == 2 * len(rows)
    assert [r.sightings for r in read_post_state(spark, path).collect()] == [2] * 10


def test_second_load_to_a_date_keeps_the_first(spark):
    path = work_path(spark, "test_history_loads")
    at = dt.datetime(2026, 2, 10, 8)
    load = lambda row_id: spark.createDataFrame([(row_id, "a", 1, at)], "row_id long, text string, likes int, time timestamp")
    write_history_store(load(1), path, "first")
    write_history_store(load(2), path, "second")
    write_history_store(load(2), path, "second")
    assert sorted(r.row_id for r in read_history_store(spark, path).collect()) == [1, 2]
