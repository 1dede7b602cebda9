"""Tables replaced day by day: posts, corrected windows and hourly results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from feedscope.operators.state import merge_sightings_by_day, read_post_state_by_day
from feedscope.plans.stores import ingest_restart_audit
from feedscope.schemas import SUBMISSION
from feedscope.session import work_path
from feedscope.sources import days, hourly

DAY = 86_400


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _sighting(number, post, fetched_day, created, score=1, title="A title"):
    return (number, 1, "news", post, title, "ann", score, 0, 0.5, created, dt.datetime(2026, 2, 1) + dt.timedelta(days=fetched_day))


def _sightings(spark, *rows):
    return spark.createDataFrame(rows, "sighting_id long, poll_id long, channel string, post_id long, title string, author string, "
                                 "score int, num_comments int, upvote_ratio double, created_utc double, fetched_at timestamp"
                                 ).select(*SUBMISSION.fieldNames())


def test_merge_rewrites_only_the_days_it_touches(spark):
    path, start = work_path(spark, "test_days"), 1_769_904_000.0  # 2026-02-01
    merge = lambda *rows: merge_sightings_by_day(spark, path, _sightings(spark, *rows))
    first, second, third = dt.date(2026, 2, 1), dt.date(2026, 2, 2), dt.date(2026, 2, 3)
    merge(_sighting(1, 10, 0, start), _sighting(2, 20, 1, start + DAY), _sighting(3, 30, 2, None))
    before = days.day_versions(spark, path)
    assert before.keys() == {first, second, None}
    assert merge(_sighting(4, 20, 3, start + DAY, 7, None)) == {second}
    after = days.day_versions(spark, path)
    assert after[first] == before[first] and after[None] == before[None] and after[second] != before[second]
    assert merge(_sighting(5, 30, 3, start + 2 * DAY)) == {None, third}  # the post moves to its day
    assert days.day_versions(spark, path).keys() == {first, second, third}
    state = _rows(read_post_state_by_day(spark, path))
    merge(_sighting(4, 20, 3, start + DAY, 7, None), _sighting(2, 20, 1, start + DAY))  # again, and out of order
    assert _rows(read_post_state_by_day(spark, path)) == state
    post = {r.post_id: r for r in read_post_state_by_day(spark, path).collect()}
    assert (post[20].title, post[20].score, post[20].sightings, post[30].day) == ("A title", 7, 2, third)


def test_stopped_merge_changes_nothing(spark):
    path = work_path(spark, "test_days_stop")
    rows = lambda n: spark.createDataFrame([(n, dt.date(2026, 2, 1))], "k int, day date")
    days.replace_days(spark, path, rows(1), [dt.date(2026, 2, 1)])
    rows(2).write.partitionBy("day").parquet(f"{path}/rows/version=2")  # what a run leaves that ends before its commit
    assert _rows(days.read_days(spark, path).select("k")) == [(1,)]
    days.replace_days(spark, path, rows(3), [dt.date(2026, 2, 1)])
    assert _rows(days.read_days(spark, path).select("k")) == [(3,)]
    with pytest.raises(ValueError):
        days.replace_days(spark, path, rows(4), [dt.date(2026, 2, 2)])
    assert _rows(days.read_days(spark, path).select("k")) == [(3,)]


def test_new_history_rows_are_counted_once(spark):
    history = spark.createDataFrame(
        [(1, "a", 5, "2026-02-01 10:00:00"), (2, None, None, "2026-02-01 10:30:00"), (3, "b", 2, "no time"),
         (4, "c", 7, "2026-02-02 00:10:00"), (5, "d", 3, "2026-02-01T10:59:59")], "row_id long, text string, likes int, timestamp string")
    results = []
    for steps in ([5], [1, 2, 2, 3, 5], [2, 3, 4, 5, 5]):
        path = work_path(spark, "test_hourly")
        for bound in steps:
            assert hourly.add_new_rows(spark, path, history.where(F.col("row_id") <= bound)) == bound
        results.append(_rows(hourly.read_hourly_results(spark, path)))
    assert results[0] == results[1] == results[2] == [
        (dt.datetime(2026, 2, 1, 10), 2, 4.0, 5, 3), (dt.datetime(2026, 2, 2, 0), 1, 7.0, 7, 7)]


def test_resumed_ingest_loses_nothing(spark, odd):
    found = {r.sink: r for r in ingest_restart_audit(spark, odd).collect()}
    topic, history = found["topic"], found["history"]
    assert topic.missing == history.missing == history.repeated == 0
    assert history.once == history.valid == topic.valid > 0
    assert topic.repeated == topic.valid  # the stopped batch was published, and again after the restart
