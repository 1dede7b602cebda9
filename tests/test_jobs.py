"""The report job and its input status; the Python scorer hook."""

from __future__ import annotations

import datetime as dt

from feedscope.functions.sentiment import python_scorer
from feedscope.plans.jobs import run_hourly_report
from feedscope.session import work_path


def _history(spark, rows):
    return spark.createDataFrame(rows, "row_id bigint, text string, likes int, timestamp string")


def test_report_job_writes_ordered_report_and_status(spark):
    # History rows made up for the test.
    rows = [(1, "a", 1, "2024-01-02 10:05:00"), (2, "b", 3, "2024-01-02 09:00:00"),
            (3, None, 5, "2024-01-02 10:59:59"), (4, "c", 1, "nope"), (5, "old", 9, "2023-12-01 00:00:00")]
    out = work_path(spark, "test_report")
    status = run_hourly_report(_history(spark, rows), out, as_of=dt.datetime(2024, 1, 2, 12))
    assert (status.rows_read, status.valid_rows, status.status) == (5, 4, "ok")
    got = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert got == [(dt.datetime(2024, 1, 2, 9), 1, 3.0, 3, 3), (dt.datetime(2024, 1, 2, 10), 1, 3.0, 5, 1)]


def test_report_job_on_empty_and_invalid_input(spark):
    empty = run_hourly_report(_history(spark, []), work_path(spark, "test_report"), as_of=dt.datetime(2024, 1, 2))
    assert empty.status == "no_data"
    invalid = run_hourly_report(_history(spark, [(1, "a", 1, None), (2, "b", 1, "0000-00-00 00:00:00")]),
                                work_path(spark, "test_report"), as_of=dt.datetime(2024, 1, 2))
    assert (invalid.rows_read, invalid.valid_rows, invalid.status) == (2, 0, "no_valid_data")


def test_python_scorer_hook(spark):
    score = python_scorer(lambda t: len(t) / 10.0)
    df = spark.createDataFrame([("abc",), (None,)], "text string")
    assert [r.s for r in df.select(score("text").alias("s")).collect()] == [0.30000001192092896, None]
