"""History analyses against their reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt

from feedscope.operators import history as H


def _rows(spark, rows):
    return spark.createDataFrame(rows, "row_id bigint, text string, likes int, timestamp string")


# History rows made up for the test, including unparseable and impossible times.
HISTORY_ROWS = [
    (1, "old", 100, "2024-01-01 12:29:59"),
    (2, "edge", 10, "2024-01-01 12:30:00"),
    (3, None, 20, "2024-01-01 12:45:00"),
    (4, "", None, "2024-01-01 12:59:59"),
    (5, None, None, "2024-01-01 13:00:00"),
    (6, "dup", -2, "2024-01-02 12:00:00"),
    (7, "dup", 4, "2024-01-02 12:00:00"),
    (8, "future", 7, "2024-01-02 15:00:00"),
    (9, "broken", 1, "nope"),
    (10, "missing", 1, None),
    (11, "iso", 3, "2024-01-02T12:10:00"),
    (12, "zero", 3, "0000-00-00 00:00:00"),
    (13, "impossible", 3, "2024-02-30 10:00:00"),
]


def test_hourly_report_edge_cases(spark):
    df = _rows(spark, HISTORY_ROWS)
    got = [tuple(r) for r in H.hourly_engagement_report(df, dt.datetime(2024, 1, 2, 12, 30)).collect()]
    assert got == [
        (dt.datetime(2024, 1, 1, 12), 2, 15.0, 20, 10),
        (dt.datetime(2024, 1, 1, 13), 0, None, None, None),
        (dt.datetime(2024, 1, 2, 12), 3, 5 / 3, 4, -2),
        (dt.datetime(2024, 1, 2, 15), 1, 7.0, 7, 7),
    ]


def test_recent_history_until_and_prefilter(spark):
    df = _rows(spark, HISTORY_ROWS)
    kept = H.recent_history(df, dt.datetime(2024, 1, 2, 12, 30), until=dt.datetime(2024, 1, 2, 12, 30))
    assert sorted(r.row_id for r in kept.collect()) == [2, 3, 4, 5, 6, 7, 11]


def test_input_status(spark):
    df = _rows(spark, HISTORY_ROWS)
    assert tuple(H.input_status(df).collect()[0]) == (13, 9, "ok")
    assert tuple(H.input_status(df.where("row_id in (9, 10)")).collect()[0]) == (2, 0, "no_valid_data")
    assert tuple(H.input_status(df.where("row_id < 0")).collect()[0]) == (0, 0, "no_data")


def test_backfill_equals_bounded_reports(spark):
    df = H.with_parsed_time(_rows(spark, HISTORY_ROWS))
    first, last = dt.datetime(2024, 1, 2, 12), dt.datetime(2024, 1, 2, 15)
    got = {(r.as_of, r.hour): tuple(r)[2:] for r in H.hourly_report_backfill(df, first, last).collect()}
    expected = {}
    as_of = first
    while as_of <= last:
        for r in H.hourly_metrics(df.where((df.time >= as_of - dt.timedelta(days=1)) & (df.time <= as_of))).collect():
            expected[(as_of, r.hour)] = tuple(r)[1:]
        as_of += dt.timedelta(hours=1)
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k][0] == expected[k][0] and got[k][2:] == expected[k][2:]
        assert (got[k][1] is None and expected[k][1] is None) or abs(got[k][1] - expected[k][1]) < 1e-9
