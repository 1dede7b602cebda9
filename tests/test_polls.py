"""Fetcher health on hand-built fetch attempts: gaps across midnight, failed
attempts strictly inside a gap, ties in time."""

from __future__ import annotations

import datetime as dt

from feedscope.operators.polls import ingest_gaps, poll_health, possible_missed_posts

D1 = dt.datetime(2026, 2, 10)


def _t(day, hh, mm):
    return D1 + dt.timedelta(days=day, hours=hh, minutes=mm)


# Fetch attempts made up for the test.
ATTEMPTS = [
    (1, "c", _t(0, 23, 30), "ok", 10),
    (2, "c", _t(0, 23, 35), "error", None),
    (3, "c", _t(0, 23, 50), "ok", 10),       # 20-minute gap with one failure inside
    (4, "c", _t(1, 0, 15), "ok", 10),        # 25 minutes, across midnight, no failure
    (5, "c", _t(1, 0, 15), "timeout", None),  # same instant as a fetch: not inside a gap
    (6, "c", _t(1, 0, 20), "ok", 10),
    (7, "c", _t(1, 1, 0), "rate_limited", 0),
    (8, "c", _t(1, 1, 10), "timeout", None),
    (9, "c", _t(1, 2, 0), "ok", 10),         # 100-minute gap with two failures
    (10, "d", _t(1, 0, 0), "ok", 10),
]


def _polls(spark):
    return spark.createDataFrame(
        ATTEMPTS, "poll_id long, channel string, started_at timestamp, status string, returned int")


def test_gaps_and_failed_attempts(spark):
    got = sorted(tuple(r) for r in ingest_gaps(_polls(spark)).collect())
    assert got == [
        ("c", _t(0, 23, 30), _t(0, 23, 50), 20.0, 1),
        ("c", _t(0, 23, 50), _t(1, 0, 15), 25.0, 0),
        ("c", _t(1, 0, 20), _t(1, 2, 0), 100.0, 2),
    ]


def test_daily_health(spark):
    got = {(r.channel, r.day): r for r in poll_health(_polls(spark)).collect()}
    day1 = got[("c", D1.date() + dt.timedelta(days=1))]
    assert (day1.attempts, day1.ok, day1.errors, day1.timeouts, day1.rate_limited) == (6, 3, 0, 2, 1)
    assert abs(day1.error_rate - 0.5) < 1e-12
    assert day1.max_gap_minutes == 100.0
    assert got[("d", D1.date() + dt.timedelta(days=1))].max_gap_minutes is None


def test_missed_posts_compare_with_the_previous_fetch(spark):
    polls = _polls(spark).where("status = 'ok' AND channel = 'c'")
    # Sightings made up for the test: ten posts per fetch.  Fetches 3 and 4 hold only posts newer
    # than the previous fetch saw; fetch 6 overlaps fetch 4.
    rows, sid = [], 0
    for poll, newest in [(1, 1000), (3, 1010), (4, 1100), (6, 1105)]:
        for k in range(10):
            sid += 1
            rows.append((sid, poll, "c", newest * 100 + k, float(newest - k), _t(1, 0, 0)))
    sightings = spark.createDataFrame(
        rows, "sighting_id long, poll_id long, channel string, post_id long, created_utc double, fetched_at timestamp")
    flagged = sorted(r.poll_id for r in possible_missed_posts(polls, sightings).collect())
    assert flagged == [3, 4]
