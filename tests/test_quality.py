"""Edges of the audits: exact lateness, and fetches that start at one time."""

from __future__ import annotations

import datetime as dt

from feedscope.operators.polls import possible_missed_posts
from feedscope.operators.quality import submission_quality_audit

D = dt.datetime(2024, 1, 1)
EPOCH = 1704067200.0


def test_lateness_counts_fractions_of_a_second(spark):
    # Sightings made up for the test: 1199.6 and 1200.1 seconds after creation.
    schema = ("sighting_id long, post_id long, channel string, title string, score int, upvote_ratio double, "
              "created_utc double, fetched_at timestamp")
    rows = [(k, k, "a", "t", 1, 0.5, EPOCH + 0.9, D + dt.timedelta(seconds=0.9 + late))
            for k, late in enumerate([1199.6, 1200.1])]
    audit = submission_quality_audit(spark.createDataFrame(rows, schema), spark.createDataFrame([("a",)], "name string"))
    assert {r["check"]: r["rows"] for r in audit.collect()}["late_first_sighting"] == 1


def test_previous_fetch_started_strictly_earlier(spark):
    # Fetches made up for the test: the second and third start together.
    polls = spark.createDataFrame([(1, "a", D, "ok"), (2, "a", D.replace(hour=1), "ok"), (3, "a", D.replace(hour=1), "ok")],
                                  "poll_id long, channel string, started_at timestamp, status string")
    sightings = spark.createDataFrame([(1, 1, 1, EPOCH), (2, 2, 2, EPOCH + 200), (3, 3, 3, EPOCH + 150)],
                                      "sighting_id long, poll_id long, post_id long, created_utc double")
    flagged = possible_missed_posts(polls, sightings, limit=1).collect()
    assert sorted((r.poll_id, r.previous_newest) for r in flagged) == [(2, D), (3, D)]
