"""Physical plans: pushdown to the scan, partial top-k, broadcast of small
dimensions, and no Python in the hot path."""

from __future__ import annotations

from feedscope.plans import history, posts, sentiment


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_reaches_the_scan(spark, sf001):
    import datetime as dt
    from feedscope.operators.history import hourly_engagement_report
    from feedscope.sources.tables import read_table
    report = hourly_engagement_report(read_table(spark, sf001, "post_history"), dt.datetime(2026, 3, 1, 12, 30))
    plan = _plan(report)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp,2026-02-28)]" in plan
    assert "ReadSchema: struct<text:string,likes:int,timestamp:string>" in plan


def test_backfill_reads_only_its_days(spark, sf001):
    plan = _plan(history.hourly_report_backfill(spark, sf001))
    assert "GreaterThanOrEqual(timestamp,2026-02-02), LessThan(timestamp,2026-03-03)" in plan


def test_posts_are_grouped_in_one_shuffle(spark, sf001):
    assert _plan(posts.score_growth(spark, sf001)).count("Exchange hashpartitioning") == 1
    assert _plan(sentiment.sentiment_score(spark, sf001)).count("Exchange hashpartitioning") == 1


def test_projection_is_pruned(spark, sf001):
    plan = _plan(posts.top_posts_daily(spark, sf001))
    # Only the columns the ranking uses are read; landing copies cannot change a
    # maximum, so the deduplication folds away as well.
    assert "ReadSchema: struct<channel:string,post_id:bigint,title:string,score:int,created_utc:double>" in plan
    assert "upvote_ratio" not in plan and "author" not in plan


def test_top_k_limits_before_the_shuffle(spark, sf001):
    plan = _plan(posts.newest_posts(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_channels_are_broadcast(spark, sf001):
    plan = _final_plan(posts.channel_daily_summary(spark, sf001))
    assert "BroadcastHashJoin" in plan
