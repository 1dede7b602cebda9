"""Stored summaries against the rows they stand for, and themes of made-up titles."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from feedscope.functions.text import tokens
from feedscope.operators import summaries, themes
from feedscope.plans.history import likes_quantiles_any_range
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_likes_quantiles_keep_their_rank_error(spark, scale):
    folder = data_dir(scale)
    rows = duck(folder, """
        SELECT CAST(coalesce(try_strptime("timestamp", '%Y-%m-%d %H:%M:%S'), try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S')) AS DATE) AS day,
               likes FROM post_history WHERE likes IS NOT NULL""").dropna()
    by_day = {day.date(): sorted(group) for day, group in rows.groupby("day")["likes"]}
    got = likes_quantiles_any_range(spark, folder).collect()
    assert sorted(r.range_end for r in got) == sorted(by_day)
    for r in got:
        assert r.range_start == r.range_end - dt.timedelta(days=6)
        likes = sorted(x for d, xs in by_day.items() if r.range_start <= d <= r.range_end for x in xs)
        assert r.rows == len(likes)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            places = [i for i, x in enumerate(likes, 1) if x == value]
            off = min(abs(i - math.ceil(q * len(likes))) for i in (places[0], places[-1]))
            if places[0] <= math.ceil(q * len(likes)) <= places[-1]:
                off = 0
            assert off <= max(1, math.ceil(0.01 * len(likes)))


def test_likes_summaries_of_many_rows_in_any_order(spark):
    rows = spark.range(400_000).selectExpr("cast(id * 7919 % 400000 as int) likes", "timestamp_seconds(id % 360000) time")
    hours = summaries.likes_by_hour(rows).selectExpr("*", "1 AS everything")
    for arranged in (hours.repartition(5), hours.orderBy("hour").coalesce(1), hours.orderBy(hours.hour.desc()).coalesce(1)):
        r = summaries.with_likes_quantiles(summaries.merged_likes(arranged, ["everything"]), {"p50": 0.5, "p90": 0.9}).first()
        assert r.rows == 400_000 and abs(r.p50 - 200_000) <= 4_000 and abs(r.p90 - 360_000) <= 4_000


def test_themes_of_two_kinds_of_titles_are_told_apart(spark):
    # Titles made up for the test: gardening on the first days, football on the last ones.
    garden, football = "roses soil compost seeds pruning tulips".split(), "striker goal penalty keeper league offside".split()
    rows = []
    for i in range(600):
        words = garden if i < 300 else football
        rows.append((" ".join(words[(i * k + k) % 6] for k in (1, 2, 3, 5)), dt.datetime(2026, 2, 1 + i // 60, 8)))
    posts = spark.createDataFrame([*rows, (None, dt.datetime(2026, 2, 1)), ("?!", dt.datetime(2026, 2, 1)), ("soil", None)],
                                  "title string, created timestamp")
    model = themes.fit_themes(posts, themes=2)
    terms = {r.theme: set(r.terms) for r in themes.theme_terms(model, 4).collect()}
    of_garden = next(t for t, words in terms.items() if words <= set(garden))
    assert terms[1 - of_garden] <= set(football)
    shares = {(r.day.day, r.theme): r for r in themes.theme_shares(model, posts).collect()}
    assert {d for d, _ in shares} == set(range(1, 11))
    for day in range(1, 11):
        assert math.isclose(sum(shares[day, t].share for t in (0, 1)), 1)
        assert (shares[day, of_garden].share > 0.7) == (day <= 5)
    assert shares[1, of_garden].trend is None and shares[6, of_garden].trend < -0.4
    assert themes.fit_themes(posts.where("title is null"), themes=2) is None
