"""Sentiment rules on hand-picked phrases, the SQL function, and the plan."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from feedscope.functions.sentiment import Lexicon, load_lexicon, register_sentiment, sentiment

LEXICON = Lexicon(
    polarity={"good": 60, "great": 80, "win": 50, "bad": -60, "terrible": -90, "dull": -30},
    intensifiers={"very": 150, "slightly": 50},
    negators={"not": -50, "no": -50, "never": -50},
)

PHRASES = [
    ("Great win today", 0.65),
    ("terrible umpiring", -0.9),
    ("Match thread: day 3", 0.0),
    ("not good", -0.3),
    ("very good spell", 0.9),
    ("good bowling, bad fielding", 0.0),
    ("not very good", -0.45),
    ("very terrible", -1.0),
    ("", 0.0),
    (None, None),
    ("Café wasn't bad 🏏", 0.3),
    ("GOOD good, slightly dull", 0.35),
    ("never   GOOD!!", -0.3),
]


def _scores(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r.s for r in df.select("i", sentiment(LEXICON, "text").alias("s")).orderBy("i").collect()]


def test_phrases(spark):
    for (text, expected), got in zip(PHRASES, _scores(spark, [p[0] for p in PHRASES])):
        if expected is None:
            assert got is None, text
        else:
            assert abs(got - expected) < 1e-6, (text, got)


def test_sql_function_matches_column(spark):
    register_sentiment(spark, LEXICON, "sentiment_test")
    df = spark.createDataFrame([(i, p[0]) for i, p in enumerate(PHRASES)], "i int, text string")
    df.createOrReplaceTempView("phrases")
    via_sql = [r.s for r in spark.sql("SELECT i, sentiment_test(text) AS s FROM phrases ORDER BY i").collect()]
    assert via_sql == _scores(spark, [p[0] for p in PHRASES])
    assert dict(spark.sql("SELECT sentiment_test('x') AS s").dtypes)["s"] == "float"


def test_plan_has_no_python(spark):
    df = spark.createDataFrame([("good",)], "text string").select(sentiment(LEXICON, "text"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


WORDS = ["good", "great", "bad", "terrible", "very", "slightly", "not", "never", "isn't", "dull", "x", "win"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=12).map(" ".join), min_size=1, max_size=40))
def test_scores_stay_in_range(spark, texts):
    for s in _scores(spark, texts):
        assert -1.0 <= s <= 1.0


def test_large_lexicon_gives_the_same_scores(spark):
    # Invented terms beside the real ones; none of them is in the phrases.
    more = {f"zz{k:x}".translate(str.maketrans("0123456789", "ghijklmnop")): 10 for k in range(25_000)}
    large = Lexicon({**more, **LEXICON.polarity}, LEXICON.intensifiers, LEXICON.negators)
    assert len(large.polarity) == 25_006
    df = spark.createDataFrame([(i, p[0]) for i, p in enumerate(PHRASES)], "i int, text string")
    scored = df.select("i", sentiment(large, "text").alias("s"))
    assert [r.s for r in scored.orderBy("i").collect()] == _scores(spark, [p[0] for p in PHRASES])
    # The lexicon is read once for a query, not for each token.
    assert "from_json" not in scored._jdf.queryExecution().optimizedPlan().toString()
    assert "JsonToStructs" not in scored._jdf.queryExecution().optimizedPlan().toString()


def test_lexicon_table_by_kind(spark):
    rows = [("A", "polarity", 10), ("b", "negator", -50), (None, "polarity", 1), ("c", "other", 1)]
    found = load_lexicon(spark.createDataFrame(rows, "term string, kind string, weight int"))
    assert found == Lexicon({"a": 10}, {}, {"b": -50})
