"""The message codec: decoding bad input, quarantine reasons and the encode/decode law."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from feedscope.functions.messages import decode_posts, encode_posts, quarantine_reason

T = "2024-01-01 12:00:30"
TS = dt.datetime(2024, 1, 1, 12, 0, 30)

# Message bodies made up for the test, including deliberately broken ones.
MESSAGES = [
    ('{"text":"a","likes":3,"timestamp":"%s"}' % T, ("a", 3, TS), None),
    ('{"text":"a","timestamp":"%s"}' % T, ("a", None, TS), "missing_likes"),
    ('{"likes":3,"timestamp":"%s"}' % T, (None, 3, TS), "missing_text"),
    ('{"text":"a","likes":"3","timestamp":"%s"}' % T, ("a", None, TS), "bad_likes"),
    ('{"text":"a","likes":3000000000,"timestamp":"%s"}' % T, ("a", None, TS), "bad_likes"),
    ('{"text":"a","likes":3,"timestamp":"nope"}', ("a", 3, None), "bad_timestamp"),
    ('{"text":"a","likes":3,"timestamp":1704110430}', ("a", 3, TS), None),
    ('{"text":"a","likes":3,"x":1,"timestamp":"%s"}' % T, ("a", 3, TS), None),
    ('{"text":"caf\\u00e9","likes":-2,"timestamp":"%s"}' % T, ("café", -2, TS), None),
    ('{"text":null,"likes":null,"timestamp":"%s"}' % T, (None, None, TS), "missing_likes"),
    ('{"text":"a","likes":3,"timestamp":"2024-02-30 10:00:00"}', ("a", 3, None), "bad_timestamp"),
    ('{"text":"a","likes":3,"timestamp":"2024-01-01T12:00:30"}', ("a", 3, None), "bad_timestamp"),
    ('{"text": "truncated", "likes": 3, "timest', (None, None, None), "not_json"),
    ('{"text":5,"likes":3,"timestamp":"%s"}' % T, ("5", 3, TS), None),
    ('{"text":"a","likes":3,"timestamp":1704110430.5}', ("a", 3, TS.replace(microsecond=500000)), None),
    ('{"text":"a","likes":3,"timestamp":"1704110430.5"}', ("a", 3, None), "bad_timestamp"),
    (' {"text":"a","likes":3,"timestamp":"%s"} \n' % T, ("a", 3, TS), None),
    ('{"text":"a","likes":3,"timestamp":"%s"} and more' % T, (None, None, None), "not_json"),
    ('{"text":"a","likes":3,"timestamp":"%s"}}' % T, (None, None, None), "not_json"),
    ('{"text":"a","likes":3,"timestamp":"%s"}]' % T, (None, None, None), "not_json"),
    ('{"text":"a"}, {"text":"b"}', (None, None, None), "not_json"),
    ("null", (None, None, None), "not_json"),
    ("not json", (None, None, None), "not_json"),
    ("[1, 2]", (None, None, None), "not_json"),
    ("", (None, None, None), "empty"),
    (None, (None, None, None), "null_value"),
]


def _topic(spark):
    rows = [(i, None if v is None else bytearray(v.encode("utf-8"))) for i, (v, _, _) in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, "offset long, value binary")


def test_decode_never_drops_and_nulls_bad_fields(spark):
    got = {r.offset: (r.text, r.likes, r.timestamp)
           for r in decode_posts(_topic(spark), keep=("offset",)).collect()}
    assert len(got) == len(MESSAGES)
    for i, (_, expected, _) in enumerate(MESSAGES):
        assert got[i] == expected, (i, MESSAGES[i][0])


def test_channel_must_be_a_string(spark):
    bodies = ['{"text":"a","channel":" News\\t"}', '{"text":"a","channel":7}', '{"text":"a"}', '{"channel":null}', "x"]
    df = spark.createDataFrame([(i, bytearray(b.encode())) for i, b in enumerate(bodies)], "offset long, value binary")
    got = {r.offset: r.channel for r in decode_posts(df, keep=("offset",), with_channel=True).collect()}
    assert got == {0: "news", 1: None, 2: None, 3: None, 4: None}


def test_quarantine_reasons(spark):
    topic = _topic(spark)
    df = topic.select("offset", quarantine_reason(topic["value"]).alias("reason"))
    got = {r.offset: r.reason for r in df.collect()}
    for i, (_, _, reason) in enumerate(MESSAGES):
        assert got[i] == reason, (i, MESSAGES[i][0], got[i])


texts = st.one_of(st.none(), st.text(max_size=40))
likes = st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1))
times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1971, 1, 1),
                                           max_value=dt.datetime(2100, 1, 1)).map(lambda t: t.replace(microsecond=0)))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(texts, likes, times), min_size=1, max_size=30))
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(rows, "text string, likes int, timestamp timestamp")
    back = decode_posts(encode_posts(df)).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_encoded_keys_and_nulls(spark):
    df = spark.createDataFrame([(None, None, TS)], "text string, likes int, timestamp timestamp")
    row = encode_posts(df).collect()[0]
    assert row.key is None
    assert bytes(row.value).decode() == '{"text":null,"likes":null,"timestamp":"%s"}' % T
