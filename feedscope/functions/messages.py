"""The topic message codec: posts to keyless UTF-8 JSON messages and back.

A message body is one JSON object ``{"text": ..., "likes": ..., "timestamp":
"yyyy-MM-dd HH:mm:ss"}`` in UTC.  Decoding is lenient and never drops a row: a
field that is missing, null or of the wrong type decodes to NULL, and a value
that is not one whole JSON object decodes to NULL in every field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedscope.functions.text import channel_key
from feedscope.functions.times import STORED_TIME_FORMAT
from feedscope.schemas import POST

JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": STORED_TIME_FORMAT}

# Newer producers also carry the channel name in the body.
POST_WITH_CHANNEL = T.StructType(POST.fields + [T.StructField("channel", T.StringType())])

# Raw view of the body: every top-level value as text, JSON null as NULL.
_RAW_FIELDS = T.MapType(T.StringType(), T.StringType())

_EPOCH_FIELD = T.StructType([T.StructField("timestamp", T.DoubleType())])

# Reasons a message is quarantined, in the order they are tested.
QUARANTINE_REASONS = ("null_value", "empty", "not_json", "bad_timestamp",
                      "bad_likes", "missing_likes", "missing_text")


def body_text(value: Column) -> Column:
    """Message bytes as UTF-8 text."""
    return value.cast("string")


def _parse_object(value: Column, schema: T.DataType) -> Column:
    """Message bytes as one JSON object; NULL when anything else is in them.

    Spark's reader ignores what follows the first JSON value.  Read as the only
    element of an array, an object with text behind it is malformed.
    """
    text = body_text(value)
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), JSON_OPTIONS)
    return F.when(text.rlike(r"\}\s*\z") & (F.size(items) == 1), F.get(items, 0))


def decode_body(value: Column, with_channel: bool = False) -> Column:
    """Parse message bytes into a ``text, likes, timestamp`` struct (never NULL fields dropped)."""
    return _parse_object(value, POST_WITH_CHANNEL if with_channel else POST)


def _post_time(value: Column, post: Column) -> Column:
    """The decoded time; epoch seconds with a fraction, which the time reader refuses, are read as a number."""
    number = _parse_object(value, _EPOCH_FIELD).getField("timestamp")
    return F.coalesce(post.getField("timestamp"), F.timestamp_seconds(number))


def decode_posts(df: DataFrame, value_col: str = "value", keep: tuple[str, ...] = (),
                 with_channel: bool = False) -> DataFrame:
    """Decode a topic DataFrame (batch or stream) into posts.

    ``keep`` names topic columns to carry along (for example partition, offset).
    With ``with_channel`` the body's ``channel`` is added as a channel key.
    """
    decoded = df.select(*keep, F.col(value_col).alias("_value"), decode_body(F.col(value_col), with_channel).alias("_post"))
    cols = [*keep, "_post.text", "_post.likes", _post_time(F.col("_value"), F.col("_post")).alias("timestamp")]
    out = decoded.select(*cols)
    if with_channel:
        # The JSON reader turns numbers into text; a channel counts only when it is a string.
        kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(body_text(F.col("_value"))), "$.channel", "variant"))
        out = decoded.select(*cols, F.when(kind == "STRING", channel_key(F.col("_post.channel"))).alias("channel"))
    return out


def post_id_of(value: Column) -> Column:
    """The ``post_id`` that newer producers put in the body, if it is a whole number."""
    body = F.try_parse_json(body_text(value))
    kind = F.schema_of_variant(F.try_variant_get(body, "$.post_id", "variant"))
    return F.when(kind == "BIGINT", F.try_variant_get(body, "$.post_id", "bigint"))


def likes_given_as_text(value: Column) -> Column:
    """Likes written as a string of digits, as a number if it fits 32 bits."""
    given = _parse_object(value, _RAW_FIELDS).getItem("likes")
    return F.when(given.rlike(r"\A-?[0-9]+\z"), given.try_cast("int"))


def encode_body(text: Column, likes: Column, timestamp: Column) -> Column:
    """UTF-8 JSON bytes of one post; NULL fields are written as JSON null."""
    body = F.to_json(F.struct(text.alias("text"), likes.alias("likes"),
                              timestamp.alias("timestamp")),
                     {**JSON_OPTIONS, "ignoreNullFields": "false"})
    return F.encode(body, "UTF-8")


def encode_posts(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Posts (text, likes, timestamp) to keyless topic messages (key, value)."""
    return df.select(*keep, F.lit(None).cast("binary").alias("key"),
                     encode_body(F.col("text"), F.col("likes"), F.col("timestamp")).alias("value"))


def quarantine_reason(value: Column) -> Column:
    """Why a message does not decode cleanly, or NULL when it is clean.

    The first reason that applies wins: null_value, empty, not_json,
    bad_timestamp, bad_likes, missing_likes, missing_text.
    """
    raw = _parse_object(value, _RAW_FIELDS)
    post = decode_body(value)
    likes_given = raw.getItem("likes").isNotNull()
    return (F.when(value.isNull(), F.lit("null_value"))
            .when(F.length(value) == 0, F.lit("empty"))
            .when(raw.isNull(), F.lit("not_json"))
            .when(_post_time(value, post).isNull(), F.lit("bad_timestamp"))
            .when(post.getField("likes").isNull() & likes_given, F.lit("bad_likes"))
            .when(post.getField("likes").isNull(), F.lit("missing_likes"))
            .when(post.getField("text").isNull(), F.lit("missing_text")))
