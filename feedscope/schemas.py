"""Declared schemas of the landed records, the topic and the history table."""

from pyspark.sql import types as T

# A submission sighting as the listing fetcher lands it.
SUBMISSION = T.StructType([
    T.StructField("sighting_id", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("num_comments", T.IntegerType()),
    T.StructField("upvote_ratio", T.DoubleType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# The fixed body of a topic message once decoded.
POST = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("likes", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
])

# A topic row as a stream source delivers it (the Kafka source's columns).
TOPIC_ROW = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The insert-only history table; times are stored as text.
HISTORY_ROW = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("likes", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
])

POLL_RUN = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("returned", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

CHANNEL = T.StructType([
    T.StructField("channel_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("subscribers", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("lang", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

LABEL = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "submission_polls": SUBMISSION,
    "topic_messages": TOPIC_ROW,
    "post_history": HISTORY_ROW,
    "poll_runs": POLL_RUN,
    "channels": CHANNEL,
    "sentiment_lexicon": LEXICON,
    "sentiment_labels": LABEL,
}
