"""feedscope: sentiment and engagement analytics over social posts, built on Spark.

Posts polled from channels' newest listings are normalised, published to a
message topic and appended to an insert-only history table.  The library scores
their sentiment, keeps sliding-window metrics on the live topic stream, and
builds hourly engagement reports and channel analytics over the stored tables.

Layout:
    sources     readers and writers for landed submissions, the topic and history
    functions   column expressions: time parsing, tokens, JSON codec, sentiment
    operators   DataFrame -> DataFrame transformations shared by batch and streams
    streaming   Structured Streaming jobs and their sinks
    plans       named analyses: (spark, data_dir) -> DataFrame
"""

__version__ = "0.1.0"
