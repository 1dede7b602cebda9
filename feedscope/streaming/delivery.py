"""How long posts take from the fetch to the topic, by matching the two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.messages import body_text
from feedscope.functions.text import channel_key

DELIVERY_LIMIT = "10 minutes"


def deliveries(sightings: DataFrame, topic: DataFrame, limit: str = DELIVERY_LIMIT,
               watermark: str = "10 minutes") -> DataFrame:
    """``sighting_id, delay_seconds`` of each sighting whose message was sent at most ``limit`` after its fetch.

    Messages carry the ``sighting_id`` in their body.  Both inputs are streams;
    a sighting is forgotten once its limit has passed in event time, and
    ``watermark`` is how late rows of either stream may come.  Copies of a
    sighting or message give equal rows.
    """
    fetched = sightings.select("sighting_id", "fetched_at").withWatermark("fetched_at", watermark)
    sent = topic.select(F.get_json_object(body_text(F.col("value")), "$.sighting_id").try_cast("long").alias("sent_id"),
                        F.col("timestamp").alias("sent_at")).withWatermark("sent_at", watermark)
    in_time = F.expr(f"sent_id = sighting_id AND sent_at >= fetched_at AND sent_at <= fetched_at + INTERVAL {limit}")
    delay = F.floor((F.unix_micros("sent_at") - F.unix_micros("fetched_at")) / 1_000_000)
    return fetched.join(sent, in_time).select("sighting_id", delay.alias("delay_seconds"))


def delivery_report(sightings: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per channel and day of the fetch: sightings, how many were delivered in time, and their delays.

    ``delivered`` has the rows of ``deliveries``; a sighting sent more than once
    counts with its first message.
    """
    # One row per sighting from both tables, so that only one shuffle is by id.
    known = sightings.select("sighting_id", channel_key(F.col("channel")).alias("channel"),
                             F.to_date("fetched_at").alias("day"), F.lit(None).cast("long").alias("delay"))
    came = delivered.select("sighting_id", F.lit(None).cast("string").alias("channel"), F.lit(None).cast("date").alias("day"),
                            F.col("delay_seconds").alias("delay"))
    each = known.unionByName(came).groupBy("sighting_id").agg(
        F.max("channel").alias("channel"), F.max("day").alias("day"), F.min("delay").alias("delay"))
    return each.groupBy("channel", "day").agg(
        F.count("*").alias("sightings"), F.count("delay").alias("delivered"), F.count_if(F.col("delay").isNull()).alias("undelivered"),
        F.avg("delay").alias("avg_delay_seconds"), F.max("delay").alias("max_delay_seconds"))
