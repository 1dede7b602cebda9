"""A post-state table kept up to date by merging batches of sightings.

The table is stored in versions (copy-on-write): merging reads the latest
committed version, writes the next one and then records it as committed.  A
version holds all post rows and the ids of its own batch's sightings.  The ids
of all versions together are those already merged, so a batch merged twice adds
nothing; keep them when old post rows are removed.  A late, older sighting
never replaces a newer one because the latest sighting is chosen by
(fetched_at, sighting_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.text import channel_key
from feedscope.functions.times import epoch_to_timestamp
from feedscope.operators.posts import distinct_sightings
from feedscope.session import stored, work_path
from feedscope.sources import days

STATE_COLUMNS = ["post_id", "channel", "title", "author", "created", "sightings", "first_seen",
                 "last_seen", "score", "num_comments", "max_score"]
SIGHTING_COLUMNS = ["post_id", "channel", "title", "author", "created_utc", "fetched_at", "score", "num_comments"]


def _latest_struct() -> F.Column:
    return F.struct("fetched_at", "sighting_id", "score", "num_comments")


def _partial_state(sightings: DataFrame) -> DataFrame:
    return (sightings.groupBy("post_id")
            .agg(F.max(channel_key(F.col("channel"))).alias("channel"),
                 F.max("title").alias("title"), F.max("author").alias("author"),
                 F.max(epoch_to_timestamp(F.col("created_utc"))).alias("created"),
                 F.count(F.lit(1)).alias("sightings"),
                 F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
                 F.max_by(_latest_struct(), F.struct("fetched_at", "sighting_id")).alias("latest"),
                 F.max("score").alias("max_score")))


def merge_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two partial post states over disjoint sets of sightings."""
    both = a.unionByName(b)
    order = F.struct(F.col("latest.fetched_at"), F.col("latest.sighting_id"))
    return (both.groupBy("post_id")
            .agg(F.max("channel").alias("channel"), F.max("title").alias("title"),
                 F.max("author").alias("author"), F.max("created").alias("created"),
                 F.sum("sightings").alias("sightings"),
                 F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
                 F.max_by("latest", order).alias("latest"),
                 F.max("max_score").alias("max_score")))


def _version_path(path: str, version: int, part: str) -> str:
    return f"{path.rstrip('/')}/v={version}/{part}"


def committed_version(spark: SparkSession, path: str) -> int | None:
    try:
        commits = spark.read.parquet(f"{path.rstrip('/')}/commits")
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return None
        raise
    return commits.agg(F.max("committed_version")).collect()[0][0]


def merge_sightings(spark: SparkSession, path: str, batch: DataFrame) -> int:
    """Merge a batch of sightings into the post-state table at ``path``; return the new version."""
    current = committed_version(spark, path)
    fresh = batch.select("sighting_id", *SIGHTING_COLUMNS)
    if current is not None:
        seen = spark.read.parquet(*[_version_path(path, v, "seen") for v in range(current + 1)])
        fresh = fresh.join(seen, "sighting_id", "left_anti")
    partial = _partial_state(distinct_sightings(fresh))
    if current is not None:
        partial = merge_states(spark.read.parquet(_version_path(path, current, "posts")), partial)
    version = 0 if current is None else current + 1
    partial.write.mode("overwrite").parquet(_version_path(path, version, "posts"))
    batch.select("sighting_id").distinct().write.mode("overwrite").parquet(_version_path(path, version, "seen"))
    (spark.createDataFrame([(version,)], "committed_version long")
     .write.mode("overwrite").parquet(f"{path.rstrip('/')}/commits/version={version}"))
    return version


def read_post_state(spark: SparkSession, path: str) -> DataFrame:
    """The post-state table at its latest committed version."""
    version = committed_version(spark, path)
    if version is None:
        raise FileNotFoundError(path)
    posts = spark.read.parquet(_version_path(path, version, "posts"))
    return posts.select("post_id", "channel", "title", "author", "created",
                        F.col("sightings").cast("bigint").alias("sightings"),
                        "first_seen", "last_seen",
                        F.col("latest.score").alias("score"),
                        F.col("latest.num_comments").alias("num_comments"), "max_score")


# The same state partitioned by creation day: a merge rewrites only the days that hold its posts.

def _newest_value(column: F.Column) -> F.Column:
    """The column's value in the latest sighting that has one."""
    return F.max(F.when(column.isNotNull(), F.struct("fetched_at", "sighting_id", column.alias("value"))))


def _posts_of(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("post_id").agg(
        _newest_value(channel_key(F.col("channel"))).alias("channel"), _newest_value(F.col("title")).alias("title"),
        _newest_value(F.col("author")).alias("author"),
        _newest_value(epoch_to_timestamp(F.col("created_utc"))).alias("created"),
        F.max(_latest_struct()).alias("latest"), F.min("fetched_at").alias("first_seen"), F.max("score").alias("max_score"),
        F.collect_set("sighting_id").alias("sighting_ids"))


def _merged_posts(posts: DataFrame) -> DataFrame:
    """One row per post from rows over any sets of sightings, the same ones included."""
    newest = [F.max(c).alias(c) for c in ("channel", "title", "author", "created", "latest")]
    return posts.groupBy("post_id").agg(
        *newest, F.min("first_seen").alias("first_seen"), F.max("max_score").alias("max_score"),
        F.array_distinct(F.flatten(F.collect_list("sighting_ids"))).alias("sighting_ids")).withColumn(
        "day", F.to_date("created.value"))


def merge_sightings_by_day(spark: SparkSession, path: str, batch: DataFrame) -> set[days.Day]:
    """Merge a batch of sightings into the post table at ``path``; return the days it rewrote.

    These are the days that hold a post of the batch before or after the merge.
    Posts without a creation time have a partition of their own and move to
    their day when a sighting brings one.  Each post keeps the ids of its
    sightings, so batches may come in any order and more than once.  Finding
    where the batch's posts are stored reads one column of the other days.
    """
    new = stored(_posts_of(batch.distinct()), work_path(spark, "post_state_batch"))
    ids, table = new.select("post_id"), days.read_days(spark, path)
    if table is None:
        rows = _merged_posts(new)
        touched = days.distinct_days(rows)
    else:
        before = days.distinct_days(table.join(ids, "post_id", "left_semi"))
        held = days.read_days(spark, path, before)
        known = new if held is None else new.unionByName(held.join(ids, "post_id", "left_semi").drop("day"))
        changed = stored(_merged_posts(known), work_path(spark, "post_state_batch"))
        touched = before | days.distinct_days(changed)
        present = days.read_days(spark, path, touched)
        rows = changed if present is None else present.join(ids, "post_id", "left_anti").unionByName(changed)
    days.replace_days(spark, path, rows, touched)
    return touched


def read_post_state_by_day(spark: SparkSession, path: str) -> DataFrame:
    """The post table with ``day``, the UTC date of creation."""
    posts = days.read_days(spark, path)
    if posts is None:
        raise FileNotFoundError(path)
    value = [F.col(f"{c}.value").alias(c) for c in ("channel", "title", "author", "created")]
    return posts.select("day", "post_id", *value, F.size("sighting_ids").cast("long").alias("sightings"), "first_seen",
                        F.col("latest.fetched_at").alias("last_seen"), F.col("latest.score").alias("score"),
                        F.col("latest.num_comments").alias("num_comments"), "max_score")
