"""Web archive revisits: give "not modified" records the page they refer to.

A crawler that fetches a page again and is told "304 Not Modified" stores a
revisit record without a body.  Its content is that of the latest full
response stored earlier for the same canonical URL, if their validators agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body and stay as they were.
BODY_HEADERS = ("content-encoding", "content-length", "content-range", "content-type", "transfer-encoding")
#: Query parameters that name where a visitor came from.
TRACKING = r"^(utm_[^=]*|fbclid|gclid|ref|source)(=|$)"


def canonical_url(url: str | Column) -> Column:
    """One form for URLs of the same page: no scheme, default port, ``www.``,
    fragment, tracking parameters or final slash; host in lower case;
    parameters in order."""
    url = F.regexp_replace(F.trim(F.col(url) if isinstance(url, str) else url), r"^[A-Za-z][A-Za-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(url, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(url, r"\?(.*)$", 1), "&"),
                                               lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _agree(a: Column, b: Column) -> Column:
    """Equal, or not both there; weak entity tags compare by value."""
    plain = lambda c: F.regexp_replace(c, "^W/", "")
    return F.coalesce(plain(a) == plain(b), F.lit(True))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per capture with its content, its own or the one it refers to.

    Reads ``capture_id, url, captured_at, status, headers (map), body`` and
    returns ``capture_id, url, captured_at, state, source_id, headers, body``.
    ``state`` is "full" for a response with status 200, "resolved" for a 304
    with an earlier response whose ``etag`` and ``last-modified`` agree where
    both have them, "changed" if they differ, "missing" without an earlier
    response, a URL or a time, and "other" for any other status.  Of responses
    at one time the largest id counts.  Header names are in lower case; values
    of names that differ in case only are joined by commas in order.  Every row
    is returned: records without an id resolve to nothing ("missing"), and of
    responses that share an id one is used.  A resolved record's headers are the
    stored ones, updated by its own except for those that describe the body.

    Only ids and times take part in the search.  It runs per URL and hour,
    with the last response of earlier hours carried in, so that a page fetched
    very often is not one task's work.
    """
    names = F.array_distinct(F.transform(F.map_keys("headers"), F.lower))

    def value(name: Column) -> Column:
        given = F.transform(F.filter(F.map_entries("headers"), lambda e: F.lower(e["key"]) == name), lambda e: e["value"])
        return F.when(F.exists(given, F.isnotnull), F.array_join(F.array_distinct(F.array_sort(given)), ", "))

    lower = F.coalesce(F.map_from_arrays(names, F.transform(names, value)), F.create_map().cast("map<string,string>"))
    named = captures.select("capture_id", "url", "captured_at", "status", lower.alias("headers"), "body")
    keyed = named.select("capture_id", "status", canonical_url("url").alias("page"),
                         F.unix_micros("captured_at").alias("at"), F.date_trunc("hour", "captured_at").alias("hour"))
    full = F.when(F.col("status") == 200, F.struct("at", "capture_id"))
    hours = keyed.where("page is not null and at is not null").groupBy("page", "hour").agg(F.max(full).alias("last"))
    before = hours.withColumn("carried", F.max("last").over(
        Window.partitionBy("page").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))).drop("last")
    own = F.max(full).over(Window.partitionBy("page", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    found = (keyed.where("page is not null and at is not null").withColumn("own", own).where("status = 304")
             .join(before, ["page", "hour"]).select("capture_id", F.coalesce("own", "carried")["capture_id"].alias("source_id"))
             .dropDuplicates(["capture_id"]))

    def result(rows: DataFrame, state: Column, source_id: Column, headers: Column, body: Column) -> DataFrame:
        return rows.select("capture_id", "url", "captured_at", state.alias("state"), source_id.alias("source_id"),
                           headers.alias("headers"), body.alias("body"))

    # Only revisits and the responses they may refer to are shuffled, and each body once.
    revisit = F.coalesce(F.col("status") == 304, F.lit(False))
    none = F.lit(None).cast(captures.schema["capture_id"].dataType)
    own_content = none, F.col("headers"), F.col("body")
    plain = result(named.where(~revisit), F.when(F.col("status") == 200, "full").otherwise("other"), *own_content)
    revisits = named.where(revisit).join(found, "capture_id", "left")
    missing = result(revisits.where("source_id is null"), F.lit("missing"), *own_content)

    responses = named.where("status = 200")
    sources = responses.select(F.col("capture_id").alias("source_id"), F.col("headers").alias("stored"),
                               F.col("body").alias("stored_body"))
    if responses.groupBy("capture_id").count().where("count > 1").limit(1).count():
        sources = sources.dropDuplicates(["source_id"])
    # A key that no earlier step is dealt out by lets Spark split a source with very many revisits.
    joined = revisits.where("source_id is not null").withColumn("key", F.col("source_id").cast("string")).join(
        sources.withColumn("key", F.col("source_id").cast("string")).drop("source_id"), "key")
    agree = _agree(F.col("headers")["etag"], F.col("stored")["etag"]) & _agree(
        F.col("headers")["last-modified"], F.col("stored")["last-modified"])
    update = F.map_filter("headers", lambda k, v: ~k.isin(*BODY_HEADERS))
    kept = F.map_filter("stored", lambda k, v: ~F.array_contains(F.map_keys(update), k))
    referring = result(joined, F.when(agree, "resolved").otherwise("changed"), F.when(agree, F.col("source_id")),
                       F.when(agree, F.map_concat(kept, update)).otherwise(F.col("headers")),
                       F.when(agree, F.col("stored_body")).otherwise(F.col("body")))
    return plain.unionByName(missing).unionByName(referring)
