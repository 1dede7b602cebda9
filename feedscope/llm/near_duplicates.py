"""Near-duplicate texts: one-permutation MinHash, banded buckets, star edges.

A text's set is its distinct five-word shingles.  Texts are linked when their
sets' Jaccard similarity reaches a threshold, and every text belongs to the
connected component of its links.

* Texts with equal sets collapse to one representative first, so a group of
  copies costs one row whatever its size.
* One hash pass fills all signature bins.  An empty bin takes the value of the
  first full bin in its own fixed random order ("optimal densification").
* Texts that agree on a whole band share a bucket.  A bucket's texts are
  compared with one centre, not with each other.  Later passes take new
  centres and compare only texts whose components still differ; the last pass
  finds what is left across components by their rarest shingles, so no link
  between them is lost.
* Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.llm import texts
from feedscope.session import work_path

BANDS, BAND_ROWS = 24, 6
BINS = BANDS * BAND_ROWS
STAR_PASSES = 2
#: Counters, a power of two, that estimate how many texts have a shingle.
COUNTERS = 1 << 20
#: Marks that tell which texts are in a shared bucket.
MARKS = 1 << 20

_EDGES = (np.arange(BINS, dtype=np.float64) * (2.0**64 / BINS)).astype(np.uint64)
_ORDER = np.stack([np.random.default_rng(100 + j).permutation(BINS) for j in range(BINS)])
_WEIGHTS = np.random.default_rng(19).integers(1, 2**63, (BANDS, BAND_ROWS), dtype=np.uint64) | np.uint64(1)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band from a non-empty sorted array of distinct shingles."""
    at = np.searchsorted(shingles, _EDGES)
    full = np.diff(at, append=len(shingles)) > 0
    lowest = shingles[np.minimum(at, len(shingles) - 1)]
    if not full.all():
        lowest = lowest[_ORDER[np.arange(BINS), full[_ORDER].argmax(axis=1)]]
    return texts.mix((lowest.reshape(BANDS, BAND_ROWS) * _WEIGHTS).sum(axis=1))


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, at in texts.blocks(column):
        starts, ends, rows = texts.words(data, at)
        for shingles in texts.shingle_hashes(texts.word_hashes(data, starts, ends), rows):
            yield np.unique(shingles)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, low, high, bands = [], [], [], []
        for s in _sets(batch.column(1)):
            sizes.append(len(s))
            low.append(int(s.sum()))
            high.append(int(texts.mix(s).sum()))
            bands.append(band_keys(s).view(np.int64) if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()),
             pa.array(np.array(low, np.uint64).view(np.int64)), pa.array(np.array(high, np.uint64).view(np.int64)),
             pa.array(bands, pa.list_(pa.int64()))],
            names=["id", "n_shingles", "set_low", "set_high", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s.view(np.int64) for s in _sets(batch.column(1))]
        at = np.cumsum([0, *map(len, sets)])
        for first in range(0, len(sets), 500):
            part = sets[first:first + 500]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(part)),
                 pa.ListArray.from_arrays(pa.array(at[first:first + len(part) + 1] - at[first], pa.int32()),
                                          pa.array(np.concatenate(part)))],
                names=["id", "shingles"])


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a step's rows to the shared folder and read them back."""
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def _likely(ids: DataFrame) -> Callable[[Column], Column]:
    """A test that all of ``ids`` pass and few others, by a fixed number of marks.

    It keeps most texts that aren't needed out of a shuffle; a join decides.
    """
    marks = np.zeros(MARKS, bool)
    marks[ids.select(F.pmod(F.xxhash64("id"), F.lit(MARKS)).alias("mark")).distinct().toArrow()["mark"].to_numpy()] = True

    @F.arrow_udf("boolean")
    def marked(column: pa.Array) -> pa.Array:
        return pa.array(marks[column.to_numpy()])

    return lambda column: marked(F.pmod(F.xxhash64(column), F.lit(MARKS)))


def components(nodes: DataFrame, links: DataFrame, folder: str, name: str) -> DataFrame:
    """Smallest reachable id for every node: ``(id, component)``.

    ``links`` has columns ``a`` and ``b``.  Each round every node takes the
    smallest label around it, then its label's own label, which halves the
    length of chains.  Rounds end when no label changes.
    """
    both = _stored(links.select("a", "b").union(links.select("b", "a")).distinct(), folder, f"{name}-edges")
    linked = _stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m"))
                     .select("id", F.least("id", "m").alias("component")), folder, f"{name}-0")
    step = 0
    while True:
        step += 1
        near = (both.join(linked.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        low = linked.join(near, "id").select("id", F.col("component").alias("was"),
                                             F.least("component", "near").alias("low"))
        jump = linked.select(F.col("id").alias("low"), F.col("component").alias("next"))
        found = _stored(low.join(jump, "low", "left").select(
            "id", F.least("low", F.coalesce("next", "low")).alias("component"), "was"), folder, f"{name}-{step}")
        linked = found.select("id", "component")
        if not found.where("component != was").limit(1).count():
            break
    return nodes.select("id").join(linked, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        total += np.bincount(batch.column(0).flatten().to_numpy() & (COUNTERS - 1), minlength=COUNTERS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])


def _rarest(counts: np.ndarray, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of each set that decide on a link, rarest first, with their places."""
    for batch in batches:
        sizes, rows, places, found = [], [], [], []
        for row, shingles in enumerate(batch.column(2)):
            own = shingles.values.to_numpy()
            seen = counts[own & (COUNTERS - 1)]
            first = np.lexsort((own, seen))[:len(own) * (100 - percent) // 100 + 1]
            shared = np.flatnonzero(seen[first] > 1)  # what was counted once is in no other set
            sizes.append(np.full(len(shared), len(own)))
            rows.append(np.full(len(shared), row))
            places.append(shared)
            found.append(own[first[shared]])
        if rows:
            own_row = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(own_row), batch.column(1).take(own_row), *(pa.array(np.concatenate(x)) for x in (sizes, places, found))],
                names=["id", "component", "n", "at", "shingle"])


def _prefix_pairs(rest: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Pairs across components that can reach the threshold.

    Each set is put in order of how rare its shingles are.  Of two linked sets,
    the smaller shares more than ``2 * percent / (100 + percent)`` of its
    shingles with the other, so one of its first few is among them; the larger
    is searched a little deeper.  An edited copy that misses the threshold with
    the text it came from has more edits than that, so it meets only copies
    with the same edits, however many share the rest.

    Any order that all sets share gives every pair.  This one comes from a
    fixed number of counters that shingles share, so sets are put in order where
    they stand.
    """
    counted = sets.select("shingles").mapInArrow(_count_shingles, "counter long, n long").groupBy("counter").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    first = _stored(rest.join(sets, "id").select("id", "component", "shingles").mapInArrow(
        partial(_rarest, counts, percent), "id long, component long, n long, at long, shingle long"), folder, "leftovers")
    small = first.where(F.col("at") <= F.col("n") - F.ceil(F.col("n") * 2 * percent / (100 + percent)))
    large = first.select(F.col("id").alias("b"), F.col("component").alias("cb"), F.col("n").alias("nb"),
                         F.col("at").alias("bt"), F.col("shingle").alias("of_b"))
    common = F.least(F.col("n") - F.col("at"), F.col("nb") - F.col("bt"))
    return small.join(large, (F.col("shingle") == F.col("of_b")) & (F.col("component") != F.col("cb"))
                      & (F.struct("n", "id") < F.struct("nb", "b"))
                      & ((100 + percent) * common >= percent * (F.col("n") + F.col("nb")))).select(
        F.least("id", "b").alias("a"), F.greatest("id", "b").alias("b"))


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              percent: int = 85) -> DataFrame:
    """``(id_col, n_shingles, component_id, kept)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included; ``kept`` marks that row.  Texts without words, null ones
    included, have an empty set and stay alone.  Rows without an id are
    returned alone, with a null component, and kept.  Rows that repeat an id
    with the same text count once each.  Other columns are not read.
    """
    spark: SparkSession = docs.sparkSession
    folder = work_path(spark, "near_duplicates")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = _stored(source.mapInArrow(
        _signatures, "id long, n_shingles long, set_low long, set_high long, bands array<long>"), folder, "signed")

    same = ["set_low", "set_high", "n_shingles"]
    known = signed.where("n_shingles > 0 and id is not null")
    groups = _stored(known.groupBy(*same).agg(F.min("id").alias("rep"), F.any_value("bands").alias("bands")),
                     folder, "groups")
    buckets = groups.select(F.col("rep").alias("id"), "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = buckets.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = _stored(buckets.join(shared, ["band", "key"]), folder, "shared")
    neighbours = buckets.groupBy("id").agg(F.sum("n").alias("near"))
    buckets = _stored(buckets.drop("n").join(neighbours, "id"), folder, "buckets")

    members = buckets.select("id").distinct()
    sets = _stored(source.where(_likely(members)(F.col("id"))).join(members, "id").groupBy("id").agg(F.min("text").alias("text"))
                   .mapInArrow(_full_sets, "id long, shingles array<long>"), folder, "sets")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
        right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
        common = F.size(F.array_intersect("of_a", "of_b"))
        return _stored(pairs.join(left, "a").join(right, "b").where(
            100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"), folder, name)

    def close(a: str, b: str):
        """Sizes that allow the threshold at all."""
        return 100 * F.least(a, b) >= percent * F.greatest(a, b)

    links, labels = None, members.select("id", F.col("id").alias("component"))
    for step in range(STAR_PASSES + 1):
        state = buckets.join(labels, "id")
        if step < STAR_PASSES:
            turn = F.pmod(F.xxhash64("id"), F.lit(STAR_PASSES)) == step
            centre = F.max(F.struct((turn | F.lit(step == 0)).alias("turn"), "near", "id", "n_shingles", "component"))
            stars = state.groupBy("band", "key").agg(centre.alias("c"))
            pairs = state.join(stars, ["band", "key"]).where(
                (F.col("component") != F.col("c.component")) & close("n_shingles", "c.n_shingles")).select(
                F.least("id", "c.id").alias("a"), F.greatest("id", "c.id").alias("b"))
        else:
            mixed = state.groupBy("band", "key").agg(
                F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("band", "key")
            rest = state.join(mixed, ["band", "key"]).select("id", "n_shingles", "component").distinct()
            pairs = _prefix_pairs(rest, sets, percent, folder)
        found = confirmed(_stored(pairs.distinct(), folder, f"pairs-{step}"), f"links-{step}")
        links = found if links is None else links.union(found)
        labels = _stored(components(members, links, folder, f"step-{step}"), folder, f"labels-{step}")

    reps = groups.select(*same, "rep").join(
        labels.select(F.col("id").alias("rep"), "component"), "rep", "left").select(
        *same, F.coalesce("component", "rep").alias("component"))
    joined = signed.drop("bands").join(reps, same, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return joined.select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        (F.col("id").isNull() | (F.col("id") == component)).alias("kept"))
