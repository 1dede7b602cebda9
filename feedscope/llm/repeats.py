"""Removal of long byte strings that a corpus has had before.

A byte goes when a string of 100 bytes covers it that also starts earlier, in
a document with a smaller id or further up in the same one.

Texts are first cut into segments so that equal strings get equal segments:
among the 28-byte strings inside each 100-byte window the one with the lowest
hash is the window's anchor, and neighbouring windows with the same anchor
form a segment.  Windows with different anchors differ, so only segments that
share an anchor need comparing, and equal segments are compared once.

Segments that share an anchor without being equal are compared by merging
Burrows-Wheeler transforms.  Two shards of them are transformed by themselves.
The merge starts with one shard after the other and refines how their suffixes
interleave: one stable sort by the symbol before each suffix extends the prefix
by which suffixes are in order by that symbol.  A symbol is two, four or five
bytes, so suffixes that stay in one interval for 50, 25 or 20 rounds share 100
bytes.  No suffix is sorted again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm import texts
from feedscope.session import work_path

LENGTH = 100
ANCHOR = 28
WINDOWS = LENGTH - ANCHOR + 1
#: Bytes of segments that are merged together, which takes about 75 times as much
#: memory.  Where the segments around one anchor have eight times as many, each of their
#: windows goes to a group by a hash of its bytes, so that equal windows meet.
GROUP_BYTES = 1 << 18

_VALUES = np.random.default_rng(29).integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = np.uint64(36)


def segments(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, segment hash, row, first window and number of windows of each segment.

    An anchor is the leftmost string with the lowest 28 hash bits, whatever
    stands around the window.
    """
    if len(data) < LENGTH:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    sums, down = texts.prefix_sums(data, _VALUES)
    hashes = texts.mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:len(data) - ANCHOR + 1])
    lowest = (hashes >> _PLACE << _PLACE) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while 2 * size <= WINDOWS:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    lowest = np.minimum(lowest[:len(lowest) - WINDOWS + size], lowest[WINDOWS - size:])
    anchor = (lowest & np.uint64(2**36 - 1)).view(np.int64)
    long_rows = np.flatnonzero(np.diff(at) >= LENGTH)
    first, end = at[long_rows], at[long_rows + 1] - LENGTH + 1
    edge = np.ones(len(anchor) + 1, bool)
    edge[1:-1] = anchor[1:] != anchor[:-1]
    edge[first] = edge[end] = True
    edges = np.flatnonzero(edge)
    start, stop = edges[:-1], edges[1:]
    row = np.searchsorted(at, start, "right") - 1
    inside = stop <= at[row + 1] - LENGTH + 1
    start, stop, row = start[inside], stop[inside], row[inside]
    content = texts.mix((sums[stop + LENGTH - 1] - sums[start]) * down[start] + (stop - start).astype(np.uint64))
    return hashes[anchor[start]], content, row, start - at[row], stop - start


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, data, at in texts.blocks(batch.column(2)):
            anchor, content, row, start, n = segments(data, at)
            own = pa.array(row + first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), batch.column(0).take(own),
                 batch.column(1).take(own), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))],
                names=["anchor", "segment", "id", "version", "start", "n"])


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes of a text in order of their first 128 bytes.

    The text is cyclic.  Ranks by 8 bytes come from one sort, and each
    further sort doubles their length.
    """
    rank = np.zeros(len(text), np.uint64)
    for k in range(8):
        rank = rank << np.uint64(8) | np.roll(text, -k).astype(np.uint64)
    size = 8
    while True:
        order = np.argsort(rank)
        if size >= 128:
            return order
        ordered = rank[order]
        new = np.zeros(len(text), np.uint64)
        new[1:] = ordered[1:] != ordered[:-1]
        rank[order] = np.cumsum(new, dtype=np.uint64)
        rank = rank << np.uint64(32) | np.roll(rank, -size)
        size *= 2


def symbols_before(shards: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """The symbol before each place of cyclic texts, and its width in bytes.

    Symbols are 16-bit numbers in the order of their bytes, as wide as the
    number of different ones allows.
    """
    for width in (5, 4, 2):
        found = np.concatenate([sum((np.roll(s, k).astype(np.uint64) << np.uint64(8 * (k - 1)) for k in range(1, width + 1)),
                                    np.zeros(len(s), np.uint64)) for s in shards])
        if width > 2:
            known, found = np.unique(found, return_inverse=True)
        if width == 2 or len(known) <= 1 << 16:
            break
    return np.split(found.astype(np.uint16), np.cumsum([len(s) for s in shards])[:-1]), width


def merge(first: np.ndarray, second: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave two transforms: which suffixes are the second's, and the interval of each.

    Suffixes in one interval share their first ``rounds`` symbols.
    """
    other = np.repeat([False, True], [len(first), len(second)])
    interval = np.zeros(len(other), np.int32)
    before = np.empty(len(other), np.uint16)
    for _ in range(rounds):
        before[~other], before[other] = first, second
        order = np.argsort(before, kind="stable")
        other, interval, symbols = other[order], interval[order], before[order]
        new = (interval[1:] != interval[:-1]) | (symbols[1:] != symbols[:-1])
        interval[0] = 0
        np.cumsum(new, out=interval[1:])
    return other, interval


def earlier_windows(strings: list[bytes]) -> list[np.ndarray]:
    """For strings in order of age, the windows of each that an earlier one has.

    Symbols are bytes plus one; UTF-8 has no byte 255, and zero ends a string.
    """
    ends = np.cumsum([len(s) + 1 for s in strings])
    text = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)
    half = int(ends[np.searchsorted(ends, len(text) // 2)]) if len(strings) > 1 else 0
    low, high = suffix_order(text[:half]), suffix_order(text[half:])
    (low_symbols, high_symbols), width = symbols_before([text[:half], text[half:]])
    other, interval = merge(low_symbols[low], high_symbols[high], LENGTH // width)
    suffix = np.empty(len(text), np.int64)
    suffix[~other], suffix[other] = low, high + half
    owner = np.searchsorted(ends, suffix, "right")
    whole = suffix + LENGTH < ends[owner]
    suffix, interval = suffix[whole], interval[whole]
    order = np.lexsort((suffix, interval))
    suffix, interval = suffix[order], interval[order]
    again = np.sort(suffix[1:][interval[1:] == interval[:-1]])
    starts = ends - [len(s) + 1 for s in strings]
    at = np.searchsorted(again, [*starts, len(text)])
    return [again[a:b] - s for a, b, s in zip(at[:-1], at[1:], starts, strict=True)]


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of wanted segments; around hot anchors, of each window by itself."""
    for batch in batches:
        out = []
        for key, version, text, wanted in zip(*batch.columns, strict=True):
            key, version, data = key.as_py(), version.as_py(), text.as_buffer().to_pybytes()
            for w in wanted.as_py():
                start, n = w["start"], w["n"]
                if w["parts"] == 1:
                    out.append((w["bucket"], 0, key, version, start, data[start:start + n + LENGTH - 1]))
                else:
                    for k in range(start, start + n):
                        window = data[k:k + LENGTH]
                        part = int.from_bytes(hashlib.blake2b(window, digest_size=6).digest()) % w["parts"]
                        out.append((w["bucket"], 1 + part, key, version, k, window))
            if len(out) > 5000:
                yield _string_rows(out)
                out = []
        yield _string_rows(out)


def _string_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(_STRINGS)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _STRINGS, strict=True)], schema=_STRINGS)


_STRINGS = pa.schema([("bucket", pa.int64()), ("part", pa.int64()), ("id", pa.int64()), ("version", pa.int64()),
                      ("start", pa.int32()), ("string", pa.binary())])


def _repeated_spans(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values(["id", "version", "start"])
    found = earlier_windows([bytes(s) for s in group["string"]])
    own = np.repeat(np.arange(len(group)), [len(f) for f in found])
    start = group["start"].to_numpy()[own] + np.concatenate([np.zeros(0, np.int64), *found])
    new = np.ones(len(start), bool)
    new[1:] = (np.diff(own) != 0) | (np.diff(start) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1 if len(start) else first
    return pd.DataFrame({"id": group["id"].to_numpy()[own[first]], "version": group["version"].to_numpy()[own[first]],
                         "start": start[first].astype(np.int32), "stop": (start[last] + LENGTH).astype(np.int32)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, n_bytes, spans = [], [], []
        for text, repeated in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            data, runs = (text or "").encode(), []
            for s in sorted((s["start"], s["stop"]) for s in repeated or ()):
                if runs and s[0] <= runs[-1][1]:
                    runs[-1] = (runs[-1][0], max(runs[-1][1], s[1]))
                else:
                    runs.append(s)
            kept.append(b"".join(data[a:b] for a, b in zip([0, *(b for _, b in runs)], [*(a for a, _ in runs), len(data)],
                                                           strict=True)))
            n_bytes.append(len(data))
            spans.append([{"start": a, "stop": b} for a, b in runs])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(kept, pa.binary()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))],
            names=["id", "n_bytes", "kept_bytes", "removed"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``(id_col, n_bytes, kept_bytes, removed)`` for every row of ``docs``.

    ``removed`` lists the maximal removed runs of bytes.  ``kept_bytes`` may
    split a character, so it is binary.  Null texts are empty.  Rows that
    repeat id and text are one document and get the same result; rows that
    share an id only are ordered by a hash of their texts; rows without an id
    come first.
    """
    folder = work_path(docs.sparkSession, "repeats")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")

    text = F.col(text_col).cast("string")
    ids = F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("id")
    repeated = docs.select(ids).groupBy("id").count().where("count > 1").limit(1).count()
    version = F.xxhash64(text) if repeated else F.lit(0).cast("long")  # tells rows with one id apart
    key = ["id", "version"] if repeated else ["id"]
    source = docs.select(ids, version.alias("version"), text.alias("text"))
    cut = source.mapInArrow(_segment_rows, "anchor long, segment long, id long, version long, start int, n int")
    # Stored, these tables have a known size, and the joins with them can split a common anchor.
    shared = stored(cut.groupBy("anchor").agg(F.count("*").alias("seen")).where("seen > 1").select("anchor"), "shared")
    found = stored(cut.join(shared, "anchor"), "segments")
    first = stored(found.groupBy("anchor", "segment").agg(F.min(F.struct("id", "version", "start", "n")).alias("f")),
                   "first")
    later = found.join(first, ["anchor", "segment"]).where(
        F.struct("id", "version", "start") > F.struct("f.id", "f.version", "f.start")).select(
        "id", "version", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("stop"))

    unequal = stored(first.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("f.n").alias("windows")).where(
        "kinds > 1").withColumn("bytes", F.col("windows") + (LENGTH - 1) * F.col("kinds")), "unequal")
    total = unequal.agg(F.sum("bytes")).first()[0] or 0
    parts = F.when(F.col("bytes") > 8 * group_bytes, F.ceil(F.col("windows") * LENGTH / group_bytes) + 1).otherwise(1)
    wanted = first.join(unequal, "anchor").select("f.*", F.struct(
        F.pmod("anchor", F.lit(total // group_bytes + 1)).alias("bucket"), "f.start", "f.n", parts.alias("parts")).alias("w")).groupBy(
        *key).agg(F.collect_list("w").alias("wanted"))
    strings = (source.dropDuplicates(key) if repeated else source).join(wanted, key).select(
        "id", "version", "text", "wanted").mapInArrow(
        _strings, "bucket long, part long, id long, version long, start int, string binary")
    partly = strings.groupBy("bucket", "part").applyInPandas(
        _repeated_spans, "id long, version long, start int, stop int")

    spans = later.union(partly).groupBy(*key).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    out = source.join(spans, key, "left").select("id", "text", "spans").mapInArrow(
        _cut, "id long, n_bytes long, kept_bytes binary, removed array<struct<start:int,stop:int>>")
    return out.select(F.when(F.col("id") != -2**63, F.col("id")).alias(id_col), "n_bytes", "kept_bytes", "removed")
