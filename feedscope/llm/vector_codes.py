"""Short codes for vectors: product quantisation with exact nearest entries.

A vector is cut into equal parts, and each part is replaced by the index of the
nearest entry of that part's codebook.  Codebooks are fitted by rounds of
assigning every part of every vector and moving each entry to the mean of its
parts.

The nearest entry is found by Orchard's search.  Each entry has a list of all
entries sorted by their distance from it.  A search walks down the list of its
current entry, jumps to the list of any entry that is nearer, skips entries it
has seen, and ends at the first one more than twice the current distance away:
none beyond can be nearer.

Components are integers, ``floor(4096 * x)``, so distances and means are exact
and results don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each point's nearest entry, and their squared distance.

    All points search at once, one step of their own lists at a time.  Of
    entries at the same distance the first wins.
    """
    between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    lists = np.argsort(between, axis=1, kind="stable")
    apart = np.take_along_axis(between, lists, axis=1)
    current = np.zeros(len(points), np.int64)
    distance = ((points - entries[0]) ** 2).sum(axis=1)
    seen = np.zeros((len(points), len(entries)), bool)
    seen[:, 0] = True
    place = np.zeros(len(points), np.int64)
    searching = np.arange(len(points))
    while len(searching):
        at, step = current[searching], place[searching]
        within = apart[at, step] <= 4 * distance[searching]
        searching, at, step = searching[within], at[within], step[within]
        entry = lists[at, step]
        place[searching] += 1
        new = ~seen[searching, entry]
        asked, entry = searching[new], entry[new]
        seen[asked, entry] = True
        found = ((points[asked] - entries[entry]) ** 2).sum(axis=1)
        nearer = (found < distance[asked]) | ((found == distance[asked]) & (entry < current[asked]))
        moved = asked[nearer]
        current[moved], distance[moved], place[moved] = entry[nearer], found[nearer], 0
        searching = searching[place[searching] < len(entries)]
    return current, distance


@dataclass(frozen=True)
class Codebooks:
    """Entries of all parts, one row per index: ``entries[i]`` holds entry i of every part side by side."""

    entries: np.ndarray
    parts: int = PARTS

    def spans(self) -> list[slice]:
        """The columns of each part."""
        size = self.entries.shape[1]
        return [slice(k * size // self.parts, (k + 1) * size // self.parts) for k in range(self.parts)]

    def components(self) -> list[int]:
        """All components by part, entry and position within the part."""
        return [int(x) for span in self.spans() for entry in self.entries[:, span] for x in entry]


def _limit(size: int) -> int:
    """The largest component for which four times a squared distance fits 64 bits."""
    return isqrt(2**58 // size)


def whole_numbers(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of integers; components beyond ``_limit`` are set to it."""
    size = len(column[0])
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
    return np.clip(np.floor(flat * SCALE), -_limit(size), _limit(size)).astype(np.int64)


def usable(vector: str | Column) -> Column:
    """Whether a vector has components, none of them null, infinite or not a number."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def codeable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows whose vectors can share codebooks.

    Vectors that are null, empty or hold null or non-finite components go.
    So do vectors of another length than that of the smallest id.
    """
    kept = vectors.where(usable(vector_col))
    first = kept.orderBy(F.col(id_col).asc_nulls_last(), vector_col).select(F.size(vector_col)).first()
    return kept.where(F.size(vector_col) == first[0]) if first else kept


def _part_sums(books: Codebooks):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros_like(books.entries), np.zeros_like(books.entries)
        for batch in batches:
            if not batch.num_rows:
                continue
            points = whole_numbers(batch.column(0))
            for span in books.spans():
                index, _ = nearest(points[:, span], books.entries[:, span])
                np.add.at(total[:, span], index, points[:, span])
                members[:, span] += np.bincount(index, minlength=len(total))[:, None]
        used = np.flatnonzero(members)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used]), pa.array(members.ravel()[used])],
                                         names=["place", "total", "members"])
    return sums


def fit(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = PARTS,
        entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks fitted to all ``vectors``, which must be ``codeable``; None if there are none.

    They start as the vectors with the smallest ids (null ids come last, ties
    go by the vectors), fewer than ``entries`` where there are fewer vectors.
    Every task adds up its own vectors, so what is shuffled and what reaches
    the driver depends on the size of the codebooks only.
    """
    points = vectors.select(F.col(vector_col).cast("array<double>").alias("v"), F.col(id_col).alias("id"))
    first = points.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).collect()
    if not first:
        return None
    books = Codebooks(whole_numbers(pa.array([r.v for r in first], pa.list_(pa.float64()))), parts)
    for _ in range(rounds):
        sums = points.select("v").mapInArrow(_part_sums(books), "place long, total long, members long").groupBy(
            "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect()
        moved = books.entries.copy()
        for r in sums:
            moved.flat[r.place] = r.total // r.members
        books = Codebooks(moved, parts)
    return books


def code_column(vector: str, books: Codebooks) -> Column:
    """``struct<code: string, error: long>``: two hex digits per part, and the
    squared distance between the vector and the entries that stand for it."""
    @F.arrow_udf("struct<code:string,error:long>")
    def code(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.struct([("code", pa.string()), ("error", pa.int64())]))
        points = whole_numbers(column)
        found = [nearest(points[:, span], books.entries[:, span]) for span in books.spans()]
        indexes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
        return pa.StructArray.from_arrays(
            [pa.array([row.tobytes().hex() for row in indexes]), pa.array(sum(distance for _, distance in found))],
            names=["code", "error"])

    return code(F.col(vector).cast("array<double>"))
