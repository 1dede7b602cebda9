"""Training sequences filled with documents that are about the same things.

Documents are packed into sequences of a fixed number of tokens.  A sequence
starts with a seed document.  A BM25 index, asked for the seed's most telling
terms, gives its nearest unused neighbours, which fill the rest in that order.  The last one is
cut where the sequence is full, and what is left of it seeds the next sequence,
so nothing is dropped and nothing is padded.

The index is sharded.  Terms are token ids, so their statistics over all
documents have at most one row per entry of the vocabulary.  Each document goes
to a shard by its most telling term, the one with the highest BM25 weight.
Terms that many documents have are spread over several shards.  A task reads
its shards one after the other and never holds more than one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.session import stored, work_path

K1, B = 1.2, 0.75
#: Terms of the seed that the index is asked for: those with the highest weights.
QUERY_TERMS = 64
#: Tokens in one shard of the index, in one group of documents that stay together, and in one task.
SHARD_TOKENS, GROUP_TOKENS, TASK_TOKENS = 1 << 20, 1 << 17, 1 << 22

PIECES = "id long, start long, length long, ids binary, doc_tokens long, sequence long, offset long"


@dataclass(frozen=True)
class TermStatistics:
    """What BM25 knows of a whole corpus: documents, tokens, and documents with each term."""

    documents: int
    tokens: int
    seen: np.ndarray

    @cached_property
    def rarity(self) -> np.ndarray:
        """Inverse document frequency of each term; terms in half of the documents or more have none."""
        return np.maximum(0, np.log((self.documents - self.seen + 0.5) / (self.seen + 0.5)))

    def weights(self, counts: np.ndarray, terms: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """BM25 weight of terms with these counts in documents of these lengths."""
        mean = self.tokens / max(1, self.documents)
        return self.rarity[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths / mean))


def _tokens(column: pa.Array, id_bytes: int) -> Iterator[np.ndarray]:
    return (np.frombuffer(x.as_buffer(), f"<u{id_bytes}") for x in column)


def _terms(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of a document that has tokens, and their counts."""
    ids = np.sort(ids, kind="stable")
    edges = np.flatnonzero(ids[1:] != ids[:-1]) + 1
    first = np.concatenate(([0], edges))
    return ids[first], np.concatenate((edges, [len(ids)])) - first


def _document_terms(id_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(0, np.int64)
    for batch in batches:
        for ids in _tokens(batch.column(0), id_bytes):
            terms, _ = _terms(ids)
            if terms[-1] >= len(seen):
                seen = np.append(seen, np.zeros(int(terms[-1]) + 1 - len(seen), np.int64))
            seen[terms] += 1
    terms = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(seen[terms])], names=["term", "seen"])


def term_statistics(docs: DataFrame, ids_col: str = "ids", id_bytes: int = 4) -> TermStatistics:
    """Statistics of all documents, none of them without tokens; one row per vocabulary entry at most reaches the driver."""
    counts = docs.select(ids_col).mapInArrow(partial(_document_terms, id_bytes), "term long, seen long").groupBy("term").agg(
        F.sum("seen").alias("seen")).collect()
    seen = np.zeros(max((r.term for r in counts), default=-1) + 1, np.int64)
    for r in counts:
        seen[r.term] = r.seen
    documents, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(ids_col)), F.lit(0))).first()
    return TermStatistics(documents, size // id_bytes, seen)


def group_column(id_col: str, ids_col: str, statistics: TermStatistics, id_bytes: int = 4) -> Column:
    """The group of documents that each one belongs to: its most telling term, and a
    part of it where documents with that term would fill several groups."""
    @F.arrow_udf("long")
    def group(spread: pa.Array, column: pa.Array) -> pa.Array:
        parts = np.ceil(statistics.seen * (statistics.tokens / statistics.documents / GROUP_TOKENS)).astype(np.int64)
        best = np.zeros(len(column), np.int64)
        for row, ids in enumerate(_tokens(column, id_bytes)):
            terms, counts = _terms(ids)
            best[row] = terms[statistics.weights(counts, terms, np.float64(len(ids))).argmax()]
        return pa.array(best << 32 | spread.to_numpy() % parts[best])

    return group(F.xxhash64(id_col), ids_col)


class Index:
    """The BM25 index of one shard."""

    def __init__(self, documents: list[np.ndarray], statistics: TermStatistics):
        found = [_terms(ids) for ids in documents]
        owner = np.repeat(np.arange(len(found)), [len(terms) for terms, _ in found])
        terms, counts = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found, strict=True)) if found else (owner, owner)
        weights = statistics.weights(counts, terms, np.array([len(d) for d in documents], np.float64)[owner])
        telling = weights > 0
        order = np.argsort(terms[telling], kind="stable")
        self.terms, self.owner, self.weights = (x[telling][order] for x in (terms, owner, weights))
        self.size, self.statistics = len(documents), statistics

    def scores(self, seed: np.ndarray) -> np.ndarray:
        """Every document's score for the most telling terms of ``seed``."""
        terms, counts = _terms(seed)
        weights = self.statistics.weights(counts, terms, np.float64(len(seed)))
        query = np.sort(terms[np.argsort(-weights, kind="stable")[:QUERY_TERMS]]).astype(np.int64)
        found = [slice(a, b) for a, b in zip(np.searchsorted(self.terms, query).tolist(),
                                             np.searchsorted(self.terms, query, "right").tolist(), strict=True) if a < b]
        if not found:
            return np.zeros(self.size)
        return np.bincount(np.concatenate([self.owner[f] for f in found]), np.concatenate([self.weights[f] for f in found]), self.size)


class Packer:
    """Fills the sequences of one task, shard by shard."""

    def __init__(self, statistics: TermStatistics, length: int):
        self.statistics, self.length = statistics, length
        self.next_lengths: list[int] = []
        self.open: list[tuple] = []  # pieces of the sequence that is being filled
        self.filled = self.sequences = 0
        self.seed = np.zeros(0, np.uint32)  # the document that it began with

    def _put(self, key: int | None, ids: np.ndarray, start: int = 0) -> Iterator[tuple]:
        """Add a document from token ``start`` on; the pieces of full sequences come out."""
        while start < len(ids):
            if not self.filled:
                self.seed = ids
            stop = min(len(ids), start + self.length - self.filled)
            self.open.append((key, ids, start, stop, self.sequences, self.filled))
            self.filled += stop - start
            start = stop
            if self.filled == self.length:
                yield from self.open
                self.open, self.filled = [], 0
                self.sequences += 1
                self.length = self.next_lengths.pop() if self.next_lengths else self.length

    def shard(self, keys: list, documents: list[np.ndarray]) -> Iterator[tuple]:
        """Pack all documents of a shard, going on with the open sequence.

        Where no document is left over from the sequence before, the next
        unused one becomes the seed.  Documents without a telling term in common
        with the seed come last, in their own order.
        """
        index, used = Index(documents, self.statistics), np.zeros(len(documents), bool)
        scores, asked = np.zeros(len(documents)), None
        for _ in documents:
            if not self.filled:
                best = int(used.argmin())
            else:
                if asked is not self.seed:
                    asked = self.seed
                    scores = index.scores(asked)
                    scores[used] = -1
                best = int(scores.argmax())
            used[best], scores[best] = True, -1
            yield from self._put(keys[best], documents[best])

    def rest(self) -> Iterator[tuple]:
        """The last sequence, cut into lengths that are powers of two, which need no padding."""
        left, size = self.open, self.filled
        if size:
            self.open, self.filled = [], 0
            self.next_lengths = [1 << bit for bit in range(size.bit_length()) if size >> bit & 1]
            self.length = self.next_lengths.pop()
        for key, ids, start, *_ in left:
            yield from self._put(key, ids, start)


def _pack(statistics: TermStatistics, length: int, id_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packer, first = Packer(statistics, length), TaskContext.get().partitionId() << 40
    keys, documents, size = [], [], 0

    def rows(pieces: Iterator[tuple]) -> pa.RecordBatch:
        out = [(key, start, stop - start, ids[start:stop].astype("<u4").tobytes(), len(ids), first + sequence, offset)
               for key, ids, start, stop, sequence, offset in pieces]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        columns = zip(*out, strict=True) if out else [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                                          names=["id", "start", "length", "ids", "doc_tokens", "sequence", "offset"])

    for batch in batches:
        for key, ids in zip(batch.column(0).to_pylist(), _tokens(batch.column(1), id_bytes), strict=True):
            keys.append(key)
            documents.append(ids)
            size += len(ids)
            if size >= SHARD_TOKENS:
                yield rows(packer.shard(keys, documents))
                keys, documents, size = [], [], 0
    yield rows(packer.shard(keys, documents))
    yield rows(packer.rest())


def pack(docs: DataFrame, id_col: str = "doc_id", ids_col: str = "ids", length: int = 2048,
         id_bytes: int = 4) -> DataFrame:
    """Pieces of documents and their places in sequences of ``length`` tokens, a power of two.

    ``ids_col`` holds packed token ids, little-endian with ``id_bytes`` each; two
    bytes do for a vocabulary of up to 65,536 and halve what is shuffled.  Every
    row of ``docs`` with tokens is a document of its own, also where ids are
    null or repeated; rows without tokens have no piece.  Columns: ``id_col``,
    ``start`` (the document's tokens before the piece), ``length``, ``ids`` (four
    bytes each), ``doc_tokens`` (of the whole document), ``sequence`` and ``offset`` (where
    the piece begins in it).  Each task's last sequence is cut into shorter ones
    whose lengths are powers of two; all others are full.
    """
    folder = work_path(docs.sparkSession, "packing")
    source = stored(docs.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).alias("ids")),
                    f"{folder}/tokens").where(F.octet_length("ids") > 0)
    statistics = term_statistics(source, id_bytes=id_bytes)
    dealt = source.withColumn("group", group_column("id", "ids", statistics, id_bytes)).repartition(
        statistics.tokens // TASK_TOKENS + 1, "group").sortWithinPartitions("group", "id", "ids")
    return dealt.select("id", "ids").mapInArrow(partial(_pack, statistics, length, id_bytes), PIECES).withColumnRenamed("id", id_col)
