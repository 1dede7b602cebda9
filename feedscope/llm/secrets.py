"""Secrets in texts: fixed key formats, and random strings by Markov models.

Three formats are matched by pattern: assignments to a password-like name,
access key ids, and long hexadecimal strings.  Keys of any other format are
found by what they have in common, randomness.  Two first-order character
models are counted over the whole corpus, one from strings that the patterns
mark as secrets, one from all other long strings.  A string is reported when
the first model explains it better by a set log-likelihood ratio.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
MIN_RATIO = 12.0  # natural log: odds of 160,000 to 1
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_CHARS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_N = len(_CHARS) + 1  # index 0 stands before the first character
_INDEX = np.zeros(128, np.int64)
_INDEX[[ord(c) for c in _CHARS]] = np.arange(1, _N)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of every fixed-format secret, in order.

    Offsets count code points.  Matches of one kind do not overlap; those of
    different kinds may.
    """
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def transitions(string: str) -> np.ndarray:
    """Cell numbers of a string's character pairs, from its start on."""
    at = _INDEX[np.frombuffer(string.encode("ascii"), np.uint8)]
    return np.concatenate([[0], at[:-1]]) * _N + at


def _labelled(text: str, known: list[tuple[int, int, int]] | None = None) -> Iterator[tuple[bool, int, int]]:
    """Long strings of a text with whether a pattern marks them as a secret."""
    starts = None
    for m in _LONG.finditer(text):
        if starts is None:
            known = pattern_spans(text) if known is None else known
            starts, furthest = [a for a, _, _ in known], list(accumulate((b for _, _, b in known), max))
        before = bisect_left(starts, m.end())  # spans that start before the string ends
        yield before > 0 and furthest[before - 1] > m.start(), m.start(), m.end()


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, _N * _N), np.int64)
    for batch in batches:
        for x in batch.column(0):
            text = x.as_py() or ""
            for secret, start, end in _labelled(text):
                np.add.at(total[int(secret)], transitions(text[start:end]), 1)
    label, cell = np.nonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(cell), pa.array(total[label, cell])],
                                     names=["label", "cell", "n"])


def fit_ratio(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log-likelihood ratio of each character pair, random string over ordinary.

    Counts cover all texts; only the two tables of counts, with a fixed number
    of cells, reach the driver.  Both models start from one count a cell, so
    a corpus without secrets, or without texts, gives a usable model.  The model
    of random strings is half the known secrets' and half an even choice of all
    characters, so that keys in another alphabet are found too.
    """
    rows = (docs.select(F.col(text_col).cast("string")).mapInArrow(_counts, "label long, cell long, n long")
            .groupBy("label", "cell").agg(F.sum("n").alias("n")).collect())
    total = np.ones((2, _N, _N))
    for row in rows:
        total[row.label, row.cell // _N, row.cell % _N] += row.n
    ordinary, known = total / total.sum(axis=2, keepdims=True)
    return np.log((known + 1 / _N) / 2 / ordinary).ravel()


def find_spans(text: str, ratio: np.ndarray, min_ratio: float = MIN_RATIO) -> list[dict]:
    """All secrets of one text by start: pattern matches, then random strings
    that touch none of them."""
    known = pattern_spans(text)
    found = [(start, 3, end) for secret, start, end in _labelled(text, known)
             if not secret and ratio[transitions(text[start:end])].sum() >= min_ratio]
    return [{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in sorted(known + found)]


def secrets_column(text: str | Column, ratio: np.ndarray, min_ratio: float = MIN_RATIO) -> Column:
    """Spans of all secrets in a text column; null and empty texts have none."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(SPANS)
    def spans(column: pa.Array) -> pa.Array:
        return pa.array((find_spans(x.as_py() or "", ratio, min_ratio) for x in column), kind)

    return spans(text)


def spans_text(spans: str | Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redacted(text: str | Column, spans: str | Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans by one."""
    @F.arrow_udf("string")
    def masked(column: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for x, places in zip(column.to_pylist(), found.to_pylist(), strict=True):
            if x and places:
                parts, done = [], 0
                for s in places:
                    if s["start"] >= done:
                        parts += [x[done:s["start"]], mark]
                    done = max(done, s["end"])
                x = "".join(parts) + x[done:]
            out.append(x)
        return pa.array(out, pa.string())

    return masked(text, spans)
