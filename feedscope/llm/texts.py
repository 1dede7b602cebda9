"""Words and word shingles of Arrow text columns, as numpy arrays.

A word is a run of bytes other than space and the control characters 9 to 13.
Hashes come from one pass over the bytes of many texts at once: the sum of
``value[byte] * BASE ** position`` over a word, divided by ``BASE ** start``,
does not depend on where the word stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes that part words.
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
#: The same with ASCII punctuation, for matching that ignores it.
PUNCTUATION = SPACES.copy()
PUNCTUATION[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
_VALUES = np.random.default_rng(17).integers(1, 2**63, 256, dtype=np.uint64)
_VALUES[65:91] = _VALUES[97:123]  # A-Z count as a-z
_PLACES = np.random.default_rng(18).integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and its inverse for i up to ``size``, modulo 2**64."""
    def table(base: int) -> np.ndarray:
        out = np.full(size + 1, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return table(_BASE), table(_BASE_INVERSE)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column, and where each row starts and ends.

    Null texts are empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def blocks(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole rows of about ``max_bytes`` each, which
    bounds the memory that work on their bytes takes.  A longer row stands alone.

    Yields first row, end row, bytes and row offsets within them.
    """
    data, at = column_bytes(column)
    first = 0
    while first < len(at) - 1:
        end = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, "right")) - 1)
        yield first, end, data[at[first]:at[end]], at[first:end + 1] - at[first]
        first = end


def words(data: np.ndarray, at: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the range of words of each row."""
    inside = ~separators[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    full = at[:-1] < at[1:]
    first, last = at[:-1][full], at[1:][full] - 1
    start[first] = inside[first]
    end[last] = inside[last]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, at)


def prefix_sums(data: np.ndarray, values: np.ndarray = _VALUES) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which ``(sums[b] - sums[a]) * inverse[a]`` hashes the bytes a to b."""
    up, down = powers(max(1 << 21, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return sums, down


def prefix_values(symbols: str) -> np.ndarray:
    """What each ASCII character adds to ``prefix_sums`` at place 0."""
    return _VALUES[np.frombuffer(symbols.encode(), np.uint8)]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, with A-Z in lower case."""
    sums, down = prefix_sums(data)
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(hashes: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """For each row the hashes of its five-word shingles, in text order.

    A row of one to four words has one shingle, its whole word sequence.
    """
    size = max(0, len(hashes) - SHINGLE_WORDS + 1)
    all_rows = np.zeros(size, np.uint64)
    for k in range(SHINGLE_WORDS):
        all_rows += hashes[k:k + size] * _PLACES[k]
    all_rows = mix(all_rows)
    for first, end in zip(rows[:-1], rows[1:], strict=True):
        n = end - first
        if n >= SHINGLE_WORDS:
            yield all_rows[first:end - SHINGLE_WORDS + 1]
        elif n:
            yield mix((hashes[first:end] * _PLACES[:n]).sum(keepdims=True) + np.uint64(n))
        else:
            yield all_rows[:0]
