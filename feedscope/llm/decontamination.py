"""Benchmark passages inside corpus texts, edited ones included.

Texts and items are sequences of words without case and punctuation.  An item
is found where a text has a stretch within one edit for every five item words.

1. Such a stretch shares at least one run of three words with the item.  Each
   shared run sets an item-sized window on the text.  An edit breaks three runs
   at most, so runs that many items share are left out where an item has enough
   rarer ones.
2. The random-walk embedding of Chakraborty, Goldenberg and Koucky writes a
   sequence with repeats: at every step a random bit of the current word tells
   whether to move on.  Sequences a few edits apart then agree in many places
   position by position, so edit distance becomes Hamming distance.
3. Bit-sampling LSH compares the embeddings: a window is a candidate if it has
   the item's words at all places of one of many random samples.  Windows at
   the start of a text, where an item may be cut off, are all candidates.
4. An exact alignment confirms each candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm import texts
from feedscope.session import work_path

MIN_WORDS = 5
RUN = 3
WALKS = 12
SAMPLES = 24  # per walk
SAMPLE_PLACES = 4
#: Runs that more places of the items share are only looked for if an item needs them.
COMMON_RUN = 8
#: Characters of items matched in one pass over the corpus.
BLOCK_CHARS = 20_000_000

_RUN_WEIGHTS = np.random.default_rng(23).integers(1, 2**63, RUN, dtype=np.uint64) | np.uint64(1)
_STEPS = np.random.default_rng(24).integers(1, 2**63, (WALKS, 4096), dtype=np.uint64) | np.uint64(1)


def runs(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of three words."""
    size = max(0, len(words) - RUN + 1)
    return texts.mix(sum((words[k:k + size] * _RUN_WEIGHTS[k] for k in range(RUN)), np.zeros(size, np.uint64)))


def allowed_edits(n_words: int) -> int:
    """One for five words.  Below seven words none, or no run of three need be left."""
    return n_words // 5 if n_words >= 7 else 0


def embed(windows: np.ndarray, walk: int, steps: int) -> np.ndarray:
    """First ``steps`` words of the random-walk embedding, one column per row
    of word hashes.  Zero stands for the end, where a walk stays.

    The random bits repeat after 4096 steps, which only longer items notice.
    """
    rows, length = windows.shape
    flat = np.concatenate([windows, np.zeros((rows, 1), np.uint64)], axis=1).ravel()
    at = np.arange(rows) * (length + 1)
    out = np.empty((steps, rows), np.uint64)
    for step in range(steps):
        word = flat.take(at, out=out[step])
        at += ((word * _STEPS[walk, step % 4096]) >> np.uint64(63)).view(np.int64)
    return out


class SizeClass:
    """Items of up to ``width`` words and more than half of it, embedded together."""

    def __init__(self, width: int, items: dict[int, np.ndarray]):
        self.width, self.slot = width, {k: n for n, k in enumerate(items)}
        windows = np.zeros((len(items), width), np.uint64)
        for row, words in zip(windows, items.values(), strict=True):
            row[:len(words)] = words
        sizes = np.array([len(words) for words in items.values()])
        rng = np.random.default_rng(width)
        self.places, self.own = [], []
        for walk in range(WALKS):
            places = (rng.random((SAMPLES * SAMPLE_PLACES, len(items))) * 2 * sizes).astype(np.int64)
            self.places.append(places)
            self.own.append(embed(windows, walk, 2 * width)[places, np.arange(len(items))])

    def candidates(self, owner: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Which windows agree with their item on one whole sample."""
        item = np.array([self.slot[k] for k in owner.tolist()], np.int64)
        found, rest = np.zeros(len(windows), bool), np.arange(len(windows))
        for walk in range(WALKS):
            places, own = self.places[walk][:, item[rest]], self.own[walk][:, item[rest]]
            equal = embed(windows[rest], walk, 2 * self.width)[places, np.arange(len(rest))] == own
            hit = equal.reshape(SAMPLES, SAMPLE_PLACES, len(rest)).all(axis=1).any(axis=0)
            found[rest[hit]] = True
            rest = rest[~hit]
        return found


def edit_distance_within(item: np.ndarray, text: np.ndarray) -> int:
    """Fewest word edits between the item and any stretch of the text."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for k, word in enumerate(item):
        new = np.empty_like(row)
        new[0] = k + 1
        new[1:] = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(new - steps) + steps
    return int(row.min())


class Matcher:
    """Finds a block of items in batches of texts."""

    def __init__(self, items: list[tuple[object, str]]):
        column = pa.array([text for _, text in items], pa.string())
        self.items: list[tuple[object, np.ndarray]] = []
        for first, _, data, at in texts.blocks(column):
            starts, ends, rows = texts.words(data, at, texts.PUNCTUATION)
            hashes = texts.word_hashes(data, starts, ends)
            self.items += [(items[first + k][0], hashes[a:b])
                           for k, (a, b) in enumerate(zip(rows[:-1], rows[1:], strict=True)) if b - a >= MIN_WORDS]
        self.limit = np.array([allowed_edits(len(words)) for _, words in self.items], np.int64)
        self.width = np.array([1 << (len(words) - 1).bit_length() for _, words in self.items], np.int64)
        self.classes = [SizeClass(w, {k: self.items[k][1] for k in np.flatnonzero(self.width == w).tolist()})
                        for w in np.unique(self.width).tolist()]
        found = [runs(words) for _, words in self.items]
        keys = np.concatenate([np.zeros(0, np.uint64), *found])
        sizes = np.array([len(f) for f in found], np.int64)
        owner = np.repeat(np.arange(len(found)), sizes)
        offset = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        _, kind, times = np.unique(keys, return_inverse=True, return_counts=True)
        rarity = np.empty(len(keys), np.int64)  # the n-th rarest run of its item
        rarity[np.lexsort((times[kind], owner))] = offset
        used = np.flatnonzero((times[kind] <= COMMON_RUN) | (rarity <= RUN * self.limit[owner]))
        order = used[np.argsort(keys[used], kind="stable")]
        self.keys, self.owner, self.offset = keys[order], owner[order], offset[order]
        self.shift = np.uint64(64 - max(16, int(len(keys) * 16).bit_length()))
        self.known = np.zeros(1 << int(64 - self.shift), bool)
        self.known[self.keys >> self.shift] = True

    def find(self, column: pa.Array) -> Iterator[tuple[int, object, int, int]]:
        """``(row, item id, item words, edits)`` for each text and item that match."""
        if not self.items:
            return
        for first, _, data, at in texts.blocks(column):
            starts, ends, rows = texts.words(data, at, texts.PUNCTUATION)
            hashes = texts.word_hashes(data, starts, ends)
            keys = runs(hashes)
            hit = np.flatnonzero(self.known[keys >> self.shift])
            low, high = np.searchsorted(self.keys, keys[hit], "left"), np.searchsorted(self.keys, keys[hit], "right")
            times = high - low
            entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
            place, owner = np.repeat(hit, times), self.owner[entry]
            row = np.searchsorted(rows, place, "right") - 1
            begin = place - self.offset[entry]
            # A run further into the item than the edits allow for words missing before the text is no match.
            near = rows[row] - begin <= self.limit[owner]
            owner, row, begin = owner[near], row[near], np.maximum(begin, rows[row])[near]
            order = np.lexsort((begin, row, owner))
            owner, row, begin = owner[order], row[order], begin[order]
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(owner) != 0) | (np.diff(row) != 0) | (np.diff(begin) != 0)
            owner, row, begin = owner[new], row[new], begin[new]
            best: dict[tuple[int, int], int] = {}
            for size_class in self.classes:
                own = np.flatnonzero(self.width[owner] == size_class.width)
                for part in np.array_split(own, len(own) * size_class.width // 1_000_000 + 1):
                    # Words may be missing before a text's first, so windows there need no agreement place by place.
                    good = part[(begin[part] == rows[row[part]]) | size_class.candidates(owner[part], self._windows(
                        hashes, rows, owner[part], row[part], begin[part], size_class.width))]
                    for k, r, b in zip(owner[good].tolist(), row[good].tolist(), begin[good].tolist(), strict=True):
                        words = self.items[k][1]
                        limit = allowed_edits(len(words))
                        if best.get((r, k), 1):
                            stretch = hashes[max(rows[r], b - limit):max(0, min(rows[r + 1], b + len(words) + limit))]
                            edits = edit_distance_within(words, stretch)
                            if edits <= min(limit, best.get((r, k), limit)):
                                best[r, k] = edits
            yield from ((first + r, self.items[k][0], len(self.items[k][1]), edits)
                        for (r, k), edits in sorted(best.items()))

    def _windows(self, hashes: np.ndarray, rows: np.ndarray, owner: np.ndarray, row: np.ndarray, begin: np.ndarray,
                 width: int) -> np.ndarray:
        """Item-sized windows of words; what lies outside the text is zero."""
        size = np.array([len(words) for _, words in self.items])[owner]
        step = np.arange(width)
        places = begin[:, None] + step
        inside = (step < size[:, None]) & (places >= rows[row][:, None]) & (places < rows[row + 1][:, None])
        return np.where(inside, hashes[np.clip(places, 0, len(hashes) - 1)], np.uint64(0))


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text",
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(id_col, item_id, item_words, edits)`` for every text that holds an item.

    Items go to the executors in blocks of about ``block_chars`` characters,
    each matched against all texts.  With several blocks, each one's matches
    are stored before the next is read, so the driver holds one at a time and
    neither side has a size limit.  Items
    under five words are no passage and match nothing.  Null and empty texts
    match nothing.  Repeated rows, of texts or items, repeat their matches.
    """
    named = items.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    total = named.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // block_chars + 1
    source = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).cast("string"))
    schema = f"`{id_col}` long, item_id string, item_words int, edits int"
    folder = work_path(docs.sparkSession, "benchmark_passages") if blocks > 1 else None
    for block in range(blocks):
        part = [tuple(r) for r in named.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]

        def match(batches: Iterator[pa.RecordBatch], part=part) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(part)
            for batch in batches:
                found = list(matcher.find(batch.column(1)))
                row, item, size, edits = zip(*found, strict=True) if found else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(item, pa.string()),
                     pa.array(size, pa.int32()), pa.array(edits, pa.int32())],
                    names=[id_col, "item_id", "item_words", "edits"])

        found = source.mapInArrow(match, schema)
        if folder:
            found.write.parquet(f"{folder}/{block}")
    if folder:
        found = docs.sparkSession.read.schema(schema).parquet(*(f"{folder}/{block}" for block in range(blocks)))
    return found.withColumn("item_id", F.col("item_id").cast(items.schema[item_id_col].dataType))
