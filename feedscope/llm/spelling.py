"""Spelling variants: words one letter apart, and the common form behind a rare one.

Candidates come from a reduced alphabet.  Every letter is mapped to one of a
few symbols, so a word becomes a reduced word, and words one letter apart have
reduced words that are equal or one symbol apart.  With few symbols a reduced
word's whole neighbourhood of single edits is small enough to write out.  It is
joined with the reduced vocabulary, and each pair of words found that way is
checked on the original letters.

Neighbours are written as 64-bit hashes.  Two reduced words with one hash only
add a pair to check, they never hide one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.llm import texts
from feedscope.session import stored, work_path

MIN_LETTERS = 7
#: Letters by how often they occur in English text, then the accented ones: neighbours get different symbols.
LETTERS = "etaoinshrdlcumwfgypbvkjxqz" + "".join(map(chr, range(0xC0, 0x100)))
SYMBOLS = "abcdefghijklmnopqrstuvwxyz"
#: Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 500_000


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``(word, n)``: how often each word of ``min_letters`` or more occurs in all texts.

    Words are maximal runs of A-Z, a-z and the characters U+00C0 to U+00FF, with
    A-Z in lower case.  Null texts have none.
    """
    run = re.compile(f"[A-Za-zÀ-ÿ]{{{min_letters},}}")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(run.findall((text.as_py() or "").encode().lower().decode()))
                if len(seen) > HELD_WORDS:
                    yield _counts(seen)
                    seen.clear()
        yield _counts(seen)

    parts = docs.select(F.col(text_col).cast("string")).mapInArrow(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _counts(seen: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                      names=["word", "n"])


def neighbourhood(data: np.ndarray, at: np.ndarray, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of every string within one edit of each reduced word, itself included.

    ``data`` holds the words' bytes and ``at`` their offsets.  Yields the rows
    that strings belong to and the strings' hashes; no row gets a string twice.
    """
    sums, down = texts.prefix_sums(data)
    up, _ = texts.powers(len(down) - 1)
    values = texts.prefix_values(SYMBOLS[:symbols])
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    start, end, place = at[row], at[row + 1], np.arange(len(data))
    before, after = sums[place] - sums[start], sums[end] - sums[place]
    own = sums[place + 1] - sums[place]
    follows = np.zeros(len(data), np.uint8)  # the symbol before each one in its word
    follows[1:] = data[:-1]
    follows[at[:-1][at[:-1] < len(data)]] = 0
    yield np.arange(len(at) - 1), texts.mix((sums[at[1:]] - sums[at[:-1]]) * down[at[:-1]])
    cut = data != follows  # of equal symbols in a row, it doesn't matter which one goes
    yield row[cut], texts.mix((before + (after - own) * down[1])[cut] * down[start[cut]])
    last = at[1:]
    for symbol, value in zip(SYMBOLS.encode(), values, strict=False):
        other = data != symbol
        yield row[other], texts.mix((before + after - own + value * up[place])[other] * down[start[other]])
        new = follows != symbol
        yield row[new], texts.mix((before + value * up[place] + after * up[1])[new] * down[start[new]])
        ends = (last > at[:-1]) & (data[last - 1] != symbol)
        yield np.flatnonzero(ends), texts.mix((sums[last] - sums[at[:-1]] + value * up[last])[ends] * down[at[:-1]][ends])


def _neighbours(symbols: int):
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, at in texts.blocks(batch.column(0), 1 << 17):
                own = None
                for row, key in neighbourhood(data, at, symbols):
                    own = key if own is None else own
                    # Neighbours have each other in their neighbourhoods; one of the two is enough.
                    once = key >= own[row]
                    yield pa.RecordBatch.from_arrays([pa.array(key[once].view(np.int64)), pa.array(own[row[once]].view(np.int64))],
                                                     names=["near", "key"])
    return near


def _reduced_keys(column: pa.Array) -> pa.Array:
    out = [np.zeros(0, np.uint64)]
    for _, _, data, at in texts.blocks(column):
        sums, down = texts.prefix_sums(data)
        out.append(texts.mix((sums[at[1:]] - sums[at[:-1]]) * down[at[:-1]]))
    return pa.array(np.concatenate(out).view(np.int64))


def near_words(words: DataFrame, folder: str, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``(word, n, near, near_n)``: every pair of words with one letter added, left out or replaced, both ways round.

    ``words`` has distinct ``word`` and their counts ``n``.  The number of
    symbols follows the size of the vocabulary, so that reduced words stay about
    as rare as the words are.
    """
    size = words.count()
    symbols = next((k for k in range(4, len(SYMBOLS)) if k ** min_letters >= size), len(SYMBOLS))
    dealt = "".join(SYMBOLS[i % symbols] for i in range(len(LETTERS)))
    reduced = F.translate("word", LETTERS, dealt)
    keyed = stored(words.select("word", "n", reduced.alias("reduced"), F.arrow_udf(_reduced_keys, "long")(reduced).alias("key")),
                   f"{folder}/keyed")
    near = keyed.select("reduced").distinct().mapInArrow(_neighbours(symbols), "near long, key long")
    left = keyed.select(F.col("key").alias("near"), F.col("word").alias("a"), F.col("n").alias("a_n"))
    right = keyed.select("key", F.col("word").alias("b"), F.col("n").alias("b_n"))
    pairs = near.join(left, "near").join(right, "key").where(
        ((F.col("near") != F.col("key")) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    both = F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.inline(both))


def group_variants(words: DataFrame, times: int = 10, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``words``.

    A word's form is the most frequent word one letter away (of equals the first
    in code point order), if it occurs at least ``times`` as often.  Its root is
    the last word reached by going from form to form, itself if it has no form.
    ``n_near`` counts the words one letter away, ``form_n`` is the form's count.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as frequent")
    folder = work_path(words.sparkSession, "spelling")
    words = stored(words, f"{folder}/words")
    best = near_words(words, folder, min_letters).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"), F.max("n").alias("n"))
    common = -F.col("best.n") >= times * F.col("n")
    found = stored(best.select("word", "n_near", F.when(common, F.col("best.near")).alias("form"),
                               F.when(common, -F.col("best.n")).alias("form_n")), f"{folder}/forms")
    forms = found.where("form is not null").select("word", "form")
    low, high = words.agg(F.min("n"), F.max("n")).first()
    roots = forms.select("word", F.col("form").alias("root"))
    while low and low * times * times <= high:  # counts grow with every step, which bounds their number
        roots = roots.join(forms.select(F.col("word").alias("root"), F.col("form").alias("next")), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"))
        low *= times
    return words.join(found, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
