"""Byte-level BPE token ids of texts, and texts from token ids.

Ids are stored packed, as little-endian unsigned 32-bit integers, which is how
training jobs map them from disk: four bytes a token and no list objects.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECE_CHARS = 100_000

#: No match of the split pattern runs from a visible character into white
#: space, and none looks back, so a cut here changes no token.
_SAFE_CUT = re.compile(r"\S(?=[ \n])")


@lru_cache(4)
def encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file: a base64 token and its rank on each line."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(rank_file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at safe places, each piece at least ``size`` long but the last."""
    first = 0
    while len(text) - first > size and (cut := _SAFE_CUT.search(text, first + size)):
        yield text[first:cut.end()]
        first = cut.end()
    yield text[first:]


def encode(text: str, rank_file: str) -> bytes:
    """Packed ids of one text.  Text that looks like a special token is plain text."""
    own = encoding(rank_file)
    return b"".join(own.encode_to_numpy(piece, disallowed_special=()).astype("<u4").tobytes()
                    for piece in pieces(text))


def encode_with_special(text: str, rank_file: str, special: dict[str, int]) -> bytes:
    """Packed ids of one text in which the names of ``special`` tokens stand for those tokens."""
    for name, token in special.items():
        if name in text:
            others = {k: v for k, v in special.items() if k != name}
            return np.array([token], "<u4").tobytes().join(
                encode_with_special(part, rank_file, others) for part in text.split(name))
    return encode(text, rank_file)


def decode(packed: bytes, rank_file: str) -> bytes:
    """The bytes that packed ids stand for; ids may end inside a character."""
    return encoding(rank_file).decode_bytes(np.frombuffer(packed, "<u4").tolist())


def encode_column(text: str | Column, rank_file: str, special: dict[str, int] | None = None,
                  id_bytes: int = 4) -> Column:
    """Packed token ids of a text column; null and empty texts have none.

    Every worker reads ``rank_file`` from its own disk.  Texts are encoded
    whole, in batches of rows, and rows do not affect each other.  Names of
    special tokens are plain text unless ``special`` gives their ids.  With two
    ``id_bytes``, ids must stay under 65,536.
    """
    @F.arrow_udf("binary")
    def packed_ids(column: pa.Array) -> pa.Array:
        ids = (encode_with_special(x.as_py() or "", rank_file, special or {}) for x in column)
        return pa.array(ids if id_bytes == 4 else (np.frombuffer(x, "<u4").astype(f"<u{id_bytes}").tobytes() for x in ids), pa.binary())

    return packed_ids(text)


def decode_column(packed: str | Column, rank_file: str) -> Column:
    """Raw bytes of packed token ids; null ids give no bytes."""
    @F.arrow_udf("binary")
    def raw_bytes(column: pa.Array) -> pa.Array:
        return pa.array((decode(x.as_py() or b"", rank_file) for x in column), pa.binary())

    return raw_bytes(packed)
