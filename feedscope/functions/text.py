"""Tokens and channel keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of letters of any script, optionally joined by one
# apostrophe to more letters ("wasn't" is one token).  Digits, punctuation,
# white space and emoji only separate tokens.
TOKEN_PATTERN = r"\p{L}+(?:'\p{L}+)?"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` in order; NULL for NULL text."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def word_set(text: Column) -> Column:
    """Distinct lower-cased tokens of ``text``, sorted."""
    return F.sort_array(F.array_distinct(tokens(text)))


def channel_key(channel: Column) -> Column:
    """Canonical channel key: surrounding white space removed, lower case."""
    return F.lower(F.btrim(channel, F.lit(" \t\n\x0b\f\r")))
