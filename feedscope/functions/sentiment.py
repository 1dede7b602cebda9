"""Lexicon sentiment scoring as a native Spark expression.

Rules (lexicon, intensifier and negation scoring after Taboada et al.,
"Lexicon-Based Methods for Sentiment Analysis", Computational Linguistics 37(2),
2011; the exact rules are this library's):

1. Lower-case the text and split it into tokens (``feedscope.functions.text``).
2. A token that is a polarity term contributes its weight.
3. If the token just before it is an intensifier, the contribution is
   multiplied by the intensifier's factor and clamped to [-1, 1].
4. If the token just before that phrase (term, or intensifier and term) is a
   negator or ends in ``n't``, the contribution is multiplied by -0.5.
5. The score is the mean contribution as FLOAT: 0 when nothing matches (empty
   text too) and NULL for NULL text.

Weights are held in hundredths and divided once at the end.  The scorer is one
SQL expression built from the lexicon, so the same text serves DataFrame code
and the SQL function ``sentiment(text)``; it runs inside the JVM with no Python
worker.
"""

from __future__ import annotations

import json
import zlib
from dataclasses import dataclass, field

import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions.text import TOKEN_PATTERN

# The factor a contraction ending in n't applies when it is not a lexicon negator.
CONTRACTION_NEGATION = -50


@dataclass(frozen=True)
class Lexicon:
    """Scoring terms by kind, with weights in hundredths."""
    polarity: dict[str, int] = field(default_factory=dict)
    intensifiers: dict[str, int] = field(default_factory=dict)
    negators: dict[str, int] = field(default_factory=dict)


def load_lexicon(lexicon_df: DataFrame) -> Lexicon:
    """Read a ``term, kind, weight`` table into a Lexicon.

    A lexicon lists words of a language, so it does not grow with the posts, and
    every task holds it whole.  Terms are lower-cased, as tokens are.
    """
    rows = lexicon_df.select(F.lower("term").alias("term"), "kind", "weight").collect()
    kinds: dict[str, dict[str, int]] = {"polarity": {}, "intensifier": {}, "negator": {}}
    for row in rows:
        if row.term is None or row.weight is None or row.kind not in kinds:
            continue
        kinds[row.kind][row.term] = int(row.weight)
    return Lexicon(kinds["polarity"], kinds["intensifier"], kinds["negator"])


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _weight_sql(terms: dict[str, int], token: str) -> str:
    """Weight of the SQL expression ``token``, NULL if it is none of the terms.

    The terms are one constant: an array of as many small maps, in which the
    CRC-32 of a term gives its place.  A lookup thus takes the same time in a
    lexicon of any size.
    """
    if not terms:
        return "CAST(NULL AS INT)"
    slots: list[dict[str, int]] = [{} for _ in terms]
    for term, weight in sorted(terms.items()):
        slots[zlib.crc32(term.encode()) % len(slots)][term] = int(weight)
    constant = f"from_json({_sql_string(json.dumps(slots, ensure_ascii=False))}, 'array<map<string,int>>')"
    return f"try_element_at(get({constant}, CAST(crc32(CAST({token} AS BINARY)) % {len(slots)} AS INT)), {token})"


def sentiment_sql(lexicon: Lexicon, text_sql: str) -> str:
    """SQL expression scoring the SQL expression ``text_sql``; returns FLOAT."""
    pattern = _sql_string(TOKEN_PATTERN)
    # One-element transforms bind a value that is read more than once.
    negation = (f"coalesce({_weight_sql(lexicon.negators, 'before')}, "
                f"IF(endswith(before, 'n\\'t'), {CONTRACTION_NEGATION}, NULL))")
    # The token before the phrase: two back when an intensifier is present.
    phrase = (f"transform(array(get(toks, i - IF(factor IS NULL, 1, 2))), before -> "
              f"IF(factor IS NULL, CAST(weight AS DOUBLE), greatest(-100D, least(100D, weight * factor / 100D))) "
              f"* coalesce({negation} / 100D, 1D))[0]")
    contribution = (
        f"transform(array({_weight_sql(lexicon.polarity, 'tok')}), weight -> IF(weight IS NULL, NULL, "
        f"transform(array(get(toks, i - 1)), prev -> "
        f"transform(array({_weight_sql(lexicon.intensifiers, 'prev')}), factor -> {phrase})[0])[0]))[0]")
    mean = (f"aggregate(transform(toks, (tok, i) -> {contribution}), "
            f"named_struct('s', 0D, 'n', 0L), "
            f"(acc, c) -> IF(c IS NULL, acc, named_struct('s', acc.s + c, 'n', acc.n + 1L)), "
            f"acc -> IF(acc.n = 0L, 0D, acc.s / acc.n / 100D))")
    # Bind the token array once: a one-element transform acts as a let.
    scored = f"transform(array(regexp_extract_all(lower(t), {pattern}, 0)), toks -> {mean})[0]"
    return (f"CAST(CASE WHEN ({text_sql}) IS NULL THEN NULL ELSE "
            f"transform(array({text_sql}), t -> {scored})[0] END AS FLOAT)")


def sentiment(lexicon: Lexicon, text_col: str) -> Column:
    """Sentiment of column ``text_col`` as a Column (FLOAT in [-1, 1])."""
    return F.expr(sentiment_sql(lexicon, f"`{text_col}`"))


def score_sentiment(df: DataFrame, lexicon: Lexicon, text_col: str = "text",
                    out_col: str = "sentiment") -> DataFrame:
    """Add a sentiment column scored from ``text_col``."""
    return df.withColumn(out_col, sentiment(lexicon, text_col))


def register_sentiment(spark: SparkSession, lexicon: Lexicon, name: str = "sentiment") -> str:
    """Register ``name(text STRING) RETURNS FLOAT`` as a temporary SQL function."""
    body = sentiment_sql(lexicon, "text")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) "
              f"RETURNS FLOAT RETURN {body}")
    return name


def polarity_matched(lexicon: Lexicon, tokens_col: str) -> Column:
    """Whether a column of token arrays holds at least one polarity term."""
    return F.expr(f"exists(`{tokens_col}`, tok -> {_weight_sql(lexicon.polarity, 'tok')} IS NOT NULL)")


def python_scorer(fn, name: str = "sentiment") -> "F.UserDefinedFunction":
    """Wrap a user's own per-text scorer (for example a third-party library) as
    an Arrow-batched pandas UDF returning FLOAT; NULL text gives NULL.

    This is the slow path: rows travel to Python workers in Arrow batches.
    The lexicon scorer above stays in the JVM.
    """
    @F.pandas_udf("float")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else float(fn(t))).astype("float32")

    return score
