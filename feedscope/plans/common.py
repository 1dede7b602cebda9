"""Shared loaders and defaults for the named analyses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedscope.functions.sentiment import Lexicon, load_lexicon
from feedscope.sources.tables import read_table

# Default report time of the analyses that look back one day.
DEFAULT_AS_OF = dt.datetime(2026, 3, 1, 12, 30, 0)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return load_lexicon(read_table(spark, data_dir, "sentiment_lexicon"))
