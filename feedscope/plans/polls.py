"""Health of the listing fetcher: attempts, gaps, reconciliation and missed posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedscope.operators import polls as O
from feedscope.plans.common import table


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "poll_runs")


def _sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "submission_polls")


def poll_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fetch attempts, outcomes, error rate and longest gap per channel."""
    return O.poll_health(_polls(spark, data_dir))


def ingest_gap_detection(spark: SparkSession, data_dir: str,
                         min_gap: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Stretches a channel went unfetched, with the failed attempts inside them."""
    return O.ingest_gaps(_polls(spark, data_dir), min_gap)


def possible_missed_posts(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Full fetches that may have pushed unseen posts out of the listing."""
    return O.possible_missed_posts(_polls(spark, data_dir), _sightings(spark, data_dir), limit)


def poll_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetches whose reported count disagrees with the posts that landed."""
    return O.poll_reconciliation(_polls(spark, data_dir), _sightings(spark, data_dir))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose fetched volume departs sharply from the previous day."""
    return O.hourly_volume_anomalies(_sightings(spark, data_dir))
