"""Jobs a scheduler runs: the hourly report, the live consumer and the ingest.

Each job is one Spark application step with explicit inputs and outputs; the
cadence (hourly, every minute) belongs to the scheduler or the stream trigger.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedscope.functions.sentiment import load_lexicon
from feedscope.operators.history import DAY, hourly_metrics, input_status, recent_history
from feedscope.sources.topic import read_topic_stream
from feedscope.streaming.ingest import start_ingest
from feedscope.streaming.live import live_window_metrics
from feedscope.streaming.sinks import start_files, start_update_log


@dataclass(frozen=True)
class ReportStatus:
    rows_read: int
    valid_rows: int

    @property
    def status(self) -> str:
        if self.rows_read == 0:
            return "no_data"
        return "no_valid_data" if self.valid_rows == 0 else "ok"


def run_hourly_report(history: DataFrame, out_path: str, as_of: dt.datetime | None = None,
                      lookback: dt.timedelta = DAY) -> ReportStatus:
    """Read the history table, record the input status and write the hourly
    report ordered by hour.

    The status counts every row and every row with a valid time, not only the
    last day's.  It reads the time column alone; the report reads the other
    columns only where the lookback reaches.  With no rows, or no valid rows,
    an empty report is written and the status says which.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    counts = input_status(history).first()
    report = hourly_metrics(recent_history(history, as_of, lookback))
    # One row per hour: a single sorted file, without the sampling pass a global sort needs.
    report.repartition(1).sortWithinPartitions("hour").write.mode("overwrite").parquet(out_path)
    return ReportStatus(counts.rows_read, counts.valid_rows)


def recent_report(history: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The hourly report as a DataFrame, as of ``as_of`` (the current time when None)."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return hourly_metrics(recent_history(history, as_of)).orderBy("hour")


def run_live_metrics(spark: SparkSession, topic_location: str, lexicon_path: str, out_path: str,
                     checkpoint: str, topic: str | None = None, fmt: str = "parquet",
                     append: bool = False, processing_time: str = "1 minute") -> StreamingQuery:
    """Start the live consumer: sliding-window metrics of the topic, emitted
    every trigger in update mode (or once per closed window in append mode)."""
    lexicon = load_lexicon(spark.read.parquet(lexicon_path))
    metrics = live_window_metrics(read_topic_stream(spark, topic_location, topic=topic, fmt=fmt), lexicon)
    if append:
        return start_files(metrics, out_path, checkpoint, available_now=False, processing_time=processing_time)
    return start_update_log(metrics, out_path, checkpoint, available_now=False, processing_time=processing_time)


def run_ingest(spark: SparkSession, landing_path: str, channels: DataFrame, base: str,
               topic_location: str, topic: str, topic_format: str = "parquet",
               processing_time: str = "1 minute") -> StreamingQuery:
    """Start the ingest of landed submission files into the topic, history and quarantine."""
    from feedscope.schemas import SUBMISSION
    from feedscope.sources.tables import stream_files
    records = stream_files(spark, landing_path, SUBMISSION)
    return start_ingest(records, channels, f"{base}/history", f"{base}/quarantine", topic_location, topic,
                        f"{base}/checkpoint", topic_format=topic_format, available_now=False,
                        processing_time=processing_time)
