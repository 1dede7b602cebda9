"""Time conversions used across the pipeline.  Stored times are UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire and storage format of post creation times.
STORED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a whole-second UTC timestamp; the fraction is cut."""
    return F.timestamp_seconds(F.floor(seconds))


def parse_stored_time(text: Column) -> Column:
    """Lenient parse of a stored creation time; NULL when it names no real time.

    Accepts ``yyyy-MM-dd HH:mm:ss`` and the ISO form with ``T``.  Needs a UTC
    session time zone (see ``feedscope.session.use_utc``).
    """
    return F.coalesce(F.try_to_timestamp(text, F.lit(STORED_TIME_FORMAT)),
                      F.try_to_timestamp(text, F.lit(ISO_TIME_FORMAT)))


def epoch_seconds(ts: Column) -> Column:
    """A timestamp as fractional epoch seconds."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def minutes_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in minutes, as DOUBLE."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(60_000_000.0)
