"""Timestamp and period helpers. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def event_time(epoch_seconds: Column) -> Column:
    """Convert a post's epoch seconds to a timestamp, truncating fractional seconds."""
    return F.timestamp_seconds(epoch_seconds.try_cast("bigint"))


def coarse_event_time(timestamp: Column | str) -> Column:
    """Round a timestamp to match stores that cast epoch seconds to a 32-bit float.

    For current dates, this rounds to the nearest multiple of 128 seconds.
    """
    return event_time(F.unix_seconds(timestamp).cast("float"))


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add ``seconds``, which may be negative, to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned period of ``seconds`` that contains the timestamp."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))
    )


def period_end(timestamp: Column | str, seconds: int) -> Column:
    """Return the exclusive end of the period that begins at :func:`period_start`."""
    return add_seconds(period_start(timestamp, seconds), seconds)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")
