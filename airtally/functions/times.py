"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtally.config import DateRange

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
DAYPARTS = ("overnight", "morning", "afternoon", "evening")


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to the timestamp as elapsed time, unaffected by daylight saving."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def time_bucket_index(timestamp: Column | str, bucket_width: timedelta) -> Column:
    """Return the timestamp's bucket index since the Unix epoch. ``bucket_width`` must be whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / bucket_width.total_seconds())


def time_bucket_start(timestamp: Column | str, bucket_width: timedelta) -> Column:
    """Return the start timestamp of the bucket given by ``time_bucket_index``."""
    return F.timestamp_micros(
        time_bucket_index(timestamp, bucket_width) * to_micros(bucket_width)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday on or before the timestamp's UTC date."""
    return F.trunc(utc_date(timestamp), "week")


def quarter_of_day(timestamp: Column | str) -> Column:
    """Return the six-hour bucket of the UTC day (0 to 3), an index into ``DAYPARTS``."""
    return F.pmod(
        time_bucket_index(timestamp, DAY / len(DAYPARTS)), F.lit(len(DAYPARTS))
    ).cast("int")


def to_local_time(timestamp: str, offset_hours: str) -> Column:
    """Shift the timestamp by ``offset_hours`` so that it shows local wall-clock time when read as UTC."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.col(offset_hours) * to_micros(HOUR)
    )


def format_utc(timestamp: Column | str) -> Column:
    """Format the timestamp as a UTC string like ``2024-01-31 23:05:09``, without fractional seconds."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def in_date_range(date_column: str, date_range: DateRange | None) -> Column:
    """Build a date predicate from literals to allow pruning at scan time. ``None`` matches no rows."""
    if date_range is None:
        return F.lit(False)
    return F.col(date_column).between(
        date_range.start.isoformat(), date_range.end.isoformat()
    )
