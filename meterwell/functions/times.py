"""Helpers for UTC timestamps and epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"

# Supported timestamp formats: RFC 3339, dataflow events and the Spark API.
_DATETIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"
_RFC_3339_PATTERN = _DATETIME_PATTERN + r"(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
_EVENT_TIME_PATTERN = _DATETIME_PATTERN + r"\.\d{3}(Z|[+-]\d{2}:\d{2})\z"
_SPARK_TIME_PATTERN = _DATETIME_PATTERN + r"\.\d{3}GMT\z"


def timedelta_to_ms(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark triggers, windows and watermarks."""
    return f"{timedelta_to_ms(duration)} milliseconds"


def start_of_day(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def datetime_to_epoch_ms(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds. Naive datetimes are treated as UTC."""
    return timedelta_to_ms(
        dt - datetime(1970, 1, 1, tzinfo=timezone.utc if dt.tzinfo else None)
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def epoch_ms(timestamp: Column | str) -> Column:
    """Convert a UTC `timestamp_ntz` to epoch milliseconds."""
    seconds = (_to_column(timestamp) - F.expr(_EPOCH)).cast("decimal(18,6)")
    return F.floor(seconds * SECOND_MS).cast("bigint")


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a UTC `timestamp_ntz` to hours since the Unix epoch, rounded down."""
    return F.unix_date(F.to_date(timestamp)) * 24 + F.hour(timestamp)


def utc_timestamp(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC `timestamp_ntz`."""
    return F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH))


def utc_literal(dt: datetime) -> Column:
    """Convert a datetime to a UTC `timestamp_ntz` constant that supports predicate pushdown."""
    return utc_timestamp(F.lit(datetime_to_epoch_ms(dt)))


def floor_to(number: Column | str, width: int) -> Column:
    """Round an integer down to a multiple of `width`."""
    number = _to_column(number)
    return number - F.pmod(number, width)


def bucket_start(ms: Column | str, width_ms: int) -> Column:
    """Return the start of the time bucket containing `ms` as a UTC `timestamp_ntz`."""
    return utc_timestamp(floor_to(ms, width_ms))


def utc_date(ms: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(_to_column(ms) / DAY_MS).try_cast("int"))


def _parse_epoch_ms(text: Column | str, pattern: str) -> Column:
    text = _to_column(text)
    return F.when(text.rlike(pattern), F.unix_millis(text.try_cast("timestamp")))


def rfc3339_ms(text: Column | str) -> Column:
    """Parse an RFC 3339 timestamp of any precision to epoch milliseconds; null if invalid."""
    return _parse_epoch_ms(text, _RFC_3339_PATTERN)


def event_time_ms(text: Column | str) -> Column:
    """Parse the format `2025-03-25T10:00:00.123Z` (`Z` or an offset); null for anything else."""
    return _parse_epoch_ms(text, _EVENT_TIME_PATTERN)


def may_be_at_or_after(text: Column | str, cutoff: datetime) -> Column:
    """Prefilter ISO timestamp strings for data skipping, with a margin for any UTC offset."""
    return _to_column(text) >= (cutoff - timedelta(days=2)).date().isoformat()


def spark_time_ms(text: Column | str) -> Column:
    """Parse the format `2025-03-25T10:00:00.123GMT`; null for anything else."""
    return _parse_epoch_ms(text, _SPARK_TIME_PATTERN)


def format_timestamp(ms: Column | str) -> Column:
    """Format epoch milliseconds for display, such as `March 05, 2025 07:08:09`.

    The date and time are formatted separately because `date_format` converts timestamps through
    the session time zone, which shifts times that fall in a daylight saving gap.
    """
    time_of_day = F.substring_index(bucket_start(ms, SECOND_MS).cast("string"), " ", -1)
    return F.concat(F.date_format(utc_date(ms), "MMMM dd, yyyy "), time_of_day)
