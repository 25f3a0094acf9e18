"""Time arithmetic in UTC microseconds, so results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

Instant = Column | str | datetime


def micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // MICROSECOND


def format_duration(duration: timedelta) -> str:
    """Format `duration` as an interval string for Spark windows and watermarks."""
    return f"{micros(duration)} microseconds"


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC, treating a naive datetime as already in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_timestamp_column(ts: Instant) -> Column:
    """Convert a column, column name or datetime to a timestamp column."""
    if isinstance(ts, datetime):
        return timestamp_micros(lit(micros(as_utc(ts) - EPOCH)))
    return col(ts) if isinstance(ts, str) else ts


def epoch_micros(ts: Instant) -> Column:
    """Return `ts` as microseconds since the Unix epoch."""
    return unix_micros(to_timestamp_column(ts))


def shift_time(ts: Instant, offset: timedelta) -> Column:
    """Shift `ts` by exactly `offset`, regardless of clock changes such as DST."""
    return timestamp_micros(epoch_micros(ts) + micros(offset))


def elapsed(start: Instant, end: Instant, unit: timedelta) -> Column:
    """Return the time from `start` to `end` as a fractional multiple of `unit`."""
    return (epoch_micros(end) - epoch_micros(start)) / micros(unit)


def in_time_range(ts: Instant, start: Instant, end: Instant) -> Column:
    """Return whether `ts` is in `[start, end)`."""
    ts_col = to_timestamp_column(ts)
    return (ts_col >= to_timestamp_column(start)) & (ts_col < to_timestamp_column(end))


def floor_time(ts: Instant, interval: timedelta) -> Column:
    """Round `ts` down to the start of its epoch-aligned period of length `interval`."""
    ts_micros = epoch_micros(ts)
    return timestamp_micros(ts_micros - pmod(ts_micros, lit(micros(interval))))


def epoch_period(ts: Instant, interval: timedelta) -> Column:
    """Return the index of the period containing `ts`, where period 0 starts at the epoch."""
    return call_function(
        "div", unix_micros(floor_time(ts, interval)), lit(micros(interval))
    )


def utc_date(ts: Instant) -> Column:
    """Return the UTC calendar date of `ts`."""
    return date_from_unix_date(epoch_period(ts, DAY).cast("int"))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of `date` in UTC."""
    return timestamp_micros(unix_date(date).cast("bigint") * micros(DAY))
