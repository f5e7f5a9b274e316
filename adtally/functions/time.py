"""Arithmetic on TIMESTAMP_NTZ columns.

All warehouse timestamps are timezone-naive UTC values. Spark's `date_trunc` and Python `datetime`
literals both apply a time zone conversion, which shifts values near DST transitions. These
expressions use plain arithmetic, so their results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1)

# A mart day runs from 15:00 UTC to 15:00 UTC the next day (exclusive).
DAY_OFFSET = timedelta(hours=15)


def format_duration(duration: timedelta) -> str:
    """Format a duration for use in windows, watermarks and interval literals."""
    return f"{duration // MICROSECOND} microseconds"


def sql_literal(value: datetime | timedelta) -> str:
    """Format `value` as a Spark SQL TIMESTAMP_NTZ or INTERVAL literal."""
    if isinstance(value, timedelta):
        return f"INTERVAL '{format_duration(value)}'"
    return f"TIMESTAMP_NTZ '{value}'"


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal column."""
    return F.expr(sql_literal(value))


def time_bucket_index(
    time_col: str, width: timedelta, origin: datetime = datetime.min
) -> Column:
    """Return the number of whole `width` buckets between `origin` and a later timestamp."""
    return F.expr(f"(`{time_col}` - {sql_literal(origin)}) div {sql_literal(width)}")


def to_micros(time_col: str) -> Column:
    """Convert `time_col` to microseconds since `datetime.min`, for differences and range frames."""
    return time_bucket_index(time_col, MICROSECOND)


def floor_time(
    time_col: str, step: timedelta, anchor: datetime = datetime.min
) -> Column:
    """Round `time_col` down to a `step` boundary aligned with `anchor`."""
    # Division truncates towards zero, so count steps from an origin before any valid timestamp.
    offset = step - (anchor - datetime.min) % step
    origin = f"({sql_literal(datetime.min)} - {sql_literal(offset)})"
    width = sql_literal(step)
    return F.expr(f"{origin} + {width} * ((`{time_col}` - {origin}) div {width})")


def hour_start(time_col: str) -> Column:
    """Truncate `time_col` to the hour.

    This runs on every fact row, so it uses a tumbling window, which Spark computes several times
    faster than `floor_time`. However, it can be applied to only one column per select or groupBy.
    """
    # F.window drops rows with a null timestamp, so substitute a placeholder for nulls.
    hour_window = F.window(F.coalesce(time_col, timestamp_ntz_lit(EPOCH)), "1 hour")
    return F.when(F.isnotnull(time_col), hour_window.start)


def day_start(time_col: str) -> Column:
    """Truncate `time_col` to the start of its mart day."""
    return floor_time(time_col, DAY, datetime.min + DAY_OFFSET)


def is_day_start(value: datetime) -> bool:
    """Return whether `value` is the start of a mart day."""
    return (value - datetime.min) % DAY == DAY_OFFSET
