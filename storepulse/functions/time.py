"""Event-time helpers based on Unix epoch seconds.

Windows and dates are computed in UTC with integer arithmetic, so results never depend on the session time zone.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The first second of year 1 and the last second of year 9999. Timestamps outside this range are invalid.
MIN_EPOCH_SECOND = -62_135_596_800
MAX_EPOCH_SECOND = 253_402_300_799


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_to(value: Column | str, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``, towards negative infinity."""
    return _column(value) - pmod(value, lit(step))


def floor_div(value: Column | str, step: int) -> Column:
    """Divide ``value`` by ``step``, rounding towards negative infinity."""
    return call_function("div", floor_to(value, step), lit(step))


def is_valid_epoch_s(epoch_s: Column | str = "epoch_s") -> Column:
    """Check that a time in epoch seconds falls within the years 1 to 9999."""
    return _column(epoch_s).between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND)


def is_valid_epoch_ms(epoch_ms: Column | str = "epoch_ms") -> Column:
    """Check that a time in epoch milliseconds falls within the years 1 to 9999."""
    return _column(epoch_ms).between(
        MIN_EPOCH_SECOND * 1000, MAX_EPOCH_SECOND * 1000 + 999
    )


def window_end(size_s: int, epoch_s: Column | str = "epoch_s") -> Column:
    """Return the end timestamp of the epoch-aligned tumbling window that contains ``epoch_s``."""
    return timestamp_seconds(floor_to(epoch_s, size_s) + size_s).alias("window_end")


def utc_day(epoch_s: Column | str = "epoch_s") -> Column:
    """Return the UTC date of ``epoch_s``."""
    return date_from_unix_date(floor_div(epoch_s, DAY).cast("int"))


def hour_of_day(epoch_s: Column | str = "epoch_s") -> Column:
    """Return the UTC hour of ``epoch_s``, from 0 to 23."""
    return pmod(floor_div(epoch_s, HOUR), lit(24))


def arrival_day() -> Column:
    """Return the UTC date on which the collector received a record."""
    return utc_day(floor_div("arrival_ms", 1000))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a whole-second timestamp as a UTC string, such as ``2024-02-28 09:05:10.0``."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return concat(utc_ntz.cast("string"), lit(".0"))


def to_epoch_seconds(dt: date | datetime) -> int:
    """Convert a datetime, or a date at midnight, to epoch seconds. Naive values are treated as UTC."""
    if not isinstance(dt, datetime):
        dt = datetime(dt.year, dt.month, dt.day)
    return int(dt.replace(tzinfo=dt.tzinfo or UTC).timestamp())
