"""Time functions over epoch-millisecond columns.

All results are wall-clock values without a time zone (``timestamp_ntz`` and
``date``), so they never depend on the session time zone: an epoch instant is
read as UTC wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a timestamp without zone."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def millis_to_seconds(ts: Column | str) -> Column:
    """Whole seconds of an epoch-millisecond value, truncated toward zero (SQL ``div``)."""
    ts = _c(ts)
    return ((ts - ts % F.lit(1000)) / F.lit(1000)).cast("bigint")


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch plus a number of seconds, as a timestamp without zone."""
    return F.timestamp_add("SECOND", _c(seconds), epoch_ntz())


def start_time(ts_ms: Column | str) -> Column:
    """Fact start time: epoch plus ``ts div 1000`` seconds; milliseconds are cut off."""
    return epoch_to_timestamp(millis_to_seconds(ts_ms))


def event_time(ts_ms: Column | str) -> Column:
    """Epoch milliseconds as a timestamp without zone, milliseconds kept."""
    return F.timestamp_add("MILLISECOND", _c(ts_ms), epoch_ntz())


def utc_day(ts_ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.to_date(event_time(ts_ms))


def week_monday(day: Column | str) -> Column:
    """Monday that starts the ISO week of a date."""
    day = _c(day)
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


def extract_hour(t: Column | str) -> Column:
    return F.hour(_c(t))


def extract_day(t: Column | str) -> Column:
    return F.dayofmonth(_c(t))


def extract_week(t: Column | str) -> Column:
    """ISO 8601 week number, 1-53."""
    return F.weekofyear(_c(t))


def extract_month(t: Column | str) -> Column:
    return F.month(_c(t))


def extract_year(t: Column | str) -> Column:
    """Calendar year (not the ISO week year)."""
    return F.year(_c(t))


def extract_weekday(t: Column | str) -> Column:
    """Day of week, 0 = Sunday to 6 = Saturday."""
    return F.dayofweek(_c(t)) - F.lit(1)
