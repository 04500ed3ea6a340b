"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_micros(value: date | datetime) -> int:
    """Convert to epoch microseconds, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return (value - _EPOCH) // timedelta(microseconds=1)


def timestamp_literal(value: date | datetime) -> Column:
    """Return a timestamp literal. See ``epoch_micros`` for date and time zone handling."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    micros = f"unix_micros({timestamp_col})"
    days = f"({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}"
    return F.expr(f"date_from_unix_date(int({days}))")


def utc_month(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its UTC month."""
    return F.trunc(utc_date(timestamp_col), "month")


def month_diff(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def micros_diff(end: Column | str, start: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)
