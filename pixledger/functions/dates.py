"""Calendar helpers: month bounds and date ranges as half-open intervals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def month_start(year: int, month: int) -> dt.date:
    return dt.date(year, month, 1)


def next_month_start(year: int, month: int) -> dt.date:
    return dt.date(year + (month == 12), month % 12 + 1, 1)


def month_bounds(day: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the month of ``day``."""
    first = day.replace(day=1)
    last = next_month_start(day.year, day.month) - dt.timedelta(days=1)
    return first, last


def year_range(year: int) -> tuple[dt.date, dt.date]:
    """Half-open ``[1 January, next 1 January)``."""
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def month_range(year: int, month: int) -> tuple[dt.date, dt.date]:
    """Half-open ``[first day, first day of next month)``."""
    return month_start(year, month), next_month_start(year, month)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def start_of(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def wall_clock(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal for a wall-clock time.

    Built from text, so neither the Python process's time zone nor the
    session's shifts it; a date means its midnight.
    """
    if not isinstance(value, dt.datetime):
        value = start_of(value)
    return F.lit(value.isoformat(sep=" ")).cast(T.TimestampNTZType())


def micros_between(start: str, end: str) -> Column:
    """Microseconds from column ``start`` to column ``end`` (wall-clock times)."""
    return F.expr(f"timestampdiff(MICROSECOND, `{start}`, `{end}`)")


def seconds_between(start: str, end: str) -> Column:
    """Seconds from ``start`` to ``end`` as a double with microsecond fraction."""
    return micros_between(start, end) / F.lit(1_000_000.0)
