"""Load windows and request dates as Column expressions.

Every function takes the run date ``as_of`` as a Column (or a value turned
into a literal), so the same code serves one run date or a table of them.
All windows are inclusive on both ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = Column | dt.date | str

# Request date format the report API expects for startDate and endDate.
REQUEST_DATE_FORMAT = "dd/MM/yyyy"


def as_date(value: DateLike) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def trailing_start(as_of: DateLike, n_days: int) -> Column:
    """First day of the ``n_days`` window that ends on ``as_of``."""
    return F.date_sub(as_date(as_of), n_days - 1)


def trailing_7(as_of: DateLike) -> tuple[Column, Column]:
    """Seven days ending on ``as_of``: the rolling event reload window."""
    return trailing_start(as_of, 7), as_date(as_of)


def trailing_8(as_of: DateLike) -> tuple[Column, Column]:
    """Eight days ending on ``as_of``: the ticket job window."""
    return trailing_start(as_of, 8), as_date(as_of)


def calendar_month(as_of: DateLike) -> tuple[Column, Column]:
    """First to last day of the month of ``as_of``, future days included."""
    d = as_date(as_of)
    return F.trunc(d, "month"), F.last_day(d)


def day_spine(start: Column, end: Column) -> Column:
    """Array of each day from ``start`` to ``end``; empty when start > end."""
    return F.when(start <= end, F.sequence(start, end)).otherwise(
        F.array().cast("array<date>")
    )


def request_date(day: Column) -> Column:
    """A day written as the API's zero-padded day/month/year text."""
    return F.date_format(day, REQUEST_DATE_FORMAT)


def event_date(ts: Column) -> Column:
    """The calendar date of a zone-less timestamp (time of day dropped)."""
    return F.to_date(ts)


def in_window(day: Column, start: Column, end: Column) -> Column:
    """True when ``day`` lies in [start, end]; false (never null) otherwise."""
    return F.coalesce(day.between(start, end), F.lit(False))


def python_window(kind: str, as_of: dt.date) -> tuple[dt.date, dt.date]:
    """The same windows as plain dates, for naming runs and folders."""
    if kind == "trailing_7":
        return as_of - dt.timedelta(days=6), as_of
    if kind == "trailing_8":
        return as_of - dt.timedelta(days=7), as_of
    if kind == "calendar_month":
        first = as_of.replace(day=1)
        nxt = (first + dt.timedelta(days=32)).replace(day=1)
        return first, nxt - dt.timedelta(days=1)
    raise ValueError(f"unknown window kind {kind!r}")
