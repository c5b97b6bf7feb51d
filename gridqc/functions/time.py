"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# History months a check compares a period against: 13, 12 and 11 months back.
REFERENCE_OFFSETS = (13, 12, 11)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def reference_month(d: Column, k: int | Column) -> Column:
    """First day of the month ``k`` calendar months before ``d``'s month."""
    k_col = k if isinstance(k, Column) else F.lit(k)
    return F.add_months(F.trunc(d, "month"), -k_col)


def as_date(value) -> dt.date:
    """Accept a date, datetime or ISO string (YYYY-MM-DD or YYYY-MM)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value)
    if len(text) == 7:
        text += "-01"
    return dt.date.fromisoformat(text)


def first_of_month(d: dt.date) -> dt.date:
    return d.replace(day=1)


def add_months(d: dt.date, k: int) -> dt.date:
    """First day of the month ``k`` months after ``d``'s month."""
    m = d.year * 12 + (d.month - 1) + k
    return dt.date(m // 12, m % 12 + 1, 1)


def utc_bounds(start: dt.date, end: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """Timestamps bounding [start, end) in UTC, for pushed-down scan filters."""
    tz = dt.timezone.utc
    return (dt.datetime(start.year, start.month, start.day, tzinfo=tz),
            dt.datetime(end.year, end.month, end.day, tzinfo=tz))
