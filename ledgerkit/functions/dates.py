"""Date helpers for day-grained business time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_list(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """Every day from ``start`` to ``end`` inclusive (a driver-side calendar)."""
    s, e = as_date(start), as_date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def minus_months(day: str | dt.date, months: int = 1) -> dt.date:
    """Calendar month shift clamped to the month's end (03-31 minus 1 -> 02-28)."""
    d = as_date(day)
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    m += 1
    first_next = dt.date(y + (m == 12), m % 12 + 1, 1)
    last = (first_next - dt.timedelta(days=1)).day
    return dt.date(y, m, min(d.day, last))


def report_period(report_date: str | dt.date) -> tuple[dt.date, dt.date]:
    """Form 101 period for a report date R: ``[R - 1 month, R - 1 day]``."""
    r = as_date(report_date)
    return minus_months(r, 1), r - dt.timedelta(days=1)


def valid_on(day: Column | dt.date | str, start: str, end: str) -> Column:
    """A version whose closed interval ``[start, end]`` contains ``day``.

    A NULL end never matches, as with SQL ``BETWEEN``.
    """
    d = day if isinstance(day, Column) else F.lit(as_date(day))
    return (F.col(start) <= d) & (d <= F.col(end))


def lit_date(day: str | dt.date) -> Column:
    return F.lit(as_date(day))


def utc_date(ts: Column) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))
