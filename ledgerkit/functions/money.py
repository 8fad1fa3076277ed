"""Exact money arithmetic.

Amounts are ``decimal(23,8)`` and ruble rates ``decimal(14,8)``.  A sum of
amounts is cast back to ``decimal(23,8)`` (exact, overflow raises under ANSI
mode) before it meets a rate, so ``sum x rate`` is an exact ``decimal(38,16)``
that a final cast rounds half up to 8 places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(23, 8)
RATE = DecimalType(14, 8)

# Currency codes of the ruble: the current code and the pre-1998 code.
RUBLE_CODES = ("643", "810")


def money(col: Column | str) -> Column:
    """Cast to the money type; exact for sums of money, half-up otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def zero() -> Column:
    return F.lit(0).cast(MONEY)


def rate_or_one(rate: Column | str) -> Column:
    """A missing or NULL rate converts at 1."""
    r = F.col(rate) if isinstance(rate, str) else rate
    return F.coalesce(r, F.lit(1).cast(RATE))


def to_rubles(amount: Column | str, rate: Column | str) -> Column:
    """``amount x rate`` rounded half up to 8 places; NULL amount stays NULL."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return money(money(a) * rate_or_one(rate))


def sum_or_zero(col: Column | str) -> Column:
    """Sum skipping NULLs; an empty or all-NULL group gives 0."""
    return F.coalesce(money(F.sum(col)), zero())
