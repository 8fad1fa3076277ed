"""Tables that store spans of days, and the jobs that read them."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from ledgerkit.schemas import DM_ACCOUNT_TURNOVER_F
from ledgerkit.sources.store import Warehouse, days_in_force

START, END = dt.date(2018, 1, 1), dt.date(2018, 12, 31)
SPAN = "first_day date, last_day date, account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)"


def day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


def test_newest_folder_with_a_day_counts():
    name = lambda a, b, run: f"dm/t/days={day(a)}_{day(b)}_{run}"
    old, hole, covered, new = name(0, 30, "a"), name(10, 12, "b"), name(20, 21, "c"), name(19, 40, "d")
    assert days_in_force([old, hole, covered, new]) == [
        (old, day(13), day(18)), (old, day(0), day(9)), (hole, day(10), day(12)), (new, day(19), day(40))
    ]


@pytest.fixture(scope="module")
def random_spans():
    """Made-up spans of some accounts, with gaps."""
    rng, spans = random.Random(3), []
    for account in range(30):
        at = rng.randrange(4)
        while at < 40:
            last = at + rng.randrange(8)
            spans.append((day(at), day(min(last, 40)), account, rng.choice([D(rng.randrange(90)), None]), D(1)))
            at = last + rng.choice([1, 1, 3])
    return spans


def by_day(spans):
    return {(a, first + dt.timedelta(days=n)): balance for first, last, a, balance, _ in spans for n in range((last - first).days + 1)}
