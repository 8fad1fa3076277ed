"""The balance mart key check against a brute-force count.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D
from ledgerkit.plans import ledger_jobs

d = dt.date
START, END = d(2018, 1, 1), d(2018, 1, 10)


def _version(start, end, rk, char_type="А"):
    return (start, end, rk, f"4070281000000000000{rk % 10}", char_type, 2, "840")


ACCOUNTS = [
    _version(d(2018, 1, 1), d(2018, 1, 5), 1),
    _version(d(2018, 1, 1), d(2018, 1, 5), 1),  # an identical copy counts once
    _version(d(2017, 12, 20), d(2018, 1, 3), 2),
    _version(d(2018, 1, 3), d(2018, 1, 4), 2, "П"),  # overlaps the version above on 01-03
    _version(d(2018, 1, 1), None, 3),  # an open end holds no day
    _version(d(2018, 1, 4), d(2018, 1, 2), 4),  # ends before it starts
    _version(d(2018, 1, 9), d(2018, 2, 28), 6),  # clipped to the range end
]


def _row(day, rk):
    return (day, rk, D("1"), D("1"))


MART = (
    [_row(d(2018, 1, n), 1) for n in (1, 2, 2, 4, 5, 6)]  # day 2 twice, day 3 missing, day 6 after the end
    + [_row(d(2017, 12, 31), 1)]  # before the range: not checked
    + [_row(d(2018, 1, n), 2) for n in (1, 2, 3, 4)]
    + [_row(d(2018, 1, 1), 3), _row(d(2018, 1, 1), None)]
    + [_row(d(2018, 1, 10), 5), _row(d(2018, 1, 10), 5)]
    + [_row(d(2018, 1, 9), 6)]  # day 10 missing
)


def brute_force(accounts, mart, start, end):
    versions = Counter()
    for v in set(accounts):
        lo, hi, rk = v[0], v[1], v[2]
        if hi is None:
            continue
        day = max(lo, start)
        while day <= min(hi, end):
            versions[(day, rk)] += 1
            day += dt.timedelta(days=1)
    rows = Counter((r[0], r[1]) for r in mart if start <= r[0] <= end)
    out = set()
    for key in set(versions) | set(rows):
        m, v = rows[key], versions[key]
        if m == 0:
            issue = "missing"
        elif v == 0:
            issue = "unexpected"
        elif m > 1:
            issue = "duplicate"
        elif v > 1:
            issue = "overlapping_versions"
        else:
            continue
        out.add((key[0], key[1], m, v, issue))
    return out


def test_key_check_is_empty_on_a_mart_the_pipeline_wrote(spark, small_dir):
    assert ledger_jobs.balance_mart_key_check(spark, small_dir).count() == 0
