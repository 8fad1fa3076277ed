"""Ledger jobs against the row-by-row model over the small tables."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerkit.plans import ledger_jobs as lj
from tests.helpers import rows_of
from tests.ledger_model import Ledger

JANUARY = dt.date(2018, 1, 1), dt.date(2018, 1, 31)
FORM = (
    "from_date to_date chapter ledger_account characteristic balance_in_rub balance_in_val balance_in_total "
    "turn_deb_rub turn_deb_val turn_deb_total turn_cre_rub turn_cre_val turn_cre_total "
    "balance_out_rub balance_out_val balance_out_total"
).split()


@pytest.fixture(scope="module")
def ledger(small_dir):
    return Ledger(small_dir)


def as_dict(df, *values: str) -> dict:
    rows = rows_of(df, ["on_date", "account_rk", *values])
    assert max(rows.values()) == 1
    return {row[:2]: row[2:] for row in rows}


def test_turnover(spark, small_dir, ledger):
    columns = "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"
    assert as_dict(lj.account_turnover_range(spark, small_dir), *columns) == ledger.turnover
    day = dt.date(2018, 1, 9)
    assert as_dict(lj.account_turnover_day(spark, small_dir), *columns) == {k: v for k, v in ledger.turnover.items() if k[0] == day}


def test_seed(spark, small_dir, ledger):
    found = as_dict(lj.opening_balance_seed(spark, small_dir), "balance_out", "balance_out_rub")
    assert found == {(dt.date(2017, 12, 31), a): b for a, b in ledger.seed.items()}


@pytest.mark.parametrize("lag, job", [(1, lj.account_balance_range), (0, lj.account_balance_range_same_day)])
def test_balance_range(spark, small_dir, ledger, lag, job):
    assert as_dict(job(spark, small_dir), "balance_out", "balance_out_rub") == ledger.balances(dt.date(2018, 12, 31), lag)


@pytest.mark.parametrize("lag, job", [(1, lj.f101_report), (0, lj.f101_report_same_day)])
def test_form_101(spark, small_dir, ledger, lag, job):
    assert rows_of(job(spark, small_dir), FORM) == ledger.form(*JANUARY, lag)
