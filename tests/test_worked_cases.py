"""Small hand-built ledgers and loan snapshots with results worked out by hand.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from ledgerkit.plans import f101
from ledgerkit.plans import loans
from ledgerkit.plans import turnover as turn
from ledgerkit.operators.profile import duplicate_key_rows, key_profile, snapshot_diff
from ledgerkit.schemas import (
    DEAL_INFO,
    FT_BALANCE_F,
    FT_POSTING_F,
    LOAN_HOLIDAY,
    MD_ACCOUNT_D,
    MD_EXCHANGE_RATE_D,
    MD_LEDGER_ACCOUNT_S,
    PRODUCT,
)

d = dt.date
ASSET, LIABILITY = "А", "П"


@pytest.fixture(scope="module")
def ledger(spark):
    acc = [
        (d(2017, 12, 1), d(2018, 1, 31), 1, "30102643000000000001", ASSET, 1, "643"),
        (d(2017, 12, 1), d(2018, 1, 31), 2, "40702840000000000002", LIABILITY, 2, "840"),
        (d(2018, 1, 10), d(2018, 1, 31), 3, "40817810000000000003", LIABILITY, 3, "810"),
        (d(2017, 12, 1), d(2018, 1, 20), 4, "45201978000000000004", ASSET, 4, "978"),
        (d(2017, 12, 1), d(2018, 1, 31), 5, "47423643000000000005", "A", 1, "643"),  # Latin A
    ]
    rates = [
        (d(2017, 12, 31), d(2018, 1, 9), 2, D("60"), "840"),
        (d(2018, 1, 10), d(2018, 1, 31), 2, D("62.5"), "840"),
        (d(2017, 12, 1), None, 4, D("70"), "978"),
    ]
    seed = [
        (d(2017, 12, 31), 1, 1, D("1000")),
        (d(2017, 12, 31), 2, 2, D("100")),
        (d(2017, 12, 31), 4, 4, D("30")),
        (d(2017, 12, 31), 5, 1, D("9")),
    ]
    ts = dt.datetime(2018, 2, 1, tzinfo=dt.timezone.utc)
    posts = [
        (d(2018, 1, 9), 2, 1, D("10"), D("600"), ts),
        (d(2018, 1, 9), 2, 1, D("5"), D("300"), ts),
        (d(2018, 1, 10), 3, 1, D("50"), D("50"), ts),
        (d(2018, 1, 15), 1, 2, D("250"), D("4"), ts),
        (d(2018, 1, 31), 1, 3, D("20"), D("20"), ts),
        (d(2018, 1, 31), 99, 1, D("7"), D("7"), ts),
    ]
    chart_cols = MD_LEDGER_ACCOUNT_S.names
    chart = []
    for code, ch in ((30102, ASSET), (40702, LIABILITY), (45201, ASSET), (47423, ASSET), (40817, LIABILITY)):
        row = {c: None for c in chart_cols}
        row.update(chapter="А", ledger_account=code, characteristic=ch, start_date=d(2017, 1, 1))
        chart.append(tuple(row[c] for c in chart_cols))
    return {
        "accounts": spark.createDataFrame(acc, MD_ACCOUNT_D.schema),
        "rates": spark.createDataFrame(rates, MD_EXCHANGE_RATE_D.schema),
        "balances": spark.createDataFrame(seed, FT_BALANCE_F.schema),
        "postings": spark.createDataFrame(posts, FT_POSTING_F.schema),
        "chart": spark.createDataFrame(chart, MD_LEDGER_ACCOUNT_S.schema),
    }


def test_ledger_correspondence(ledger):
    again = ledger["postings"].unionByName(ledger["postings"])
    found = turn.ledger_correspondence(again, ledger["accounts"], ledger["rates"], d(2018, 1, 1), d(2018, 12, 31))
    assert sorted((tuple(r) for r in found.collect()), key=str) == sorted(
        [
            (d(2018, 1, 1), "30102", "40702", 2, 900, 900),
            (d(2018, 1, 1), "30102", "40817", 1, 50, 50),
            (d(2018, 1, 1), "40702", "30102", 1, 250, 250),
            (d(2018, 1, 1), "40817", "30102", 1, 20, 20),
            (d(2018, 1, 1), "30102", None, 1, 7, 7),
        ],
        key=lambda r: str((*r[:4], D(r[4]).quantize(D("1e-8")), D(r[5]).quantize(D("1e-8")))),
    )


def test_f101_reconciliation(spark):
    def row(month, code, side, opening, debit, credit, closing):
        return d(2018, month, 1), d(2018, month + 1, 1) - dt.timedelta(days=1), code, side, opening, debit, credit, closing

    columns = "from_date date, to_date date, ledger_account string, characteristic string, " + ", ".join(
        f"{c} decimal(23,8)" for c in ("balance_in_total", "turn_deb_total", "turn_cre_total", "balance_out_total")
    )
    rows = [
        row(1, "30102", ASSET, D(100), D(30), D(10), D(115)),
        row(2, "30102", ASSET, D(120), D(0), D(0), D(120)),
        row(1, "40702", LIABILITY, D(100), D(30), D(10), D(80)),
        row(3, "40702", LIABILITY, D(80), D(1), D(0), None),
        row(1, "47423", "A", D(5), D(1), D(1), D(5)),
    ]
    found = {(r.from_date.month, r.ledger_account): tuple(r[3:]) for r in f101.f101_reconciliation(spark.createDataFrame(rows, columns)).collect()}
    assert found == {
        (1, "30102"): (120, 115, -5, 120, 5),
        (2, "30102"): (120, 120, 0, None, None),
        (1, "40702"): (80, 80, 0, None, None),
        (3, "40702"): (79, None, None, None, None),
        (1, "47423"): (None, 5, None, None, None),
    }


def cells(row, prefix):
    return tuple(None if row[f"{prefix}_{b}"] is None else float(row[f"{prefix}_{b}"]) for b in ("rub", "val", "total"))


# -- loans -------------------------------------------------------------------

S1, S2 = d(2023, 1, 1), d(2023, 3, 15)
OPEN = d(2999, 12, 31)


def deal(rk, snap, product, name):
    return (rk, f"N{rk}", name, D("100"), rk * 10, 7, 8, d(2022, 1, 1), 9, product, "LOAN", snap, OPEN)


@pytest.fixture(scope="module")
def loan_tables(spark):
    deals = [deal(1, S1, 10, "Auto"), deal(2, S1, 20, "Home"), deal(2, S2, 20, "Home"), deal(3, S2, 10, "Other")]
    hol = [(1, "T", S1, S2, None, None, S2, S1, OPEN), (3, "T", S2, S2, None, None, S2, S2, OPEN)]
    prods = [(10, "Auto", S1, OPEN), (10, "Auto", S1, OPEN), (10, "Auto", S2, OPEN), (20, "Home", S1, OPEN)]
    incoming = [(10, "Auto", S2, OPEN), (30, "Card", S2, OPEN)]
    return (
        spark.createDataFrame(deals, DEAL_INFO.schema),
        spark.createDataFrame(hol, LOAN_HOLIDAY.schema),
        spark.createDataFrame(prods, PRODUCT.schema),
        spark.createDataFrame(incoming, PRODUCT.schema),
    )


def test_loan_profiles_and_diff(loan_tables):
    deals, hol, prods, incoming = loan_tables
    prof = {r.effective_from_date: (r.all_product_rk, r.unique_product_rk) for r in key_profile(
        prods, "effective_from_date", "product_rk").collect()}
    assert prof == {S1: (3, 2), S2: (1, 1)}
    dup = duplicate_key_rows(prods, "effective_from_date", "product_rk").collect()
    assert len(dup) == 3 and {r.product_rk for r in dup} == {10}
    diff = {tuple(r) for r in snapshot_diff(incoming, prods).collect()}
    assert diff == {(30, "Card", S2, OPEN), (10, "Auto", S1, OPEN), (20, "Home", S1, OPEN)}
    assert loans.deduplicate_products(prods).count() == 3


def test_loan_mart_before_and_after_repair(loan_tables):
    deals, hol, prods, _ = loan_tables
    mart = loans.loan_holiday_info(deals, hol, prods).collect()
    assert len(mart) == 5
    assert sum(1 for r in mart if r.deal_rk == 1) == 2
    assert all(r.effective_from_date is None for r in mart if r.deal_rk == 2)
    assert all(r.product_name is None for r in mart if r.deal_rk == 3)
    assert sorted(r.product_name is None for r in mart if r.deal_rk == 2) == [False, True]
    repaired = loans.loan_holiday_info(deals, hol, loans.deduplicate_products(prods)).collect()
    assert len(repaired) == 4
    fan = loans.mart_fanout_check(deals, hol, prods).collect()
    assert sorted(r.deal_rk for r in fan) == [2, 2]
    assert "account_rk" not in loans.mart_fanout_check(deals, hol, prods).columns
