"""Profiles, repeated keys and differences of snapshots, and the loan mart, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerkit.operators.profile import distinct_on, duplicate_key_rows, snapshot_diff
from ledgerkit.plans import loans
from ledgerkit.schemas import DEAL_INFO, LOAN_HOLIDAY, LOAN_HOLIDAY_INFO, PRODUCT
from ledgerkit.sources.store import Change, Warehouse
from tests.helpers import rows_of


def table(spark, folder: str, name: str) -> list:
    return spark.read.parquet(f"{folder}/{name}.parquet").collect()


def mart_rows(deals: list, holidays: list, products: list) -> Counter:
    """The loan-holiday mart by nested loops over equal keys."""
    held, named, found = defaultdict(list), Counter(), Counter()
    for h in holidays:
        held[h.deal_rk, h.effective_from_date].append(h)
    for p in products:
        named[p.product_rk, p.effective_from_date, p.product_name] += 1
    for d in deals:
        full = None not in (d.deal_rk, d.effective_from_date)
        own = held[d.deal_rk, d.effective_from_date] if full else []
        key = (d.product_rk, d.effective_from_date, d.deal_name)
        n = 0 if None in key else named[key]
        for h in own or [None]:
            value = lambda c: None if h is None else h[c]
            row = (
                d.deal_rk, value("effective_from_date"), value("effective_to_date"), d.agreement_rk, d.account_rk, d.client_rk,
                d.department_rk, d.product_rk, d.deal_name if n else None, d.deal_type_cd, d.deal_start_date, d.deal_name,
                d.deal_num, d.deal_sum, *map(value, loans.HOLIDAY_COLUMNS),
            )
            found[row] += max(1, n)
    return found


def repeated(rows: list, key: str) -> Counter:
    n = Counter((r.effective_from_date, r[key]) for r in rows)
    keys = {k for (_, k), c in n.items() if c > 1 and k is not None}
    return Counter(tuple(r) for r in rows if r[key] in keys)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_profiles_and_repeated_keys(spark, request, folder):
    path = request.getfixturevalue(folder)
    for name, key, profile, repeats in (
        ("deal_info", "deal_rk", loans.deal_key_profile, loans.deal_duplicate_rows),
        ("loan_holiday", "deal_rk", loans.loan_holiday_key_profile, loans.loan_holiday_duplicate_rows),
        ("product", "product_rk", loans.product_key_profile, loans.product_duplicate_rows),
    ):
        rows = table(spark, path, name)
        days = defaultdict(list)
        for r in rows:
            days[r.effective_from_date].append(r[key])
        expected = {(d, len(k), len(set(k) - {None})) for d, k in days.items()}
        assert set(map(tuple, profile(spark, path).collect())) == expected
        assert rows_of(repeats(spark, path), list(rows[0].asDict())) == repeated(rows, key)


def test_repeated_keys_in_order(spark):
    rows = [("b", 2), ("a", 2), ("b", 1), ("a", 1), ("b", 2), ("a", 1), ("a", 3), (None, 1)]
    df = spark.createDataFrame(rows, "day string, k int").repartition(4)
    listed = [tuple(r) for r in duplicate_key_rows(df, "day", "k", in_order=True).select("day", "k").collect()]
    assert listed == [(None, 1), ("a", 1), ("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", 2)]


def test_one_row_for_each_key(spark):
    rows = [(1, "b", 1), (1, "a", 2), (1, None, 3), (None, "x", 4), (None, "x", 5)]
    df = spark.createDataFrame(rows, "k int, v string, n int")
    assert rows_of(distinct_on(df, ["k"])) == Counter([(1, "a", 2), (None, "x", 4)])
    assert rows_of(distinct_on(df, ["k"], [F.desc("n")])) == Counter([(1, None, 3), (None, "x", 5)])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_snapshot_differences(spark, request, folder):
    path = request.getfixturevalue(folder)
    incoming = {tuple(r) for r in table(spark, path, "product_v2") if r.effective_from_date == dt.date(2023, 3, 15)}
    current = {tuple(r) for r in table(spark, path, "product")}
    assert rows_of(loans.product_snapshot_diff(spark, path)) == Counter(incoming - current) + Counter(current - incoming)


def test_differences_of_few_rows(spark):
    """Where a NULL stands and how often a row comes; rows in parts without a difference are the same on both sides."""
    old = spark.range(20_000).selectExpr("id", "cast(id % 7 as string) AS name", "cast(null AS string) AS note")
    new = old.where("id <> 5").selectExpr("id", "if(id = 9, null, name) AS name", "if(id = 9, name, null) AS note")
    assert rows_of(snapshot_diff(new, old)) == Counter([(5, "5", None), (9, "2", None), (9, None, "2")])
    assert snapshot_diff(old.orderBy(F.rand(1)), old).isEmpty()
    assert snapshot_diff(old.unionAll(old.limit(10)), old).isEmpty()


def of_repeating_deals(mart: Counter) -> Counter:
    """The mart's rows of deals with several rows on one date."""
    days = Counter()
    for row, n in mart.items():
        days[row[1], row[0]] += n
    again = {deal for (_, deal), n in days.items() if n > 1 and deal is not None}
    return Counter({row: n for row, n in mart.items() if row[0] in again})


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_the_mart_and_its_checks(spark, request, folder):
    path = request.getfixturevalue(folder)
    deals, holidays, products = (table(spark, path, t) for t in ("deal_info", "loan_holiday", "product"))
    assert rows_of(loans.build_loan_holiday_info(spark, path)) == mart_rows(deals, holidays, products)
    repaired = mart_rows(deals, holidays, {tuple(p): p for p in products}.values())
    assert rows_of(loans.loan_mart_repair(spark, path)) == repaired
    # The dry run shows the repaired mart's rows of every deal that repeats; the other report, those of the mart as it is.
    without_account = Counter()
    for row, n in of_repeating_deals(repaired).items():
        without_account[row[:4] + row[5:]] += n
    assert rows_of(loans.loan_mart_fanout_check(spark, path), loans.FANOUT_COLUMNS) == without_account
    assert rows_of(loans.loan_holiday_info_duplicate_rows(spark, path)) == of_repeating_deals(mart_rows(deals, holidays, products))


#: Delivered files made up for the test: spaces, quotes, the text NA, a repeated line and a skipped snapshot.
DEALS = [
    "a header that is not read",
    '1,N-1,"Loan ""A""",100.5,7,8,9,2023-01-01,4,1,T,2023-01-01,2999-12-31',
    "2,N-2,NA,,,8,9,2023-01-01,4,2,T,2023-01-01,2999-12-31",
    '3,N-3,"",1,7,8,9,2023-01-01,4,2,,2023-01-01,2999-12-31',
    "2,N-2,NA,,,8,9,2023-01-01,4,2,T,2023-01-01,2999-12-31",
]
PRODUCTS = [
    "Product_Name,PRODUCT_RK,effective_to_date,effective_from_date",
    '"Loan ""A""",1,2999-12-31,2023-01-01',
    '"Loan ""A""",1,2999-12-31,2023-01-01',
    "NA,2,2999-12-31,2023-01-01",
    "Skipped,x,never,2023-03-15",
]


def delivered(spark, deals=DEALS, products=PRODUCTS):
    files = [("deal_info.csv", deals), ("product.csv", products), ("ft_posting_f.csv", ["oper_date"])]
    rows = [(rk, name, n, line) for rk, (name, lines) in enumerate(files) for n, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows + rows[:3], "file_rk long, file_name string, line_no long, line string")


@pytest.fixture()
def loan_tables(spark, small_dir):
    return loans.loan_warehouse(spark, small_dir)


def contents(wh: Warehouse) -> list[Counter]:
    return [rows_of(wh.read_if_written(t)) for t in (DEAL_INFO, LOAN_HOLIDAY, PRODUCT, LOAN_HOLIDAY_INFO)]


def test_delivered_loan_files(spark, loan_tables):
    deals, holidays, products, _ = contents(loan_tables)
    loans.refresh_from_files(loan_tables, delivered(spark))
    day, end = dt.date(2023, 1, 1), dt.date(2999, 12, 31)
    new = [
        (1, "N-1", 'Loan "A"', Decimal("100.50000000"), 7, 8, 9, day, 4, 1, "T", day, end),
        (2, "N-2", "NA", None, None, 8, 9, day, 4, 2, "T", day, end),
        (3, "N-3", "", Decimal("1.00000000"), 7, 8, 9, day, 4, 2, None, day, end),
        (2, "N-2", "NA", None, None, 8, 9, day, 4, 2, "T", day, end),
    ]
    after = contents(loan_tables)
    assert after[0] == deals + Counter(new) and after[1] == holidays
    assert after[2] == Counter({*products, (1, 'Loan "A"', day, end), (2, None, day, end)})
    assert after[3] == mart_rows(*(loan_tables.read(t).collect() for t in (DEAL_INFO, LOAN_HOLIDAY, PRODUCT)))
    loan_tables.undo()
    assert contents(loan_tables)[0] == deals and not loan_tables.exists(LOAN_HOLIDAY_INFO)


@pytest.mark.parametrize("step", range(5))
def test_a_failure_at_any_step_changes_no_table(spark, loan_tables, monkeypatch, step):
    """Each of the four writes fails in turn; last, a value that doesn't convert."""
    before = contents(loan_tables)
    lines, write, calls = delivered(spark), Change._written, []

    def failing(self, df, spec):
        calls.append(spec)
        return write(self, df.withColumn(spec.names[0], F.raise_error(F.lit("stopped"))) if len(calls) == step + 1 else df, spec)

    if step < 4:
        monkeypatch.setattr(Change, "_written", failing)
    else:
        lines = delivered(spark, products=[*PRODUCTS, "Bad,one,2999-12-31,2023-08-11"])
    with pytest.raises(Exception, match="stopped" if step < 4 else "cannot convert product_rk"):
        loans.refresh_from_files(loan_tables, lines)
    assert contents(loan_tables) == before
