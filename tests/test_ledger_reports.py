"""Active accounts over several days, repaired versions, loan reports and subtotals of Form 101."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerkit.operators.temporal import overlapping_pairs
from ledgerkit.plans import activity, f101, ledger_jobs, loan_reports, turnover, version_repair
from ledgerkit.schemas import DM_ACCOUNT_TURNOVER_F, DM_POSTING_ACTIVITY_F, F101_COLUMNS, F101_MEASURES, FT_POSTING_F, MD_ACCOUNT_D, MD_EXCHANGE_RATE_D, MD_LEDGER_ACCOUNT_S
from ledgerkit.sources.store import Warehouse
from ledgerkit.sources.tables import SourceFolder
from tests.helpers import assert_same, plan, rows_of

FOLDERS = ["small_dir", "odd_dir"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job, sql", [
    (loan_reports.loan_portfolio_monthly, loan_reports.LOAN_PORTFOLIO_SQL),
    (loan_reports.loan_mart_missing_products, loan_reports.MISSING_PRODUCTS_SQL),
    (version_repair.ledger_version_repair, version_repair.VERSION_REPAIR_SQL),
])
def test_against_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(f"2018-{text}")


def test_repaired_versions_share_no_day(spark):
    """The later of three accounts' versions cuts the earlier ones; a table with a conflict stays as it was."""
    wh = Warehouse.scratch(spark, "versions")
    spec, rates = (s for s, _ in version_repair.VERSIONED)
    account = lambda start, end, rk, number="1": (start and day(start), end and day(end), rk, number, "А", 1, "643")
    rows = [
        account("01-01", "12-31", 1), account("03-01", "05-31", 1), account("03-01", "05-31", 1), account("05-01", "06-30", 1),
        account("02-01", None, 1), account("04-10", "04-01", 1), account("01-01", "01-31", 2),
    ]
    rate = lambda end, code: (day("01-01"), day(end), 1, 2, code)
    with wh.change() as change:
        change.replace(spark.createDataFrame(rows, spec.schema), spec)
        change.replace(spark.createDataFrame([rate("01-31", "840"), rate("02-28", "978")], "a date, b date, c long, d int, e string").toDF(*rates.names), rates)
    found = version_repair.repair_versions(wh)
    assert {(r.data_actual_date, r.new_end_date) for r in found.where("status = 'shortened'").collect()} == {
        (day("01-01"), day("02-28")), (day("03-01"), day("04-30"))
    }
    assert found.where("status = 'conflict'").count() == 2 and wh.read(rates).agg(F.max("data_actual_end_date")).first()[0] == day("02-28")
    repaired = wh.read(spec)
    assert repaired.count() == 6 and overlapping_pairs(repaired, "account_rk", "data_actual_date", "data_actual_end_date").isEmpty()
    before = rows_of(repaired)
    version_repair.repair_versions(wh)
    assert rows_of(wh.read(spec)) == before


def test_active_accounts(spark, small_dir):
    """Against exact counts; repeated postings and their order change nothing, and a day can be summed up anew."""
    postings = spark.read.parquet(f"{small_dir}/ft_posting_f.parquet")
    named = defaultdict(set)
    rows = defaultdict(int)
    for p in postings.collect():
        named[p.oper_date] |= {p.credit_account_rk, p.debet_account_rk}
        rows[p.oper_date] += 1
    found = {(r.on_date, r.window_days): r for r in activity.approx_active_accounts_rolling(spark, small_dir).collect()}
    assert len(found) == 365 * 3
    for (on_date, n), r in found.items():
        days = [on_date - dt.timedelta(days=i) for i in range(n)]
        exact = len(set().union(*(named[d] for d in days)))
        assert r.posting_rows == sum(rows[d] for d in days) and abs(r.active_accounts_approx - exact) <= 0.02 * exact

    # Invented postings, many enough that the sketches no longer hold every account.
    many = spark.range(60_000).select(
        F.date_add(F.lit(day("01-01")), (F.col("id") % 3).cast("int")).alias("oper_date"),
        F.col("id").alias("credit_account_rk"), (F.col("id") + 30_000).alias("debet_account_rk"),
    )
    wh = Warehouse.scratch(spark, "activity")
    days = [day("01-01"), day("01-02"), day("01-03")]
    activity.refresh_summaries(wh, many, days)
    count = lambda: rows_of(activity.active_accounts(wh.read(DM_POSTING_ACTIVITY_F), days[0], days[2], [1, 2, 3]), ["on_date", "window_days", "active_accounts_approx"])
    before = count()
    activity.refresh_summaries(wh, many.unionAll(many).orderBy(F.rand(1)), days[1:])
    assert count() == before
    [whole] = [n for (d, w, n) in before if (d, w) == (days[2], 3)]
    assert abs(whole - 90_000) <= 1_800


def test_subtotals(spark):
    """Ledgers outside the chart and missing amounts have groups of their own; each level adds up to the report."""
    line = lambda chapter, code, kind, amount: (day("01-01"), day("01-31"), chapter, code, kind, *[amount] * 12)
    report = spark.createDataFrame(
        [line("А", "10101", "П", 5), line("А", "10102", "П", 7), line("А", "20202", "А", None), line(None, "99999", None, 1)],
        "from_date date, to_date date, chapter string, ledger_account string, characteristic string, " + ", ".join(f"{m} int" for m in F101_MEASURES),
    ).select(*[F.col(c).cast(t) for c, t in F101_COLUMNS])
    blank = dict.fromkeys(MD_LEDGER_ACCOUNT_S.names)
    chart = spark.createDataFrame(
        [tuple({**blank, "ledger_account": code, "section_number": section, "ledger1_account": first}.values())
         for code, section, first in [(10101, 1, 101), (10102, 1, 102), (20202, 2, None)]],
        MD_LEDGER_ACCOUNT_S.schema,
    )
    got = {tuple(r) for r in f101.f101_subtotals(report, chart).select(
        "level", "chapter", "section_number", "ledger1_account", "characteristic", "ledger_accounts", F.col("turn_deb_total").cast("int")
    ).collect()}
    assert got == {
        ("chapter", "А", None, None, "П", 2, 12), ("chapter", "А", None, None, "А", 1, None), ("chapter", None, None, None, None, 1, 1),
        ("section", "А", 1, None, "П", 2, 12), ("section", "А", 2, None, "А", 1, None), ("section", None, None, None, None, 1, 1),
        ("ledger1", "А", 1, 101, "П", 1, 5), ("ledger1", "А", 1, 102, "П", 1, 7), ("ledger1", "А", 2, None, "А", 1, None),
        ("ledger1", None, None, None, None, 1, 1),
    }


def test_subtotals_of_the_year(spark, small_dir):
    """Every level of every month has the report's number of rows and its totals."""
    subtotals = ledger_jobs.f101_subtotals(spark, small_dir)
    sums = rows_of(subtotals.groupBy("from_date", "level").agg(F.sum("ledger_accounts"), F.sum("balance_in_total")).drop("level"))
    assert len(sums) == 12 and set(sums.values()) == {3}


def test_only_changed_days_are_recomputed(spark, small_dir):
    """A day counts as changed when a posting is added, altered or taken away, not when one is repeated."""
    source = SourceFolder(spark, small_dir)
    first, last = day("03-01"), day("03-10")
    postings = source.ft_posting_f.where(F.col("oper_date").between(F.lit(first), F.lit(last)))
    wh = Warehouse.scratch(spark, "turnover")
    refresh = lambda rows: turnover.refresh_changed_days(wh, rows, source.md_account_d, source.md_exchange_rate_d)
    assert refresh(postings) == sorted(r.oper_date for r in postings.select("oper_date").distinct().collect())
    assert refresh(postings.unionAll(postings).orderBy(F.rand(1))) == []
    second, third = F.col("oper_date") == F.lit(day("03-05")), F.col("oper_date") == F.lit(day("03-07"))
    altered = postings.where(~third).withColumn("debet_amount", F.when(second, F.col("debet_amount") + 1).otherwise(F.col("debet_amount")).cast("decimal(23,8)"))
    assert refresh(altered) == [day("03-05"), day("03-07")]
    expected = turnover.account_turnover(altered, source.md_account_d, source.md_exchange_rate_d, first, last)
    assert rows_of(wh.read(DM_ACCOUNT_TURNOVER_F), expected.columns) == rows_of(expected)


def test_turnover_of_a_quarter_shuffles_postings_once(spark):
    none = [spark.createDataFrame([], t.schema) for t in (FT_POSTING_F, MD_ACCOUNT_D, MD_EXCHANGE_RATE_D)]
    found = plan(turnover.account_turnover(*none, dt.date(2018, 1, 1), dt.date(2018, 4, 2)))
    assert "hashpartitioning(oper_date" in found and "hashpartitioning(on_date" not in found
