"""Runnable ledger jobs over a folder of source extracts.

Each job function takes ``(spark, source_dir)``, runs in a fresh warehouse
under the session's warehouse folder (or one passed in), writes the marts
it is responsible for, and returns its result rows read back from the mart.
Reading back means the caller's action scans the written Parquet slice,
not the whole plan again, and that a lost executor recomputes from the
written marts rather than from the postings.

The calendar is the ledger's: postings from 2017-12-29, the seed on
2017-12-31 and balances for 2018.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.dates import day_list, report_period
from ledgerkit.functions.money import to_rubles
from ledgerkit.operators.temporal import lookup_at
from ledgerkit.plans import balances as bal
from ledgerkit.plans import f101
from ledgerkit.plans import turnover as turn
from ledgerkit.plans.deliveries import upload_ledger_files
from ledgerkit.schemas import DM_ACCOUNT_BALANCE_F, DM_ACCOUNT_TURNOVER_F, LEDGER_EXTRACTS
from ledgerkit.sources.store import Warehouse
from ledgerkit.sources.tables import SourceFolder

POSTINGS_START = dt.date(2017, 12, 29)
SEED_DAY = dt.date(2017, 12, 31)
YEAR_START = dt.date(2018, 1, 1)
YEAR_END = dt.date(2018, 12, 31)
DAY = dt.date(2018, 1, 9)
REPORT_DATE = dt.date(2018, 2, 1)
MONTHLY_REPORT_DATES = [dt.date(2018, m, 1) for m in range(2, 13)] + [dt.date(2019, 1, 1)]


class LedgerPipeline:
    """The marts of one warehouse, built from one source folder or from the warehouse's own tables.

    Postings with equal values are copies and count once, unless they come
    from the warehouse: its loads have dropped the copies already.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None, wh: Warehouse | None = None, turnover_lag: int = 1):
        self.spark = spark
        self.wh = wh or Warehouse.scratch(spark, "ledger")
        self.loaded = source_dir is None
        self.src = SimpleNamespace(**{t.name: self.wh.read(t) for t in LEDGER_EXTRACTS}) if self.loaded else SourceFolder(spark, source_dir)
        self.turnover_lag = turnover_lag

    @property
    def accounts(self) -> DataFrame:
        return self.src.md_account_d

    def turnover_mart(self) -> DataFrame:
        return self.wh.read(DM_ACCOUNT_TURNOVER_F)

    def balance_mart(self) -> DataFrame:
        return self.wh.read(DM_ACCOUNT_BALANCE_F)

    def balance_spans(self, start: dt.date = YEAR_START, end: dt.date = YEAR_END) -> DataFrame:
        return self.wh.read_spans(DM_ACCOUNT_BALANCE_F, start, end)

    def report_balances(self, report_dates: list[dt.date]) -> DataFrame:
        """The balances that Form 101 reads: of each period's last day and the day before its first."""
        periods = [report_period(r) for r in report_dates]
        return bal.read_balances_on(self.wh, sorted({day for a, b in periods for day in (a - dt.timedelta(days=1), b)}))

    def fill_turnover(self, start: dt.date = POSTINGS_START, end: dt.date = YEAR_END, audit: bool = False) -> None:
        turn.write_turnover(
            self.wh, self.src.ft_posting_f, self.accounts, self.src.md_exchange_rate_d, start, end, audit=audit, repeats=self.loaded
        )

    def fill_seed(self, day: dt.date = SEED_DAY, audit: bool = False) -> None:
        bal.write_seed(self.wh, self.src.ft_balance_f, self.src.md_exchange_rate_d, day, audit=audit)

    def fill_balances(self, start: dt.date = YEAR_START, end: dt.date = YEAR_END, audit: bool = False) -> None:
        bal.write_balance_range(
            self.wh, self.accounts, self.turnover_mart(), start, end, self.turnover_lag, audit=audit
        )

    def fill_ledger(self, end: dt.date = YEAR_END) -> None:
        """Turnover up to ``end``, the seed, and balances for ``[2018-01-01, end]``."""
        self.fill_turnover(POSTINGS_START, end)
        self.fill_seed()
        if end >= YEAR_START:
            self.fill_balances(YEAR_START, end)

    def fill_f101(self, report_dates: list[dt.date], audit: bool = True, chart_validity: bool = False) -> None:
        f101.write_f101(
            self.wh,
            self.accounts,
            self.src.md_ledger_account_s,
            self.report_balances(report_dates),
            self.turnover_mart(),
            report_dates,
            audit=audit,
            chart_validity=chart_validity,
        )


# -- turnover ---------------------------------------------------------------


def account_turnover_day(spark: SparkSession, source_dir: str, day: dt.date = DAY) -> DataFrame:
    """Turnover per account for one day, replacing that day in the turnover mart."""
    p = LedgerPipeline(spark, source_dir)
    p.fill_turnover(day, day, audit=True)
    return turn.read_turnover(p.wh, day)


def account_turnover_range(
    spark: SparkSession, source_dir: str, start: dt.date = POSTINGS_START, end: dt.date = YEAR_END
) -> DataFrame:
    """Daily turnover for every day of a range in one job, empty days cleared."""
    p = LedgerPipeline(spark, source_dir)
    p.fill_turnover(start, end)
    return turn.read_turnover(p.wh, start, end)


def late_posting_recompute(
    spark: SparkSession,
    source_dir: str,
    cutoff: dt.datetime = dt.datetime(2018, 7, 1, tzinfo=dt.timezone.utc),
    before: dt.date = dt.date(2018, 6, 30),
) -> DataFrame:
    """Recompute turnover for the days touched by postings that arrived late.

    Late postings have ``load_ts >= cutoff`` (UTC) and ``oper_date <
    before``.  Their distinct days are few (bounded by the calendar) and are
    collected to name the slices to replace; the turnover of those days is
    computed from all their postings, early and late.
    """
    p = LedgerPipeline(spark, source_dir)
    postings = p.src.ft_posting_f
    late = postings.filter((F.col("load_ts") >= F.lit(cutoff)) & (F.col("oper_date") < F.lit(before)))
    days = sorted(r.oper_date for r in late.select("oper_date").distinct().collect())
    turn.recompute_days(p.wh, postings, p.accounts, p.src.md_exchange_rate_d, days)
    if not days:
        return spark.createDataFrame([], DM_ACCOUNT_TURNOVER_F.schema).select(*turn.TURNOVER_OUT)
    return p.turnover_mart().filter(F.col("on_date").isin(days)).select(*turn.TURNOVER_OUT)


def posting_rate_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct posting leg with its account version and rate on its date.

    Both are looked up once per account and day; two versions or rates valid
    on one day fail the job.
    """
    src = SourceFolder(spark, source_dir)
    leg = lambda side, own: F.struct(F.lit(side).alias("side"), F.col(f"{own}_account_rk").alias("account_rk"), F.col(f"{own}_amount").alias("amount"))
    legs = turn.distinct_postings(src.ft_posting_f).select(
        "oper_date", "credit_account_rk", "debet_account_rk", F.inline(F.array(leg("credit", "credit"), leg("debit", "debet")))
    )
    first, last = src.ft_posting_f.agg(F.min("oper_date"), F.max("oper_date")).first()
    named = legs.select(F.col("oper_date").alias("on_date"), "account_rk").distinct()
    terms = turn.with_account_terms(named, src.md_account_d, src.md_exchange_rate_d, first or DAY, last or DAY)
    return legs.join(terms.withColumnRenamed("on_date", "oper_date"), ["oper_date", "account_rk"]).select(
        "oper_date",
        "side",
        "account_rk",
        "credit_account_rk",
        "debet_account_rk",
        "amount",
        F.coalesce("account_found", F.lit(False)).alias("account_found"),
        "currency_rk",
        F.coalesce("rate", F.lit(1).cast("decimal(14,8)")).alias("rate"),
        to_rubles("amount", "rate").alias("amount_rub"),
    )


def ledger_correspondence_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly ruble turnover of 2018 between each debited and each credited ledger account."""
    src = SourceFolder(spark, source_dir)
    return turn.ledger_correspondence(src.ft_posting_f, src.md_account_d, src.md_exchange_rate_d, YEAR_START, YEAR_END)


def orphan_posting_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts named by postings on days when no version of them is valid.

    ``posting_count`` counts distinct postings per day and account, a posting
    naming the account on both sides once.  The per-account existence flag
    comes from a semi-join-sized distinct list of account keys.
    """
    src = SourceFolder(spark, source_dir)
    postings = turn.distinct_postings(src.ft_posting_f)
    named = (
        postings.select(
            "oper_date",
            F.explode(F.array_distinct(F.array("credit_account_rk", "debet_account_rk"))).alias("account_rk"),
        )
        .groupBy("oper_date", "account_rk")
        .agg(F.count(F.lit(1)).alias("posting_count"))
    )
    versions = src.md_account_d.select("account_rk", "data_actual_date", "data_actual_end_date").dropDuplicates()
    valid = lookup_at(
        named,
        versions.withColumn("_valid", F.lit(True)),
        "account_rk",
        "oper_date",
        "data_actual_date",
        "data_actual_end_date",
        ["_valid"],
        how="left_anti",
    )
    known = versions.select("account_rk").distinct().withColumn("known_account", F.lit(True))
    return valid.join(known, "account_rk", "left").select(
        "oper_date",
        "account_rk",
        F.coalesce("known_account", F.lit(False)).alias("known_account"),
        F.col("posting_count").cast("bigint").alias("posting_count"),
    )


# -- balances ---------------------------------------------------------------


def opening_balance_seed(spark: SparkSession, source_dir: str, day: dt.date = SEED_DAY) -> DataFrame:
    """Seed the balance mart with the converted opening balances of the seed day."""
    p = LedgerPipeline(spark, source_dir)
    p.fill_seed(day)
    return bal.read_balances(p.wh, day, day)


def account_balance_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily balances of every valid account for 2018 in one pass, one-day turnover lag."""
    p = LedgerPipeline(spark, source_dir, turnover_lag=1)
    p.fill_ledger(YEAR_END)
    return bal.read_balances(p.wh, YEAR_START, YEAR_END)


def account_balance_revaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily balances of 2018 revalued at each day's rate, since carried rubles keep historical rates."""
    p = LedgerPipeline(spark, source_dir)
    p.fill_ledger(YEAR_END)
    return bal.revalued_balances(p.balance_spans(), p.accounts, p.src.md_exchange_rate_d, YEAR_START, YEAR_END)


def account_balance_range_same_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily balances for 2018 applying the same day's turnover."""
    p = LedgerPipeline(spark, source_dir, turnover_lag=0)
    p.fill_ledger(YEAR_END)
    return bal.read_balances(p.wh, YEAR_START, YEAR_END)


def account_balance_day(spark: SparkSession, source_dir: str, day: dt.date = DAY) -> DataFrame:
    """The daily balance job for one day, on a mart filled up to the day before."""
    p = LedgerPipeline(spark, source_dir)
    p.fill_turnover(POSTINGS_START, day)
    p.fill_seed()
    prev = day - dt.timedelta(days=1)
    if prev >= YEAR_START:
        p.fill_balances(YEAR_START, prev)
    bal.write_balance_day(p.wh, p.accounts, p.turnover_mart(), day, p.turnover_lag)
    return bal.read_balances(p.wh, day, day)


def balance_daily_catchup(
    spark: SparkSession, source_dir: str, start: dt.date = YEAR_START, end: dt.date = dt.date(2018, 1, 31)
) -> DataFrame:
    """The daily balance job run day after day, each day reading the row of the day before.

    This is the scheduler's catch-up: one Spark job per day, in date order,
    each replacing its own slice.  :func:`account_balance_range` gives the
    same rows in one pass.  The account versions are dealt by account once and
    kept, so a day moves only its balances and turnover.
    """
    p = LedgerPipeline(spark, source_dir)
    p.fill_turnover(POSTINGS_START, end)
    p.fill_seed()
    accounts = p.accounts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "account_rk").persist()
    for d in day_list(start, end):
        bal.write_balance_day(p.wh, accounts, p.turnover_mart(), d, p.turnover_lag)
    accounts.unpersist()
    return bal.read_balances(p.wh, start, end)


def account_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily statement per account for 2018 from same-day balances and turnover."""
    p = LedgerPipeline(spark, source_dir, turnover_lag=0)
    p.fill_ledger(YEAR_END)
    return bal.account_statement(
        p.balance_spans(),
        bal.read_balances(p.wh, SEED_DAY, SEED_DAY),
        turn.read_turnover(p.wh, YEAR_START, YEAR_END),
    )


def balance_mart_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill the 2018 balance mart, then list the account-days breaking its key.

    Run after a backfill or a catch-up, before the mart feeds Form 101: an
    empty result means every valid account-day has exactly one row.
    """
    p = LedgerPipeline(spark, source_dir)
    p.fill_ledger(YEAR_END)
    return bal.balance_mart_key_check(p.balance_spans(), p.accounts, YEAR_START, YEAR_END)


# -- Form 101 ---------------------------------------------------------------


def _f101_parts(spark: SparkSession, source_dir: str, report_date: dt.date = REPORT_DATE) -> tuple:
    start, end = report_period(report_date)
    p = LedgerPipeline(spark, source_dir)
    p.fill_ledger(end)
    return p, [(start, end)]


def f101_opening(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening balance per ledger account for the period starting 2018-01-01."""
    p, periods = _f101_parts(spark, source_dir)
    return f101.f101_opening(p.accounts, p.report_balances([REPORT_DATE]), periods).select(
        "ledger_account", "balance_in_rub", "balance_in_val", "balance_in_total"
    )


def f101_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debit and credit turnover per ledger account over January 2018."""
    p, periods = _f101_parts(spark, source_dir)
    return f101.f101_turnover(p.accounts, p.turnover_mart(), periods).select(
        "ledger_account",
        "turn_deb_rub",
        "turn_deb_val",
        "turn_deb_total",
        "turn_cre_rub",
        "turn_cre_val",
        "turn_cre_total",
    )


def f101_closing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closing balance per ledger account on 2018-01-31."""
    p, periods = _f101_parts(spark, source_dir)
    return f101.f101_closing(p.accounts, p.report_balances([REPORT_DATE]), periods).select(
        "ledger_account", "balance_out_rub", "balance_out_val", "balance_out_total"
    )


def ledger_turnover_daily(
    spark: SparkSession, source_dir: str, start: dt.date = YEAR_START, end: dt.date = YEAR_END
) -> DataFrame:
    """Daily debit and credit per ledger account in rubles, split ruble / foreign / total.

    The daily view behind Form 101's turnover columns: each day is a one-day
    period of the same computation, all days in one job.
    """
    p = LedgerPipeline(spark, source_dir)
    p.fill_turnover(start, end)
    days = [(day, day) for day in day_list(start, end)]
    return f101.f101_turnover(p.accounts, p.turnover_mart(), days).select(
        F.col("from_date").alias("on_date"),
        "ledger_account",
        "turn_deb_rub",
        "turn_deb_val",
        "turn_deb_total",
        "turn_cre_rub",
        "turn_cre_val",
        "turn_cre_total",
    )


def ledger_month_close(spark: SparkSession, source_dir: str, report_date: dt.date = REPORT_DATE) -> DataFrame:
    """Close a month: turnover per day, daily balances, then Form 101, all three marts written."""
    return close_month(LedgerPipeline(spark, source_dir), report_date)


def close_month(p: LedgerPipeline, report_date: dt.date) -> DataFrame:
    _, end = report_period(report_date)
    p.fill_turnover(POSTINGS_START, end, audit=True)
    p.fill_seed(audit=True)
    p.fill_balances(YEAR_START, end, audit=True)
    p.fill_f101([report_date])
    return f101.read_f101(p.wh, [report_date])


def ledger_files_f101(spark: SparkSession, source_dir: str, report_date: dt.date = REPORT_DATE) -> DataFrame:
    """Form 101 from the delivered files of ``extract_line``: load them, then close the month on the loaded tables."""
    wh = Warehouse.scratch(spark, "deliveries")
    upload_ledger_files(wh, spark.read.parquet(f"{source_dir.rstrip('/')}/extract_line.parquet"))
    return close_month(LedgerPipeline(spark, None, wh), report_date)


def f101_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form 101 for report date 2018-02-01 with the one-day balance lag."""
    return ledger_month_close(spark, source_dir, REPORT_DATE)


def f101_report_same_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form 101 for 2018-02-01 on same-day balances."""
    _, end = report_period(REPORT_DATE)
    p = LedgerPipeline(spark, source_dir, turnover_lag=0)
    p.fill_ledger(end)
    p.fill_f101([REPORT_DATE])
    return f101.read_f101(p.wh, [REPORT_DATE])


def monthly_reports(spark: SparkSession, source_dir: str) -> LedgerPipeline:
    """Build the 2018 marts and all twelve monthly Form 101 periods in one report job."""
    p = LedgerPipeline(spark, source_dir)
    p.fill_ledger(YEAR_END)
    p.fill_f101(MONTHLY_REPORT_DATES)
    return p


def f101_report_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form 101 for every month of 2018, report dates 2018-02-01 to 2019-01-01."""
    return f101.read_f101(monthly_reports(spark, source_dir).wh)


def f101_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether every month's Form 101 of 2018 adds up with its turnover and the next month."""
    return f101.f101_reconciliation(f101_report_monthly(spark, source_dir))


def f101_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subtotals of Form 101 for every month of 2018 by chapter, section and first-order account."""
    p = monthly_reports(spark, source_dir)
    return f101.f101_subtotals(f101.read_f101(p.wh), p.src.md_ledger_account_s)


def f101_chart_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form 101 for every month of 2018 with the chart row valid at each period's end.

    The chart of accounts is versioned; the standard report ignores the
    dates and fails on a reported code with two rows, while this one takes
    the chapter and characteristic in force on the period's last day.
    """
    p = LedgerPipeline(spark, source_dir)
    p.fill_ledger(YEAR_END)
    p.fill_f101(MONTHLY_REPORT_DATES, chart_validity=True)
    return f101.read_f101(p.wh)


# -- resumable backfill ------------------------------------------------------

BACKFILL_EVENT = "backfill"


def last_complete_day(wh: Warehouse) -> dt.date | None:
    """The last day a backfill recorded as fully written, from the audit log.

    A chunk is recorded only after both marts' slices of it committed, so a
    day after the recorded one may be partly written and is rewritten.
    """
    log = wh.audit_log().filter((F.col("event") == BACKFILL_EVENT) & (F.col("status") == "COMPLETED"))
    row = log.agg(F.max(F.to_date(F.regexp_extract("value", r"through: (\d{4}-\d{2}-\d{2})", 1))).alias("d")).first()
    return row["d"] if row else None


def backfill_ledger(
    p: LedgerPipeline, start: dt.date = YEAR_START, end: dt.date = YEAR_END, chunk_days: int = 92
) -> None:
    """Fill turnover and balances from the last complete day onwards, in chunks.

    Each chunk replaces its days in the turnover mart, then in the balance
    mart (seeded from the mart's slice of the day before the chunk), then
    records its last day in the audit log.  A rerun after a stop resumes
    after the last recorded day, rewriting any partly written day, and
    writes no day twice.
    """
    last = last_complete_day(p.wh)
    if last is None:
        first = start
        p.fill_turnover(POSTINGS_START, start - dt.timedelta(days=1))
        p.fill_seed(start - dt.timedelta(days=1))
    else:
        first = last + dt.timedelta(days=1)
    while first <= end:
        chunk_end = min(end, first + dt.timedelta(days=chunk_days - 1))
        p.fill_turnover(first, chunk_end)
        p.fill_balances(first, chunk_end)
        p.wh.audit([(BACKFILL_EVENT, DM_ACCOUNT_BALANCE_F.name, "dm", "COMPLETED", f"through: {chunk_end}")])
        first = chunk_end + dt.timedelta(days=1)


# Reference SQL (DuckDB) for the point-in-time lookup of each posting leg.
POSTING_RATE_LOOKUP_SQL = """
WITH p AS (SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM ft_posting_f),
legs AS (SELECT oper_date, 'credit' AS side, credit_account_rk AS account_rk, credit_account_rk, debet_account_rk,
                credit_amount AS amount FROM p
         UNION ALL
         SELECT oper_date, 'debit', debet_account_rk, credit_account_rk, debet_account_rk, debet_amount FROM p),
acc AS (SELECT DISTINCT account_rk, data_actual_date, data_actual_end_date, currency_rk FROM md_account_d),
rt AS (SELECT DISTINCT currency_rk, data_actual_date, data_actual_end_date, reduced_cource FROM md_exchange_rate_d)
SELECT l.oper_date, l.side, l.account_rk, l.credit_account_rk, l.debet_account_rk, l.amount,
       acc.account_rk IS NOT NULL AS account_found, acc.currency_rk,
       COALESCE(rt.reduced_cource, CAST(1 AS DECIMAL(14,8))) AS rate,
       CAST(l.amount * COALESCE(rt.reduced_cource, CAST(1 AS DECIMAL(14,8))) AS DECIMAL(23,8)) AS amount_rub
FROM legs l
LEFT JOIN acc ON acc.account_rk = l.account_rk AND l.oper_date BETWEEN acc.data_actual_date AND acc.data_actual_end_date
LEFT JOIN rt ON rt.currency_rk = acc.currency_rk AND l.oper_date BETWEEN rt.data_actual_date AND rt.data_actual_end_date
"""

# Reference SQL (DuckDB) for accounts named by postings on days without a
# valid version.
ORPHAN_POSTING_ACCOUNTS_SQL = """
WITH p AS (SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM ft_posting_f),
named AS (SELECT oper_date, account_rk, COUNT(*) AS posting_count FROM (
            SELECT oper_date, credit_account_rk AS account_rk, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM p
            UNION
            SELECT oper_date, debet_account_rk, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM p)
          GROUP BY ALL)
SELECT n.oper_date, n.account_rk,
       EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = n.account_rk) AS known_account,
       n.posting_count
FROM named n
WHERE NOT EXISTS (SELECT 1 FROM md_account_d a WHERE a.account_rk = n.account_rk
                  AND n.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date)
"""
