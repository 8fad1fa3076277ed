"""Form 101 brought up to date after late postings.

A report is published with the postings that have arrived by the end of its
report date.  Later ones change its turnover and the balances of all days
after them.  Balances are sums, so what a report lacked is worked out from the
late postings alone, for all periods in one job: only accounts that they name
are looked at, and no ledger is computed anew as of an earlier day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.dates import report_period, utc_date
from ledgerkit.functions.money import MONEY, sum_or_zero, to_rubles
from ledgerkit.operators.balance import add_turnover, balance_spans
from ledgerkit.plans import f101
from ledgerkit.plans import turnover as turn
from ledgerkit.plans.balances import read_balances, valid_spans
from ledgerkit.plans.f101 import PERIOD
from ledgerkit.plans.ledger_jobs import MONTHLY_REPORT_DATES, SEED_DAY, YEAR_END, LedgerPipeline
from ledgerkit.schemas import DM_ACCOUNT_TURNOVER_F, DM_F101_RESTATEMENT_F, DM_F101_ROUND_F, F101_MEASURES, POSTING_COLUMNS
from ledgerkit.sources.store import Warehouse

Periods = Sequence[tuple[dt.date, dt.date]]


def late_turnover(postings: DataFrame, accounts: DataFrame, rates: DataFrame, periods: Periods) -> DataFrame:
    """The turnover that each period's report lacked: ``from_date, to_date, on_date, account_rk`` and both ruble amounts.

    Days before the period are included, as they count for its balances.
    Copies of a posting arrive with the first of them.  A day's sum is converted
    and rounded as a whole, so the difference is that between two whole sums.
    Both sums come from postings that are dealt by day once; accounts and rates
    are looked up only for days with late postings.
    """
    first, last = min(a for a, _ in periods) - dt.timedelta(days=1), max(b for _, b in periods)
    every = F.array(*[F.struct(F.lit(a).alias("from_date"), F.lit(b).alias("to_date")) for a, b in periods])
    # The report date is the day after the period.
    lacked = F.filter(every, lambda p: (F.col("oper_date") <= p["to_date"]) & (F.col("_arrival") > F.date_add(p["to_date"], 1)))
    by_day = (
        postings.where(F.col("oper_date").between(F.lit(first), F.lit(last)))
        .select(*POSTING_COLUMNS, utc_date(F.col("load_ts")).alias("_arrival"))
        .repartition("oper_date")
    )
    arrived = by_day.groupBy(*POSTING_COLUMNS).agg(F.min("_arrival").alias("_arrival"))
    keys = ["on_date", "account_rk"]
    # Few sets of periods lack a posting, so a day's list for one account is short.
    late = F.when(F.size("_lacked") > 0, F.struct("_lacked", "_debet", "_credit"))
    sums = (
        turn.posting_legs(arrived.select("*", lacked.alias("_lacked")), "_lacked")
        .groupBy(F.col("oper_date").alias("on_date"), "account_rk", "_lacked")
        .agg(sum_or_zero("debet").alias("_debet"), sum_or_zero("credit").alias("_credit"))
        .groupBy(*keys)
        .agg(sum_or_zero("_debet").alias("debet_amount"), sum_or_zero("_credit").alias("credit_amount"), F.collect_list(late).alias("_late"))
        .where(F.size("_late") > 0)
    )
    terms = turn.with_account_terms(sums, accounts, rates, first, last).select(*keys, "debet_amount", "credit_amount", "rate", F.inline("_late"))

    def rubles(side: str):
        whole = F.first(f"{side}_amount")
        return (to_rubles(whole, F.first("rate")) - to_rubles(whole - sum_or_zero(f"_{side}"), F.first("rate"))).cast(MONEY).alias(f"{side}_amount_rub")

    return terms.select("*", F.inline("_lacked")).groupBy(*PERIOD, *keys).agg(rubles("debet"), rubles("credit"))


def late_balances(late: DataFrame, accounts: DataFrame, seed: DataFrame, periods: Periods) -> DataFrame:
    """How much late turnover adds to the ruble balances of each period: ``from_date, to_date, account_rk, first_day, last_day, balance_out_rub``."""
    start, end = min(a for a, _ in periods), max(b for _, b in periods)
    none = late.sparkSession.createDataFrame([], DM_ACCOUNT_TURNOVER_F.schema)
    touched = late.select(*PERIOD, "account_rk").distinct()
    named = touched.select("account_rk").distinct()
    only = lambda df: df.join(named, "account_rk", "left_semi")
    spans = balance_spans(only(valid_spans(accounts, start, end)), only(seed), none, start, end)
    zero = F.lit(0).cast(MONEY)
    # An account has other late postings in every period, so both together are the key.
    key = F.struct(*PERIOD, "account_rk")
    unmoved = touched.join(spans, "account_rk").withColumns({"balance_out": zero, "balance_out_rub": zero, "account_rk": key})
    moved = (F.col("debet_amount_rub") - F.col("credit_amount_rub")).cast(MONEY)
    changes = late.select("on_date", key.alias("account_rk"), zero.alias("moved"), moved.alias("moved_rub"))
    return add_turnover(unmoved, changes).select("account_rk.*", "first_day", "last_day", "balance_out_rub")


def late_amounts(late: DataFrame, accounts: DataFrame, seed: DataFrame, periods: Periods) -> DataFrame:
    """What late turnover adds to the twelve amounts of each period and ledger account."""
    balances = late_balances(late, accounts, seed, periods)
    on = lambda day: balances.where((F.col("first_day") <= day) & (day <= F.col("last_day")))
    within = late.where(F.col("on_date") >= F.col("from_date"))
    parts = [
        f101.by_ledger(on(F.date_sub("from_date", 1)), accounts, "from_date", {"balance_out_rub": "balance_in"}),
        f101.by_ledger(within, accounts, "on_date", {"debet_amount_rub": "turn_deb", "credit_amount_rub": "turn_cre"}),
        f101.by_ledger(on(F.col("to_date")), accounts, "to_date", {"balance_out_rub": "balance_out"}),
    ]
    opening, turned, closing = parts
    keys = [*PERIOD, "ledger_account"]
    return opening.join(turned, keys, "full").join(closing, keys, "full")


def as_published(current: DataFrame, late: DataFrame) -> DataFrame:
    """Current reports without the amounts that arrived late."""
    keys = [*PERIOD, "ledger_account"]
    added = late.select(*keys, *[F.col(m).alias(f"_{m}") for m in F101_MEASURES])
    without = {m: (F.col(m) - F.coalesce(f"_{m}", F.lit(0).cast(MONEY))).cast(MONEY) for m in F101_MEASURES}
    return current.join(added, keys, "left").withColumns(without).select(*f101.REPORT_COLUMNS)


def changed_amounts(published: DataFrame, current: DataFrame) -> DataFrame:
    """One row per period, ledger account and measure whose two amounts differ."""
    keys = [*PERIOD, "ledger_account"]
    amounts = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(f"_{m}").alias("published_amount"), F.col(m).alias("current_amount")) for m in F101_MEASURES
    ])
    both = current.join(published.select(*keys, *[F.col(m).alias(f"_{m}") for m in F101_MEASURES]), keys)
    return (
        both.select(*keys, F.inline(amounts))
        .where(~F.col("published_amount").eqNullSafe(F.col("current_amount")))
        .withColumn("change_amount", (F.col("current_amount") - F.col("published_amount")).cast(MONEY))
    )


def restate_reports(wh: Warehouse, current: DataFrame) -> DataFrame:
    """Replace each period of the report table that differs from its current report; returns the changed amounts."""
    current = wh.stage(current, DM_F101_ROUND_F)
    changed = wh.stage(changed_amounts(f101.read_f101(wh), current), DM_F101_RESTATEMENT_F)
    periods = [(r.from_date, r.to_date) for r in changed.select(*PERIOD).distinct().collect()]
    if periods:
        wh.replace_slices(current.join(F.broadcast(f101.periods_frame(wh.spark, periods)), PERIOD, "left_semi"), DM_F101_ROUND_F, periods)
    return changed


def f101_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the reports of 2018 up to date after late postings and list every amount that has changed.

    The report table first gets the reports as they were published.
    """
    p = LedgerPipeline(spark, source_dir)
    p.fill_ledger(YEAR_END)
    periods = [report_period(r) for r in MONTHLY_REPORT_DATES]
    current = p.wh.stage(
        f101.f101_report(spark, p.accounts, p.src.md_ledger_account_s, p.report_balances(MONTHLY_REPORT_DATES), p.turnover_mart(), MONTHLY_REPORT_DATES), DM_F101_ROUND_F
    )
    late = late_turnover(p.src.ft_posting_f, p.accounts, p.src.md_exchange_rate_d, periods).persist()
    published = as_published(current, late_amounts(late, p.accounts, read_balances(p.wh, SEED_DAY, SEED_DAY), periods))
    p.wh.replace_slices(published, DM_F101_ROUND_F, periods)
    late.unpersist()
    return restate_reports(p.wh, current)
