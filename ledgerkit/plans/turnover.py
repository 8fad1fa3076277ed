"""Daily account turnover: credit and debit totals per account and day.

Plan shape, for one day or a whole range alike:

1. Postings that are equal in all five posting columns count once
   (``load_ts`` ignored): an aggregate keyed on the five columns.
2. Each posting becomes two legs, ``(day, credit account, credit amount)``
   and ``(day, debit account, debit amount)``, aggregated once on
   ``(day, account)``.  The partial aggregate runs before the shuffle, so a
   settlement account on a tenth of all postings ships one row per map task
   and day, not its postings.  This equals the full outer join of the credit
   and debit sums.
3. The aggregated rows, one per account and day, are joined to the account
   version valid on the day (sort-merge on account, interval as residual),
   then to the rate of its currency and day (broadcast up to a fixed size).
4. A final aggregate on ``(day, account)`` counts the lookup matches and
   fails the job if a day found two versions or two rates.  The join output
   is already partitioned by account, so this adds no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.dates import as_date, day_list
from ledgerkit.functions.ledger import ledger_code
from ledgerkit.functions.money import MONEY, sum_or_zero, to_rubles
from ledgerkit.operators.digest import digest
from ledgerkit.operators.quality import fail_if
from ledgerkit.operators.temporal import lookup_at, rate_lookup
from ledgerkit.schemas import DM_ACCOUNT_TURNOVER_F, DM_POSTING_DIGEST_F, POSTING_COLUMNS
from ledgerkit.sources.store import ProcedureAudit, Warehouse

TURNOVER_OUT = [
    "on_date",
    "account_rk",
    "credit_amount",
    "credit_amount_rub",
    "debet_amount",
    "debet_amount_rub",
]

#: From so many days on, postings are dealt to tasks by day.
DAYS_APART = 60


def distinct_postings(postings: DataFrame) -> DataFrame:
    """One row per posting: equal in the five posting columns, whatever ``load_ts``."""
    return postings.select(*POSTING_COLUMNS).dropDuplicates()


def posting_legs(postings: DataFrame, *keep: str) -> DataFrame:
    """Both legs of each posting: ``oper_date, account_rk, credit, debet``, after the columns to ``keep``.

    One ``explode`` of a two-element array per posting, so the postings are
    scanned (and deduplicated) once for both sides.
    """
    none = F.lit(None).cast(MONEY)
    legs = F.array(
        F.struct(
            F.col("credit_account_rk").alias("account_rk"),
            F.col("credit_amount").alias("credit"),
            none.alias("debet"),
        ),
        F.struct(
            F.col("debet_account_rk").alias("account_rk"),
            none.alias("credit"),
            F.col("debet_amount").alias("debet"),
        ),
    )
    return postings.select(*keep, "oper_date", F.explode(legs).alias("leg")).select(*keep, "oper_date", "leg.*")


def account_day_sums(postings: DataFrame, start: str | dt.date, end: str | dt.date, repeats: bool = False, by_day: bool = False) -> DataFrame:
    """Credit and debit sums per ``(on_date, account_rk)``; postings with equal values count once unless ``repeats``.

    With ``by_day`` the postings of a day come together once, to find copies and
    to sum them alike; it suits ranges of many days.
    """
    s, e = as_date(start), as_date(end)
    window = postings.filter(F.col("oper_date").between(F.lit(s), F.lit(e)))
    if by_day:
        window = window.select(*POSTING_COLUMNS).repartition("oper_date")
    return (
        posting_legs(window if repeats else distinct_postings(window))
        .groupBy(F.col("oper_date").alias("on_date"), "account_rk")
        .agg(sum_or_zero("credit").alias("credit_amount"), sum_or_zero("debet").alias("debet_amount"))
    )


def account_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    start: str | dt.date,
    end: str | dt.date | None = None,
    repeats: bool = False,
) -> DataFrame:
    """Turnover rows for every day in ``[start, end]`` (one day if ``end`` is None).

    Ruble amounts are each sum times the rate valid on the day for the
    currency of the account version valid on the day; an unknown account, a
    missing rate or a NULL rate converts at 1.
    """
    end = start if end is None else end
    by_day = (as_date(end) - as_date(start)).days >= DAYS_APART
    return convert_sums(account_day_sums(postings, start, end, repeats, by_day), accounts, rates, start, end)


def with_account_terms(
    rows: DataFrame, accounts: DataFrame, rates: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Add what holds for the account on the day to unique ``(on_date, account_rk)`` rows.

    These are ``account_found`` (true, else NULL), ``currency_rk``, ``account_number``
    and ``rate``.  All days lie in ``[start, end]``.  Values are NULL where no version
    or rate is valid.  Two account versions or two rates valid on one day for
    one row fail the job that evaluates the result.  Only rows equal in every
    column count as one version.
    """
    versions = accounts.dropDuplicates().select(
        "account_rk", "data_actual_date", "data_actual_end_date", F.lit(True).alias("account_found"), "currency_rk", "account_number"
    )
    with_version = lookup_at(
        rows,
        versions,
        "account_rk",
        "on_date",
        "data_actual_date",
        "data_actual_end_date",
        ["account_found", "currency_rk", "account_number"],
    )
    with_rate = rate_lookup(with_version, rates.dropDuplicates(), "currency_rk", "on_date", as_date(start), as_date(end))
    carried = [c for c in rows.columns if c not in ("on_date", "account_rk")] + ["account_found", "currency_rk", "account_number", "rate"]
    return (
        with_rate.groupBy("on_date", "account_rk")
        .agg(F.count(F.lit(1)).alias("_matches"), *[F.first(c).alias(c) for c in carried])
        .filter(
            fail_if(
                F.col("_matches") > 1,
                F.concat(
                    F.lit("two account versions or rates valid on one day: account "),
                    F.col("account_rk").cast("string"),
                    F.lit(" on "),
                    F.col("on_date").cast("string"),
                ),
            )
        )
        .drop("_matches")
    )


def convert_sums(
    sums: DataFrame, accounts: DataFrame, rates: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Add ruble amounts to ``(on_date, account_rk, credit_amount, debet_amount)`` sums of ``[start, end]``."""
    return in_rubles(with_account_terms(sums, accounts, rates, start, end))


def in_rubles(valued: DataFrame) -> DataFrame:
    """Turnover rows of sums that have their ``rate``."""
    return valued.select(
        "on_date",
        "account_rk",
        F.col("credit_amount").cast(MONEY).alias("credit_amount"),
        to_rubles("credit_amount", "rate").alias("credit_amount_rub"),
        F.col("debet_amount").cast(MONEY).alias("debet_amount"),
        to_rubles("debet_amount", "rate").alias("debet_amount_rub"),
    )


def ledger_correspondence(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Monthly ruble turnover between each debited and each credited ledger account.

    Distinct postings of ``[start, end]`` count.  A side without an account
    version on the day has a NULL ledger, and all such sides form one group.
    Numbers and rates are looked up once per account and day, then joined to
    the postings on both keys, which spreads a busy account over its days.
    """
    moved = distinct_postings(postings.filter(F.col("oper_date").between(F.lit(as_date(start)), F.lit(as_date(end)))))
    named = moved.select(
        F.col("oper_date").alias("on_date"), F.explode(F.array("credit_account_rk", "debet_account_rk")).alias("account_rk")
    ).distinct()
    terms = with_account_terms(named, accounts, rates, start, end)
    for side in ("debet", "credit"):
        own = terms.select(
            F.col("on_date").alias("oper_date"),
            F.col("account_rk").alias(f"{side}_account_rk"),
            ledger_code("account_number").alias(f"{side}_ledger"),
            F.col("rate").alias(f"{side}_rate"),
        )
        moved = moved.join(own, ["oper_date", f"{side}_account_rk"], "left")
    return (
        moved.groupBy(F.trunc("oper_date", "month").alias("month"), "debet_ledger", "credit_ledger")
        .agg(
            F.count(F.lit(1)).alias("posting_count"),
            sum_or_zero(to_rubles("debet_amount", "debet_rate")).alias("debet_amount_rub"),
            sum_or_zero(to_rubles("credit_amount", "credit_rate")).alias("credit_amount_rub"),
        )
    )


def write_turnover(
    wh: Warehouse,
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    start: str | dt.date,
    end: str | dt.date | None = None,
    audit: bool = False,
    repeats: bool = False,
) -> None:
    """Replace each day of ``[start, end]`` in the turnover mart, empty days included."""
    end = start if end is None else end
    rows = account_turnover(postings, accounts, rates, start, end, repeats)
    days = [(d,) for d in day_list(start, end)]
    if audit:
        value = f"target date: {as_date(start)}" if as_date(start) == as_date(end) else f"target dates: {as_date(start)} - {as_date(end)}"
        with ProcedureAudit(wh, "fill_account_turnover_f", "ds", DM_ACCOUNT_TURNOVER_F.name, value):
            wh.replace_slices(rows, DM_ACCOUNT_TURNOVER_F, days)
    else:
        wh.replace_slices(rows, DM_ACCOUNT_TURNOVER_F, days)


def read_turnover(wh: Warehouse, start: str | dt.date, end: str | dt.date | None = None) -> DataFrame:
    end = start if end is None else end
    return (
        wh.read(DM_ACCOUNT_TURNOVER_F)
        .filter(F.col("on_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
        .select(*TURNOVER_OUT)
    )


def recompute_days(
    wh: Warehouse,
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    days: list[dt.date],
) -> None:
    """Recompute turnover for chosen days only; other days stay as they are.

    The days are a short, explicit list; their postings are selected with an
    ``isin`` filter that Parquet pushes down, and each named day is replaced,
    so a day that lost all postings is cleared.
    """
    if not days:
        return
    chosen = postings.filter(F.col("oper_date").isin(days))
    rows = account_turnover(chosen, accounts, rates, min(days), max(days))
    wh.replace_slices(rows, DM_ACCOUNT_TURNOVER_F, [(d,) for d in days])


def refresh_changed_days(wh: Warehouse, postings: DataFrame, accounts: DataFrame, rates: DataFrame) -> list[dt.date]:
    """Recompute turnover for exactly the days whose postings have changed since the last call; returns these days.

    A digest of each day's distinct postings is kept beside the mart.  It is
    replaced only once the turnover is, so a run that stops is done again.
    Changed accounts or rates don't count; use :func:`recompute_days` for them.
    """
    now = wh.stage(
        distinct_postings(postings).groupBy(F.col("oper_date").alias("on_date")).agg(digest(POSTING_COLUMNS).alias("digest")), DM_POSTING_DIGEST_F
    )
    before = wh.read_if_written(DM_POSTING_DIGEST_F).withColumnRenamed("digest", "old")
    changed = now.join(before, "on_date", "full").where(~F.col("digest").eqNullSafe(F.col("old")))
    days = sorted(r.on_date for r in changed.select("on_date").collect())
    recompute_days(wh, postings, accounts, rates, days)
    wh.replace_all(now, DM_POSTING_DIGEST_F)
    return days
