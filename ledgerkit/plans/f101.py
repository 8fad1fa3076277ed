"""Form 101: the trial balance per ledger account and report period.

For report date R the period is ``[R - 1 month, R - 1 day]``.  The grain is
the ledger account, the first five characters of the account number.  All
twelve measures are in rubles, split into ruble accounts (``_rub``), other
currencies (``_val``) and both (``_total``).

Any number of periods is computed in one job: the periods are a small
broadcast table, joined to the mart rows on their day, so a year of months
costs one scan of each mart slice it needs, and the marts are read only at
the partitions (days) the periods name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerkit.functions.dates import as_date, day_list, report_period
from ledgerkit.functions.ledger import currency_split, ledger_code, side_sign
from ledgerkit.functions.money import MONEY
from ledgerkit.operators.quality import fail_if
from ledgerkit.operators.temporal import lookup_at
from ledgerkit.schemas import DM_F101_ROUND_F, F101_COLUMNS, F101_MEASURES
from ledgerkit.sources.store import ProcedureAudit, Warehouse

REPORT_COLUMNS = [c for c, _ in F101_COLUMNS]
PERIOD = ["from_date", "to_date"]
# The chart of accounts has one row per ledger code and version: a fixed,
# small table.  It is broadcast only below this many rows.
CHART_BROADCAST_MAX_ROWS = 100_000


def periods_frame(spark: SparkSession, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    schema = StructType([StructField("from_date", DateType()), StructField("to_date", DateType())])
    return spark.createDataFrame([(as_date(a), as_date(b)) for a, b in periods], schema)


def period_days(spark: SparkSession, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    schema = StructType(
        [StructField("on_date", DateType()), StructField("from_date", DateType()), StructField("to_date", DateType())]
    )
    rows = [(d, as_date(a), as_date(b)) for a, b in periods for d in day_list(a, b)]
    return spark.createDataFrame(rows, schema)


def _versions(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        "account_rk", "data_actual_date", "data_actual_end_date", "account_number", "currency_code"
    ).dropDuplicates()


def by_ledger(rows: DataFrame, accounts: DataFrame, version_day: str, measures: dict[str, str]) -> DataFrame:
    """Join rows to the account version valid on ``version_day`` and sum per ledger."""
    joined = lookup_at(
        rows,
        _versions(accounts),
        "account_rk",
        version_day,
        "data_actual_date",
        "data_actual_end_date",
        ["account_number", "currency_code"],
        how="inner",
    ).withColumn("ledger_account", ledger_code("account_number"))
    aggs = [a for measure, prefix in measures.items() for a in currency_split(measure, "currency_code", prefix)]
    return joined.groupBy(*PERIOD, "ledger_account").agg(*aggs)


def _period_list(periods) -> list[tuple[dt.date, dt.date]]:
    if isinstance(periods, DataFrame):
        return [(r.from_date, r.to_date) for r in periods.select(*PERIOD).collect()]
    return [(as_date(a), as_date(b)) for a, b in periods]


def f101_opening(accounts: DataFrame, balances: DataFrame, periods) -> DataFrame:
    """Opening balance per ledger: balances of ``from_date - 1``, versions valid on ``from_date``.

    ``periods`` lists ``(from_date, to_date)`` pairs.  Only the mart slices
    of the days named are read (a partition filter, not a join filter).
    """
    plist = _period_list(periods)
    days = sorted({a - dt.timedelta(days=1) for a, _ in plist})
    p = F.broadcast(periods_frame(balances.sparkSession, plist).select(F.date_sub("from_date", 1).alias("on_date"), *PERIOD))
    rows = balances.filter(F.col("on_date").isin(days)).select("on_date", "account_rk", "balance_out_rub").join(p, "on_date")
    return by_ledger(rows, accounts, "from_date", {"balance_out_rub": "balance_in"})


def f101_turnover(accounts: DataFrame, turnover: DataFrame, periods) -> DataFrame:
    """Period debit and credit per ledger; each day joins the version valid on it."""
    plist = _period_list(periods)
    days = period_days(turnover.sparkSession, plist)
    lo, hi = min(a for a, _ in plist), max(b for _, b in plist)
    rows = (
        turnover.filter(F.col("on_date").between(F.lit(lo), F.lit(hi)))
        .select("on_date", "account_rk", "debet_amount_rub", "credit_amount_rub")
        .join(F.broadcast(days), "on_date")
    )
    return by_ledger(rows, accounts, "on_date", {"debet_amount_rub": "turn_deb", "credit_amount_rub": "turn_cre"})


def f101_closing(accounts: DataFrame, balances: DataFrame, periods) -> DataFrame:
    """Closing balance per ledger: balances of ``to_date``, versions valid on ``to_date``."""
    plist = _period_list(periods)
    days = sorted({b for _, b in plist})
    p = F.broadcast(periods_frame(balances.sparkSession, plist).select(F.col("to_date").alias("on_date"), *PERIOD))
    rows = balances.filter(F.col("on_date").isin(days)).select("on_date", "account_rk", "balance_out_rub").join(p, "on_date")
    return by_ledger(rows, accounts, "on_date", {"balance_out_rub": "balance_out"})


def _chart(chart: DataFrame) -> DataFrame:
    """Chapter and characteristic per ledger code, ignoring validity dates.

    The report joins the chart on the code alone, so a code with two chart
    rows would duplicate report rows; such a code fails the job if it is
    reported.
    """
    counted = (
        chart.dropDuplicates()
        .groupBy(F.col("ledger_account").cast("string").alias("ledger_account"))
        .agg(
            F.count(F.lit(1)).alias("_chart_rows"),
            F.first("chapter").alias("chapter"),
            F.first("characteristic").alias("characteristic"),
        )
    )
    n = chart.count()
    return F.broadcast(counted) if n <= CHART_BROADCAST_MAX_ROWS else counted


def _with_chart_at_period_end(report: DataFrame, chart: DataFrame) -> DataFrame:
    """Report rows with chapter and characteristic of the chart row valid on ``to_date``.

    A chart row holds ``[start_date, end_date]``, a NULL end being open.
    The report is one row per period and code, a few thousand rows, so the
    versions are joined to it directly (broadcast below the chart bound) and
    regrouped on its key to count the matches: no valid row leaves the
    columns NULL, two fail the job if the code is reported.
    """
    keys = [*PERIOD, "ledger_account"]
    versions = chart.dropDuplicates().select(
        F.col("ledger_account").cast("string").alias("_code"), "chapter", "characteristic", "start_date", "end_date"
    )
    if chart.count() <= CHART_BROADCAST_MAX_ROWS:
        versions = F.broadcast(versions)
    valid = (
        (F.col("ledger_account") == F.col("_code"))
        & (F.col("start_date") <= F.col("to_date"))
        & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("to_date")))
    )
    rest = [c for c in report.columns if c not in keys] + ["chapter", "characteristic"]
    return (
        report.join(versions, valid, "left")
        .groupBy(*keys)
        .agg(F.count("_code").alias("_chart_rows"), *[F.first(c).alias(c) for c in rest])
    )


def f101_assemble(
    opening: DataFrame, turnover: DataFrame, closing: DataFrame, chart: DataFrame, chart_validity: bool = False
) -> DataFrame:
    """One row per ledger with an opening balance; turnover 0 and closing NULL when absent.

    By default the chart is joined on the code alone; ``chart_validity``
    takes the chart row valid on each period's last day instead.
    """
    keys = [*PERIOD, "ledger_account"]
    zero = F.lit(0).cast(MONEY)
    turn_cols = [f"turn_{s}_{b}" for s in ("deb", "cre") for b in ("rub", "val", "total")]
    report = opening.join(turnover, keys, "left").join(closing, keys, "left")
    if chart_validity:
        joined = _with_chart_at_period_end(report, chart)
    else:
        joined = report.join(_chart(chart), "ledger_account", "left")
    joined = joined.filter(
        fail_if(
            F.col("_chart_rows") > 1,
            F.concat(F.lit("two chart-of-accounts rows for ledger "), F.col("ledger_account")),
        )
    )
    return joined.select(
        *[F.coalesce(F.col(c), zero).alias(c) if c in turn_cols else F.col(c) for c in REPORT_COLUMNS]
    )


def f101_report(
    spark: SparkSession,
    accounts: DataFrame,
    chart: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    report_dates: Sequence[str | dt.date],
    chart_validity: bool = False,
) -> DataFrame:
    """Form 101 rows for each report date, from the balance and turnover marts."""
    periods = [report_period(r) for r in report_dates]
    return f101_assemble(
        f101_opening(accounts, balances, periods),
        f101_turnover(accounts, turnover, periods),
        f101_closing(accounts, balances, periods),
        chart,
        chart_validity,
    )


def write_f101(
    wh: Warehouse,
    accounts: DataFrame,
    chart: DataFrame,
    balances: DataFrame,
    turnover: DataFrame,
    report_dates: Sequence[str | dt.date],
    audit: bool = True,
    chart_validity: bool = False,
) -> None:
    """Replace each report period in the Form 101 table, empty periods included."""
    rows = f101_report(wh.spark, accounts, chart, balances, turnover, report_dates, chart_validity)
    periods = [report_period(r) for r in report_dates]
    if audit and len(periods) == 1:
        s, e = periods[0]
        # The procedure logs its first three rows as a period and the last two as a date.
        # Those about the table are written once its rows are in place.
        wh.audit([("CALL PROCEDURE", "fill_f101_round_f", "dm", "STARTED", f"target period: {s} - {e}")])
        wh.replace_slices(rows, DM_F101_ROUND_F, periods)
        wh.audit(
            [
                ("DELETE FROM TABLE", DM_F101_ROUND_F.name, "dm", "COMPLETED", f"target period: {s} - {e}"),
                ("INSERT INTO TABLE", DM_F101_ROUND_F.name, "dm", "STARTED", f"target period: {s} - {e}"),
                ("INSERT INTO TABLE", DM_F101_ROUND_F.name, "dm", "COMPLETED", f"target date: {s} - {e}"),
                ("CALL PROCEDURE", "fill_f101_round_f", "dm", "COMPLETED", f"target date: {s} - {e}"),
            ]
        )
    elif audit:
        with ProcedureAudit(wh, "fill_f101_round_f", "dm", DM_F101_ROUND_F.name, f"target periods: {len(periods)}"):
            wh.replace_slices(rows, DM_F101_ROUND_F, periods)
    else:
        wh.replace_slices(rows, DM_F101_ROUND_F, periods)


def f101_reconciliation(report: DataFrame) -> DataFrame:
    """Check each row of Form 101 against its own turnover and the next period.

    ``expected_out`` is the opening balance moved by the turnover, by the side
    of the ledger account; ``turnover_gap`` is how far the reported closing
    balance is from it.  ``carry_gap`` is how far the next period's opening
    balance is from this closing one.  A missing value makes its gap NULL.
    """
    opening, moved = F.col("balance_in_total"), F.col("turn_deb_total") - F.col("turn_cre_total")
    expected = (opening + side_sign("characteristic") * moved).cast(MONEY)
    later = Window.partitionBy("ledger_account").orderBy("from_date")
    follows = F.lead("from_date").over(later) == F.date_add("to_date", 1)
    next_in = F.when(follows, F.lead("balance_in_total").over(later))
    return report.select(
        "from_date",
        "to_date",
        "ledger_account",
        expected.alias("expected_out"),
        "balance_out_total",
        (F.col("balance_out_total") - expected).cast(MONEY).alias("turnover_gap"),
        next_in.alias("next_in"),
        (next_in - F.col("balance_out_total")).cast(MONEY).alias("carry_gap"),
    )


def f101_subtotals(report: DataFrame, chart: DataFrame) -> DataFrame:
    """Totals of Form 101 by chapter, section and first-order account, assets and liabilities apart.

    ``level`` names the finest column a row is grouped by; finer ones are NULL.
    Ledgers that the chart lacks form groups of their own, so every level adds
    up to the whole report.  An amount is NULL if it is NULL in all its rows.
    """
    sections = chart.select(F.col("ledger_account").cast("string").alias("ledger_account"), "section_number", "ledger1_account").dropDuplicates()
    if chart.count() <= CHART_BROADCAST_MAX_ROWS:
        sections = F.broadcast(sections)
    levels = ["chapter", "section_number", "ledger1_account"]
    whole = [*PERIOD, "characteristic"]
    level = F.when(F.grouping("section_number") == 1, "chapter").when(F.grouping("ledger1_account") == 1, "section").otherwise("ledger1")
    return (
        report.join(sections, "ledger_account", "left")
        .groupingSets([[*whole, *levels[:n]] for n in (1, 2, 3)], *whole, *levels)
        .agg(level.alias("level"), F.count(F.lit(1)).alias("ledger_accounts"), *[F.sum(m).cast(MONEY).alias(m) for m in F101_MEASURES])
        .select(*PERIOD, "level", *levels, "characteristic", "ledger_accounts", *F101_MEASURES)
    )


def read_f101(wh: Warehouse, report_dates: Sequence[str | dt.date] | None = None) -> DataFrame:
    df = wh.read(DM_F101_ROUND_F).select(*REPORT_COLUMNS)
    if report_dates is None:
        return df
    froms = [report_period(r)[0] for r in report_dates]
    return df.filter(F.col("from_date").isin(froms))
