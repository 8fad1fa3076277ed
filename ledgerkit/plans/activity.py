"""How many accounts were active over any stretch of days, from one summary per day.

A day's summary holds its number of postings and a sketch of the accounts
that they name.  Sketches of several days merge into that of all of them, so a
new window or a longer history needs no posting to be read again, and a day
with late postings is summed up anew alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.functions.dates import as_date, day_list
from ledgerkit.schemas import DM_POSTING_ACTIVITY_F
from ledgerkit.sources.store import Warehouse
from ledgerkit.sources.tables import SourceFolder

YEAR_START = dt.date(2018, 1, 1)
YEAR_END = dt.date(2018, 12, 31)
WINDOWS = (7, 30, 90)
# A sketch has 2^15 registers and takes 32 KB: a standard error of 0.6%.
SKETCH_SIZE = 15


def day_summaries(postings: DataFrame) -> DataFrame:
    """``on_date, posting_rows, accounts``: rows, repeats included, and a sketch of the accounts on either side."""
    side = lambda rows, account: F.struct(F.lit(rows).alias("rows"), F.col(account).alias("account_rk"))
    sides = postings.select(
        F.col("oper_date").alias("on_date"), F.inline(F.array(side(1, "credit_account_rk"), side(0, "debet_account_rk")))
    )
    return sides.groupBy("on_date").agg(
        F.sum("rows").alias("posting_rows"), F.hll_sketch_agg("account_rk", F.lit(SKETCH_SIZE)).alias("accounts")
    )


def refresh_summaries(wh: Warehouse, postings: DataFrame, days: Sequence[dt.date]) -> None:
    """Replace the summaries of the given days; days without postings are cleared."""
    chosen = postings.where(F.col("oper_date").between(F.lit(min(days)), F.lit(max(days))) & F.col("oper_date").isin(list(days)))
    wh.replace_slices(day_summaries(chosen), DM_POSTING_ACTIVITY_F, [(d,) for d in days])


def _merged(a: Column | str, b: Column | str) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def active_accounts(summaries: DataFrame, start: str | dt.date, end: str | dt.date, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """Postings and approximate distinct accounts of the last ``window_days`` days, for each day of ``[start, end]``.

    A sketch of 2, 4, 8 ... days merges two of half the length, and a window is
    covered by two of these, which may overlap.  There is one row per day of
    the calendar, so one task orders them all.
    """
    first = as_date(start) - dt.timedelta(days=max(windows) - 1)
    calendar = summaries.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(as_date(end)))).alias("on_date")
    )
    in_order = Window.partitionBy().orderBy("on_date")
    days = calendar.join(summaries, "on_date", "left")
    counts, span = [], 1
    while span <= max(windows):
        for n in (n for n in windows if span <= n < 2 * span):
            days = days.withColumn(f"_{n}", _merged("accounts", F.lag("accounts", n - span).over(in_order)))
            # An estimate depends on the order of the rows until a sketch has been merged with another one.
            days = days.withColumn(f"_{n}", F.hll_sketch_estimate(F.hll_union(f"_{n}", f"_{n}")))
            rows = F.sum("posting_rows").over(in_order.rowsBetween(1 - n, 0))
            days = days.withColumn(f"_rows_{n}", rows)
            counts.append(F.struct(
                F.lit(n).alias("window_days"),
                F.coalesce(f"_rows_{n}", F.lit(0)).cast("bigint").alias("posting_rows"),
                F.coalesce(f"_{n}", F.lit(0)).cast("bigint").alias("active_accounts_approx"),
            ))
        days = days.withColumn("accounts", _merged("accounts", F.lag("accounts", span).over(in_order)))
        span *= 2
    return days.where(F.col("on_date") >= F.lit(as_date(start))).select("on_date", F.inline(F.array(*counts)))


def approx_active_accounts_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings and approximate active accounts of the last 7, 30 and 90 days, for each day of 2018."""
    wh = Warehouse.scratch(spark, "activity")
    first = YEAR_START - dt.timedelta(days=max(WINDOWS) - 1)
    refresh_summaries(wh, SourceFolder(spark, source_dir).ft_posting_f, day_list(first, YEAR_END))
    return active_accounts(wh.read_if_written(DM_POSTING_ACTIVITY_F), YEAR_START, YEAR_END)
