"""Reports on the loan book: its size month by month, and deals whose product isn't found."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.money import sum_or_zero
from ledgerkit.plans.loans import PRODUCT_BROADCAST_MAX_ROWS
from ledgerkit.sources.tables import SourceFolder

MONTH_ENDS = [dt.date(2023 + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in range(1, 13)]


def on_days(rows: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Each row once for every one of ``days`` on which it is in effect, as ``on_date``."""
    held = lambda day: (F.col("effective_from_date") <= day) & (day <= F.col("effective_to_date"))
    return rows.withColumn("on_date", F.explode(F.filter(F.array(*map(F.lit, days)), held)))


def loan_portfolio(deals: DataFrame, holidays: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Deals and their sum per day and product, and how many of them pause their repayment.

    A deal counts once, however many rows it has.  If they name different sums,
    it is counted in ``conflicting_deals`` and adds nothing to the totals.
    """
    book = (
        on_days(deals.where(F.col("deal_rk").isNotNull()), days)
        .groupBy("on_date", "product_rk", "deal_rk")
        .agg(F.min("deal_sum").alias("low"), F.max("deal_sum").alias("high"))
    )
    finish = F.coalesce("loan_holiday_fact_finish_date", "loan_holiday_finish_date")
    paused = (
        on_days(holidays, days)
        .where((F.col("loan_holiday_start_date") <= F.col("on_date")) & (F.col("on_date") <= finish))
        .select("on_date", "deal_rk").distinct().withColumn("paused", F.lit(True))
    )
    agreed = F.when(F.col("low") == F.col("high"), F.col("low"))
    return book.join(paused, ["on_date", "deal_rk"], "left").groupBy("on_date", "product_rk").agg(
        F.count("deal_rk").alias("deals"),
        F.count_if(F.col("low") != F.col("high")).alias("conflicting_deals"),
        sum_or_zero(agreed).alias("deal_sum"),
        F.count("paused").alias("holiday_deals"),
        sum_or_zero(F.when(F.col("paused"), agreed)).alias("holiday_deal_sum"),
    )


def _plain(name: str) -> Column:
    return F.lower(F.trim(name))


def missing_products(deals: DataFrame, products: DataFrame) -> DataFrame:
    """Deals that the loan-holiday mart leaves without a product name, with the likeliest reason.

    Deals are first grouped by what the mart looks products up by: product,
    snapshot and exact name.  Each look at the products is then a join on equal
    keys with their distinct values, so repeated products change nothing.
    """
    keys = ["product_rk", "effective_from_date", "deal_name"]
    found = (
        deals.groupBy(*keys)
        .agg(F.count_distinct("deal_rk").alias("deals"), F.count(F.lit(1)).alias("deal_rows"))
        .withColumn("plain_name", _plain("deal_name"))
    )
    named = products.select(
        "product_rk", "effective_from_date", F.col("product_name").alias("deal_name"), _plain("product_name").alias("plain_name")
    )
    small = products.count() <= PRODUCT_BROADCAST_MAX_ROWS
    looks = {
        "matched": keys,
        "known": ["product_rk"],
        "dated": ["product_rk", "effective_from_date"],
        "alike": ["product_rk", "effective_from_date", "plain_name"],
        "alike_elsewhere": ["product_rk", "plain_name"],
    }
    for flag, by in looks.items():
        side = named.select(*by).distinct().withColumn(flag, F.lit(True))
        found = found.join(F.broadcast(side) if small else side, by, "left")
    reason = (
        F.when(F.greatest(*[F.col(k).isNull() for k in keys]), "null_key")
        .when(F.col("known").isNull(), "unknown_product")
        .when(F.col("dated").isNull(), "no_snapshot")
        .when(F.col("alike"), "case_or_space")
        .when(F.col("alike_elsewhere"), "other_date")
        .otherwise("other_name")
    )
    return found.where(F.col("matched").isNull()).select(*keys, reason.alias("reason"), "deals", "deal_rows")


def loan_portfolio_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loan book per product at each month end of 2023, and its part in a repayment holiday."""
    s = SourceFolder(spark, source_dir)
    return loan_portfolio(s.deal_info, s.loan_holiday, MONTH_ENDS)


def loan_mart_missing_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deals without a product name in the loan-holiday mart, as a list for repair."""
    s = SourceFolder(spark, source_dir)
    return missing_products(s.deal_info, s.product)


# Reference SQL (DuckDB) for the loan book at the month ends of 2023.
LOAN_PORTFOLIO_SQL = """
WITH days AS (SELECT last_day(CAST(d AS DATE)) AS on_date FROM range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) t(d)),
book AS (SELECT on_date, product_rk, deal_rk, COUNT(DISTINCT deal_sum) AS sums, MAX(deal_sum) AS deal_sum
         FROM days JOIN deal_info ON on_date BETWEEN effective_from_date AND effective_to_date
         WHERE deal_rk IS NOT NULL GROUP BY ALL),
told AS (SELECT *, CASE WHEN sums = 1 THEN deal_sum ELSE 0 END AS counted, EXISTS (
           SELECT 1 FROM loan_holiday h WHERE h.deal_rk = book.deal_rk AND book.on_date BETWEEN effective_from_date AND effective_to_date
           AND book.on_date BETWEEN loan_holiday_start_date AND COALESCE(loan_holiday_fact_finish_date, loan_holiday_finish_date)) AS paused
         FROM book)
SELECT on_date, product_rk, COUNT(*) AS deals, COUNT(*) FILTER (sums > 1) AS conflicting_deals,
       CAST(SUM(counted) AS DECIMAL(23,8)) AS deal_sum, COUNT(*) FILTER (paused) AS holiday_deals,
       CAST(COALESCE(SUM(counted) FILTER (paused), 0) AS DECIMAL(23,8)) AS holiday_deal_sum
FROM told GROUP BY ALL
"""

# Reference SQL (DuckDB) for deals without a product of the same key, snapshot and name.
MISSING_PRODUCTS_SQL = """
WITH deals AS (SELECT product_rk, effective_from_date, deal_name, COUNT(DISTINCT deal_rk) AS deals, COUNT(*) AS deal_rows
               FROM deal_info GROUP BY ALL),
looked AS (SELECT d.*, p.product_rk IS NOT NULL AS known,
                  COALESCE(p.effective_from_date = d.effective_from_date, FALSE) AS dated,
                  COALESCE(p.product_name = d.deal_name, FALSE) AS same,
                  COALESCE(lower(trim(p.product_name, ' ')) = lower(trim(d.deal_name, ' ')), FALSE) AS alike
           FROM deals d LEFT JOIN product p ON p.product_rk = d.product_rk)
SELECT product_rk, effective_from_date, deal_name,
       CASE WHEN product_rk IS NULL OR effective_from_date IS NULL OR deal_name IS NULL THEN 'null_key'
            WHEN NOT bool_or(known) THEN 'unknown_product' WHEN NOT bool_or(dated) THEN 'no_snapshot'
            WHEN bool_or(dated AND alike) THEN 'case_or_space' WHEN bool_or(alike) THEN 'other_date' ELSE 'other_name' END AS reason,
       deals, deal_rows
FROM looked GROUP BY product_rk, effective_from_date, deal_name, deals, deal_rows HAVING NOT bool_or(dated AND same)
"""
