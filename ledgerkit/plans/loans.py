"""The loan-holiday mart, its diagnostics and its repair.

Deals, repayment deferrals (holidays) and products are snapshot tables: a
row belongs to the snapshot named by ``effective_from_date``.  The mart
matches each deal row to the holiday of the same deal and snapshot and to
the product of the same key, snapshot and name.  Repeats in any input
multiply mart rows, which is what the diagnostics here look for.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators.profile import duplicate_key_rows, key_profile, snapshot_diff
from ledgerkit.plans.deliveries import parse_lines
from ledgerkit.schemas import DEAL_INFO, LOAN_HOLIDAY, LOAN_HOLIDAY_INFO, LOAN_HOLIDAY_INFO_COLUMNS, PRODUCT
from ledgerkit.sources.csv import conform, fields_by_position, read_csv_by_position
from ledgerkit.sources.store import Change, Warehouse
from ledgerkit.sources.tables import SourceFolder

MART_COLUMNS = [c for c, _ in LOAN_HOLIDAY_INFO_COLUMNS]
FANOUT_COLUMNS = [c for c in MART_COLUMNS if c != "account_rk"]
HOLIDAY_COLUMNS = [
    "loan_holiday_type_cd",
    "loan_holiday_start_date",
    "loan_holiday_finish_date",
    "loan_holiday_fact_finish_date",
    "loan_holiday_finish_flg",
    "loan_holiday_last_possible_date",
]
# Products are a few hundred rows per snapshot; they are broadcast to the
# deal join only below this many rows, else the join shuffles and adaptive
# execution splits a hot product.
PRODUCT_BROADCAST_MAX_ROWS = 1_000_000
# Snapshot dates the product loader keeps from the extract.
PRODUCT_SNAPSHOT_DATES = (dt.date(2023, 1, 1), dt.date(2023, 8, 11))
DIFF_SNAPSHOT_DATE = dt.date(2023, 3, 15)


def loan_holiday_info(deals: DataFrame, holidays: DataFrame, products: DataFrame, product_rows: int | None = None) -> DataFrame:
    """The 20-column mart: each deal row with its holiday and product.

    Holiday match: equal ``deal_rk`` and ``effective_from_date``.  Product
    match: equal ``product_rk``, snapshot date and ``product_name =
    deal_name`` (exact).  NULL never matches.  Effective dates come from the
    holiday, so they are NULL for a deal without one.
    """
    d = deals.alias("d")
    h = holidays.select(
        F.col("deal_rk").alias("_h_deal"),
        F.col("effective_from_date").alias("_h_from"),
        F.col("effective_to_date").alias("_h_to"),
        *HOLIDAY_COLUMNS,
    )
    p = products.select(
        F.col("product_rk").alias("_p_rk"),
        F.col("product_name").alias("_p_name"),
        F.col("effective_from_date").alias("_p_from"),
    )
    n = product_rows if product_rows is not None else products.count()
    if n <= PRODUCT_BROADCAST_MAX_ROWS:
        p = F.broadcast(p)
    joined = d.join(
        h, (F.col("d.deal_rk") == h["_h_deal"]) & (F.col("d.effective_from_date") == h["_h_from"]), "left"
    ).join(
        p,
        (F.col("d.product_rk") == p["_p_rk"])
        & (F.col("d.effective_from_date") == p["_p_from"])
        & (F.col("d.deal_name") == p["_p_name"]),
        "left",
    )
    return joined.select(
        F.col("d.deal_rk").alias("deal_rk"),
        F.col("_h_from").alias("effective_from_date"),
        F.col("_h_to").alias("effective_to_date"),
        F.col("d.agreement_rk").alias("agreement_rk"),
        F.col("d.account_rk").alias("account_rk"),
        F.col("d.client_rk").alias("client_rk"),
        F.col("d.department_rk").alias("department_rk"),
        F.col("d.product_rk").alias("product_rk"),
        F.col("_p_name").alias("product_name"),
        F.col("d.deal_type_cd").alias("deal_type_cd"),
        F.col("d.deal_start_date").alias("deal_start_date"),
        F.col("d.deal_name").alias("deal_name"),
        F.col("d.deal_num").alias("deal_number"),
        F.col("d.deal_sum").alias("deal_sum"),
        *[F.col(c) for c in HOLIDAY_COLUMNS],
    )


def deduplicate_products(products: DataFrame) -> DataFrame:
    """One row per product key, name and validity dates (the distinct rows)."""
    return products.select(*PRODUCT.names).dropDuplicates()


def repeated_mart_rows(deals: DataFrame, holidays: DataFrame, products: DataFrame) -> DataFrame:
    """Every mart row of the deals that the mart repeats within some snapshot date.

    How many rows a deal will have is the product of how many holidays and
    products match it, so it is known from counts by key.  Only deals with
    a repeat enter the join.
    """
    held = holidays.groupBy("deal_rk", "effective_from_date").agg(F.count(F.lit(1)).alias("held"))
    named = products.groupBy("product_rk", "effective_from_date", F.col("product_name").alias("deal_name")).agg(F.count(F.lit(1)).alias("named"))
    if products.count() <= PRODUCT_BROADCAST_MAX_ROWS:
        named = F.broadcast(named)
    one = F.lit(1).cast("bigint")
    repeating = (
        deals.select("deal_rk", "effective_from_date", "product_rk", "deal_name").where(F.col("deal_rk").isNotNull())
        .join(held, ["deal_rk", "effective_from_date"], "left")
        .join(named, ["product_rk", "effective_from_date", "deal_name"], "left")
        # The mart takes its date from the holiday.
        .groupBy("deal_rk", F.when(F.col("held").isNotNull(), F.col("effective_from_date")).alias("mart_date"))
        .agg(F.sum(F.coalesce("held", one) * F.coalesce("named", one)).alias("rows"))
        .where(F.col("rows") > 1).select("deal_rk").distinct()
    )
    return loan_holiday_info(deals.join(repeating, "deal_rk", "left_semi"), holidays, products)


def mart_fanout_check(deals: DataFrame, holidays: DataFrame, products: DataFrame) -> DataFrame:
    """Dry-run of the mart on deduplicated products: every row of a deal it duplicates."""
    return repeated_mart_rows(deals, holidays, deduplicate_products(products)).select(*FANOUT_COLUMNS)


# -- jobs --------------------------------------------------------------------


def _src(spark: SparkSession, source_dir: str) -> SourceFolder:
    return SourceFolder(spark, source_dir)


def build_loan_holiday_info(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the loan-holiday mart: truncate, then insert the joined rows."""
    s = _src(spark, source_dir)
    wh = Warehouse.scratch(spark, "loans")
    wh.replace_all(loan_holiday_info(s.deal_info, s.loan_holiday, s.product), LOAN_HOLIDAY_INFO)
    return wh.read(LOAN_HOLIDAY_INFO)


def loan_mart_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the product table in place, then rebuild the mart from it; both change or neither."""
    wh = loan_warehouse(spark, source_dir)
    with wh.change() as change:
        rebuild_mart(change)
    return wh.read(LOAN_HOLIDAY_INFO)


def loan_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A new warehouse with the deals, holidays and products of a folder."""
    wh, source = Warehouse.scratch(spark, "loans"), _src(spark, source_dir)
    with wh.change() as change:
        for spec in (DEAL_INFO, LOAN_HOLIDAY, PRODUCT):
            change.replace(getattr(source, spec.name), spec)
    return wh


def rebuild_mart(change: Change) -> None:
    """Reduce the products to their distinct rows and fill the mart from the three tables."""
    change.replace(deduplicate_products(change.read(PRODUCT)), PRODUCT)
    change.replace(loan_holiday_info(*map(change.read, (DEAL_INFO, LOAN_HOLIDAY, PRODUCT))), LOAN_HOLIDAY_INFO)


def delivered_products(lines: DataFrame, dates: Sequence[dt.date] = PRODUCT_SNAPSHOT_DATES) -> DataFrame:
    """The products of delivered files, of the given snapshots only.

    Each file binds its columns by its own header.  The snapshot is chosen by
    its text, so only the chosen lines must convert.
    """
    headers = lines.where("line_no = 1").select("file_rk", F.col("line").alias("header"))
    products = lines.sparkSession.createDataFrame([], PRODUCT.schema)
    # As many headers as there are ways to order and spell the columns.
    for (header,) in headers.select("header").distinct().collect():
        own = lines.where("line_no > 1").join(headers.where(F.col("header") == header), "file_rk", "left_semi")
        chosen = parse_lines(own, header, ",").where(F.col("effective_from_date").isin([d.isoformat() for d in dates]))
        products = products.unionByName(conform(chosen, PRODUCT))
    return products


def refresh_from_files(wh: Warehouse, lines: DataFrame) -> None:
    """Add delivered deal and product files to their tables, then deduplicate products and rebuild the mart.

    ``lines`` holds the files line by line (``file_rk, file_name, line_no, line``);
    identical rows count once.  Deals bind by position and are all added.  The
    four tables change together: a value that doesn't convert, or any other
    failure, leaves all of them as they were.
    """
    lines = lines.select("file_rk", "file_name", "line_no", "line").dropDuplicates()
    deals = fields_by_position(lines.where("file_name = 'deal_info.csv' AND line_no > 1"), DEAL_INFO.names)
    with wh.change() as change:
        change.append(conform(deals, DEAL_INFO), DEAL_INFO)
        change.append(delivered_products(lines.where("file_name = 'product.csv'")), PRODUCT)
        rebuild_mart(change)


def loan_files_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loan-holiday mart after the delivered deal and product files of ``extract_line``."""
    wh = loan_warehouse(spark, source_dir)
    refresh_from_files(wh, spark.read.parquet(f"{source_dir.rstrip('/')}/extract_line.parquet"))
    return wh.read(LOAN_HOLIDAY_INFO)


def product_deduplicate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the product table with its distinct rows."""
    s = _src(spark, source_dir)
    wh = Warehouse.scratch(spark, "loans")
    wh.replace_all(s.product, PRODUCT)
    wh.replace_all(deduplicate_products(wh.read(PRODUCT)), PRODUCT)
    return wh.read(PRODUCT)


def loan_mart_fanout_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deals the mart join would still duplicate after product deduplication."""
    s = _src(spark, source_dir)
    return mart_fanout_check(s.deal_info, s.loan_holiday, s.product)


def load_product_snapshots(
    spark: SparkSession, source_dir: str, dates: Sequence[dt.date] = PRODUCT_SNAPSHOT_DATES
) -> DataFrame:
    """Append the extract's chosen snapshots to the product table, no deduplication."""
    s = _src(spark, source_dir)
    wh = Warehouse.scratch(spark, "loans")
    wh.replace_all(s.product, PRODUCT)
    extract = s.product_v2.select(*PRODUCT.names)
    wh.append(extract.filter(F.col("effective_from_date").isin(list(dates))), PRODUCT)
    return wh.read(PRODUCT)


def load_deals(wh: Warehouse, path: str, sep: str = ",") -> DataFrame:
    """Append a deal CSV, bound by position, to the deal table; a bad value appends nothing."""
    rows = read_csv_by_position(wh.spark, path, DEAL_INFO.schema, sep)
    wh.append(rows, DEAL_INFO)
    return wh.read(DEAL_INFO)


def product_snapshot_diff(spark: SparkSession, source_dir: str, day: dt.date = DIFF_SNAPSHOT_DATE) -> DataFrame:
    """Rows differing between one incoming product snapshot and the whole product table."""
    s = _src(spark, source_dir)
    incoming = s.product_v2.filter(F.col("effective_from_date") == F.lit(day))
    return snapshot_diff(incoming, s.product)


def _profile(table: str, key: str, min_rows: int = 1):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return key_profile(getattr(_src(spark, source_dir), table), "effective_from_date", key, min_rows=min_rows)

    return job


def deal_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct deals per snapshot date of the deals."""
    return _profile("deal_info", "deal_rk")(spark, source_dir)


def loan_holiday_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct deals per snapshot date of the holidays."""
    return _profile("loan_holiday", "deal_rk")(spark, source_dir)


def product_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct products per snapshot date of the product table."""
    return _profile("product", "product_rk")(spark, source_dir)


def product_v2_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct products per snapshot date of the product extract."""
    return _profile("product_v2", "product_rk")(spark, source_dir)


def loan_holiday_info_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct deals per snapshot date of the mart, dates with more than one row."""
    s = _src(spark, source_dir)
    mart = loan_holiday_info(s.deal_info, s.loan_holiday, s.product)
    return key_profile(mart, "effective_from_date", "deal_rk", min_rows=2)


def approx_deal_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and approximate distinct deals per snapshot date, for very large snapshots."""
    return key_profile(_src(spark, source_dir).deal_info, "effective_from_date", "deal_rk", approx_rsd=0.01).withColumnRenamed(
        "unique_deal_rk", "unique_deal_rk_approx"
    )


def _duplicates(table: str, key: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return duplicate_key_rows(getattr(_src(spark, source_dir), table), "effective_from_date", key)

    return job


def deal_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every deal row whose key repeats within some snapshot."""
    return _duplicates("deal_info", "deal_rk")(spark, source_dir)


def loan_holiday_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every holiday row whose deal repeats within some snapshot."""
    return _duplicates("loan_holiday", "deal_rk")(spark, source_dir)


def product_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product row whose key repeats within some snapshot."""
    return _duplicates("product", "product_rk")(spark, source_dir)


def product_v2_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product-extract row whose key repeats within some snapshot."""
    return _duplicates("product_v2", "product_rk")(spark, source_dir)


def loan_holiday_info_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every mart row whose deal repeats within some snapshot."""
    s = _src(spark, source_dir)
    return repeated_mart_rows(s.deal_info, s.loan_holiday, s.product)


# Reference SQL (DuckDB) for the product table after appending the
# extract's snapshots of 2023-01-01 and 2023-08-11.
LOAD_PRODUCT_SNAPSHOTS_SQL = """
SELECT * FROM product
UNION ALL
SELECT product_rk, product_name, effective_from_date, effective_to_date FROM product_v2
WHERE effective_from_date IN (DATE '2023-01-01', DATE '2023-08-11')
"""
