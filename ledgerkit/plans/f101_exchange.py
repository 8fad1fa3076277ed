"""Exchanging Form 101 as a CSV file: export, checked import and round trip.

The export is one ``;`` file with a header, the 17 report columns in order,
dates ``yyyy-mm-dd`` and decimals as plain text with 8 places, so that
importing it back gives the report unchanged.  The report is one row per
ledger code and period, a small table, so it is written as a single part.

The import binds columns by position, checks the file (required columns,
lengths, key unique in the file) before touching the copy table, then
replaces whole rows on the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.dates import minus_months
from ledgerkit.operators.quality import validate
from ledgerkit.plans.f101 import REPORT_COLUMNS, read_f101
from ledgerkit.plans.ledger_jobs import monthly_reports
from ledgerkit.plans.loaders import upsert_rows
from ledgerkit.schemas import DM_F101_ROUND_F, DM_F101_ROUND_F_V2, TableSpec
from ledgerkit.sources.csv import read_csv_by_position, write_csv
from ledgerkit.sources.store import Warehouse

EXPORT_REPORT_DATE = dt.date(2018, 6, 1)


def for_report_date(report: DataFrame, report_date: dt.date | None) -> DataFrame:
    """All periods, or the one starting one calendar month before ``report_date``."""
    if report_date is None:
        return report
    return report.filter(F.col("from_date") == F.lit(minus_months(report_date, 1)))


def f101_export(report: DataFrame, path: str, report_date: dt.date | None = None) -> None:
    """Write the report (or one period) as one CSV, newest period first, then by ledger."""
    rows = for_report_date(report.select(*REPORT_COLUMNS), report_date).repartition(1).sortWithinPartitions(
        F.col("from_date").desc(), F.col("ledger_account").asc()
    )
    write_csv(rows, path, sep=";", single_file=True)


def read_f101_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a Form 101 CSV by position, ignoring its header."""
    return read_csv_by_position(spark, path, DM_F101_ROUND_F.schema, sep=";")


def clone_table(wh: Warehouse, source: TableSpec, copy: TableSpec) -> None:
    """Create the copy with the source's rows if the copy does not exist yet."""
    if not wh.exists(copy):
        wh.replace_all(wh.read(source), copy)


def f101_import(wh: Warehouse, path: str, target: TableSpec = DM_F101_ROUND_F_V2) -> DataFrame:
    """Upsert a report CSV into the copy table; a failed check raises and writes nothing.

    The first import creates the copy from the report itself.
    """
    rows = wh.stage(read_f101_csv(wh.spark, path), target)
    validate(rows, target)
    clone_table(wh, DM_F101_ROUND_F, target)
    wh.merge(rows, target, lambda current: upsert_rows(current, rows, target.key))
    return wh.read(target)


def _export_path(wh: Warehouse, name: str) -> str:
    return wh.path(f"exports/{name}")


def f101_export_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export every monthly Form 101 period of 2018 as one CSV; returns the file's rows."""
    p = monthly_reports(spark, source_dir)
    path = _export_path(p.wh, "f101_round_f")
    f101_export(read_f101(p.wh), path)
    return read_f101_csv(spark, path)


def f101_export_period(spark: SparkSession, source_dir: str, report_date: dt.date = EXPORT_REPORT_DATE) -> DataFrame:
    """Export the Form 101 of one report date; returns the file's rows."""
    p = monthly_reports(spark, source_dir)
    path = _export_path(p.wh, f"f101_round_f_{report_date}")
    f101_export(read_f101(p.wh), path, report_date)
    return read_f101_csv(spark, path)


def f101_export_import_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export all periods and import the file into an empty copy; returns the copy."""
    p = monthly_reports(spark, source_dir)
    path = _export_path(p.wh, "f101_round_f")
    f101_export(read_f101(p.wh), path)
    p.wh.replace_all(spark.createDataFrame([], DM_F101_ROUND_F_V2.schema), DM_F101_ROUND_F_V2)
    return f101_import(p.wh, path, DM_F101_ROUND_F_V2)
