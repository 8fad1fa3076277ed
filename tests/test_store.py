"""Replacing tables: a failed job leaves the old rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from ledgerkit.plans.turnover import account_turnover
from ledgerkit.schemas import MD_ACCOUNT_D, MD_EXCHANGE_RATE_D, PRODUCT
from ledgerkit.sources.store import Warehouse


def test_failed_replacement_keeps_the_table(spark, small_dir):
    wh = Warehouse.scratch(spark, "store")
    rows = spark.read.parquet(f"{small_dir}/product.parquet").select(*PRODUCT.names)
    wh.replace_all(rows, PRODUCT)
    before = wh.read(PRODUCT).count()
    broken = rows.withColumn("product_name", F.when(F.col("product_rk") > 5, F.raise_error(F.lit("stop"))).otherwise("x"))
    with pytest.raises(Exception, match="stop"):
        wh.replace_all(broken, PRODUCT)
    assert wh.read(PRODUCT).count() == before
    wh.replace_all(wh.read(PRODUCT).limit(3), PRODUCT)
    assert wh.read(PRODUCT).count() == 3


def test_a_change_appears_at_once_or_not_at_all(spark, small_dir, monkeypatch):
    """A job that stops just before its commit leaves every row where it was; so does a second writer."""
    wh = Warehouse.scratch(spark, "store")
    rows = spark.read.parquet(f"{small_dir}/product.parquet").select(*PRODUCT.names)
    wh.append(rows, PRODUCT)
    before = wh.read(PRODUCT).count()
    with monkeypatch.context() as stopped:
        stopped.setattr(Warehouse, "_commit", lambda *args: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            wh.replace_all(rows.limit(1), PRODUCT)
    assert Warehouse(spark, wh.root).read(PRODUCT).count() == before
    with pytest.raises(OSError, match="another job"):
        with wh.change() as change:
            change.append(rows.limit(2), PRODUCT)
            Warehouse(spark, wh.root).replace_all(rows.limit(5), PRODUCT)
    assert wh.read(PRODUCT).count() == 5
    wh.append(rows.limit(1), PRODUCT)
    with wh.change() as change:
        change.append(rows.limit(2), PRODUCT)
        assert change.read(PRODUCT).count() == 8
    assert wh.read(PRODUCT).count() == 8
    wh.undo()
    assert wh.read(PRODUCT).count() == 6


def test_a_table_that_was_never_written_raises(spark):
    wh = Warehouse.scratch(spark, "store")
    assert not wh.exists(PRODUCT) and wh.read_if_written(PRODUCT).count() == 0
    with pytest.raises(AnalysisException):
        wh.read(PRODUCT)


def test_versions_that_differ_in_any_column_fail(spark):
    """Two versions of one account on one day, alike but for the account number."""
    day, end = dt.date(2018, 1, 9), dt.date(2050, 12, 31)
    version = lambda number: (day, end, 7, number, "А", 1, "643")
    accounts = lambda *numbers: spark.createDataFrame([version(n) for n in numbers], MD_ACCOUNT_D.schema)
    postings = spark.createDataFrame([(day, 7, 7, Decimal(10), Decimal(10))], "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(23,8), debet_amount decimal(23,8)")
    rates = spark.createDataFrame([], MD_EXCHANGE_RATE_D.schema)
    assert account_turnover(postings, accounts("40817", "40817"), rates, day).count() == 1
    with pytest.raises(Exception, match="two account versions"):
        account_turnover(postings, accounts("40817", "40820"), rates, day).collect()
