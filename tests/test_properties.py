"""Properties that must hold whatever the data: equivalences, idempotence, failures, plans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from ledgerkit.plans import f101_exchange, ledger_jobs
from ledgerkit.plans import turnover as turn
from ledgerkit.schemas import DM_ACCOUNT_TURNOVER_F
from ledgerkit.sources.store import Warehouse
from tests.helpers import rows_of

d = dt.date


def test_export_import_round_trip_is_exact(spark, small_dir):
    copy = f101_exchange.f101_export_import_roundtrip(spark, small_dir)
    report = ledger_jobs.f101_report_monthly(spark, small_dir)
    assert copy.count() == report.count() > 0
    assert rows_of(copy) == rows_of(report)


def test_export_file_format(spark, tmp_path):
    # Made-up report rows with a zero, a NULL and Cyrillic text.
    from ledgerkit.schemas import DM_F101_ROUND_F

    vals = [D("0")] * 3 + [None] * 3 + [D("1.5")] * 6
    row = (d(2018, 1, 1), d(2018, 1, 31), "А", "30102", "П", *vals)
    df = spark.createDataFrame([row], DM_F101_ROUND_F.schema)
    path = str(tmp_path / "f101")
    f101_exchange.f101_export(df, path)
    text = "".join(p.read_text(encoding="utf-8") for p in sorted((tmp_path / "f101").glob("part-*.csv")))
    header, line = text.splitlines()[:2]
    assert header.split(";")[:4] == ["from_date", "to_date", "chapter", "ledger_account"]
    assert line.startswith("2018-01-01;2018-01-31;А;30102;П;0.00000000;0.00000000;0.00000000;;;;1.50000000")
    assert "E-" not in text
    back = f101_exchange.read_f101_csv(spark, path)
    assert rows_of(back) == rows_of(df)


def test_export_order_and_first_import(spark, tmp_path):
    # Made-up reports of three periods, spread over many partitions.
    from ledgerkit.schemas import DM_F101_ROUND_F, DM_F101_ROUND_F_V2

    def report(months, value):
        rows = [(d(2018, m, 1), d(2018, m, 28), "А", str(code), "П", *[D(value)] * 12) for m in months for code in range(30100, 30140)]
        return spark.createDataFrame(rows, DM_F101_ROUND_F.schema).repartition(7)

    wh = Warehouse.scratch(spark, "exchange")
    path = str(tmp_path / "f101")
    f101_exchange.f101_export(report([1, 2, 3], 1), path)
    (part,) = (tmp_path / "f101").glob("part-*.csv")
    keys = [(line.split(";")[0], line.split(";")[3]) for line in part.read_text(encoding="utf-8").splitlines()[1:]]
    assert len(keys) == 120 and keys == sorted(sorted(keys, key=lambda k: k[1]), key=lambda k: k[0], reverse=True)

    wh.replace_all(report([3, 4], 2), DM_F101_ROUND_F)
    f101_exchange.f101_import(wh, path)
    found = wh.read(DM_F101_ROUND_F_V2).groupBy("from_date").agg(F.count("*").alias("n"), F.max("balance_in_rub").alias("v")).collect()
    assert {r.from_date.month: (r.n, r.v) for r in found} == {1: (40, 1), 2: (40, 1), 3: (40, 1), 4: (40, 2)}


def test_rerun_clears_emptied_day_and_keeps_others(spark, small_dir):
    p = ledger_jobs.LedgerPipeline(spark, small_dir)
    p.fill_turnover()
    before = p.turnover_mart()
    day = d(2018, 3, 8)
    other = rows_of(before.filter(F.col("on_date") != F.lit(day)))
    emptied = p.src.ft_posting_f.filter(F.col("oper_date") != F.lit(day))
    turn.recompute_days(p.wh, emptied, p.accounts, p.src.md_exchange_rate_d, [day])
    turn.recompute_days(p.wh, emptied, p.accounts, p.src.md_exchange_rate_d, [day])
    after = p.wh.read(DM_ACCOUNT_TURNOVER_F)
    assert after.filter(F.col("on_date") == F.lit(day)).count() == 0
    assert rows_of(after.filter(F.col("on_date") != F.lit(day))) == other


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_month_close_audits_every_step(spark, small_dir):
    p = ledger_jobs.LedgerPipeline(spark, small_dir)
    p.fill_turnover(ledger_jobs.POSTINGS_START, d(2018, 1, 31), audit=True)
    p.fill_seed(audit=True)
    p.fill_balances(d(2018, 1, 1), d(2018, 1, 31), audit=True)
    p.fill_f101([d(2018, 2, 1)])
    log = p.wh.audit_log().orderBy("seq").collect()
    calls = [r.object_name for r in log if r.event == "CALL PROCEDURE" and r.status == "COMPLETED"]
    assert calls == ["fill_account_turnover_f", "seed_account_balance_f", "fill_account_balance_f", "fill_f101_round_f"]
    assert len(log) == 20
    f101_rows = [r for r in log if r.object_name in ("fill_f101_round_f", "dm_f101_round_f")]
    assert [r.value for r in f101_rows][:3] == ["target period: 2018-01-01 - 2018-01-31"] * 3
    assert [r.value for r in f101_rows][3:] == ["target date: 2018-01-01 - 2018-01-31"] * 2
