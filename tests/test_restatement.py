"""Restated reports against two reports worked out row by row."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerkit.functions.dates import report_period
from ledgerkit.plans import f101, ledger_jobs, restatement
from ledgerkit.schemas import F101_MEASURES, FT_POSTING_F, POSTING_COLUMNS
from ledgerkit.sources.store import Warehouse
from tests.helpers import plan, rows_of
from tests.ledger_model import Ledger


def amounts(form: Counter) -> dict[tuple, dict]:
    return {(r[0], r[1], r[3]): dict(zip(F101_MEASURES, r[5:])) for r in form}


def test_restated_reports(spark, small_dir, tmp_path, monkeypatch):
    """For three report dates, the published report is that of the postings which had arrived by then."""
    used = []
    scratch = Warehouse.scratch
    monkeypatch.setattr(ledger_jobs.Warehouse, "scratch", lambda *a: used.append(scratch(*a)) or used[-1])
    found = restatement.f101_restatement(spark, small_dir)
    got = {(r.from_date, r.to_date, r.ledger_account, r.measure): (r.published_amount, r.current_amount, r.change_amount) for r in found.collect()}

    table = pq.read_table(f"{small_dir}/ft_posting_f.parquet")
    arrived = {}
    for p in table.to_pylist():
        key = tuple(p[c] for c in POSTING_COLUMNS)
        arrived[key] = min(p["load_ts"], arrived.get(key, p["load_ts"]))
    now = Ledger(small_dir)
    changed = 0
    for number, report_date in enumerate([dt.date(2018, 2, 1), dt.date(2018, 4, 1), dt.date(2018, 9, 1)]):
        folder = tmp_path / str(number)
        folder.mkdir()
        for f in Path(small_dir).glob("*.parquet"):
            if f.name != "ft_posting_f.parquet":
                (folder / f.name).symlink_to(f)
        next_day = dt.datetime.combine(report_date + dt.timedelta(days=1), dt.time())
        known = [dict(zip(POSTING_COLUMNS, k), load_ts=t) for k, t in arrived.items() if t.replace(tzinfo=None) < next_day]
        pq.write_table(pa.Table.from_pylist(known, table.schema), folder / "ft_posting_f.parquet")
        start, end = report_period(report_date)
        then, current = amounts(Ledger(str(folder)).form(start, end, 1)), amounts(now.form(start, end, 1))
        assert then.keys() == current.keys()
        expected = {
            (*k, m): (then[k][m], a, a - then[k][m]) for k, row in current.items() for m, a in row.items() if a != then[k][m]
        }
        assert {k: v for k, v in got.items() if k[0] == start} == expected
        changed += len(expected)
    assert changed

    reports = f101.read_f101(used[0])
    assert rows_of(reports) == rows_of(ledger_jobs.f101_report_monthly(spark, small_dir))
    assert restatement.restate_reports(used[0], reports).isEmpty()


def test_late_turnover_deals_postings_once(spark):
    """A copy that arrives late changes nothing; late amounts are converted as part of the whole day's sum."""
    day, on_time, late = dt.date(2018, 1, 10), dt.datetime(2018, 1, 11), dt.datetime(2018, 3, 5)
    postings = [(day, 1, 2, 10, 10, on_time), (day, 1, 2, 10, 10, late), (day, 1, 2, 5, 5, late), (day, 3, 4, 7, 7, on_time)]
    frame = lambda rows, spec: spark.createDataFrame(rows, spec.schema, verifySchema=False)
    money = lambda r: (*r[:3], Decimal(r[3]), Decimal(r[4]), r[5])
    accounts = spark.createDataFrame(
        [(rk, dt.date(2017, 1, 1), dt.date(2050, 12, 31), 2, "40702840") for rk in (1, 2, 3)],
        "account_rk long, data_actual_date date, data_actual_end_date date, currency_rk long, account_number string",
    )
    rates = spark.createDataFrame([(2, day, day, Decimal("60"))], "currency_rk long, data_actual_date date, data_actual_end_date date, reduced_cource decimal(14,8)")
    periods = [report_period(dt.date(2018, m, 1)) for m in (2, 3, 4)]
    found = restatement.late_turnover(frame([money(p) for p in postings], FT_POSTING_F), accounts, rates, periods)
    assert sum("REPARTITION_BY_COL" in line for line in plan(found).splitlines()) == 1
    moved = {(r.from_date, r.account_rk): (r.debet_amount_rub, r.credit_amount_rub) for r in found.collect()}
    assert moved == {(a, rk): (300 * (rk == 2), 300 * (rk == 1)) for a, _ in periods[:2] for rk in (1, 2)}
