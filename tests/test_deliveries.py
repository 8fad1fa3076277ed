"""Delivered CSV files; all lines are made up for the tests, faults included."""

from __future__ import annotations

from ledgerkit.plans.deliveries import upload_ledger_files
from ledgerkit.schemas import FT_POSTING_F, MD_CURRENCY_D
from ledgerkit.sources.store import Warehouse

FILES = [
    ("md_currency_d.csv", ["CURRENCY_RK;DATA_ACTUAL_DATE;CURRENCY_CODE;CODE_ISO_CHAR", "1;2018-01-01;643;RUB", "1;2018-01-01;643;RUB", '2;2018-01-01;"840";USD']),
    ("md_currency_d.csv", ["currency_code;currency_rk;data_actual_date", "NA;2;2018-01-01", "978;3;2018-01-01"]),
    ("md_currency_d.csv", ["currency_rk;data_actual_date", "4;2018-01-01", "5;01.01.2018"]),
    ("md_currency_d.csv", ["currency_rk;data_actual_date;currency_code", "6;2018-01-01;1", "6;2018-01-01;2"]),
    ("product.csv", ["product_rk", "1"]),
    ("ft_posting_f.csv", ["oper_date;credit_account_rk;debet_account_rk;credit_amount;debet_amount", "09-01-2018;1;2;1.0;1", "09-01-2018;1;2;1.00;1", "09-01-2018;1;2;1.0;1"]),
    ("ft_posting_f.csv", ["oper_date;credit_account_rk;debet_account_rk;credit_amount;debet_amount", "09-01-2018;1;2;-1;1"]),
]


def test_files_load_wholly_or_not_at_all(spark):
    rows = [(rk, name, n, line) for rk, (name, lines) in enumerate(FILES) for n, line in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows + rows[:3], "file_rk long, file_name string, line_no long, line string")
    wh = Warehouse.scratch(spark, "deliveries")
    found = {r.file_rk: tuple(r[2:]) for r in upload_ledger_files(wh, lines).collect()}
    assert found == {
        0: (3, 2, "loaded", 2, 0),
        1: (2, 2, "loaded", 1, 1),
        2: (2, 2, "rejected", 0, 0),
        3: (2, 2, "rejected", 0, 0),
        5: (3, 2, "loaded", 2, 0),
        6: (1, 1, "rejected", 0, 0),
    }
    currencies = {r.currency_rk: (r.currency_code, r.code_iso_char) for r in wh.read(MD_CURRENCY_D).collect()}
    assert currencies == {1: ("643", "RUB"), 2: (None, "USD"), 3: ("978", None)}
    assert wh.read(FT_POSTING_F).count() == 2
    rejected = [r.value for r in wh.audit_log().where("status = 'REJECTED'").orderBy("seq").collect()]
    assert [v.split(":")[0] for v in rejected] == [
        "convert(data_actual_date)", "unique_key(currency_rk,data_actual_date)", "non_negative(credit_amount)",
    ]
