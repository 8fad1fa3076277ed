"""Turnover and balance streams over a few postings made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerkit.operators import balance
from ledgerkit.plans import turnover as turn
from ledgerkit.schemas import DM_ACCOUNT_BALANCE_F, DM_ACCOUNT_TURNOVER_F, FT_POSTING_F, MD_ACCOUNT_D, MD_EXCHANGE_RATE_D
from ledgerkit.sources.store import Change, Warehouse
from ledgerkit.streaming import postings as sp
from tests import helpers
from tests.helpers import rows_of

d = dt.date
START, END = d(2018, 1, 1), d(2018, 1, 4)


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2018, 1, day, hour, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def accounts(spark):
    rows = [(d(2017, 1, 1), d(2018, 12, 31), n, f"4070281000000000000{n}", "П", 1, "810") for n in (1, 2, 3)]
    return spark.createDataFrame(rows, MD_ACCOUNT_D.schema)


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame([], MD_EXCHANGE_RATE_D.schema)


def land(spark, folder, *rows):
    spark.createDataFrame([(day, 1, 2, D(n), D(n), ts) for day, n, ts in rows], FT_POSTING_F.schema).coalesce(1).write.mode("append").parquet(folder)


def test_late_postings_move_the_later_balances(spark, accounts, rates, monkeypatch):
    """A stop while seeding and one after the balances are written change nothing; other buckets keep their files."""
    monkeypatch.setattr(sp, "BALANCE_BUCKETS", 16)
    wh = Warehouse.scratch(spark, "stream-test")
    landing, checkpoint = wh.path("landing"), wh.work_path("checkpoints/test")
    land(spark, landing, (d(2018, 1, 2), 5, at(2)))
    seed = spark.createDataFrame([(d(2017, 12, 31), n, D(100), D(100)) for n in (1, 2, 3)], DM_ACCOUNT_BALANCE_F.schema)

    def run():
        sp.maintain_turnover(wh, sp.posting_stream(spark, landing), checkpoint, accounts, rates, (START, END), seed)

    def balances():
        return {(r.on_date.day, r.account_rk): r.balance_out for r in sp.streamed_balances(wh).collect()}

    def files(account: int) -> set[str]:
        rows = wh.read(sp.BALANCE_SPANS).where(F.col("account_rk") == account)
        return {r[0] for r in rows.select(F.input_file_name()).collect()}

    def stopping(own):
        def stop(*args):
            own(*args)
            raise OSError("stopped")
        return stop

    with monkeypatch.context() as broken:
        broken.setattr(Change, "replace", stopping(Change.replace))
        with pytest.raises(OSError, match="stopped"):
            run()
    run()
    assert balances() == {(day, n): 100 + (day >= 3) * {1: 5, 2: -5, 3: 0}[n] for day in range(1, 5) for n in (1, 2, 3)}
    untouched, touched = files(3), files(1)
    land(spark, landing, (d(2018, 1, 1), 7, at(4)), (d(2018, 1, 2), 5, at(4)))
    with monkeypatch.context() as broken:
        broken.setattr(sp, "refresh_balances", stopping(sp.refresh_balances))
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    assert balances() == {
        (day, n): 100 + ((day >= 2) * 7 + (day >= 3) * 5) * {1: 1, 2: -1, 3: 0}[n] for day in range(1, 5) for n in (1, 2, 3)
    }
    assert files(3) == untouched and files(1) != touched


def test_late_turnover_equals_a_new_start(spark):
    """Gaps, changes of side and unknown sides: adding turnover later gives the balances of adding it at once."""
    rng = random.Random(5)
    day = lambda n: d(2018, 1, 1) + dt.timedelta(days=n)
    spans, moves = [], []
    for account in range(60):
        at = rng.randrange(3)
        while at < 40:
            end = at + rng.randrange(1, 15)
            spans.append((account, day(at), day(min(end, 40)), rng.choice([1, -1, None])))
            at = end + 1 + rng.choice([0, 0, 3])
        moves += [(day(n), account, *(D(rng.randrange(100)) for _ in range(4))) for n in sorted(rng.sample(range(-1, 40), 12))]
    versions = spark.createDataFrame(spans, "account_rk long, first_day date, last_day date, sign int")
    seed = spark.createDataFrame([(n, D(n), None) for n in range(0, 60, 2)], "account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    turnover = spark.createDataFrame(moves, DM_ACCOUNT_TURNOVER_F.schema)
    late = F.pmod(F.xxhash64("on_date", "account_rk"), F.lit(3)) == 0
    changes = turnover.filter(late).select(
        "on_date", "account_rk", (F.col("debet_amount") - F.col("credit_amount")).alias("moved"), (F.col("debet_amount_rub") - F.col("credit_amount_rub")).alias("moved_rub")
    )
    for lag in (0, 1):
        whole = balance.running_balance(versions, seed, turnover, day(0), day(40), lag)
        early = balance.balance_spans(versions, seed, turnover.filter(~late), day(0), day(40), lag)
        assert rows_of(balance.spread_over_days(balance.add_turnover(early, changes, lag))) == rows_of(whole)


def test_days_appear_once_they_are_final(spark, accounts, rates):
    wh = Warehouse.scratch(spark, "stream-test")
    landing, checkpoint = wh.path("landing"), wh.work_path("checkpoints/test")

    def turnover():
        sp.maintain_turnover(wh, sp.posting_stream(spark, landing), checkpoint, accounts, rates, final_after_days=1)
        return published()

    def published():
        return {r.on_date.day: r.credit_amount for r in wh.read_if_written(DM_ACCOUNT_TURNOVER_F).where("account_rk = 1").collect()}

    land(spark, landing, (d(2018, 1, 1), 5, at(1)), (d(2018, 1, 2), 7, at(2)))
    assert turnover() == {}
    # The posting of 5 is sent again in time, the one of 6 twice at once.
    again = (d(2018, 1, 1), 6, at(2, 23))
    land(spark, landing, again, again, (d(2018, 1, 1), 5, at(2, 4)), (d(2018, 1, 1), 9, at(3, 0)))
    assert turnover() == {1: 11}
    land(spark, landing, (d(2018, 1, 2), 8, at(3, 1)), (d(2018, 1, 1), 4, at(3, 2)))
    assert turnover() == {1: 11}
    sp.close_turnover(wh, accounts, rates)
    assert published() == {1: 11, 2: 15}
    assert {r.oper_date.day: r.late_rows for r in sp.late_row_counts(wh).collect()} == {1: 2}


def test_a_batch_meets_the_postings_of_its_days_once(spark):
    """One shuffle finds copies, old ones included, and serves both the sums and the files by day."""
    wh = Warehouse.scratch(spark, "stream-test")

    def batch(number, *amounts):
        rows = spark.createDataFrame([(d(2018, 1, 1), 1, 2, D(n), D(n), at(number)) for n in amounts], FT_POSTING_F.schema)
        return sp.postings_so_far(wh, rows, number, sp.COUNTED_POSTINGS)

    sp.store_postings(wh, batch(1, 5, 5, 6), 1, sp.COUNTED_POSTINGS)
    second = batch(2, 6, 7)
    assert {(int(r.credit_amount), r.batch_id) for r in second.collect()} == {(5, 1), (6, 1), (7, 2)}
    sums = turn.posting_legs(second, "batch_id").groupBy("oper_date", "account_rk").count()
    assert helpers.shuffles(sums) == 1
    sp.store_postings(wh, second, 2, sp.COUNTED_POSTINGS)
    assert sorted(int(r.credit_amount) for r in wh.read(sp.COUNTED_POSTINGS).collect()) == [5, 6, 7]


def test_buckets_change_with_one_shuffle(spark):
    """Balances and changes of a bucket meet once, in the task that can write it."""
    own = [(n, n % 2, START, END, 1, START, False, D(n), D(0)) for n in range(4)]
    spans = spark.createDataFrame(own, "account_rk long, bucket int, first_day date, last_day date, sign int, segment date, continues boolean, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    changes = spark.createDataFrame([(START, n, n % 2, D(7), D(1)) for n in (1, 2)], "on_date date, account_rk long, bucket int, moved decimal(23,8), moved_rub decimal(23,8)")
    dealt = balance.add_turnover(spans, changes, bucket="bucket")
    assert helpers.shuffles(dealt) == 1
    assert rows_of(dealt.drop("bucket")) == rows_of(balance.add_turnover(spans, changes))
    assert {(r.account_rk, r.bucket) for r in dealt.collect()} == {(n, n % 2) for n in range(4)}
