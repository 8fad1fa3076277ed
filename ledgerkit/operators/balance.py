"""Daily balances from the points at which they change.

For each account, the rows are its versions, the seed on ``start - 1`` and the
days with turnover.  Day D continues from the account's balance on D - 1 when
there is one; a day without a valid version, or a balance that is NULL
(unknown side), restarts from 0.  Each unbroken run of days is a *segment*,
and the balance is the running sum of signed turnover within it.

Between two such points a balance stays the same.  So only the points are
shuffled and sorted, once by account, and every balance is spread over its
days afterwards.  An account has at most one point per day and version,
however many postings it has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerkit.functions.dates import as_date
from ledgerkit.functions.money import MONEY
from ledgerkit.operators.quality import fail_if
from ledgerkit.operators.spans import over_days

DELTA = DecimalType(24, 8)
RUNNING = DecimalType(30, 8)


def _signed(sign: Column, amount: Column) -> Column:
    # The sign selects a branch instead of multiplying: an integer times a
    # wide decimal would drop decimal places.
    return F.when(sign == 1, amount).when(sign == -1, -amount)


def balance_spans(
    versions: DataFrame,
    seed: DataFrame,
    turnover: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    turnover_lag: int = 1,
) -> DataFrame:
    """Closing balances of ``[start, end]``, each with the days it holds.

    Returns ``account_rk, first_day, last_day, balance_out, balance_out_rub`` and what
    :func:`add_turnover` needs: the ``sign``, the ``segment`` (its first day) and
    ``continues``, whether turnover counts on the first day.  ``versions``: ``account_rk, first_day, last_day, sign`` (sign +1, -1 or NULL),
    the days within the range on which an account is valid.  ``seed``:
    ``account_rk, balance_out, balance_out_rub`` of ``start - 1``.  ``turnover``:
    the turnover mart, one row per account and day.  With ``turnover_lag=1``
    day D adds the turnover of D - 1, and only when the account is valid or
    seeded on D - 1; with 0 it adds the turnover of D.  Two versions that share
    a day fail the job.
    """
    if turnover_lag not in (0, 1):
        raise ValueError("turnover_lag must be 0 or 1")
    s, e = as_date(start), as_date(end)
    seed_day, lag_days = s - dt.timedelta(days=1), dt.timedelta(days=turnover_lag)
    # Row kinds, in their order within one account and day.
    SEED, VERSION, TURN = 0, 1, 2

    def points(rows: DataFrame, kind: int, day: Column, last: Column | None, sign: Column | None, value: Column | None, value_rub: Column | None) -> DataFrame:
        given = lambda c, t: F.lit(None).cast(t) if c is None else c.cast(t)
        return rows.select(
            "account_rk", day.alias("day"), F.lit(kind).alias("_kind"), given(last, "date").alias("_last"), given(sign, "int").alias("_sign"),
            given(value, DELTA).alias("_v"), given(value_rub, DELTA).alias("_v_rub"),
        )

    moved = lambda suffix: F.coalesce(f"debet_amount{suffix}", F.lit(0)) - F.coalesce(f"credit_amount{suffix}", F.lit(0))
    rows = (
        points(versions, VERSION, F.col("first_day"), F.col("last_day"), F.col("sign"), None, None)
        .unionByName(points(seed, SEED, F.lit(seed_day), F.lit(seed_day), F.lit(1), F.coalesce("balance_out", F.lit(0)), F.coalesce("balance_out_rub", F.lit(0))))
        .unionByName(
            points(turnover.filter(F.col("on_date").between(F.lit(s - lag_days), F.lit(e - lag_days))), TURN, F.date_add("on_date", turnover_lag), None, None, moved(""), moved("_rub"))
        )
    )
    w = Window.partitionBy("account_rk").orderBy("day", "_kind")
    before, upto = w.rowsBetween(Window.unboundedPreceding, -1), w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kind = F.col("_kind")

    # Pass 1: how each version follows the seed or version before it, and the day of the next point.
    valid = F.when(kind != TURN, F.struct("_last", "_sign"))
    previous = rows.select("*", F.last(valid, ignorenulls=True).over(before).alias("_p"), F.lead("day").over(w).alias("_next"))
    follows = F.coalesce(F.col("_p._last") == F.date_sub("day", 1), F.lit(False))
    shared = (kind == VERSION) & (F.col("_p._last") >= F.col("day"))
    message = F.concat(F.lit("two account versions valid on one day: "), F.col("account_rk").cast("string"), F.lit(" "), F.col("day").cast("string"))
    checked = previous.filter(fail_if(F.coalesce(shared, F.lit(False)), message)).withColumn("_follows", follows)

    # Pass 2: the version on whose days each turnover falls, if any.
    version = F.when(kind != TURN, F.struct("_kind", "day", "_last", "_sign", "_follows"))
    own = F.last(version, ignorenulls=True).over(upto)
    placed = checked.select("*", own.alias("_own")).filter((kind != TURN) | ((F.col("_own._kind") == VERSION) & (F.col("_own._last") >= F.col("day"))))
    counts = F.lit(True) if turnover_lag == 0 else (F.col("day") > F.col("_own.day")) | F.col("_own._follows")

    def increment(value: str) -> Column:
        turned = F.when(counts, F.coalesce(_signed(F.col("_own._sign"), F.col(value)), F.lit(0)))
        return F.coalesce(F.when(kind == SEED, F.col(value)).when(kind == TURN, turned), F.lit(0)).cast(RUNNING)

    # Pass 3: running sums over the account.  Pass 4: the sum at the latest
    # segment start; the balance is the difference.
    begins = (kind == SEED) | ((kind == VERSION) & (~F.col("_follows") | F.col("_p._sign").isNull()))
    sums = placed.select("*", begins.alias("_begins"), increment("_v").alias("_inc"), increment("_v_rub").alias("_inc_rub")).select(
        "*", F.sum("_inc").over(upto).cast(RUNNING).alias("_cum"), F.sum("_inc_rub").over(upto).cast(RUNNING).alias("_cum_rub")
    )
    # Casts keep all decimal places, which differences of wider decimals would lose.
    base = lambda suffix: F.last(F.when(F.col("_begins"), (F.col(f"_cum{suffix}") - F.col(f"_inc{suffix}")).cast(RUNNING)), ignorenulls=True).over(upto)
    balance = lambda suffix: F.when(F.col("_own._sign").isNotNull(), F.col(f"_cum{suffix}") - base(suffix)).cast(MONEY)
    last_day = F.least(F.col("_own._last"), F.date_sub("_next", 1))
    segment = F.last(F.when(F.col("_begins"), F.col("day")), ignorenulls=True).over(upto)
    return (
        sums.select(
            "account_rk", "_kind", F.col("day").alias("first_day"), last_day.alias("last_day"),
            balance("").alias("balance_out"), balance("_rub").alias("balance_out_rub"),
            F.col("_own._sign").alias("sign"), segment.alias("segment"), counts.alias("continues"),
        )
        .filter((kind != SEED) & (F.col("first_day") <= F.col("last_day")))
        .drop("_kind")
    )


def add_turnover(spans: DataFrame, changes: DataFrame, turnover_lag: int = 1, bucket: str | None = None) -> DataFrame:
    """The spans after late turnover: each change moves the later balances of its segment.

    ``changes`` holds ``on_date, account_rk, moved, moved_rub``: how much more
    was debited than credited on a day than the spans know of.  No earlier
    turnover is needed.  Changes on days without a balance count for nothing.
    If both have a ``bucket`` of accounts, the result has it too, with each bucket in one task.
    """
    keys = [bucket, "account_rk"] if bucket else ["account_rk"]
    fields = ["first_day", "last_day", "sign", "segment", "continues", "balance_out", "balance_out_rub"]
    none = F.lit(None).cast(DELTA)
    own_types = spans.select(F.struct(*fields).alias("_own")).schema["_own"].dataType
    rows = spans.select(*keys, F.col("first_day").alias("day"), F.struct(*fields).alias("_own"), none.alias("_d"), none.alias("_d_rub")).unionByName(
        changes.select(
            *keys, F.date_add("on_date", turnover_lag).alias("day"), F.lit(None).cast(own_types).alias("_own"),
            F.col("moved").cast(DELTA).alias("_d"), F.col("moved_rub").cast(DELTA).alias("_d_rub"),
        )
    ).withColumn("_late", F.col("_own").isNull())
    if bucket:
        rows = rows.repartition(bucket)
    by_day = Window.partitionBy(*keys).orderBy("day", "_late")
    placed = rows.withColumn("_own", F.last("_own", ignorenulls=True).over(by_day)).filter(
        ~F.col("_late") | ((F.col("_own.last_day") >= F.col("day")) & ((F.col("day") > F.col("_own.first_day")) | F.col("_own.continues")))
    )
    within = Window.partitionBy(*keys, "_own.segment").orderBy("day", "_late").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    more = lambda c: F.coalesce(F.sum(_signed(F.col("_own.sign"), F.col(c)).cast(DELTA)).over(within), F.lit(0)).cast(RUNNING)
    return placed.select(
        *keys,
        F.col("day").alias("first_day"),
        F.least(F.col("_own.last_day"), F.date_sub(F.lead("day").over(by_day), 1)).alias("last_day"),
        (F.col("_own.balance_out") + more("_d")).cast(MONEY).alias("balance_out"),
        (F.col("_own.balance_out_rub") + more("_d_rub")).cast(MONEY).alias("balance_out_rub"),
        "_own.sign",
        "_own.segment",
        ((F.col("day") > F.col("_own.first_day")) | F.col("_own.continues")).alias("continues"),
    ).filter(F.col("first_day") <= F.col("last_day"))


def spread_over_days(spans: DataFrame) -> DataFrame:
    """One row for each account and day of the spans."""
    return over_days(spans.select("first_day", "last_day", "account_rk", "balance_out", "balance_out_rub"))


def running_balance(
    versions: DataFrame,
    seed: DataFrame,
    turnover: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
    turnover_lag: int = 1,
) -> DataFrame:
    """The balances of :func:`balance_spans`, one row per account and day."""
    return spread_over_days(balance_spans(versions, seed, turnover, start, end, turnover_lag))
