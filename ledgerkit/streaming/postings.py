"""Postings as a stream: ingest, turnover, balances and monitoring counts.

Postings arrive as Parquet files in a landing folder, in arrival
(``load_ts``) order, and are read with Structured Streaming.  Every job
keeps its progress in a checkpoint folder, so a stopped job restarts where
it left off.

Writes from a micro-batch are idempotent per batch id: rows a batch adds
are stored in partitions named by the batch id and overwritten whole, and
mart slices are recomputed from those stores.  A batch that is retried after
a failure therefore rewrites the same rows instead of adding them twice,
which with the checkpoint gives exactly-once results.

State that grows with the data (which postings were already seen) lives in
tables partitioned by day, not in the streaming state store, so it is bounded
by storage rather than by executor memory; each batch reads only the days it
touches.  A batch's postings are dealt to tasks by day once, which finds copies
and writes the days alike.  Where days become final, batches only add their
postings, and a day's copies are removed once, when it is published.  Balances
are kept as spans of days in buckets of accounts, and a batch adds what it
changed to the later spans of the buckets that it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StringType

from ledgerkit.functions.dates import utc_date
from ledgerkit.functions.money import MONEY, sum_or_zero, to_rubles
from ledgerkit.operators.balance import add_turnover, balance_spans, spread_over_days
from ledgerkit.plans import balances as bal
from ledgerkit.plans import turnover as turn
from ledgerkit.schemas import (
    DM_ACCOUNT_TURNOVER_F,
    FT_POSTING_F,
    POSTING_COLUMNS,
    TableSpec,
)
from ledgerkit.sources.store import Warehouse

INGESTED_POSTINGS = TableSpec(
    "ingested_postings",
    "stream",
    FT_POSTING_F.columns + (("batch_id", LongType()),),
    partition_by=("oper_date", "batch_id"),
)
#: The postings that the turnover mart is made of; their time of arrival no longer matters.
COUNTED_POSTINGS = TableSpec(
    "counted_postings",
    "stream",
    tuple((c, FT_POSTING_F.schema[c].dataType) for c in POSTING_COLUMNS) + (("batch_id", LongType()),),
    partition_by=("oper_date", "batch_id"),
)
POSTING_QUARANTINE = TableSpec(
    "posting_quarantine",
    "stream",
    FT_POSTING_F.columns + (("reason", StringType()), ("batch_id", LongType())),
    partition_by=("batch_id",),
)
BALANCE_SPANS = TableSpec(
    "balance_spans",
    "stream",
    (
        ("account_rk", LongType()),
        ("first_day", DateType()),
        ("last_day", DateType()),
        ("balance_out", MONEY),
        ("balance_out_rub", MONEY),
        ("sign", IntegerType()),
        ("segment", DateType()),
        ("continues", BooleanType()),
        ("batch_id", LongType()),
        ("bucket", IntegerType()),
    ),
    partition_by=("bucket",),
)
#: Buckets of accounts; a batch rewrites those with changes.
BALANCE_BUCKETS = 256
LATE_ROW_COUNTS = TableSpec(
    "late_row_counts",
    "stream",
    (("oper_date", DateType()), ("late_rows", LongType()), ("batch_id", LongType())),
    partition_by=("batch_id",),
)
FINAL_DAYS = TableSpec(
    "final_turnover_days",
    "stream",
    (("on_date", DateType()), ("batch_id", LongType())),
    partition_by=("batch_id",),
)
VALIDATION_COUNTS = TableSpec(
    "posting_validation_counts",
    "stream",
    (
        ("load_date", DateType()),
        ("row_count", LongType()),
        ("null_amount_rows", LongType()),
        ("negative_amount_rows", LongType()),
        ("late_rows", LongType()),
    ),
    partition_by=("load_date",),
)

MICROS_PER_DAY = 86_400_000_000


def utc_midnight_micros(day: Column, plus_days: int = 0) -> Column:
    """Microseconds since the epoch of a date's midnight in UTC, shifted by days."""
    return (F.unix_date(day).cast(LongType()) + F.lit(plus_days)) * F.lit(MICROS_PER_DAY)


def posting_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of posting files landing in ``landing_dir``."""
    reader = spark.readStream.schema(FT_POSTING_F.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def run_stream(df: DataFrame, checkpoint: str, on_batch, name: str) -> None:
    """Process everything available now in micro-batches, then stop.

    Progress is kept in ``checkpoint``; calling this again processes only
    files that arrived since.
    """
    q = (
        df.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(on_batch)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# -- building blocks of a micro-batch -----------------------------------------


def posting_check_reason(df: DataFrame) -> Column:
    """Why a row fails the posting checks, or NULL when it passes."""
    null_id = F.col("oper_date").isNull() | F.col("credit_account_rk").isNull() | F.col("debet_account_rk").isNull()
    negative = (F.col("credit_amount") < 0) | (F.col("debet_amount") < 0)
    return F.when(null_id, F.lit("null_id")).when(F.coalesce(negative, F.lit(False)), F.lit("negative_amount"))


def batch_days(df: DataFrame, col: str = "oper_date") -> list[dt.date]:
    """The distinct days in a micro-batch: bounded by the calendar, not the data."""
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


def postings_so_far(wh: Warehouse, batch: DataFrame, batch_id: int, table: TableSpec) -> DataFrame:
    """The distinct postings of all days that a batch touches, with the first batch that brought them as ``batch_id``.

    The postings of a day are in one task.  Of a posting's copies the earliest
    ``load_ts`` is kept, if ``table`` has it.  Earlier batches are read from
    ``table``, only for the days of this batch (partition pruning on ``oper_date``).
    """
    earlier = (F.col("batch_id") < F.lit(batch_id)) & F.col("oper_date").isin(batch_days(batch))
    new = batch.withColumn("batch_id", F.lit(batch_id).cast(LongType())).select(*table.names)
    both = new.unionByName(wh.read_if_written(table).filter(earlier).select(*table.names)).repartition("oper_date")
    return both.groupBy(*POSTING_COLUMNS).agg(*[F.min(c).alias(c) for c in table.names if c not in POSTING_COLUMNS])


def store_postings(wh: Warehouse, rows: DataFrame, batch_id: int, table: TableSpec) -> None:
    """Write the postings that are new with this batch, each day by the task that has it."""
    wh.replace_slices(rows.filter(F.col("batch_id") == F.lit(batch_id)), table, together=True)


def whole_days(wh: Warehouse, days: list[dt.date], batch_id: int) -> DataFrame:
    """The distinct postings of days that no longer change, as if this batch had brought them all."""
    stored = wh.read_if_written(COUNTED_POSTINGS).filter(F.col("oper_date").isin(days) & (F.col("batch_id") <= F.lit(batch_id)))
    return turn.distinct_postings(stored.repartition("oper_date")).withColumn("batch_id", F.lit(batch_id).cast(LongType()))


def batch_turnover(postings: DataFrame, days: list[dt.date], batch_id: int, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """The sums that a batch changed, with what holds for the account on the day; ``old_`` sums are those before the batch.

    ``postings`` are all distinct ones of these days so far, with the batch that
    brought them.  They never come from the mart, so a batch that is retried finds the same sums.
    """
    sides = {"credit_amount": "credit", "debet_amount": "debet"}
    old = F.col("batch_id") < F.lit(batch_id)
    sums = (
        turn.posting_legs(postings, "batch_id")
        .groupBy(F.col("oper_date").alias("on_date"), "account_rk")
        .agg(
            F.max("batch_id").alias("_last"),
            *[sum_or_zero(c).alias(name) for name, c in sides.items()],
            *[sum_or_zero(F.when(old, F.col(c))).alias(f"old_{name}") for name, c in sides.items()],
        )
        .filter(F.col("_last") == F.lit(batch_id))
        .drop("_last")
    )
    first, last = (min(days), max(days)) if days else (dt.date(1970, 1, 1),) * 2
    return turn.with_account_terms(sums, accounts, rates, first, last)


def update_turnover(wh: Warehouse, valued: DataFrame, days: list[dt.date]) -> None:
    """Put the changed sums of some days into the turnover mart; all other rows keep their values.

    Old and new rows of a day meet in the task that writes it.
    """
    if not days:
        return
    amounts = turn.TURNOVER_OUT[2:]
    rows = turn.in_rubles(valued).select("on_date", "account_rk", F.struct(F.lit(True).alias("_new"), *amounts).alias("_row"))
    kept = wh.read_if_written(DM_ACCOUNT_TURNOVER_F).filter(F.col("on_date").isin(days))
    both = rows.unionByName(kept.select("on_date", "account_rk", F.struct(F.lit(False).alias("_new"), *amounts).alias("_row")))
    merged = both.repartition("on_date").groupBy("on_date", "account_rk").agg(F.max("_row").alias("_row"))
    wh.replace_slices(merged.select("on_date", "account_rk", "_row.*").drop("_new"), DM_ACCOUNT_TURNOVER_F, together=True)


def record_final(wh: Warehouse, days: list[dt.date], batch_id: int) -> None:
    """Record days as final once their turnover is in the mart, so a batch that stops in between publishes them again."""
    if days:
        wh.replace_slices(wh.spark.createDataFrame([(d, batch_id) for d in days], FINAL_DAYS.schema), FINAL_DAYS)


def open_days(wh: Warehouse, batch_id: int) -> DataFrame:
    """Days with postings that no batch before ``batch_id`` has published."""
    published = wh.read_if_written(FINAL_DAYS).filter(F.col("batch_id") < F.lit(batch_id)).select("on_date")
    days = wh.read_if_written(COUNTED_POSTINGS).select(F.col("oper_date").alias("on_date")).distinct()
    return days.join(published, "on_date", "left_anti")


def close_turnover(wh: Warehouse, accounts: DataFrame, rates: DataFrame) -> None:
    """Publish the days still open, once no more postings will arrive."""
    last = wh.read_if_written(COUNTED_POSTINGS).agg(F.max("batch_id")).first()[0]
    if last is not None:
        days = batch_days(open_days(wh, last + 1), "on_date")
        update_turnover(wh, batch_turnover(whole_days(wh, days, last + 1), days, last + 1, accounts, rates), days)
        record_final(wh, days, last + 1)


def turnover_changes(valued: DataFrame) -> DataFrame:
    """How a batch moved the turnover that it changed: ``on_date, account_rk, moved, moved_rub``.

    A day's sum is converted and rounded as a whole, so the ruble change is the
    difference between the sum with this batch and the one without it.
    """
    more = lambda c: (F.col(c) - F.col(f"old_{c}")).cast(MONEY)
    more_rub = lambda c: to_rubles(c, "rate") - to_rubles(f"old_{c}", "rate")
    return valued.select(
        "on_date",
        "account_rk",
        (more("debet_amount") - more("credit_amount")).alias("moved"),
        (more_rub("debet_amount") - more_rub("credit_amount")).alias("moved_rub"),
    )


def account_bucket() -> Column:
    return F.pmod(F.xxhash64("account_rk"), F.lit(BALANCE_BUCKETS)).cast(IntegerType())


def seed_balances(wh: Warehouse, seed: DataFrame, accounts: DataFrame, start: dt.date, end: dt.date) -> None:
    """Fill the balances of ``[start, end]`` from the seed day alone, unless a run has done so before."""
    if wh.exists(BALANCE_SPANS):
        return
    turnover = wh.spark.createDataFrame([], DM_ACCOUNT_TURNOVER_F.schema)
    spans = balance_spans(bal.valid_spans(accounts, start, end), seed, turnover, start, end)
    wh.replace_all(spans.withColumns({"batch_id": F.lit(-1).cast(LongType()), "bucket": account_bucket()}), BALANCE_SPANS)


def refresh_balances(wh: Warehouse, changes: DataFrame, batch_id: int) -> None:
    """Add a batch's changes to the later balances of their accounts.

    Only buckets with a changed account are read and rewritten, each by the
    task that adds its changes.  A bucket carries the last batch added to it:
    if a batch stopped between buckets, its retry adds nothing twice.
    """
    changes = changes.withColumn("bucket", account_bucket())
    buckets = [r.bucket for r in changes.select("bucket").distinct().collect()]
    current = wh.read(BALANCE_SPANS).filter(F.col("bucket").isin(buckets) & (F.col("batch_id") < F.lit(batch_id)))
    rows = add_turnover(current, changes, bucket="bucket").withColumn("batch_id", F.lit(batch_id).cast(LongType()))
    wh.replace_slices(rows, BALANCE_SPANS, together=True)


def streamed_balances(wh: Warehouse) -> DataFrame:
    """The balance of every account and day, as of the last batch."""
    return spread_over_days(wh.read(BALANCE_SPANS))


# -- jobs ---------------------------------------------------------------------


def ingest_postings(wh: Warehouse, stream: DataFrame, checkpoint: str) -> None:
    """Ingest postings: quarantine failing rows, store each new distinct posting once."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        reasoned = batch.withColumn("reason", posting_check_reason(batch))
        bad = reasoned.filter(F.col("reason").isNotNull()).withColumn("batch_id", F.lit(batch_id).cast(LongType()))
        wh.replace_slices(bad, POSTING_QUARANTINE, [(batch_id,)])
        good = reasoned.filter(F.col("reason").isNull()).drop("reason")
        store_postings(wh, postings_so_far(wh, good, batch_id, INGESTED_POSTINGS), batch_id, INGESTED_POSTINGS)
        batch.unpersist()

    run_stream(stream, checkpoint, on_batch, "posting_ingest")


def ingested_postings(wh: Warehouse) -> DataFrame:
    return wh.read_if_written(INGESTED_POSTINGS).select(*FT_POSTING_F.names)


def quarantined_postings(wh: Warehouse) -> DataFrame:
    return wh.read_if_written(POSTING_QUARANTINE).select(*FT_POSTING_F.names, "reason")


def maintain_turnover(
    wh: Warehouse,
    stream: DataFrame,
    checkpoint: str,
    accounts: DataFrame,
    rates: DataFrame,
    balance_range: tuple[dt.date, dt.date] | None = None,
    seed: DataFrame | None = None,
    final_after_days: int | None = None,
) -> None:
    """Keep the turnover mart (and optionally the balance mart) current.

    Every arriving row counts, and a re-sent posting counts once.  With
    ``final_after_days`` a row arriving at or after midnight UTC of
    ``oper_date + final_after_days + 1`` is too late: it is counted per day
    in a side table and changes nothing.  A day then enters the mart once,
    when the stream's arrival time passes that point and it can no longer
    change; ``close_turnover`` publishes the last days of a stream that has
    ended.  With ``balance_range`` the balances of these days are kept too, with
    the account versions of the first run; ``seed`` holds the mart rows of the day before.
    """
    if balance_range is not None:
        seed_balances(wh, seed, accounts, *balance_range)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = batch
        if final_after_days is not None:
            deadline = utc_midnight_micros(F.col("oper_date"), final_after_days + 1)
            too_late = F.unix_micros(F.col("load_ts")) >= deadline
            late = (
                batch.filter(too_late)
                .groupBy("oper_date")
                .agg(F.count(F.lit(1)).alias("late_rows"))
                .withColumn("batch_id", F.lit(batch_id).cast(LongType()))
            )
            wh.replace_slices(late, LATE_ROW_COUNTS, [(batch_id,)])
            rows = batch.filter(~too_late)
        final = final_after_days is not None
        if final:
            new = turn.distinct_postings(rows.repartition("oper_date")).withColumn("batch_id", F.lit(batch_id).cast(LongType()))
            store_postings(wh, new, batch_id, COUNTED_POSTINGS)
            arrived = F.lit(batch.agg(F.max(F.unix_micros("load_ts"))).first()[0])
            over = utc_midnight_micros(F.col("on_date"), final_after_days + 1) <= arrived
            days = batch_days(open_days(wh, batch_id).filter(over), "on_date")
            postings = whole_days(wh, days, batch_id)
        else:
            postings = postings_so_far(wh, rows, batch_id, COUNTED_POSTINGS).persist()
            days = batch_days(postings.filter(F.col("batch_id") == F.lit(batch_id)))
        valued = batch_turnover(postings, days, batch_id, accounts, rates)
        if balance_range is not None:
            valued = valued.persist()
        update_turnover(wh, valued, days)
        if balance_range is not None:
            refresh_balances(wh, turnover_changes(valued), batch_id)
            valued.unpersist()
        if final:
            record_final(wh, days, batch_id)
        else:
            # Last, as a write to the table that they were read from drops the kept rows.
            # A batch that stops before finds its postings new again, with the same sums.
            store_postings(wh, postings, batch_id, COUNTED_POSTINGS)
            postings.unpersist()
        batch.unpersist()

    run_stream(stream, checkpoint, on_batch, "turnover")


def late_row_counts(wh: Warehouse) -> DataFrame:
    return wh.read_if_written(LATE_ROW_COUNTS).groupBy("oper_date").agg(F.sum("late_rows").cast(LongType()).alias("late_rows"))


def validation_counts(wh: Warehouse, stream: DataFrame, checkpoint: str) -> None:
    """Per arrival day (UTC): rows, NULL and negative amounts, late arrivals.

    A streaming aggregate keyed by arrival day: the running counts live in
    the checkpointed state store (one small row per day) and each
    micro-batch replaces the slices of the days it updated.
    """
    load_date = utc_date(F.col("load_ts"))
    counts = (
        stream.withColumn("load_date", load_date)
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("credit_amount").isNull() | F.col("debet_amount").isNull()).alias("null_amount_rows"),
            F.count_if(F.coalesce((F.col("credit_amount") < 0) | (F.col("debet_amount") < 0), F.lit(False))).alias(
                "negative_amount_rows"
            ),
            F.count_if(F.col("oper_date") < F.date_sub(F.col("load_date"), 1)).alias("late_rows"),
        )
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        wh.replace_slices(batch, VALIDATION_COUNTS)

    q = (
        counts.writeStream.queryName("validation_counts")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(on_batch)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
