"""Point-in-time joins against versioned dimensions.

A version is valid on every day of its closed interval ``[start, end]``; a
NULL end never matches.  Every lookup is an equi-join on the dimension key
with the interval as a residual predicate, so Spark plans a hash or
sort-merge join and never a nested loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.operators.quality import fail_if

# One row per currency and day is broadcast up to this many rows, some 60 MB;
# beyond it, both sides are shuffled on currency and day.
RATE_BROADCAST_MAX_ROWS = 2_000_000


def lookup_at(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    day_col: str,
    start: str,
    end: str,
    take: list[str],
    how: str = "left",
    dim_key: str | None = None,
) -> DataFrame:
    """Join each fact to the dimension version valid on its own day.

    ``take`` lists the dimension columns to carry; they keep their names.
    """
    dk = dim_key or key
    d = dim.select(F.col(dk).alias("_dim_key"), F.col(start).alias("_dim_start"), F.col(end).alias("_dim_end"), *take)
    cond = (
        (facts[key] == d["_dim_key"])
        & (d["_dim_start"] <= facts[day_col])
        & (facts[day_col] <= d["_dim_end"])
    )
    return facts.join(d, cond, how).drop("_dim_key", "_dim_start", "_dim_end")


def spans_with_version(
    spans: DataFrame, versions: DataFrame, key: str, start: str, end: str, take: list[str], first: dt.date, last: dt.date
) -> DataFrame:
    """Cut spans of days within ``[first, last]`` where their key's valid version changes, and add its columns ``take``.

    Days without a version keep their span, with NULLs.  A day of a span on
    which two of the versions are valid fails the job.  No day is looked up by itself.
    """
    lo, hi = F.greatest(F.col(start), F.lit(first)), F.least(F.col(end), F.lit(last))
    used = versions.filter(F.col(end).isNotNull() & (lo <= hi)).select(F.col(key).alias("_key"), lo.alias("_lo"), hi.alias("_hi"), F.struct(*take).alias("_taken"))
    order = Window.partitionBy("_key").orderBy("_lo", "_hi")
    before = F.max("_hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
    none = F.lit(None)
    piece = lambda a, b, taken, shared: F.struct(a.alias("_from"), b.alias("_to"), taken.alias("_taken"), shared.alias("_shared"))
    free_from, is_last = F.coalesce(F.date_add("_before", 1), F.lit(first)), F.col("_next").isNull()
    pieces = F.array(
        piece(free_from, F.date_sub("_lo", 1), none, none),
        piece(F.col("_lo"), F.col("_hi"), F.col("_taken"), F.when(F.col("_before").isNotNull(), F.least("_before", "_hi"))),
        piece(F.date_add(F.greatest("_before", "_hi"), 1), F.when(is_last, F.lit(last)), none, none),
    )
    timeline = used.select("*", before.alias("_before"), F.lead("_lo").over(order).alias("_next")).select("_key", F.inline(pieces)).filter(F.col("_from") <= F.col("_to"))
    found = spans.join(timeline, (F.col(key) == F.col("_key")) & (F.col("first_day") <= F.col("_to")) & (F.col("_from") <= F.col("last_day")), "left")
    cut = found.withColumns({"first_day": F.greatest("first_day", "_from"), "last_day": F.least("last_day", "_to")})
    message = F.concat(F.lit(f"two versions valid on one day: {key} "), F.col(key).cast("string"), F.lit(" on "), F.col("first_day").cast("string"))
    return cut.filter(fail_if(F.coalesce(F.col("_shared") >= F.col("first_day"), F.lit(False)), message)).select(
        *spans.columns, *[F.col(f"_taken.{c}").alias(c) for c in take]
    )


def rate_lookup(
    facts: DataFrame,
    rates: DataFrame,
    currency_col: str,
    day_col: str,
    start: dt.date,
    end: dt.date,
    rate_col: str = "rate",
    only_one: bool = False,
) -> DataFrame:
    """Left-join the ruble rate valid on each fact's day for its currency.

    Every fact's day lies in ``[start, end]``.  Rates are cut to these days
    and spread to one row per currency and day, so that each fact finds its
    rate by both keys, however long the history of its currency is.  A fact
    with two rates gets two rows, or fails the job if there may be ``only_one``.
    """
    lo, hi = F.greatest("data_actual_date", F.lit(start)), F.least("data_actual_end_date", F.lit(end))
    used = rates.filter(F.col("data_actual_end_date").isNotNull() & (lo <= hi))
    n = used.agg(F.sum(F.datediff(hi, lo) + 1)).first()[0] or 0
    daily = used.select(
        F.col("currency_rk").alias("_rate_currency"),
        F.explode(F.sequence(lo, hi)).alias("_rate_day"),
        F.col("reduced_cource").alias(rate_col),
    )
    if only_one:
        daily = daily.groupBy("_rate_currency", "_rate_day").agg(F.first(rate_col).alias(rate_col), F.count(F.lit(1)).alias("_rates"))
    cond = (facts[currency_col] == daily["_rate_currency"]) & (facts[day_col] == daily["_rate_day"])
    side = F.broadcast(daily) if n <= RATE_BROADCAST_MAX_ROWS else daily
    found = facts.join(side, cond, "left")
    if only_one:
        message = F.concat(F.lit("two rates valid on one day: currency "), F.col(currency_col).cast("string"), F.lit(" on "), F.col(day_col).cast("string"))
        found = found.filter(fail_if(F.coalesce(F.col("_rates") > 1, F.lit(False)), message)).drop("_rates")
    return found.drop("_rate_currency", "_rate_day")


def overlapping_pairs(versions: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Unordered pairs of distinct versions of one key whose intervals share a day.

    Identical rows are one version, and an interval with a NULL end or an end
    before its start holds no day.  A window over each key, in start order,
    first marks the versions that overlap a neighbour (start not after the
    running maximum end of earlier versions, or end not before the next
    start); only those enter the pair join, so its size follows the number of
    overlaps found rather than the square of the versions per key.  Pairs are
    ordered by start (ties once) and carry the shared interval.
    """
    cols = versions.columns
    v = (
        versions.dropDuplicates()
        .filter(F.col(end).isNotNull() & (F.col(start) <= F.col(end)))
        .withColumn("_vid", F.to_json(F.struct(*cols)))
    )
    w = Window.partitionBy(key).orderBy(start, "_vid")
    suspects = (
        v.withColumn("_prev_end", F.max(end).over(w.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_next_start", F.lead(start).over(w))
        .filter((F.col(start) <= F.col("_prev_end")) | (F.col("_next_start") <= F.col(end)))
    )
    a = suspects.select(*[F.col(c).alias(f"a_{c}") for c in (key, start, end)], F.col("_vid").alias("a_vid"))
    b = suspects.select(*[F.col(c).alias(f"b_{c}") for c in (key, start, end)], F.col("_vid").alias("b_vid"))
    cond = (
        (a[f"a_{key}"] == b[f"b_{key}"])
        & (
            (a[f"a_{start}"] < b[f"b_{start}"])
            | ((a[f"a_{start}"] == b[f"b_{start}"]) & (a["a_vid"] < b["b_vid"]))
        )
        & (b[f"b_{start}"] <= a[f"a_{end}"])
    )
    return a.join(b, cond, "inner").select(
        F.col(f"a_{key}").alias(key),
        F.col(f"a_{start}").alias("first_start"),
        F.col(f"b_{start}").alias("second_start"),
        F.col(f"b_{start}").alias("overlap_from"),
        F.least(f"a_{end}", f"b_{end}").alias("overlap_to"),
    )
