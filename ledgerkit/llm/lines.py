"""Removing lines that many documents share.

Lines are compared by a hash of their normalised text.  Only hashes, ids and
positions are shuffled to find the common ones; each document then drops its
own lines by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.characters import ascii_lower, stripped
from ledgerkit.llm.lineage import saved


def drop_common_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", least_documents: int = 5, least_length: int = 40) -> DataFrame:
    """Drop lines found in at least ``least_documents`` documents from all but the one with the largest id.

    Lines count as equal without the white space around them and without the
    case of A-Z; those under ``least_length`` characters always stay.  The
    text column gets the remaining lines, in order; ``n_lines`` and
    ``n_dropped`` are added, in place of columns of these names.  A document that repeats a common line loses
    every copy, unless it is the one that keeps it.

    A null text counts as one line and stays null.  Rows without an id are
    not counted and keep their lines.  Rows that repeat an id and its text
    count as one document and stay as they are many.
    """
    keys = F.transform(F.split(ascii_lower(F.col(text)), "\n", -1), stripped)
    lines = saved(
        docs.where(F.col(id).isNotNull())
        .select(F.col(id).alias("_id"), F.posexplode(keys).alias("_at", "_line"))
        .where(F.char_length("_line") >= least_length)
        .select("_id", "_at", F.xxhash64("_line").alias("_line"))
    )
    common = (
        lines.groupBy("_line", "_id").agg(F.lit(1).alias("_once"))
        .groupBy("_line").agg(F.count("*").alias("_documents"), F.max("_id").alias("_keeper"))
        .where(F.col("_documents") >= least_documents)
    )
    dropped = (
        lines.join(common, "_line").where(F.col("_id") < F.col("_keeper"))
        .groupBy("_id").agg(F.sort_array(F.collect_set("_at")).alias("_drop"))
    )
    # The row goes along as one column, so that its own names can't clash with those used here.
    rows = docs.select(F.struct("*").alias("_row"), F.col(id).alias("_own")).join(dropped, F.col("_own") == F.col("_id"), "left")
    rows = rows.select("_row", "_drop", F.split(F.col(f"_row.`{text}`"), "\n", -1).alias("_lines"))
    kept, own, drop = [c for c in docs.columns if c not in ("n_lines", "n_dropped")], F.col(f"_row.`{text}`"), F.col("_drop")
    rest = F.when(drop.isNull(), own).otherwise(F.array_join(_without(F.col("_lines"), drop), "\n"))
    return rows.select(
        *[rest.alias(c) if c == text else F.col(f"_row.`{c}`") for c in kept],
        F.when(own.isNull(), 1).otherwise(F.size("_lines")).cast("long").alias("n_lines"),
        F.coalesce(F.array_size(drop), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _without(items: Column, places: Column) -> Column:
    """An array without the items at the given places, which are sorted and count from 0."""

    def between(i: Column) -> Column:
        start = F.coalesce(F.get(places, i - 1), F.lit(-1)) + 1
        end = F.coalesce(F.get(places, i), F.array_size(items))
        return F.slice(items, start + 1, F.greatest(end - start, F.lit(0)))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.array_size(places)), between))
