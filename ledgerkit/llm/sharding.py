"""Cutting a corpus into contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.lineage import saved

#: Bytes that a document takes besides its text.
OVERHEAD = 8


def balanced_shards(docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document, in order of its id, in one of ``shards`` shards.

    Returns the id with ``size`` (UTF-8 bytes of the text and a fixed
    overhead), ``text_crc32``, ``shard`` and ``slot``, the document's place in
    its shard from 0.  A document goes to the shard in which the middle of its
    bytes falls, so a shard misses its equal part by less than one document.

    Documents are dealt into ranges of ids; the total of each range gives the
    bytes before it, and a running sum within the range gives the rest.  The
    ranges are saved first, since dealing anew could move their borders.
    Null texts have no bytes, rows without an id come first, and repeated rows
    are placed one by one.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(id), (F.octet_length(body) + OVERHEAD).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    order = [F.col(id), F.col("text_crc32"), F.col("size")]
    ranges = saved(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))

    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranges.groupBy("_range").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows")).select(
        "_range",
        F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_all"),
    )
    within = Window.partitionBy("_range").orderBy(*order)
    before = F.col("_bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = ranges.join(totals, "_range").select(
        id, "size", "text_crc32",
        F.floor((before + F.col("size") / 2) * shards / F.col("_all")).cast("int").alias("shard"),
        (F.col("_rows_before") + F.row_number().over(within) - 1).alias("_row"),
    )
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(first, "shard").select(id, "size", "text_crc32", "shard", (F.col("_row") - F.col("_first")).alias("slot"))
