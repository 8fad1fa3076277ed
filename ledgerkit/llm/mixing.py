"""Mixing the sources of a corpus in an order that keeps to target weights.

Each source's documents form blocks, one for each slot of the order.  If all
sources ran side by side at speeds given by their weights, each block would
start and end at some point of the order.  It may take a slot from the one in
which it starts to the one in which it ends; giving each slot to the open block
that ends first keeps every source within one block of its share at any time
(Pfair scheduling).

Which blocks are open depends on earlier choices, but only on those of about
one turn of the rarest source.  So parts of the order are worked out apart
from each other, each from that much earlier on, and still fit together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents numbered together in one task.
BUCKET = 4_000
#: Slots given out together, at least.
PART = 1_000
#: Slots given out before they are put with the others of their part.
RUN = 250
#: Positions this close to a whole slot, relative to their size, count as whole.
CLOSE = 1e-13


def schedule(sources: DataFrame, part: int = PART) -> DataFrame:
    """The slot of every block: ``_source, _turn, _slot``.

    ``sources`` has one row per ``_source`` with its ``_weight`` and its number
    of ``_blocks``, both above zero.  Once a source has run out, the others
    share its slots by their weights.
    """
    by_end = Window.partitionBy().orderBy("_end", "_source")
    table = (
        sources.withColumn("_end", F.col("_blocks") / F.col("_weight"))
        .withColumn("_gone", F.coalesce(F.sum("_blocks").over(by_end.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_speed", F.sum("_weight").over(by_end.rowsBetween(0, Window.unboundedFollowing)))
        .agg(
            F.sort_array(F.collect_list(F.struct("_source", "_weight", "_blocks"))).alias("s"),
            F.sort_array(F.collect_list(F.struct("_end", "_gone", "_speed"))).alias("phases"),
            F.sum("_blocks").alias("n"),
            (F.ceil(F.sum("_weight") / F.min("_weight")) + 2).alias("before"),
        )
        .where(F.size("s") > 0)
        .withColumn("size", F.greatest(F.lit(part), "before"))
        .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.col("size"))))
        .withColumn("from", F.greatest(F.lit(0), F.col("start") - F.col("before")))
        .repartition(int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions")), "start")
    )
    bound = lambda value, then: F.transform(F.array(value), then)[0]

    def position(source: Column, turn: Column) -> Column:
        """Where in the order a source has had so many turns, if all run side by side."""
        time = turn / source["_weight"]
        return bound(F.get(F.filter("phases", lambda p: p["_end"] >= time), F.lit(0)), lambda p: p["_gone"] + time * p["_speed"])

    def block(i: Column, turn: Column) -> Column:
        """A block's last and first slot; a source that has run out has none."""
        source = F.get(F.col("s"), i)
        left = turn < source["_blocks"]
        return F.struct(
            F.when(left, F.ceil(position(source, turn + 1) * (1 - CLOSE))).alias("end"), i.alias("i"), turn.alias("turn"),
            F.when(left, F.floor(position(source, turn) * (1 + CLOSE))).alias("begin"),
        )

    def advance(blocks: Column, chosen: Column) -> Column:
        return F.transform(blocks, lambda b: F.when(F.array_contains(chosen, b["i"]), block(b["i"], b["turn"] + 1)).otherwise(b))

    def give(state: Column, slot: Column) -> Column:
        first = F.array_min(F.filter(state["next"], lambda b: b["begin"] <= slot))
        return bound(first, lambda b: F.struct(
            advance(state["next"], F.array(b["i"])).alias("next"),
            F.when(slot >= F.col("start"), F.concat(state["order"], F.array(b))).otherwise(state["order"]).alias("order"),
        ))

    # Before a part, the blocks under way that end first count as done.
    phase = F.get(F.filter("phases", lambda p: p["_gone"] + p["_end"] * p["_speed"] * (1 + CLOSE) >= F.col("from")), F.lit(0))
    whole = lambda x: F.least(x["_blocks"], F.floor(x["_weight"] * F.col("time") * (1 + CLOSE)))
    done = F.aggregate("under_way", F.lit(0).cast("long"), lambda total, b: total + b["turn"])
    open_blocks = F.sort_array(F.filter("under_way", lambda b: b["begin"] < F.col("from")))
    begun = (
        table.withColumn("time", bound(phase, lambda p: (F.col("from") - p["_gone"]) / p["_speed"]))
        .withColumn("under_way", F.transform("s", lambda x, i: block(i, whole(x))))
        .withColumn("ahead", F.transform(F.slice(open_blocks, F.lit(1), (F.col("from") - done).cast("int")), lambda b: b["i"]))
        .withColumn("next", advance(F.col("under_way"), F.col("ahead")))
    )
    # Growing an array copies it, so slots are given out in short runs, and only the runs are put together.
    last, none = F.least("n", F.col("start") + F.col("size")) - 1, F.slice("next", 1, 0)

    def run(state: Column, first: Column) -> Column:
        slots = F.sequence(first, F.least(first + (RUN - 1), last))
        given = F.aggregate(slots, F.struct(state["next"].alias("next"), none.alias("order")), give)
        return bound(given, lambda g: F.struct(g["next"].alias("next"), F.concat(state["runs"], F.array(g["order"])).alias("runs")))

    begin = F.struct(F.col("next").alias("next"), F.array(none).alias("runs"))
    order = F.aggregate(F.sequence(F.col("from"), last, F.lit(RUN).cast("long")), begin, run, lambda state: F.flatten(state["runs"]))
    return (
        begun.select("s", "start", F.posexplode(order).alias("at", "b"))
        .select(F.get("s", F.col("b.i"))["_source"].alias("_source"), F.col("b.turn").alias("_turn"), (F.col("start") + F.col("at")).alias("_slot"))
    )


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, source: str = "source", id: str = "doc_id", block: int = 16, resolution: int = 1000) -> DataFrame:
    """Add ``mix_slot`` and ``mix_place``; in their order the sources alternate by weight.

    Columns of these two names are replaced, all others stay as they are.

    ``weights`` gives each source's weight; without it, weights follow the
    square root of a source's number of documents, which lifts small sources.
    Sources without a weight above zero share one part in ``resolution`` of
    the whole.  ``block`` documents of one source stand together.  No row is
    dropped or repeated: once a source has run out, the others share its slots.

    Documents of a source are taken in an order given by a hash of their id.
    A source of any size is numbered in many tasks: by the counts of its
    buckets, then within each bucket.  A null source counts as the source "".
    """
    buckets = max(1, docs.count() // BUCKET)
    # The row goes along as one column, so that its own names can't clash with those used here.
    rows = docs.select(
        F.struct("*").alias("_row"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("_source"), F.col(id).alias("_id"), F.xxhash64(id).alias("_hash")
    ).withColumn("_bucket", F.pmod(F.col("_hash"), F.lit(buckets)))
    counts = rows.groupBy("_source", "_bucket").agg(F.count("*").alias("_rows"))
    if weights is None:
        target = counts.groupBy("_source").agg(F.sqrt(F.sum("_rows")).alias("_weight"))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.create_map().cast("map<string,double>")
        target = counts.select("_source").distinct().withColumn("_weight", F.coalesce(given[F.col("_source")].cast("double"), F.lit(0.0)))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_start", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    every, weight = Window.partitionBy(), F.col("_weight")
    given = F.coalesce(F.sum(F.when(weight > 0, weight)).over(every), F.lit(1.0))
    rest = given / resolution / F.sum(F.when(weight > 0, 0).otherwise(1)).over(every)
    target = target.withColumn("_weight", F.when(weight > 0, weight).otherwise(rest))
    blocks = counts.groupBy("_source").agg(F.ceil(F.sum("_rows") / block).alias("_blocks"))

    turn = lambda number: F.floor(number / block)
    turns = F.explode(F.sequence(turn(F.col("_start")), turn(F.col("_start") + F.col("_rows") - 1)))
    slots = (
        starts.withColumn("_turn", turns).join(schedule(target.join(blocks, "_source")), ["_source", "_turn"], "left")
        .groupBy("_source", "_bucket", "_start").agg(F.sort_array(F.collect_list("_slot")).alias("_slots"))
    )
    number = F.row_number().over(Window.partitionBy("_source", "_bucket").orderBy("_hash", "_id")) - 1
    return (
        rows.withColumn("_own", number)
        .join(slots, ["_source", "_bucket"]).withColumn("_number", F.col("_start") + F.col("_own"))
        .withColumns({
            "mix_slot": F.element_at("_slots", (turn(F.col("_number")) - turn(F.col("_start")) + 1).cast("int")),
            "mix_place": (F.col("_number") % block).cast("int"),
        })
        .select(*[F.col(f"_row.`{c}`") for c in docs.columns if c not in ("mix_slot", "mix_place")], "mix_slot", "mix_place")
    )
