"""Near-duplicate documents by HyperMinHash sketches, banding and exact checks.

A document's shingle hashes fall into buckets.  Of the smallest hash in each
bucket only the number of leading zeros and a few bits after them are kept.
Documents that agree in a band of such registers may be alike; an estimate
from all registers drops most false pairs, and the full shingle sets decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.components import connected_components
from ledgerkit.llm.lineage import saved
from ledgerkit.llm.models import small_batches
from ledgerkit.llm.shingles import mixed, shingle_sets

REGISTERS = 128
#: Registers in a band: at a similarity of 0.8, all bands miss a pair about once in 20 million.
BAND = 4
#: Bits kept after the leading zeros.
MANTISSA = 10
#: How often registers of unlike sets agree by chance.
COLLISION = 0.3 * 2.0**-MANTISSA
#: How far the estimate may fall below the similarity: over five standard deviations.
SLACK = 0.25
#: Sets of a larger bucket are compared in blocks of so many.
BLOCK = 2000
#: Buckets up to this size give pairs; larger ones are searched as a whole.
PAIRS = 12
#: Ids that may be sent to every executor: some 30 MB.
MOST_BROADCAST = 2_000_000

_low = np.uint64((1 << 57) - 1)
#: For each register, the buckets in the order in which an empty one borrows from them.
_order = np.argsort(np.random.default_rng(3).random((REGISTERS, REGISTERS)), axis=1)
_order = np.concatenate([np.arange(REGISTERS)[:, None], _order], axis=1)
_rank = np.empty((REGISTERS, REGISTERS), np.int64)
for _i, _row in enumerate(_order):
    _rank[_i, _row[::-1]] = np.arange(REGISTERS, -1, -1)


def registers(found: np.ndarray) -> np.ndarray:
    """The sketch of a sorted set of hashes: for each register, its bucket and compressed minimum."""
    bucket = (found >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    # The exponent of a number tells its leading zeros; the mantissa follows it.
    compressed = (found[first] & _low).astype(np.float64).view(np.int64) >> (52 - MANTISSA)
    own = (bucket[first] << 24) | (compressed & 0xFFFFFF)
    if len(first) == REGISTERS:
        return own.astype(np.int32)
    return own[_rank[:, bucket[first]].argmin(axis=1)].astype(np.int32)


def set_key(found: np.ndarray) -> np.ndarray:
    """One number for a whole set; equal sets share it."""
    return mixed(np.array([mixed(found + np.uint64(1)).sum() + np.uint64(len(found))], np.uint64)).view(np.int64)[0]


def band_keys(sketch: Column) -> Column:
    """One number for each band of a sketch."""
    return F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(i, F.slice(sketch, i * BAND + 1, F.lit(BAND))))


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, kind.to_pandas_dtype()), *rows]), kind))


def sketcher(words: int):
    """A function from a text column to its set's key and size and its registers."""

    @F.arrow_udf("struct<key:long,size:long,registers:array<int>>")
    def sketch(texts: pa.Array) -> pa.Array:
        keys, sizes, found = [], [], []
        for s in shingle_sets(texts, words):
            keys.append(int(set_key(s)) if len(s) else None)
            sizes.append(len(s))
            found.append(registers(s) if len(s) else np.empty(0, np.int32))
        columns = [pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), _lists(found, pa.int32())]
        return pa.StructArray.from_arrays(columns, ["key", "size", "registers"])

    return sketch


def set_reader(words: int):
    """A function from a text column to its shingle set and the set's key."""

    @F.arrow_udf("struct<key:long,shingles:array<long>>")
    def read(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, words))
        keys = pa.array([int(set_key(s)) if len(s) else None for s in sets], pa.int64())
        return pa.StructArray.from_arrays([keys, _lists([s.view(np.int64) for s in sets], pa.int64())], ["key", "shingles"])

    return read


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from the share of equal registers, less those equal by chance."""
    equal = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return (equal / REGISTERS - COLLISION) / (1 - COLLISION)


def linked_sets(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join all sets connected by similarities of ``percent`` or more.

    The search spreads from linked sets to those not yet reached, starting
    with the set that shares most with the others.  In a group of copies one
    step reaches nearly all, and only the rest is compared further.
    """
    sizes = np.array([len(s) for s in sets])
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    often = np.bincount(flat)
    first = np.cumsum(sizes) - sizes
    central = np.add.reduceat(often[flat], first) / sizes
    left, links = np.argsort(-central, kind="stable"), []
    marked = np.zeros(len(names), bool)
    while len(left):
        waiting, left = [left[0]], left[1:]
        rest = np.concatenate([flat[first[i] : first[i] + sizes[i]] for i in left]) if len(left) else flat[:0]
        while waiting and len(left):
            i = waiting.pop()
            own = flat[first[i] : first[i] + sizes[i]]
            marked[own] = True
            starts = np.cumsum(sizes[left]) - sizes[left]
            shared = np.add.reduceat(marked[rest], starts, dtype=np.int64)
            marked[own] = False
            near = 100 * shared >= percent * (sizes[i] + sizes[left] - shared)
            if near.any():
                links += [(int(keys[i]), int(keys[j])) for j in left[near]]
                waiting += left[near].tolist()
                rest = rest[np.repeat(~near, sizes[left])]
                left = left[~near]
    return links


def sized_for_join(ids: DataFrame) -> DataFrame:
    """A list of ids to join with documents: counted, and broadcast if that is safe.

    Up to ``MOST_BROADCAST`` ids go to every executor, which spares the texts a
    shuffle; a longer list is joined by shuffling both sides.
    """
    ids = saved(ids)
    return F.broadcast(ids) if ids.count() <= MOST_BROADCAST else ids


def first_cells(large: DataFrame) -> DataFrame:
    """The members ``key, bucket, n`` of large buckets in blocks: ``key, bucket, i, j``, where ``i`` is ``j``.

    One member of a bucket is in all of its blocks, so that sets like it come
    together however many blocks they are spread over.
    """
    shared = large.groupBy("bucket").agg(F.min_by("key", F.xxhash64("key")).alias("shared"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.array(F.pmod(F.xxhash64("key"), blocks).cast("int"))
    places = F.when(F.col("key") == F.col("shared"), F.sequence(F.lit(0), blocks - 1)).otherwise(own)
    return large.join(shared, "bucket").select("key", "bucket", F.explode(places).alias("i")).withColumn("j", F.col("i"))


def remaining_cells(large: DataFrame, known: DataFrame) -> DataFrame:
    """Which sets of large buckets still have to meet, as cells of two blocks: ``key, bucket, i, j``.

    ``large`` has the members ``key, bucket`` and ``known`` the groups
    ``node, component`` found so far.  Two members of one group need no
    comparison.  So those of a bucket's largest group meet only the others,
    and the others meet all.  A bucket of one group has no cells.
    """
    placed = large.join(known.withColumnRenamed("node", "key"), "key", "left").select(
        "bucket", "key", F.coalesce("component", "key").alias("component")
    )
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("bucket").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.max("n").alias("inside"), F.sum("n").alias("n")
    ).where("n > inside")
    most, rest = F.ceil(F.col("inside") / BLOCK).cast("int"), F.ceil((F.col("n") - F.col("inside")) / BLOCK).cast("int")
    outside = F.col("component") != F.col("main")
    place = F.xxhash64("key")
    # Blocks of the others come first; those of the largest group follow.
    own = F.when(outside, F.pmod(place, rest)).otherwise(rest + F.pmod(place, most)).cast("int")
    last = F.when(outside, rest + most - 1).otherwise(rest - 1)
    return (
        placed.join(main, "bucket").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
        .select("key", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )


def duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of word shingles are alike: ``id, n_shingles, component_id``.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of ``percent`` or more.  ``component_id`` is the
    smallest id reachable over links.  A text with fewer words is one shingle.

    Texts without words have an empty set and link with nothing.  Rows without
    an id link with nothing and get a null component.  Rows that repeat an id
    come back as often.  Sets are told apart by 64-bit hashes.

    Equal sets are compared once, as one.  A small bucket of sets that agree
    in a band gives pairs; a large one is searched as a whole.  One of more
    than ``BLOCK`` sets is cut into blocks that share one set, which joins
    nearly all copies of a text.  Only blocks with sets that are still apart
    are then compared two by two, in separate tasks.  So all groups that a link
    joins are found, but all pairs are never written out.
    """
    small_batches(docs.sparkSession)
    sketches = saved(docs.select(F.col(id).alias("id"), sketcher(words)(F.col(text)).alias("s")).select("id", "s.*"))
    named = sketches.where("id is not null and key is not null")
    sets = named.groupBy("key").agg(F.min("id").alias("id"))
    distinct = named.drop("id").dropDuplicates(["key"])

    members = distinct.select("key", F.explode(band_keys(F.col("registers"))).alias("bucket"))
    counts = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(members.join(counts, "bucket"))

    small = members.where(F.col("n") <= PAIRS).select("bucket", "key")
    pairs = (
        small.select("bucket", F.col("key").alias("a")).join(small.select("bucket", F.col("key").alias("b")), "bucket")
        .where("a < b").select("a", "b").distinct()
    )
    sketch = lambda name: distinct.select(F.col("key").alias(name), F.col("registers").alias(f"r{name}"), F.col("size").alias(f"n{name}"))
    alike = estimated_similarity(F.col("ra"), F.col("rb")) >= percent / 100 - SLACK
    sized = 100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")
    pairs = saved(pairs.join(sketch("a"), "a").join(sketch("b"), "b").where(sized & alike).select("a", "b"))

    large = members.where(F.col("n") > PAIRS)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).unionByName(large.select("key")).distinct()
    read = set_reader(words)
    wanted = sized_for_join(sets.join(wanted, "key", "left_semi").select("id"))
    full = saved(
        docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(wanted, "id", "left_semi")
        .select(read(F.col("text")).alias("s")).select("s.*").dropDuplicates(["key"])
    )
    side = lambda name: full.select(F.col("key").alias(name), F.col("shingles").alias(f"s{name}"))
    shared = F.size(F.array_intersect("sa", "sb"))
    close = 100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)
    links = pairs.join(side("a"), "a").join(side("b"), "b").where(close).select("a", "b")

    def search(group: pa.Table) -> pa.Table:
        found = linked_sets(group["key"].to_numpy(), [s.values.to_numpy() for s in group["shingles"]], percent)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    searched = lambda cells: cells.join(full, "key").groupBy("bucket", "i", "j").applyInArrow(search, "a long, b long")
    links = saved(links.unionByName(searched(first_cells(large))))
    vast = large.where(F.col("n") > BLOCK)
    if not vast.isEmpty():
        links = links.unionByName(searched(remaining_cells(vast, connected_components(links))))

    groups = connected_components(links).withColumnRenamed("node", "key")
    labelled = sets.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    of_set = labelled.join(smallest, "component").select("key", "component_id")
    named = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return sketches.select("id", "key", "size").join(of_set, "key", "left").select(
        F.col("id").alias(id), F.col("size").alias("n_shingles"), named.alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group, and all without an id."""
    groups = duplicate_groups(docs, words, percent, id, text)
    dropped = groups.where(F.col(id) != F.col("component_id")).select(id).distinct()
    dropped = sized_for_join(dropped)
    return docs.join(dropped, id, "left_anti").select(docs.columns)
