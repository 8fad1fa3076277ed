"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has a bit set where over half the hashes of a text's word
shingles have it.  Texts with few differences have fingerprints that differ
in few bits.

Fingerprints at most ``distance`` bits apart agree in at least two of
``distance + 2`` blocks of bits.  So they are dealt into buckets by each pair of
blocks, and every bucket gets a BK-tree: a node's children stand under their
Hamming distance to it, and a search follows only the edges that the distance
still allows.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.components import connected_components
from ledgerkit.llm.lineage import saved
from ledgerkit.llm.models import small_batches
from ledgerkit.llm.near_duplicates import sized_for_join
from ledgerkit.llm.texts import as_bytes, word_pieces

BITS = 64
#: Shingles hashed before their bits are counted.
COUNTED = 1 << 16
#: Entries of buckets that one task turns into trees, about.
SHARD = 1 << 15
#: Fingerprints of a larger bucket are dealt into blocks of so many, searched two by two.
BLOCK = 1 << 13
#: Steps of a search held in memory at once.
STEPS = 1 << 20

_lower = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes, words: int, seed: int) -> int:
    """The SimHash of a text's shingles, repeats included; zero without words."""
    ones, n, last = np.zeros(BITS, np.int64), 0, []
    for piece in word_pieces(text.translate(_lower)):
        last += piece
        for at in range(0, len(last) - words + 1, COUNTED):
            part = last[at : at + COUNTED + words - 1]
            shingles = map(b" ".join, zip(*[part[j:] for j in range(words)]))
            hashes = np.array([xxhash.xxh64_intdigest(s, seed) for s in shingles], np.uint64)
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            n += len(hashes)
        if len(last) >= words:
            last = last[len(last) - words + 1 :]
    if not n:
        return xxhash.xxh64_intdigest(b" ".join(last), seed) if last else 0
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprinter(words: int, seed: int):
    """A function from a text column to fingerprints, as signed 64-bit numbers."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = [fingerprint(t or b"", words, seed) for t in as_bytes(texts)]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return fingerprints


def bucket_masks(distance: int) -> list[int]:
    """Bits of every two of ``distance + 2`` blocks, as signed 64-bit numbers."""
    cuts = [BITS * i // (distance + 2) for i in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in itertools.pairwise(cuts)]
    return [(a | b) - ((a | b) >> (BITS - 1) << BITS) for a, b in itertools.combinations(blocks, 2)]


class Trees:
    """BK-trees over the buckets of ``prints``, in which no bucket repeats a fingerprint.

    All trees grow a level at a time: of the fingerprints that reach a node
    at the same distance, the first becomes its child and the others go on
    from there.
    """

    def __init__(self, buckets: np.ndarray, prints: np.ndarray):
        self.prints = prints
        _, root, own = np.unique(buckets, return_index=True, return_inverse=True)
        self.root = root[own]
        below = np.flatnonzero(self.root != np.arange(len(prints)))
        at, edges, nodes = self.root[below], [], []
        while len(below):
            edge = at * (BITS + 1) + np.bitwise_count(prints[below] ^ prints[at])
            found, first, own = np.unique(edge, return_index=True, return_inverse=True)
            edges.append(found)
            nodes.append(below[first])
            at = below[first][own]
            below, at = below[at != below], at[at != below]
        edges, nodes = (np.concatenate([np.empty(0, np.int64), *x]) for x in (edges, nodes))
        order = np.argsort(edges)
        #: A child's parent and distance in one number, in ascending order, and the child.
        self.edges, self.nodes = edges[order], nodes[order]

    def near(self, asked: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a fingerprint asked for and another of its bucket within the distance."""
        found, at = [], self.root[asked]
        while len(asked):
            apart = np.bitwise_count(self.prints[asked] ^ self.prints[at]).astype(np.int64)
            hit = (apart <= distance) & (asked != at)
            found.append((asked[hit], at[hit]))
            base = at * (BITS + 1)
            first = np.searchsorted(self.edges, base + np.maximum(apart - distance, 0))
            n = np.searchsorted(self.edges, base + np.minimum(apart + distance, BITS), "right") - first
            asked = np.repeat(asked, n)
            at = self.nodes[np.repeat(first - np.cumsum(n) + n, n) + np.arange(len(asked))]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (asked, at)

    def groups(self, distance: int) -> np.ndarray:
        """For each fingerprint, one that stands for all it is linked to within its bucket."""
        group = np.arange(len(self.prints))
        size = np.bincount(self.root, minlength=len(self.prints))[self.root]
        asked = np.flatnonzero(size > 1)
        # A search can visit its whole tree, so the size of the trees bounds the steps of a part.
        part = np.cumsum(size[asked]) // STEPS
        for own in np.split(asked, np.flatnonzero(np.diff(part)) + 1):
            a, b = self.near(own, distance)
            while True:
                low = np.minimum(group[a], group[b])
                if (group[a] == group[b]).all():
                    break
                np.minimum.at(group, group[a], low)
                np.minimum.at(group, group[b], low)
                while (group != group[group]).any():
                    group = group[group]
        return group


def similar_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that join all fingerprints connected by steps of ``distance`` bits or fewer.

    ``prints`` holds each ``print`` once.  Trees go to the task that searches
    them with the fingerprints of their bucket; they grow with the table, so
    they are never broadcast.  A task returns one link for each fingerprint at
    most, however many are alike.
    """
    buckets = [F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(bucket_masks(distance))]
    entries = prints.select("print", F.explode(F.array(*buckets)).alias("bucket"))
    large = sized_for_join(entries.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1"))
    shards = prints.count() * len(buckets) // SHARD + 1
    own = F.pmod(F.xxhash64("print"), "blocks").cast("int")
    # Of a bucket in blocks, each fingerprint meets every block once: in the cell of its own block and that one.
    cells = (
        entries.join(large, "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("bucket", "print", F.pmod("bucket", F.lit(shards)).alias("shard"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )

    def search(shard: pa.Table) -> pa.Table:
        found = shard["print"].to_numpy()
        group = Trees(shard["bucket"].to_numpy(), found.view(np.uint64)).groups(distance)
        linked = group != np.arange(len(group))
        return pa.table({"a": found[linked], "b": found[group[linked]]})

    return cells.groupBy("shard", "i", "j").applyInArrow(search, "a long, b long")


def hexadecimal(prints: Column) -> Column:
    """A 64-bit number as 16 lower-case digits."""
    return F.lpad(F.lower(F.hex(prints)), 16, "0")


def fingerprint_groups(docs: DataFrame, words: int = 5, distance: int = 3, seed: int = 42, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents with similar fingerprints: ``id, fingerprint, component_id``.

    Shingles are ``words`` words, with A-Z in lower case, joined by spaces; a text
    with fewer words is one shingle.  Documents are linked if their
    fingerprints differ in ``distance`` bits or fewer; ``component_id`` is the
    smallest id reachable over links.

    Texts that are null or have no words get the fingerprint zero and are
    linked like any other.  Rows without an id keep a null component but join
    others as a link.  Rows that repeat an id come back as often.  Equal
    fingerprints are compared once.
    """
    small_batches(docs.sparkSession)
    prints = saved(docs.select(F.col(id).alias("id"), fingerprinter(words, seed)(F.col(text)).alias("print")))
    distinct = saved(prints.groupBy("print").agg(F.min("id").alias("id")))
    groups = connected_components(similar_fingerprints(distinct.select("print"), distance)).withColumnRenamed("node", "print")
    labelled = distinct.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    component = F.when(F.col("id").isNotNull(), F.col("component_id"))
    return prints.join(labelled.join(smallest, "component").select("print", "component_id"), "print").select(
        F.col("id").alias(id), hexadecimal(F.col("print")).alias("fingerprint"), component.alias("component_id")
    )
