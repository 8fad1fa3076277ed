"""What each filter of a corpus removes, in every order in which the filters can run.

Whether a document fails a filter doesn't depend on the other filters, so one
pass gives every document a mask of its failures.  The masks are counted, and
the counts tell what each order of the filters would remove at each step.

The last filter drops texts that another document already has.  Texts are
dealt into ranges by their beginnings, and each range is kept in a radix trie:
equal texts end at the same place, which holds the smallest id.
"""

from __future__ import annotations

import itertools
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from os.path import commonprefix

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.lineage import saved
from ledgerkit.llm.models import small_batches
from ledgerkit.llm.near_duplicates import MOST_BROADCAST
from ledgerkit.llm.texts import as_bytes, word_pieces

FILTERS = "ABCDE"
DUPLICATE = 1 << FILTERS.index("E")
#: Bytes of text in a range, about, and in a trie before the shuffle at most (or one text).
RANGE = 16 << 20
#: Texts whose beginnings set the borders of the ranges, about, and characters read of each.
SAMPLE, BEGINNING = 20_000, 200
#: Borders at most.  Of a larger corpus, ranges are divided further by a hash of the text.
MOST_BORDERS = 4_000

_capitals = bytes(range(65, 91))
_continued = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Limits:
    """When a text fails: too few words, few different words, many capitals, or a symbol."""

    words: int = 100
    different_percent: int = 80
    capitals_percent: int = 10
    symbols: bytes = b"#$%&*|"

    def failures(self, text: bytes) -> int:
        """The filters that a text fails, but for the last: one bit each, the first filter lowest."""
        n, different = 0, set()
        for words in word_pieces(text):
            n += len(words)
            different.update(words)
        capitals = len(text) - len(text.translate(None, _capitals))
        failed = (
            n < self.words,
            100 * len(different) < self.different_percent * n,
            100 * capitals > self.capitals_percent * len(text.translate(None, _continued)),
            len(text.translate(None, self.symbols)) < len(text),
        )
        return sum(f << i for i, f in enumerate(failed))


class Node:
    """A place in a trie: the text that leads to it, what ends here, and what goes on."""

    __slots__ = ("label", "held", "next")

    def __init__(self, label: bytes, held=None):
        self.label, self.held, self.next = label, held, {}


def common_length(a: bytes, b: bytes, at: int) -> int:
    """How many bytes at the start of ``a`` stand in ``b`` from ``at`` on."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if b.startswith(a[:middle], at) else (low, middle - 1)
    return low


class Trie:
    """A compressed trie of texts."""

    def __init__(self):
        self.root = Node(b"")

    def place(self, text: bytes) -> Node:
        """The node at which a text ends, made if there is none."""
        node, at = self.root, 0
        while at < len(text):
            after = node.next.get(text[at])
            if after is None:
                after = node.next[text[at]] = Node(text[at:])
            elif not text.startswith(after.label, at):
                # The text leaves the label half-way: a new node takes its first part.
                n = common_length(after.label, text, at)
                upper = node.next[text[at]] = Node(after.label[:n])
                after.label = after.label[n:]
                upper.next[after.label[0]] = after
                after = upper
            node, at = after, at + len(after.label)
        return node

    def ends(self) -> Iterator[tuple[bytes, Node]]:
        """The texts in the trie and the nodes at which they end."""
        waiting = [(b"", self.root)]
        while waiting:
            before, node = waiting.pop()
            text = before + node.label
            if node.held is not None:
                yield text, node
            waiting.extend((text, n) for n in node.next.values())


ROW = "id long, part string, mask int, n long"


def _batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[] for _ in schema]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


class Duplicates:
    """Rows ``id, part, mask, n`` by text; all but those with a text's smallest id are flagged."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.trie, self.bytes = Trie(), 0

    def add(self, text: bytes, id: int, part: str, mask: int, n: int) -> list[tuple]:
        """Hold a row at the end of its text; returns the rows that are duplicates by now."""
        node = self.trie.place(text)
        if node.held is None:
            node.held = (id, mask, {part: n})
            self.bytes += len(text)
            return []
        least, _, parts = node.held
        if id > least:
            return [(id, part, mask | DUPLICATE, n)]
        if id == least:
            parts[part] = parts.get(part, 0) + n
            return []
        node.held = (id, mask, {part: n})
        return [(least, p, mask | DUPLICATE, n) for p, n in parts.items()]

    def firsts(self) -> Iterator[tuple]:
        """The rows that are no duplicates, with their text."""
        for text, node in self.trie.ends():
            id, mask, parts = node.held
            for part, n in parts.items():
                yield id, part, mask, n, text


@dataclass(frozen=True)
class Ranges:
    """Borders between texts, and in how many parts a hash divides each range."""

    borders: list[bytes]
    parts: list[int]

    def number(self, text: bytes) -> int:
        i = bisect_right(self.borders, text)
        return sum(self.parts[:i]) + (xxhash.xxh64_intdigest(text) % self.parts[i] if self.parts[i] > 1 else 0)


def text_ranges(docs: DataFrame) -> Ranges:
    """Ranges of about ``RANGE`` bytes, from the beginnings of a bounded sample of texts.

    A border is the shortest beginning that tells two neighbouring texts of
    the sample apart.  Texts with the same first characters can't be told
    apart, so a range of many such texts is divided by a hash instead.
    The sample decides where a text is compared, not what is found.
    """
    share = min(1.0, SAMPLE / max(1, docs.count()))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.left(text, F.lit(BEGINNING)).cast("binary").alias("begins"), F.octet_length(text).alias("size")).sample(share, seed=7)
    found = sorted((bytes(r.begins), r.size / share) for r in rows.toLocalIterator())
    target = max(RANGE, sum(size for _, size in found) / MOST_BORDERS)
    borders, sizes, before = [], [0.0], b""
    for begins, size in found:
        if sizes[-1] + size > target and sizes[-1] and begins > before:
            borders.append(begins[: len(commonprefix([before, begins])) + 1])
            sizes.append(0.0)
        sizes[-1] += size
        before = begins
    return Ranges(borders, [max(1, math.ceil(size / RANGE / 2)) for size in sizes])


def failure_masks(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Which filters every document fails: ``id, part, mask, n``, ``n`` equal rows in one.

    ``docs`` has ``id``, ``part`` and ``text``.  Each task first holds its own
    texts in tries of bounded size, so a text with very many copies is
    shuffled once for each of these and not for each copy.
    """
    ranges = text_ranges(docs)
    total = sum(ranges.parts)
    kinds = [("id", pa.int64()), ("part", pa.string()), ("mask", pa.int32()), ("n", pa.int64())]
    row, open_row = pa.schema(kinds), pa.schema([*kinds, ("text", pa.large_binary()), ("range", pa.int32())])

    def own_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Duplicates()

        def left() -> Iterator[pa.RecordBatch]:
            rows = ((*r, ranges.number(r[-1])) for r in seen.firsts())
            while some := list(itertools.islice(rows, 1000)):
                yield _batch(some, open_row)
            seen.clear()

        for batch in batches:
            done = []
            for id, part, text in zip(batch["id"].to_pylist(), batch["part"].to_pylist(), as_bytes(batch["text"])):
                mask = limits.failures(text or b"")
                if id is None:
                    done.append((id, part, mask, 1))
                else:
                    done += seen.add(text or b"", id, part, mask, 1)
                if seen.bytes > RANGE:
                    yield from left()
            yield _batch(((*r, None, (r[0] or 0) % total) for r in done), open_row)
        yield from left()

    def all_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows come in order of their range, so one range is held at a time."""
        seen, at = Duplicates(), None

        def left() -> Iterator[pa.RecordBatch]:
            rows = (r[:-1] for r in seen.firsts())
            while some := list(itertools.islice(rows, 10_000)):
                yield _batch(some, row)
            seen.clear()

        for batch in batches:
            done = []
            for range, text, *r in zip(*[batch[c].to_pylist() for c in ("range", "text", "id", "part", "mask", "n")]):
                if range != at:
                    yield from left()
                    at = range
                done += [tuple(r)] if text is None else seen.add(text, *r)
            yield _batch(done, row)
        yield from left()

    local = docs.select("id", "part", "text").mapInArrow(own_texts, f"{ROW}, text binary, range int")
    return local.repartition("range").sortWithinPartitions("range").mapInArrow(all_texts, ROW)


def audit_filters(docs: DataFrame, labels: DataFrame, limits: Limits = Limits(), id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """What each filter removes at each step of every order of the filters, by ``part``.

    Returns ``part, filter_order, step`` and, of the documents of the part,
    how many are ``kept`` after the step, ``removed`` by it, ``redundant`` (they
    fail its filter but are gone already), ``unique_fails`` (they fail no other
    filter), ``good_lost`` and ``toxic_lost`` (removed here, with ``quality`` or
    ``toxic`` 1 in ``labels``), and ``shapley``: what its filter removes, summed
    over all orders.

    Filters A to D are those of ``Limits``; E fails a text that a smaller id
    also has.  A null text is empty, a null part is "".  Rows without an id are
    counted, but are no one's duplicate.  Rows that repeat an id and its text
    are no duplicates of each other.  A document with several labels counts as
    good or toxic if one of them says so.  An empty table gives no rows.
    """
    small_batches(docs.sparkSession)
    named = docs.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))
    masks = failure_masks(named, limits)
    marks = saved(
        labels.where(F.col(id).isNotNull() & ((F.col("quality") == 1) | (F.col("toxic") == 1))).groupBy(F.col(id).cast("long").alias("id"))
        .agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    )
    marked = masks.join(F.broadcast(marks) if marks.count() <= MOST_BROADCAST else marks, "id", "left")
    counts = marked.groupBy("part", "mask").agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(F.col("good"), F.col("n"))), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.when(F.col("toxic"), F.col("n"))), F.lit(0)).alias("toxic"),
    )
    # Every order and step, with the filters before the step and its own as masks.
    bit = lambda c: 1 << FILTERS.index(c)
    steps = [("".join(o), i + 1, sum(map(bit, o[:i])), bit(o[i])) for o in itertools.permutations(FILTERS) for i in range(len(o))]
    fields = ("filter_order", "step", "before", "own")
    every = F.inline(F.array(*[F.struct(*[F.lit(x).alias(f) for f, x in zip(fields, s)]) for s in steps]))

    before, own, n = F.col("mask").bitwiseAND(F.col("before")), F.col("mask").bitwiseAND(F.col("own")), F.col("n")
    total = lambda which, what: F.coalesce(F.sum(F.when(which, what)), F.lit(0)).cast("long")
    removed = (before == 0) & (own != 0)
    # A document is removed by the first filter that it fails: by each of them in as many orders.
    orders = F.lit(math.factorial(len(FILTERS))) / F.bit_count("mask")
    return saved(counts).select("*", every).groupBy("part", "filter_order", "step").agg(
        total((before == 0) & (own == 0), n).alias("kept"),
        total(removed, n).alias("removed"),
        total((before != 0) & (own != 0), n).alias("redundant"),
        total(F.col("mask") == F.col("own"), n).alias("unique_fails"),
        total(removed, F.col("good")).alias("good_lost"),
        total(removed, F.col("toxic")).alias("toxic_lost"),
        total(own != 0, n * orders.cast("long")).alias("shapley"),
    )
