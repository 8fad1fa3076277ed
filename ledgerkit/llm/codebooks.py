"""Short codes for vectors by product quantisation with ball k-means.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry of its codebook.  The parts that share an entry form a ball
around it.  An entry can only be nearer to a part than its own if the two
entries are at most twice as far apart as the part is from its own.  So a ball's radius
tells which entries are its neighbours; parts close to the middle keep their
entry without any work, and the others lie in rings that each reach a few more
neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from ledgerkit.llm.lineage import saved
from ledgerkit.llm.near_duplicates import MOST_BROADCAST

#: Steps of a component: the vectors are compared as whole numbers of 1/256.
SCALE = 256
#: Components up to this size keep all distances exact.
LARGEST = float(1 << 20)


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return ((x - y) ** 2).sum(axis=-1)


def nearest_entries(x: np.ndarray, book: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, ties to the lower number, and the squared distance.

    ``own`` is any entry of each row; the nearer it is, the less is compared.
    """
    between = squared(book[:, None], book[None])
    neighbours = np.argsort(between, axis=1, kind="stable")
    between = np.take_along_axis(between, neighbours, axis=1)
    least = squared(x, book[own])
    best, reached = own.copy(), np.zeros(len(x), np.int64)
    order = np.argsort(own, kind="stable")
    entries, first = np.unique(own[order], return_index=True)
    for entry, ball in zip(entries, np.split(order, first[1:])):
        # How many entries, from the nearest on, may be nearer than the own one.
        reached[ball] = np.searchsorted(between[entry], 4 * least[ball], "right")
    rows, step = np.flatnonzero(reached > 1), 0
    while len(rows):
        entry = neighbours[own[rows], step]
        far = squared(x[rows], book[entry])
        nearer = (far < least[rows]) | ((far == least[rows]) & (entry < best[rows]))
        best[rows[nearer]], least[rows[nearer]] = entry[nearer], far[nearer]
        step += 1
        rows = rows[reached[rows] > step]
    return best, least


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """The components in steps of 1/256, rounded down: one row per vector and part."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(x) and np.abs(x).max() > LARGEST:
        raise ValueError(f"vector components are limited to {LARGEST:.0f} in size")
    return np.floor(x * SCALE).astype(np.int64).reshape(len(vectors), parts, -1)


def coded(books: np.ndarray, parts: int) -> Callable:
    """A step over rows with ``vector`` and ``code`` that finds the codes anew and sets ``error``."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = whole_numbers(batch["vector"], parts)
            own = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(len(batch), parts).astype(np.int64)
            found = [nearest_entries(x[:, p], books[p], own[:, p]) for p in range(parts)]
            codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
            columns = {name: batch[name] for name in batch.schema.names}
            columns["code"] = pa.array([c.tobytes() for c in codes], pa.binary())
            columns["error"] = pa.array(np.sum([least for _, least in found], axis=0))
            yield pa.RecordBatch.from_pydict(columns)

    return assign


def means(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's mean, rounded down, of the parts that have it; entries without parts stay.

    Tasks send sums, not vectors: no more numbers than the codebooks hold for each batch.
    """
    parts, entries, width = books.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            if len(batch):
                x = whole_numbers(batch["vector"], parts)
                own = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(len(batch), parts)
                for p in range(parts):
                    np.add.at(sums[p], own[:, p], x[:, p])
                    counts[p] += np.bincount(own[:, p], minlength=entries)
        used = np.flatnonzero(np.repeat(counts.ravel(), width))
        yield pa.record_batch({"at": used, "total": sums.ravel()[used], "n": np.repeat(counts.ravel(), width)[used]})

    new = books.copy().ravel()
    for r in rows.select("vector", "code").mapInArrow(add, "at long, total long, n long").groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        new[r["at"]] = r["total"] // r["n"]
    return new.reshape(books.shape)


def finite(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks: part, entry and component.

    The rows are ``id, label, code, error``: ``code`` has one byte a part, and
    ``error`` is the squared distance between the vector and the entries that
    stand for it, in steps of 1/256 of a component.

    The codebooks start as the parts of the vectors with the ``entries`` smallest ids,
    at most 256, and are improved in ``rounds`` rounds over all vectors.
    With fewer vectors there are fewer entries.

    Vectors that are null or have null or non-finite components are dropped, and
    so are those of another length than most; components above 2**20 in size
    stop the job.  Rows without an id come after all others.  Repeated rows
    count as often as they come.
    """
    v = F.col(vector)
    rows = vectors.where(finite(v) & (F.size(v) > 0)).select(F.col(id).alias("id"), F.col(label).alias("label"), v.alias("vector"))
    size = rows.select(F.mode(F.size("vector"), True)).first()[0]
    if size is None:
        books = np.zeros((parts, 0, 0), np.int64)
        return rows.select("id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), books
    if size % parts:
        raise ValueError(f"vectors of length {size} can't be cut into {parts} equal parts")
    rows = rows.where(F.size("vector") == size)
    first = rows.select("id", "vector").orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).toArrow()
    books = whole_numbers(first["vector"].combine_chunks(), parts).transpose(1, 0, 2)
    rows = rows.withColumn("code", F.lit(bytes(parts))).withColumn("error", F.lit(0).cast("long"))
    schema = StructType(rows.schema.fields[:3]).add("code", BinaryType()).add("error", LongType())
    for _ in range(rounds):
        rows = saved(rows.mapInArrow(coded(books, parts), schema))
        books = means(rows, books)
    return saved(rows.mapInArrow(coded(books, parts), schema).drop("vector")), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over all rows of the same label; null is a label too.

    Sums are joined instead of windows over labels, so a label may hold any share of the rows.
    """
    sums = saved(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    sums = F.broadcast(sums) if sums.count() <= MOST_BROADCAST else sums
    return codes.join(sums, codes["label"].eqNullSafe(sums["_label"])).drop("_label")
