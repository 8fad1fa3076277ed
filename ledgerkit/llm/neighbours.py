"""Approximate nearest neighbours by inner product with multiprobe hashing.

Each table hashes a vector to a cell: Gaussian projections, cut into slots of
fixed width (a 2-stable hash).  A query also visits the cells around its own,
in the order of their estimated chance to hold a near vector, until the
chances add up to a level.  Exact neighbours of a small sample of queries set
that level.  All vectors met in the visited cells are compared exactly.

The sample also tells how near the last of a query's neighbours usually is.
Cells return only vectors that near, so what a query gets back does not grow
with the number of cells; the few queries that need more search once again.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.lineage import saved

#: Vectors of a cell, and queries that visit it, compared in one task.
BLOCK = 4096
#: Cells that a query can visit in one table.
MOST_PROBES = 2048
STEPS = np.arange(-4, 5)
#: Share of the queries that may have to search again, for vectors further away.
AGAIN = 0.05
_grid = np.linspace(-8, 8, 16001)
_normal = np.array([0.5 * math.erfc(-x / math.sqrt(2)) for x in _grid])


@dataclass(frozen=True)
class Hashing:
    """Projections and offsets by table, slot width, and how far near vectors lie.

    Vectors are divided by ``longest`` and get one more coordinate that makes
    their length 1; queries are scaled to length 1.  Their distance then falls
    as the inner product grows.
    """

    projections: np.ndarray
    offsets: np.ndarray
    longest: float
    width: float = 2.0
    reach: float = 1.0
    level: float = 1.0
    #: Least inner product with a query of length 1 that cells return at first.
    cut: float = -math.inf

    def places(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Positions in units of slots: one row per table, vector and projection."""
        if query:
            x = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            x = np.hstack([x, np.zeros((len(x), 1))])
        else:
            x = vectors / self.longest
            x = np.hstack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))[:, None]])
        return np.einsum("nd,tdk->tnk", x, self.projections) / self.width + self.offsets[:, None]

    def cells(self, slots: np.ndarray, table: int) -> np.ndarray:
        """One number for each row of slots of a table."""
        cell = np.full(slots.shape[:-1], table + 1, np.int64)
        for i in range(slots.shape[-1]):
            cell = (cell ^ slots[..., i].astype(np.int64)) * np.int64(-7046029254386353131)
            cell ^= (cell >> np.int64(29)) & np.int64((1 << 35) - 1)
        return cell

    def probes(self, vectors: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
        """Cells in order of their chance to hold a near vector, and the chances so far.

        The chance is that of a vector at distance ``reach``.  Slots are added
        one projection at a time; only the likeliest beginnings can lead to
        the likeliest cells.
        """
        at = self.places(vectors, query=True)[table]
        slots, chance = np.zeros((len(at), 1, 0)), np.ones((len(at), 1))
        for i in range(at.shape[1]):
            own = np.floor(at[:, i : i + 1]) + STEPS
            spread = self.width / self.reach
            p = np.interp((own + 1 - at[:, i : i + 1]) * spread, _grid, _normal) - np.interp((own - at[:, i : i + 1]) * spread, _grid, _normal)
            every = (chance[:, :, None] * p[:, None, :]).reshape(len(at), -1)
            order = np.argsort(-every, axis=1, kind="stable")[:, :MOST_PROBES]
            chance = np.take_along_axis(every, order, 1)
            before = np.take_along_axis(slots, (order // len(STEPS))[:, :, None], 1)
            slots = np.concatenate([before, np.take_along_axis(own, order % len(STEPS), 1)[:, :, None]], axis=2)
        return self.cells(slots, table), np.cumsum(chance, axis=1)


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor zero and has only finite components."""
    v = F.col(vector)
    good = F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(v.isNotNull() & good & F.exists(v, lambda x: x != 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best(queries: pa.Table, points: pa.Table, k: int, cut: float = -math.inf) -> pa.Table:
    """The ``k`` points with the largest inner product for each query, ties to smaller ids.

    Points under ``cut`` times the query's length are left out.

    Products come from one matrix product first; those near the best are then
    added up term by term, so equal vectors get equal scores everywhere.
    """
    ids, p = points["id"].to_numpy(), _matrix(points["vector"])
    asked, q = queries["id"].to_numpy(), _matrix(queries["vector"])
    own, found, scores = [], [], []
    for at in range(0, len(q), 256):
        rough = q[at : at + 256] @ p.T
        rough[asked[at : at + 256, None] == ids[None]] = -np.inf
        least = np.partition(rough, -min(k, len(p)), axis=1)[:, -min(k, len(p))]
        least = np.maximum(least, cut * np.linalg.norm(q[at : at + 256], axis=1))
        for i, row in enumerate(rough):
            near = np.flatnonzero((row >= least[i] - 1e-9 * (1 + abs(least[i]))) & (row > -np.inf)) if least[i] > -np.inf else np.flatnonzero(row > -np.inf)
            exact = (p[near] * q[at + i]).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            own.append(np.full(len(order), asked[at + i]))
            found.append(ids[near][order])
            scores.append(exact[order])
    join = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts]).astype(kind)
    return pa.table({"query_id": join(own, np.int64), "vec_id": join(found, np.int64), "score": join(scores, np.float64)})


FOUND = "query_id long, vec_id long, score double"


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def fit_hashing(points: DataFrame, queries: DataFrame, k: int, tables: int = 2, sample: int = 200, recall: float = 0.97, seed: int = 5) -> Hashing:
    """Choose the projections for the number of vectors, and the level of the search.

    The exact ``k`` neighbours of at most ``sample`` queries, found among all
    vectors, set the level at which a share ``recall`` of them is met.
    """
    n, longest, size = points.select(F.count("*"), F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))), F.max(F.size("vector"))).first()
    rng = np.random.default_rng(seed)
    most = max(1, math.ceil(math.log(max(2, n / 2000)) / math.log(3)))
    hashing = Hashing(rng.normal(size=(tables, size + 1, most)), rng.uniform(size=(tables, most)), longest)
    asked = queries.orderBy(F.xxhash64("id"), "id").limit(sample).toArrow()

    def compare(batches):
        for batch in batches:
            if len(batch):
                yield from best(asked, pa.Table.from_batches([batch]), k).to_batches()

    near = _top(points.mapInArrow(compare, FOUND), k)
    near = near.join(points.withColumnRenamed("id", "vec_id"), "vec_id").select("query_id", "score", "rank", "vector").toArrow()
    if not len(near):
        return hashing
    place = {x: i for i, x in enumerate(asked["id"].to_pylist())}
    of = np.array([place[x] for x in near["query_id"].to_pylist()])
    q, p = _matrix(asked["vector"]), _matrix(near["vector"])
    lengths = np.linalg.norm(q[of], axis=1)
    cosine = (q[of] * p).sum(1) / lengths / longest
    last = near["rank"].to_numpy() == k
    cut = float(np.quantile((near["score"].to_numpy() / lengths)[last], AGAIN)) if last.any() else -math.inf
    hashing = replace(hashing, reach=float(np.sqrt(2 - 2 * np.clip(np.median(cosine), -1, 0.999))), cut=cut)
    # With fewer projections cells are larger, until the cells that can be visited hold enough neighbours.
    for projections in range(most, 0, -1):
        hashing = replace(hashing, projections=hashing.projections[:, :, :projections], offsets=hashing.offsets[:, :projections])
        needed = np.full(len(p), np.inf)
        slots = np.floor(hashing.places(p, query=False))
        for t in range(tables):
            visited, chance = hashing.probes(q, t)
            hit = visited[of] == hashing.cells(slots[t], t)[:, None]
            needed = np.minimum(needed, np.where(hit.any(1), chance[of, hit.argmax(1)], np.inf))
        level = float(np.quantile(needed, recall, method="higher"))
        if level < np.inf:
            break
    return replace(hashing, level=min(level, 1.0))


def nearest(vectors: DataFrame, queries: DataFrame, id: str, vector: str, k: int = 20, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id, rank, vec_id, score``.

    ``queries`` has the same columns as ``vectors``; a query's own id is no
    candidate for it.  ``score`` is the inner product in double precision;
    ties go to the smaller id.  Null and zero vectors, those with null or
    non-finite components or of another length than most, and rows without an
    id take no part.  Rows that repeat an id count once, with the smallest of their vectors.  Cells of any size are split
    into blocks that are compared in separate tasks.
    """
    plain = lambda df: usable(df, vector).where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).groupBy("id").agg(F.min("vector").alias("vector"))
    points, asked = plain(vectors), plain(queries)
    size = points.select(F.mode(F.size("vector"), True)).first()[0]
    if size is None:
        return points.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    points, asked = saved(points.where(F.size("vector") == size)), asked.where(F.size("vector") == size)
    hashing = fit_hashing(points, asked, k, recall=recall)

    @F.arrow_udf("array<long>")
    def kept_in(column: pa.Array) -> pa.Array:
        slots = np.floor(hashing.places(_matrix(column), query=False))
        return pa.array(list(np.stack([hashing.cells(s, t) for t, s in enumerate(slots)], axis=1)), pa.list_(pa.int64()))

    @F.arrow_udf("array<long>")
    def visited(column: pa.Array) -> pa.Array:
        """The cells to visit; none if even the most cells don't reach the level."""
        rows: list[list[np.ndarray]] = [[] for _ in range(len(column))]
        enough = np.ones(len(column), bool)
        for at in range(0, len(column), 128):
            for t in range(len(hashing.projections)):
                cells, chance = hashing.probes(_matrix(column.slice(at, 128)), t)
                enough[at : at + 128] &= chance[:, -1] >= hashing.level
                stop = (chance < hashing.level).sum(axis=1) + 1
                for i, n in enumerate(stop):
                    rows[at + i].append(cells[i, :n])
        return pa.array([np.concatenate(r) if e else np.empty(0, np.int64) for r, e in zip(rows, enough)], pa.list_(pa.int64()))

    index = saved(points.withColumn("cell", F.explode(kept_in("vector"))))
    probes = saved(asked.withColumn("cell", F.explode(F.array_distinct(visited("vector")))))
    # A query that met too few near vectors takes all in its cells; one that still has too few is compared with every vector.
    enough = F.least(F.lit(k), F.lit(points.count() - 1))
    results = []
    for cut in (hashing.cut, -math.inf):
        found = saved(_top(_compare(index, probes, k, cut), k))
        met = saved(found.groupBy("query_id").count().where(F.col("count") >= enough).select(F.col("query_id").alias("id")))
        results.append(found.join(met.withColumnRenamed("id", "query_id"), "query_id", "left_semi"))
        asked, probes = asked.join(met, "id", "left_anti"), probes.join(met, "id", "left_anti")
    results.append(_top(_compare(points.withColumn("cell", F.lit(0)), asked.withColumn("cell", F.lit(0)), k), k))
    return reduce(DataFrame.unionByName, results).select("query_id", "rank", "vec_id", "score")


def _compare(index: DataFrame, probes: DataFrame, k: int, cut: float = -math.inf) -> DataFrame:
    """The best of every cell for each query that visits it, but for those under ``cut``."""
    sizes = lambda df, name: df.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    blocks = sizes(index, "p").join(sizes(probes, "q"), "cell")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    points = index.join(blocks, "cell").withColumn("p", F.pmod(F.xxhash64("id"), "p").cast("int")).withColumn("q", every("q"))
    asked = probes.join(blocks, "cell").withColumn("q", F.pmod(F.xxhash64("id"), "q").cast("int")).withColumn("p", every("p"))
    compare = lambda queries, near: best(queries, near, k, cut) if len(queries) and len(near) else pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    keys = ["cell", "p", "q"]
    return asked.groupBy(keys).cogroup(points.groupBy(keys)).applyInArrow(compare, FOUND)
