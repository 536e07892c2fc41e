"""Nearest neighbours by multiprobe p-stable hashing.

A hash function projects a vector on a random direction and cuts the line into cells; a
bucket is one cell per function.  A neighbour at distance d lies a normal deviation of size
d away on every line, which gives each bucket's chance of holding it.  A query visits its
own and the perturbed buckets around it in the order of that chance, until those left out
hold too little of it.  What several tables find is merged and ranked by exact products.

Rows are indexed in blocks that fit a task, and all queries visit each block.
"""

from __future__ import annotations

from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_AT = np.linspace(-6, 6, 2401)
_BELOW = np.array([(1 + erf(x / 2**0.5)) / 2 for x in _AT])


class Table:
    """Buckets of one hash table over the rows of a block."""

    def __init__(self, rows: np.ndarray, functions: int, width: float, rng: np.random.Generator):
        self.lines = rng.standard_normal((rows.shape[1], functions))
        at = rows @ self.lines
        self.cell = max(width * at.std(), 1e-12)
        self.shift = rng.uniform(0, self.cell, functions)
        codes = np.floor((at + self.shift) / self.cell).astype(np.int64)
        self.codes, bucket = np.unique(codes, axis=0, return_inverse=True)
        order = np.argsort(bucket.ravel(), kind="stable")
        self.members = np.split(order, np.cumsum(np.bincount(bucket.ravel()))[:-1])

    def chances(self, queries: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Queries x buckets: the chance that a neighbour at that distance lies there."""
        at = queries @ self.lines + self.shift
        chance = np.ones((len(queries), len(self.codes)))
        for j in range(at.shape[1]):
            cells, where = np.unique(self.codes[:, j], return_inverse=True)
            edges = (np.append(cells, cells + 1) * self.cell - at[:, [j]]) / distance[:, None]
            below = np.interp(edges, _AT, _BELOW)
            chance *= (below[:, len(cells) :] - below[:, : len(cells)])[:, where]
        return chance


def probed(chances: np.ndarray, miss: float) -> np.ndarray:
    """Buckets to visit: the likeliest first, until the others hold at most a share ``miss``.

    The share is one of all buckets that have rows, as a neighbour must lie in one of them.
    """
    order = np.argsort(chances, axis=1)
    held = np.cumsum(np.take_along_axis(chances, order, axis=1), axis=1)
    left = held > miss * held[:, -1:]
    visit = np.zeros(chances.shape, bool)
    np.put_along_axis(visit, order, left, axis=1)
    visit[np.arange(len(visit)), order[:, -1]] = True
    return visit


def search_block(
    ids: np.ndarray,
    rows: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    longest: float,
    tables: int = 2,
    functions: int = 4,
    width: float = 1.2,
    miss: float = 0.1,
    seed: int = 3,
) -> list[tuple[int, int, int, float]]:
    """``(query id, its place, id, inner product)`` of each query's ``k`` best rows found in a block.

    One more coordinate gives all rows the length ``longest``; then the largest product is
    the smallest distance.
    """
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    rest = np.sqrt(np.maximum(longest**2 - (rows**2).sum(axis=1), 0))
    rng = np.random.default_rng(seed)
    index = [Table(np.column_stack([rows, rest]), functions, width, rng) for _ in range(tables)]
    found = []
    for at in range(0, len(queries), 256):
        names, some = query_ids[at : at + 256], queries[at : at + 256]
        long = np.column_stack([some, np.zeros(len(some))])
        size = (some**2).sum(axis=1) + longest**2
        scores = np.full((len(some), len(ids)), -np.inf)
        done = [np.zeros((len(some), len(t.codes)), bool) for t in index]

        def visit(distance: np.ndarray, miss: float) -> np.ndarray:
            """Score the rows of all buckets to probe; return the distance of the k-th best."""
            for table, before in zip(index, done):
                new = probed(table.chances(long, distance), miss) & ~before
                before |= new
                for b in np.flatnonzero(new.any(axis=0)):
                    who, held = np.flatnonzero(new[:, b]), table.members[b]
                    scores[np.ix_(who, held)] = some[who] @ rows[held].T
            scores[names[:, None] == ids[None, :]] = -np.inf
            kth = min(k, len(ids)) - 1
            best = -np.partition(-scores, kth, axis=1)[:, kth]
            # Too few rows seen yet: no row is farther than the opposite vector.
            best = np.maximum(best, -np.sqrt((some**2).sum(axis=1)) * longest)
            return np.sqrt(np.maximum(size - 2 * best, 1e-12))

        # A first look bounds the distance that the neighbours can have.
        near = visit(np.sqrt(size), 0.6)
        visit(near, miss)
        # A query that has found too few gets every row there is.
        few = np.flatnonzero((scores > -np.inf).sum(axis=1) < k)
        scores[few] = some[few] @ rows.T
        scores[names[:, None] == ids[None, :]] = -np.inf
        for place, (name, row) in enumerate(zip(names.tolist(), scores), at):
            seen = np.flatnonzero(row > -np.inf)
            if len(seen) > k:
                seen = seen[row[seen] >= np.partition(row[seen], -k)[-k]]
            top = seen[np.argsort(-row[seen], kind="stable")][:k]
            found += [(name, place, i, s) for i, s in zip(ids[top].tolist(), row[top].tolist())]
    return found


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = 20_000,
    block_queries: int = 2_000,
    **probing,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` rows of largest inner product.

    Both tables hold a whole-number id and an array of numbers, all of one length.  Vectors
    that are null, zero, or hold a null or non-finite number take no part, nor do null ids.
    Rows with the query's own id are not its neighbours.  Ties go to the smaller id.  A
    query with fewer than ``k`` candidates gets them all.  Repeated query rows
    count once; an id that asks with several different vectors gets a ranking for each.
    """

    def usable(df: DataFrame) -> DataFrame:
        values = F.col(vector).cast("array<double>")
        fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
        rows = df.select(F.col(id_column).cast("long").alias("id"), values.alias("v")).dropna()
        return rows.where(F.forall("v", fine) & F.exists("v", lambda x: x != 0))

    rows, asked = usable(vectors), usable(queries).dropDuplicates(["id", "v"])
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    count, longest = rows.agg(F.count("*"), F.max(length)).first()
    blocks, parts = max(1, -(-count // block_rows)), max(1, -(-asked.count() // block_queries))
    # Dealt out by row number: repeated rows spread as any others.
    deal = lambda n: (F.monotonically_increasing_id() % n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("block", deal(blocks)).withColumn("part", every(parts))
    right = asked.withColumn("asking", F.xxhash64("v")).withColumn("part", deal(parts)).withColumn("block", every(blocks))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, values = table.column("id").to_numpy(), table.column("v").combine_chunks()
        return ids, values.flatten().to_numpy().reshape(len(ids), -1)

    def search(held: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if held.num_rows and wanted.num_rows:
            asking = wanted.column("asking").to_pylist()
            found = search_block(*matrix(held), *matrix(wanted), k, longest, **probing)
            found = [(name, asking[at], i, s) for name, at, i, s in found]
        columns = zip(*found) if found else ([], [], [], [])
        types = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
        names = ["query_id", "asking", "vec_id", "score"]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    keys = ["block", "part"]
    schema = "query_id long, asking long, vec_id long, score double"
    merged = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(search, schema)
    order = Window.partitionBy("query_id", "asking").orderBy(F.desc("score"), "vec_id")
    ranked = merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
