"""Hard negatives: rows of another label that score just below an anchor's positives.

The anchors of a task are joined by a shortest spanning tree.  Once a row's score at one anchor
is known, its score at the next anchor of the tree differs by at most the length of the edge
between them times the row's norm.  So every row keeps a lower and an upper bound while the tree
is walked, and an anchor's exact products are worked out only for rows whose bounds reach
into the window of scores that it asks for.

All anchors visit all rows, in blocks of both.  The first walk finds each anchor's positives,
the second its negatives below each of them; what the blocks find is merged by rank.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def spanning_tree(points: np.ndarray) -> tuple[list[list[int]], np.ndarray]:
    """The children of each point in the shortest tree from point 0, the largest branch first,
    and each point's distance from its parent."""
    n = len(points)
    squares = (points**2).sum(axis=1)
    near, parent, order, outside = np.full(n, np.inf), np.zeros(n, np.int64), [0], np.ones(n, bool)
    for _ in range(n - 1):
        last = order[-1]
        outside[last] = False
        distance = np.maximum(squares + squares[last] - 2 * (points @ points[last]), 0)
        closer = outside & (distance < near)
        near[closer], parent[closer] = distance[closer], last
        order.append(int(np.argmin(np.where(outside, near, np.inf))))
    size, children = np.ones(n, np.int64), [[] for _ in range(n)]
    for i in reversed(order[1:]):
        size[parent[i]] += size[i]
        children[parent[i]].append(i)
    near[0] = 0
    return [sorted(some, key=lambda i: -size[i]) for some in children], np.linalg.norm(points - points[parent], axis=1)


def walk(
    rows: np.ndarray, anchors: np.ndarray, overlapping: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(anchor, places of rows, their scores)`` for the rows that ``overlapping`` picks.

    It is given the anchor's number and each row's lower and upper bound.
    """
    children, edges = spanning_tree(anchors)
    norms = np.linalg.norm(rows, axis=1)
    rounding = 1e-12 * np.linalg.norm(anchors, axis=1).max()
    unknown = np.full(len(rows), np.inf)
    # The largest branch is walked last, so few anchors' bounds are held at a time.
    waiting = [(0, -unknown, unknown)]
    while waiting:
        anchor, low, high = waiting.pop()
        reach = (edges[anchor] * (1 + 1e-9) + rounding) * norms
        low, high = low - reach, high + reach
        at = np.flatnonzero(overlapping(anchor, low, high))
        few = 2 * len(at) < len(rows)
        scores = rows[at] @ anchors[anchor] if few else (rows @ anchors[anchor])[at]
        low[at] = high[at] = scores
        yield anchor, at, scores
        waiting += [(child, low, high) for child in children[anchor]]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        at = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return at[np.lexsort([ids[at], -scores[at]])][:k]
    return np.lexsort([ids, -scores])


def positives_in(ids, labels, rows, anchor_ids, anchor_labels, anchors, k: int) -> list[tuple[int, int, float]]:
    """``(anchor, row id, score)``: the best ``k`` rows of each anchor's label in a block."""

    def overlapping(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        same = (labels == anchor_labels[anchor]) & (ids != anchor_ids[anchor])
        # The k-th best score is at least the k-th best lower bound.
        known = low[same]
        least = np.partition(known, -k)[-k] if len(known) > k else -np.inf
        return same & (high >= least)

    found = []
    for anchor, at, scores in walk(rows, anchors, overlapping):
        top = _best(ids[at], scores, k)
        found += zip([anchor] * len(top), ids[at[top]].tolist(), scores[top].tolist())
    return found


def negatives_in(
    ids, labels, rows, anchor_ids, anchor_labels, anchors, tops: list[list[float]], k: int, percent: float
) -> list[tuple[int, int, int, float]]:
    """``(anchor, number of its positive, row id, score)``: the best ``k`` rows of another label in a
    block that score between ``percent`` of the positive's score and that score."""

    def overlapping(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        other = (labels != anchor_labels[anchor]) & (ids != anchor_ids[anchor])
        inside = np.zeros(len(ids), bool)
        for top in tops[anchor]:
            inside |= (100 * high >= percent * top) & (low <= top)
        return other & inside

    found = []
    for anchor, at, scores in walk(rows, anchors, overlapping):
        for number, top in enumerate(tops[anchor]):
            fits = at_fit = np.flatnonzero((percent * top <= 100 * scores) & (scores <= top))
            best = at_fit[_best(ids[at[fits]], scores[fits], k)]
            found += zip([anchor] * len(best), [number] * len(best), ids[at[best]].tolist(), scores[best].tolist())
    return found


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    percent: float = 80,
    id_column: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    block_rows: int = 20_000,
    block_anchors: int = 2_000,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both tables hold a whole-number id and label and an array of numbers, all of one length.
    Scores are inner products; higher ones come first, ties by smaller id.  Each anchor has its
    best ``positives`` rows of the same label, and for each of these the best ``negatives`` rows of
    another label with ``percent * positive_score <= 100 * negative_score <= 100 * positive_score``.
    Where there are fewer, all are returned; a positive without any has no row.

    Rows with a null id, label or vector, or any null or non-finite number, take no part.  Rows
    with an anchor's own id are not its partners.  A repeated row counts as often as it comes, but
    asks once; an id that asks with several labels or vectors gets a result for each.
    """

    def usable(df: DataFrame) -> DataFrame:
        fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
        values = F.col(vector).cast("array<double>").alias("v")
        rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(label).cast("long").alias("label"), values)
        return rows.dropna().where(F.forall("v", fine))

    rows, asked = usable(vectors), usable(anchors).distinct().withColumn("asking", F.xxhash64("label", "v"))
    blocks, parts = max(1, -(-rows.count() // block_rows)), max(1, -(-asked.count() // block_anchors))
    # Dealt out by row number: repeated rows spread as any others.
    deal = lambda n: (F.monotonically_increasing_id() % n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys, who = ["block", "part"], ["anchor_id", "asking"]
    left = rows.withColumn("block", deal(blocks)).withColumn("part", every(parts)).groupBy(keys)

    def visit(asking: DataFrame, search: Callable, names: list[str], types: list[pa.DataType], schema: str) -> DataFrame:
        def run(held: pa.Table, wanted: pa.Table) -> pa.Table:
            found = search(held, wanted) if held.num_rows and wanted.num_rows else []
            at, *rest = zip(*found) if found else [()] * (len(names) + 1)
            asked_by = wanted.select(["id", "asking"]).take(pa.array(at, pa.int64()))
            return pa.table([*asked_by.columns, *map(pa.array, rest, types)], names=[*who, *names])

        placed = asking.withColumn("part", deal(parts)).withColumn("block", every(blocks))
        return left.cogroup(placed.groupBy(keys)).applyInArrow(run, f"anchor_id long, asking long, {schema}")

    def ranked(found: DataFrame, within: list[str], k: int) -> DataFrame:
        order = Window.partitionBy(*within).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = visit(
        asked,
        lambda held, wanted: positives_in(*_arrays(held), *_arrays(wanted), positives),
        ["id", "score"],
        [pa.int64(), pa.float64()],
        "id long, score double",
    )
    tops = ranked(near, who, positives).groupBy(*who).agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("tops"))
    tops = tops.checkpoint()
    with_tops = asked.join(tops.withColumnRenamed("anchor_id", "id"), ["id", "asking"])
    below = visit(
        with_tops.withColumn("tops", F.col("tops.score")),
        lambda held, wanted: negatives_in(
            *_arrays(held), *_arrays(wanted), wanted.column("tops").to_pylist(), negatives, percent
        ),
        ["number", "id", "score"],
        [pa.int32(), pa.int64(), pa.float64()],
        "number int, id long, score double",
    )
    best = ranked(below, [*who, "number"], negatives).join(tops, who)
    positive = F.get("tops", F.col("number"))
    return best.select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def _arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = table.column("v").combine_chunks().flatten().to_numpy()
    return table.column("id").to_numpy(), table.column("label").to_numpy(), values.reshape(table.num_rows, -1)
