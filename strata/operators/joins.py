"""Joins against small, bounded tables.

A broadcast is used only after the small side's row count has been measured
and found under a limit; beyond it the join is left to the planner (sort-merge
with adaptive skew splitting), so a side that grows past expectations never
lands whole in every executor's memory.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a small side may have before it stops being broadcast.  Tables keyed by
# run date, landing or fetch attempt stay far below this for centuries of
# daily runs.
BROADCAST_ROW_LIMIT = 200_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str] | str | Sequence[Column],
    how: str = "inner",
    row_limit: int = BROADCAST_ROW_LIMIT,
    at_most: int | None = None,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` if it is proven small.

    ``at_most`` is a bound on the rows of ``small``, for one that takes long to count.
    """
    n = small.count() if at_most is None else at_most
    side = F.broadcast(small) if n <= row_limit else small
    return big.join(side, on, how)


def worked_out_once(small: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """A small table as values within the plan, so that its input is read once however often it is joined.

    One with over ``row_limit`` rows stays as it is.
    """
    found = small.limit(row_limit + 1).toArrow()
    return small if found.num_rows > row_limit else small.sparkSession.createDataFrame(found, small.schema)


def join_counted(big: DataFrame, groups: DataFrame, on: str, rows: str, hot_rows: int = 100_000) -> DataFrame:
    """Join ``big`` with one row per key that tells, in column ``rows``, how often ``big`` holds the key.

    Keys with over ``hot_rows`` rows are few, and their rows stay where they are; only the others
    are shuffled.  So a key held by a third of all rows does not end in one task.
    """
    hot = join_small(big, groups.where(F.col(rows) > hot_rows), on)
    return hot.unionByName(big.join(groups.where(F.col(rows) <= hot_rows), on))
