"""Reusable refinement operators: filters, projections and counts.

Every operator takes and returns DataFrames and takes column names as
arguments; none collects rows or creates a session.  Aggregates are written so
that Spark combines them map-side before the shuffle.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def drop_null_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``subset`` is null (NaN too, for floats).

    Written as ``isNotNull`` predicates so they reach the Parquet scan; empty
    strings and duplicates stay.
    """
    cond = F.lit(True)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for c in subset:
        keep = F.col(c).isNotNull()
        if isinstance(types.get(c), (DoubleType, FloatType)):
            keep = keep & ~F.isnan(F.col(c))
        cond = cond & keep
    return df.where(cond)


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep exactly ``columns``, in that order; a missing one is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*columns)


def filter_is_null(df: DataFrame, column: str | Column) -> DataFrame:
    """Rows where the column (or SQL expression text) is null."""
    col = F.expr(column) if isinstance(column, str) else column
    return df.where(col.isNull())


def filter_at_most(df: DataFrame, column: str, bound) -> DataFrame:
    """Rows with ``column <= bound``; a null value does not match."""
    return df.where(F.col(column) <= F.lit(bound))


def groups_having_repeats(df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Key values held by more than one row, with their row counts ``n``.

    Nulls form a group like any other value.
    """
    return (
        df.groupBy(*by, *keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key combination; null is a group, absent combinations give no row."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def row_count(df: DataFrame, by: Sequence[str] = (), name: str = "rows") -> DataFrame:
    """Rows of a table, overall or per ``by``."""
    if by:
        return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))
    return df.agg(F.count(F.lit(1)).alias(name))


def conditional_counts(df: DataFrame, predicates: dict[str, Column], by: Sequence[str] = ()) -> DataFrame:
    """Rows matching each predicate, all in one aggregate (one scan)."""
    aggs = [F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in predicates.items()]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def duplicate_key_count(df: DataFrame, keys: Sequence[str], by: Sequence[str] = (), name: str = "violations") -> DataFrame:
    """How many key values occur more than once (repeated keys, not surplus rows).

    For ids ``a, a, a, b, null, null`` it is 2.  The first aggregate is
    combined map-side, so a key held by a third of all rows costs one partial
    count per task, not a third of the data in one task.
    """
    per_key = df.groupBy(*by, *keys).agg(F.count(F.lit(1)).alias("_n"))
    agg = F.count_if(F.col("_n") > 1).alias(name)
    return per_key.groupBy(*by).agg(agg) if by else per_key.agg(agg)


def is_empty_table(df: DataFrame) -> DataFrame:
    """One row, ``empty``: whether the table has no row, reading at most one."""
    return df.limit(1).agg((F.count(F.lit(1)) == 0).alias("empty"))


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates.

    Columns missing from a frame become null.  A column typed differently
    across frames is cast to string everywhere, as JSON inference widens a
    mix of numbers and text, instead of failing an ANSI cast.
    """
    frames = list(frames)
    if not frames:
        raise ValueError("no frames to union")
    types: dict[str, set] = {}
    for f in frames:
        for fld in f.schema.fields:
            types.setdefault(fld.name, set()).add(fld.dataType.simpleString())
    conflicting = {n for n, t in types.items() if len(t) > 1}

    def widen(f: DataFrame) -> DataFrame:
        return f.select(
            *[F.col(c).cast("string").alias(c) if c in conflicting else F.col(c) for c in f.columns]
        )

    out = widen(frames[0])
    for f in frames[1:]:
        out = out.unionByName(widen(f), allowMissingColumns=True)
    return out
