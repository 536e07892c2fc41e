"""Declarative data-quality rules whose results are DataFrames.

A layer's checks are evaluated in two steps:

1. *Facts*: one aggregate pass over the layer produces, per run date, the
   numbers every rule needs (row counts, null counts, repeated keys, which
   columns exist).  Several rules share one scan.
2. *Report*: each :class:`Check` turns the facts into a violation count and an
   applicability flag; the checks are stacked into one row per
   ``(run_date, rule, target)``.

Six rule types cover every check: ``exists``, ``non_empty``,
``required_columns``, ``not_null``, ``unique`` and ``positive``.  A rule whose
input is missing (no snapshot, no table, no such column) is ``skipped`` with a
null violation count; otherwise the status is ``pass`` at zero violations and
``warn`` or ``fail`` by severity.

Reports are small -- days times rules -- so :func:`enforce` may collect one to
raise on the first failed error rule in check order.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

ERROR = "error"
WARN = "warn"

REPORT_COLUMNS = ("run_date", "layer", "rule", "target", "severity", "violations", "status")
REPORT_SCHEMA = StructType(
    [
        StructField("run_date", StringType()),
        StructField("layer", StringType()),
        StructField("rule", StringType()),
        StructField("target", StringType()),
        StructField("severity", StringType()),
        StructField("violations", LongType()),
        StructField("status", StringType()),
    ]
)

# Order in which an enforcing run meets the layers.
LAYER_ORDER = {"bronze": 0, "silver": 1, "gold": 2}


class QualityError(RuntimeError):
    """Raised by an enforcing run at the first failed error rule."""


@dataclass(frozen=True)
class Check:
    """One rule instance: how to read its violations off a facts row."""

    rule: str
    target: str | Column
    severity: str
    violations: Column
    applies: Column | None = None


def exists(target: str | Column, present: Column, applies: Column | None = None) -> Check:
    return Check("exists", target, ERROR, F.when(present, 0).otherwise(1), applies)


def non_empty(rows: Column, applies: Column | None = None, present: Column | None = None) -> Check:
    """Fails when the input is missing or has no row."""
    present = F.lit(True) if present is None else present
    empty = ~F.coalesce(present, F.lit(False)) | (F.coalesce(rows, F.lit(0)) == 0)
    return Check("non_empty", "*", ERROR, F.when(empty, 1).otherwise(0), applies)


def required_columns(columns: Sequence[str], present: Column, applies: Column | None = None) -> Check:
    """``present`` is an array of the column names the input carries."""
    missing = missing_columns(columns, present)
    return Check("required_columns", ",".join(columns), ERROR, F.size(missing), applies)


def missing_columns(columns: Sequence[str], present: Column) -> Column:
    """The names of ``columns`` not in ``present``, in the order given (exact case)."""
    have = F.coalesce(present, F.array().cast("array<string>"))
    return F.filter(F.array(*[F.lit(c) for c in columns]), lambda c: ~F.array_contains(have, c))


def not_null(column: str, nulls: Column, severity: str = ERROR, applies: Column | None = None) -> Check:
    return Check("not_null", column, severity, nulls, applies)


def unique(keys: Sequence[str], repeated: Column, applies: Column | None = None) -> Check:
    return Check("unique", ",".join(keys), ERROR, repeated, applies)


def positive(column: str, non_positive: Column, applies: Column | None = None) -> Check:
    return Check("positive", column, ERROR, non_positive, applies)


def report(facts: DataFrame, layer: str, checks: Sequence[Check], with_order: bool = False) -> DataFrame:
    """Stack the checks over a facts table (one row per run date) into a report."""
    entries = []
    for i, c in enumerate(checks):
        target = c.target if isinstance(c.target, Column) else F.lit(c.target)
        applies = F.lit(True) if c.applies is None else F.coalesce(c.applies, F.lit(False))
        entries.append(
            F.struct(
                F.lit(i).alias("position"),
                F.lit(c.rule).alias("rule"),
                target.cast("string").alias("target"),
                F.lit(c.severity).alias("severity"),
                F.when(applies, c.violations.cast("bigint")).alias("violations"),
            )
        )
    out = facts.select("run_date", F.inline(F.array(*entries))).select(
        "run_date",
        F.lit(layer).alias("layer"),
        "position",
        "rule",
        "target",
        "severity",
        "violations",
        F.when(F.col("violations").isNull(), "skipped")
        .when(F.col("violations") == 0, "pass")
        .when(F.col("severity") == WARN, "warn")
        .otherwise("fail")
        .alias("status"),
    )
    if with_order:
        return out.withColumn("layer_position", F.lit(LAYER_ORDER.get(layer, 99)))
    return out.select(*REPORT_COLUMNS)


def first_failures(ordered_reports: DataFrame) -> DataFrame:
    """Per run date, the first failed error rule across layers, in check order.

    Takes reports built ``with_order=True``.  Uses ``min_by`` over a struct
    sort key, an aggregate combined map-side, so no day's rules are gathered
    into one task.
    """
    failed = ordered_reports.where((F.col("status") == "fail") & (F.col("severity") == ERROR))
    key = F.struct("layer_position", "position")
    return failed.groupBy("run_date").agg(
        F.min_by(F.struct("layer", "rule", "target", "violations"), key).alias("first")
    ).select("run_date", "first.layer", "first.rule", "first.target", "first.violations")


def enforce(ordered_report: DataFrame) -> DataFrame:
    """Raise :class:`QualityError` at the first failed error rule; else return the report.

    Warnings never raise.  The report is days times rules, so collecting the
    first failure is bounded.
    """
    first = (
        ordered_report.where((F.col("status") == "fail") & (F.col("severity") == ERROR))
        .orderBy("run_date", "layer_position", "position")
        .limit(1)
        .collect()
    )
    if first:
        r = first[0]
        raise QualityError(
            f"{r['layer']} check {r['rule']}({r['target']}) failed for {r['run_date']}:"
            f" {r['violations']} violation(s)"
        )
    return ordered_report


def write_report(report_df: DataFrame, path: str) -> None:
    """Keep a report as a table, one partition per run date; rewriting a date replaces it."""
    (
        report_df.select(*REPORT_COLUMNS)
        .withColumn("date", F.col("run_date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )
