"""Run-date keys and snapshot object keys.

A run date is the eight-character text ``YYYYMMDD``.  It names a snapshot in
paths and object keys and is kept as text throughout, never as a number.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Object key of the landed bronze snapshot for run date D: prefix + D + suffix.
SNAPSHOT_PREFIX = "breweries_raw_"
SNAPSHOT_SUFFIX = ".json"


def snapshot_key(run_date: Column | str) -> Column:
    """The exact object key of a run date's bronze snapshot."""
    col = F.col(run_date) if isinstance(run_date, str) else run_date
    return F.concat(F.lit(SNAPSHOT_PREFIX), col, F.lit(SNAPSHOT_SUFFIX))


def is_run_date_key(text: Column | str) -> Column:
    """True when the text is eight digits naming a real calendar date."""
    col = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(col, F.lit("yyyyMMdd"))
    return F.coalesce(
        col.rlike(r"^[0-9]{8}$")
        & parsed.isNotNull()
        & (F.date_format(parsed, "yyyyMMdd") == col),
        F.lit(False),
    )


def snapshot_key_date(key: Column | str) -> Column:
    """Run date named by an exact snapshot key, else null.

    The match is case-sensitive and anchored: no directory prefix, no suffix
    after ``.json``, and the date must exist in the calendar.
    """
    col = F.col(key) if isinstance(key, str) else key
    candidate = F.regexp_extract(col, r"^breweries_raw_([0-9]{8})\.json$", 1)
    return F.when(is_run_date_key(candidate), candidate)


def run_date_key(day: Column | str, default: Column | None = None) -> Column:
    """Format a date or ``YYYY-MM-DD`` text as a ``YYYYMMDD`` key.

    When ``default`` is given it replaces a null or empty input, which is how
    an unscheduled extraction falls back to the current day.
    """
    col = F.col(day) if isinstance(day, str) else day
    if default is not None:
        col = F.when(col.isNull() | (col.cast("string") == ""), default).otherwise(col)
    return F.date_format(F.try_to_timestamp(col.cast("string"), F.lit("yyyy-MM-dd")), "yyyyMMdd")


def calendar_days(run_dates: DataFrame, column: str = "run_date") -> DataFrame:
    """Every calendar day from the least to the greatest run date, as keys.

    Works from a one-row aggregate, so the span is produced without moving the
    input's rows; the output has one row per day in the span.
    """
    day = F.to_date(F.try_to_timestamp(F.col(column), F.lit("yyyyMMdd")))
    bounds = run_dates.agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("day")
    )
    return days.select(F.date_format("day", "yyyyMMdd").alias("run_date"))


def validate_run_date(run_date: str) -> str:
    """Reject anything but a real ``YYYYMMDD`` date before it reaches a path."""
    if not isinstance(run_date, str) or len(run_date) != 8 or not run_date.isdigit():
        raise ValueError(f"run date must be YYYYMMDD, got {run_date!r}")
    _dt.datetime.strptime(run_date, "%Y%m%d")
    return run_date
