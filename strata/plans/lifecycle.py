"""Reprocessing, backfills and quarantine.

* :func:`reprocess_date` rebuilds one date's silver and gold from its latest
  landing, replacing that date's tables whole and leaving every other date's
  tables untouched.
* :func:`backfill` builds silver, gold, quality reports and the gold metric
  for every day of the span.  Days are processed in batches, and a day is
  marked finished in a progress table only after all of its outputs are
  written, so a stop anywhere loses at most the batch in flight; a restart
  skips finished days and rebuilds the others whole.
"""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType, TimestampType
from pyspark.storagelevel import StorageLevel

from strata.functions.dates import calendar_days, validate_run_date
from strata.operators import quality as Q
from strata.plans import validation as V
from strata.plans.bronze_reports import malformed_lines
from strata.plans.layer_reports import write_metrics
from strata.plans.layers import build_layers, read_gold
from strata.sources.bronze import EARLIEST, LATEST, with_snapshot
from strata.sources.lake import Lake
from strata.sources.tables import read_dated_tables, write_dated_tables

PROGRESS_SCHEMA = StructType(
    [
        StructField("run_date", StringType()),
        StructField("status", StringType()),
        StructField("silver_rows", LongType()),
        StructField("gold_rows", LongType()),
        StructField("finished_at", TimestampType()),
    ]
)

QUARANTINE_SCHEMA = StructType(
    [
        StructField("landed_at", TimestampNTZType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

BUILT = "built"
NO_DATA = "no_data"


def reprocess_date(
    spark: SparkSession, lines: DataFrame, lake: Lake, run_date: str, which: str = LATEST
) -> list[str]:
    """Rebuild one date's silver and gold from its chosen landing."""
    validate_run_date(run_date)
    return build_layers(spark, lines.where(F.col("run_date") == run_date), lake, which, [run_date])


def initial_then_reprocess(spark: SparkSession, lines: DataFrame, lake: Lake, run_date: str) -> DataFrame:
    """Build every date from its earliest landing, then rebuild one date from its latest.

    Returns the stored gold of all dates afterwards.
    """
    build_layers(spark, lines, lake, EARLIEST)
    reprocess_date(spark, lines, lake, run_date, LATEST)
    return read_gold(spark, lake)


def progress_path(lake: Lake) -> str:
    return lake.path("_progress", "backfill")


def read_progress(spark: SparkSession, lake: Lake) -> DataFrame:
    try:
        return spark.read.schema(PROGRESS_SCHEMA).parquet(progress_path(lake))
    except AnalysisException:
        return spark.createDataFrame([], PROGRESS_SCHEMA)


def _record_progress(spark: SparkSession, lake: Lake, rows: DataFrame) -> None:
    rows.write.mode("append").parquet(progress_path(lake))


def backfill(
    spark: SparkSession,
    lines: DataFrame,
    objects: DataFrame,
    lake: Lake,
    batch_days: int = 366,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Build every day of the span that is not finished yet; return one row per day.

    ``stop_after_batches`` ends the run early, as a stop would, after that
    many batches have finished.
    """
    days = calendar_days(lines)
    finished = read_progress(spark, lake)
    done = {r["run_date"] for r in finished.select("run_date").distinct().collect()}
    todo = sorted(r["run_date"] for r in days.collect() if r["run_date"] not in done)
    batches = [todo[i : i + batch_days] for i in range(0, len(todo), batch_days)]
    for n, batch in enumerate(batches):
        if stop_after_batches is not None and n >= stop_after_batches:
            break
        _backfill_batch(spark, lines, objects, lake, batch)
    progress = read_progress(spark, lake)
    # A day recorded twice (a batch re-run after a stop between its writes and
    # its record) keeps its latest record.
    latest = progress.groupBy("run_date").agg(
        F.max_by(F.struct("status", "silver_rows", "gold_rows"), "finished_at").alias("p")
    )
    return latest.select("run_date", "p.status", "p.silver_rows", "p.gold_rows")


def _backfill_batch(
    spark: SparkSession, lines: DataFrame, objects: DataFrame, lake: Lake, batch: Sequence[str]
) -> None:
    batch_lines = lines.where(F.col("run_date").isin(list(batch)))
    built = build_layers(spark, batch_lines, lake, LATEST)
    batch_days = spark.createDataFrame([(d,) for d in batch], "run_date string")
    # Facts of the batch's stored tables: one row per day, kept in memory
    # because the reports, the metric and the progress rows all read them.
    silver = V.silver_facts(spark, lake, batch_days, batch).cache()
    gold = V.gold_facts(spark, lake, batch_days, batch).cache()
    bronze = V.bronze_report_for(batch_lines, V.listed_dates(objects), days=batch_days)
    Q.write_report(bronze, lake.reports("bronze"))
    Q.write_report(Q.report(silver, "silver", V.silver_checks()), lake.reports("silver"))
    Q.write_report(Q.report(gold, "gold", V.gold_checks()), lake.reports("gold"))
    built_df = spark.createDataFrame([(d, True) for d in built] or [], "run_date string, built boolean")
    if built:
        metrics = gold.join(built_df, "run_date", "left_semi").select(
            "run_date", F.col("rows").alias("gold_rows"), F.current_timestamp().alias("measured_at")
        )
        write_metrics(metrics, lake.metrics("gold"))
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = (
        batch_days.join(built_df, "run_date", "left")
        .join(silver.select("run_date", "rows"), "run_date", "left")
        .join(gold.select("run_date", F.col("rows").alias("gold_rows")), "run_date", "left")
        .select(
            "run_date",
            F.when(F.col("built"), BUILT).otherwise(NO_DATA).alias("status"),
            F.when(F.col("built"), F.col("rows")).otherwise(0).cast("bigint").alias("silver_rows"),
            F.when(F.col("built"), F.col("gold_rows")).otherwise(0).cast("bigint").alias("gold_rows"),
            F.lit(now).cast("timestamp").alias("finished_at"),
        )
    )
    _record_progress(spark, lake, rows)
    silver.unpersist()
    gold.unpersist()


def write_quarantine(spark: SparkSession, lines: DataFrame, lake: Lake) -> DataFrame:
    """Set aside the malformed lines of each latest landing, one table per date.

    A date that landed anew without such lines has none afterwards.  Returns the rows as read
    back.  The good lines of the same landings go on to silver.
    """
    landed = [r[0] for r in lines.select("run_date").distinct().collect()]
    # Kept between counting and writing, so that finding them takes one pass over the lines.
    found = malformed_lines(lines).persist(StorageLevel.DISK_ONLY)
    try:
        write_dated_tables(spark, found, lake.quarantine, landed, partition_by=())
    finally:
        found.unpersist()
    return read_dated_tables(spark, lake.quarantine, QUARANTINE_SCHEMA, partition_by=())


# Expected-result SQL (DuckDB) of the stored gold after the registered reprocessing
# job: every date from its earliest landing, 20261120 from its latest.
REPROCESS_GOLD_SQL = with_snapshot(
    "SELECT run_date, state, brewery_type, count FROM gold",
    landing="CASE WHEN run_date = '20261120' THEN max(landed_at) OVER (PARTITION BY run_date)"
    " ELSE min(landed_at) OVER (PARTITION BY run_date) END",
)
