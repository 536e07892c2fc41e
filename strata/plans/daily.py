"""One run date end to end: land bronze, build silver and gold, check, measure.

Stages share data only through storage, as separate scheduled tasks would:
silver is built from the bronze snapshot as stored, gold from silver as
stored, and every check reads the stored tables.  Failed checks are recorded
but do not stop later layers; only the run date's own data is replaced.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import validate_run_date
from strata.operators import quality as Q
from strata.plans import validation as V
from strata.plans.ingest import land_snapshots, landed_records
from strata.plans.layer_reports import gold_row_counts, write_metrics
from strata.plans.layers import build_layers, read_gold
from strata.sources import jsonl
from strata.sources.lake import Lake


def stored_bronze_lines(spark: SparkSession, lake: Lake, run_date: str) -> DataFrame:
    """A stored JSON Lines snapshot in the shape of landed bronze lines."""
    landed_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    snap = jsonl.read_snapshots(spark, lake.bronze, [run_date])
    return snap.select(
        "run_date",
        F.lit(landed_at).cast("timestamp_ntz").alias("landed_at"),
        F.lit(None).cast("bigint").alias("line_no"),
        "line",
    )


def run_date_end_to_end(spark: SparkSession, pages: DataFrame, lake: Lake, run_date: str) -> DataFrame:
    """Land, refine, summarise, check and measure one run date; return its stored gold.

    If the date does not land, its stored tables stay as they were and the result is empty.
    """
    validate_run_date(run_date)
    records, landed = landed_records(pages.where(F.col("run_date") == run_date))
    land_snapshots(spark, records, landed, lake)
    days = spark.createDataFrame([(run_date,)], "run_date string")
    lines = stored_bronze_lines(spark, lake, run_date)
    if landed:
        build_layers(spark, lines, lake, run_dates=[run_date])
    listed = days if landed else days.limit(0)
    Q.write_report(V.bronze_report_for(lines.unionByName(_placeholder(spark, run_date)), listed), lake.reports("bronze"))
    Q.write_report(V.silver_report(spark, lake, days, run_dates=[run_date]), lake.reports("silver"))
    Q.write_report(V.gold_report(spark, lake, days, run_dates=[run_date]), lake.reports("gold"))
    if landed:
        write_metrics(gold_row_counts(spark, lake, days, only=[run_date]), lake.metrics("gold"))
    return read_gold(spark, lake, landed).select("state", "brewery_type", "count")


def _placeholder(spark: SparkSession, run_date: str) -> DataFrame:
    """A blank line for the date, so its day exists in the check span even without a snapshot."""
    return spark.createDataFrame(
        [(run_date, _dt.datetime(1970, 1, 1), None, "")],
        "run_date string, landed_at timestamp_ntz, line_no bigint, line string",
    )
