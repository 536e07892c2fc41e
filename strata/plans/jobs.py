"""Runnable jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``, reads ``bronze_lines``,
``bronze_objects`` or ``api_pages`` from ``<tables_dir>/<name>.parquet``,
runs a pipeline stage or report on Spark and returns the result as a
DataFrame.  Jobs that build layers write them under a fresh folder of the
session's shared ``spark.checkpoint.dir`` and return what they read back from
storage, so the returned rows are the stored tables, not frames before
writing.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import calendar_days
from strata.functions.records import REQUIRED_FIELDS
from strata.operators import quality as Q
from strata.plans import bronze_reports as BR
from strata.plans import validation as V
from strata.plans.layers import build_layers, build_silver, read_gold, read_silver
from strata.sources.bronze import read_bronze_lines, read_table
from strata.sources.lake import Lake


# The instant whose gold counts the registered report reproduces.
REPORT_INSTANT = "2026-11-21 12:00:00"

# The instant before which replaced table versions are removed.
RETENTION_INSTANT = "2026-11-20 00:00:00"


def _status(violations, severity: str = Q.ERROR):
    bad = "warn" if severity == Q.WARN else "fail"
    return F.when(violations > 0, bad).otherwise("pass")


def _built_lake(
    spark: SparkSession, tables_dir: str, name: str, lake: Lake | None = None, gold: bool = True
) -> tuple[DataFrame, Lake, list[str]]:
    """The bronze lines and a lake with every date's silver (and gold, unless ``gold=False``).

    A job given a ``lake`` whose layers were already built from the same
    tables reads them instead of building its own.
    """
    lines = read_bronze_lines(spark, tables_dir)
    if lake is not None:
        return lines, lake, []
    lake = Lake.fresh(spark, name)
    if not gold:
        written = build_silver(spark, lines, lake)
        return lines, lake, sorted(r["run_date"] for r in written.select("run_date").collect())
    dates = build_layers(spark, lines, lake)
    return lines, lake, dates


# --- bronze checks -------------------------------------------------------------


def _kept(spark: SparkSession, report: DataFrame, lake: Lake, layer: str, enforce: bool) -> DataFrame:
    """Store a layer's report and read it back; an enforcing run then raises at its first error."""
    Q.write_report(report, lake.reports(layer))
    if enforce:
        Q.enforce(report)
    return spark.read.parquet(lake.reports(layer)).select(*Q.REPORT_COLUMNS)


def validate_bronze(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None, enforce: bool = False
) -> DataFrame:
    """Bronze quality report, kept in the lake: one row per day, rule and target."""
    lines = read_bronze_lines(spark, tables_dir)
    objects = read_table(spark, tables_dir, "bronze_objects")
    report = V.bronze_report(lines, objects, with_order=True)
    return _kept(spark, report, lake or Lake.fresh(spark, "validate-bronze"), "bronze", enforce)


def _bronze_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_bronze_lines(spark, tables_dir)
    objects = read_table(spark, tables_dir, "bronze_objects")
    return V.bronze_facts(lines, objects)


def bronze_exists_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the span: is the snapshot listed under its exact key."""
    f = _bronze_facts(spark, tables_dir)
    v = F.when(F.col("listed"), 0).otherwise(1).cast("bigint")
    return f.select("run_date", v.alias("violations"), _status(v).alias("status"))


def bronze_non_empty_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed day: records of the snapshot; fails at zero."""
    f = _bronze_facts(spark, tables_dir).where("listed")
    v = F.when(F.col("records") == 0, 1).otherwise(0).cast("bigint")
    return f.select("run_date", "records", v.alias("violations"), _status(v).alias("status"))


def bronze_required_columns_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed day: which required fields no record carries."""
    f = _bronze_facts(spark, tables_dir).where("listed")
    missing = Q.missing_columns(REQUIRED_FIELDS, V.present_fields())
    v = F.size(missing).cast("bigint")
    return f.select("run_date", missing.alias("missing"), v.alias("violations"), _status(v).alias("status"))


def bronze_null_profile_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed day and required field: records lacking a value (warnings only)."""
    f = _bronze_facts(spark, tables_dir).where("listed")
    stacked = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column"), F.col(f"nulls_{c}").alias("nulls"))
                for c in REQUIRED_FIELDS
            ]
        )
    )
    out = f.select("run_date", "records", stacked)
    return out.select(
        "run_date", "column", "records", "nulls", _status(F.col("nulls"), Q.WARN).alias("status")
    )


def bronze_unique_id_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed day: id values held by more than one record."""
    f = _bronze_facts(spark, tables_dir).where("listed")
    v = F.col("repeated_ids")
    return f.select("run_date", v.alias("violations"), _status(v).alias("status"))


# --- bronze reports ------------------------------------------------------------


def bronze_listing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BR.listing_keys(read_table(spark, tables_dir, "bronze_objects"))


def landing_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BR.landing_history(read_bronze_lines(spark, tables_dir))


def bronze_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BR.record_counts(read_bronze_lines(spark, tables_dir))


def bronze_repeated_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BR.repeated_ids(read_bronze_lines(spark, tables_dir))


def dropped_null_state_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BR.dropped_null_state(read_bronze_lines(spark, tables_dir))


def stale_snapshot_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, whether its latest landing repeats the previous run date's lines."""
    return BR.stale_snapshots(read_bronze_lines(spark, tables_dir))


def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return BR.approx_distinct_ids(read_bronze_lines(spark, tables_dir))


# --- layers ----------------------------------------------------------------------


def bronze_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every date's silver table and return the stored rows."""
    lines = read_bronze_lines(spark, tables_dir)
    lake = Lake.fresh(spark, "silver")
    build_silver(spark, lines, lake)
    return read_silver(spark, lake)


def silver_to_gold(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Build every date's silver and gold tables and return the stored gold rows."""
    _, lake, _ = _built_lake(spark, tables_dir, "gold", lake)
    return read_gold(spark, lake)


def gold_as_of(spark: SparkSession, tables_dir: str, instant: str = REPORT_INSTANT) -> DataFrame:
    """Gold counts as they stood at a past instant (UTC), from each date's landing of the time."""
    lines = read_bronze_lines(spark, tables_dir)
    lake = Lake.fresh(spark, "gold-as-of")
    build_layers(spark, lines.where(F.col("landed_at") <= F.lit(instant).cast("timestamp_ntz")), lake)
    report_time = datetime.now(timezone.utc)
    # Later landings replace the tables; the earlier versions stay readable.
    later = lines.where(F.col("landed_at") > F.lit(instant).cast("timestamp_ntz"))
    build_layers(spark, later, lake)
    return read_gold(spark, lake, as_of=report_time)


def silver_null_type_rows(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Stored silver rows without a brewery type."""
    from strata.plans.layer_reports import silver_null_type_rows as null_types

    _, lake, _ = _built_lake(spark, tables_dir, "silver-null-type", lake, gold=False)
    return null_types(spark, lake)


def silver_partition_inventory(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Stored silver rows per date and state partition."""
    from strata.plans.layer_reports import silver_partition_inventory as inventory

    _, lake, _ = _built_lake(spark, tables_dir, "silver-inventory", lake, gold=False)
    return inventory(spark, lake)


# --- silver and gold checks ------------------------------------------------------


def _days_and_lake(
    spark: SparkSession, tables_dir: str, name: str, lake: Lake | None = None, gold: bool = True
):
    lines, lake, _ = _built_lake(spark, tables_dir, name, lake, gold)
    return calendar_days(lines), lake


def validate_silver(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None, enforce: bool = False
) -> DataFrame:
    """Quality report of the stored silver tables, kept in the lake."""
    days, lake = _days_and_lake(spark, tables_dir, "validate-silver", lake, gold=False)
    return _kept(spark, V.silver_report(spark, lake, days, with_order=True), lake, "silver", enforce)


def validate_gold(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None, enforce: bool = False
) -> DataFrame:
    """Quality report of the stored gold tables, kept in the lake."""
    days, lake = _days_and_lake(spark, tables_dir, "validate-gold", lake)
    return _kept(spark, V.gold_report(spark, lake, days, with_order=True), lake, "gold", enforce)


def silver_non_empty_check(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    days, lake = _days_and_lake(spark, tables_dir, "silver-non-empty", lake, gold=False)
    f = V.silver_facts(spark, lake, days, ids=False)
    v = F.when(~F.col("stored") | (F.col("rows") == 0), 1).otherwise(0).cast("bigint")
    return f.select("run_date", "rows", v.alias("violations"), _status(v).alias("status"))


def _silver_stored_check(spark, tables_dir, name, column, lake=None):
    days, lake = _days_and_lake(spark, tables_dir, name, lake, gold=False)
    f = V.silver_facts(spark, lake, days, ids=column == "repeated_ids").where("stored")
    v = F.col(column)
    return f.select("run_date", v.alias("violations"), _status(v).alias("status"))


def silver_state_not_null_check(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    return _silver_stored_check(spark, tables_dir, "silver-state", "null_state", lake)


def silver_type_not_null_check(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    return _silver_stored_check(spark, tables_dir, "silver-type", "null_type", lake)


def silver_unique_id_check(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    return _silver_stored_check(spark, tables_dir, "silver-unique", "repeated_ids", lake)


def gold_non_empty_check(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    days, lake = _days_and_lake(spark, tables_dir, "gold-non-empty", lake)
    f = V.gold_facts(spark, lake, days)
    v = F.when(~F.col("stored") | (F.col("rows") == 0), 1).otherwise(0).cast("bigint")
    return f.select("run_date", "rows", v.alias("violations"), _status(v).alias("status"))


def gold_required_columns_check(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    days, lake = _days_and_lake(spark, tables_dir, "gold-columns", lake)
    f = V.gold_facts(spark, lake, days).where("stored")
    missing = Q.missing_columns(V.GOLD_REQUIRED, F.col("columns"))
    v = F.size(missing).cast("bigint")
    return f.select("run_date", missing.alias("missing"), v.alias("violations"), _status(v).alias("status"))


def gold_positive_count_check(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    days, lake = _days_and_lake(spark, tables_dir, "gold-positive", lake)
    f = V.gold_facts(spark, lake, days).where("stored")
    v = F.col("non_positive")
    return f.select("run_date", v.alias("violations"), _status(v).alias("status"))


def gold_unique_grain_check(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    days, lake = _days_and_lake(spark, tables_dir, "gold-unique", lake)
    f = V.gold_facts(spark, lake, days).where("stored")
    v = F.col("repeated_pairs")
    return f.select("run_date", v.alias("violations"), _status(v).alias("status"))


# --- stored-layer reports ----------------------------------------------------------

# Parameters used by the registered single-date and single-state jobs.
SLICE_RUN_DATE = "20261130"
SLICE_STATE = "California"
REPROCESS_RUN_DATE = "20261120"


def silver_state_slice(
    spark: SparkSession, tables_dir: str, run_date: str = SLICE_RUN_DATE, state: str = SLICE_STATE
) -> DataFrame:
    """Build one date's silver table and read one state's partition of it."""
    from strata.plans.layer_reports import silver_state_slice as slice_

    lines = read_bronze_lines(spark, tables_dir)
    lake = Lake.fresh(spark, "silver-slice")
    build_silver(spark, lines.where(F.col("run_date") == run_date), lake, run_dates=[run_date])
    return slice_(spark, lake, run_date, state)


def gold_state_history(
    spark: SparkSession, tables_dir: str, state: str = SLICE_STATE, lake: Lake | None = None
) -> DataFrame:
    from strata.plans.layer_reports import gold_state_history as history

    _, lake, _ = _built_lake(spark, tables_dir, "gold-history", lake)
    return history(spark, lake, state)


def layer_reconciliation(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    from strata.plans.layer_reports import layer_reconciliation as reconcile

    lines, lake, _ = _built_lake(spark, tables_dir, "reconcile", lake)
    return reconcile(spark, lake, lines)


def gold_metrics(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Build the layers, log each date's stored gold row count, return the log."""
    from strata.plans.layer_reports import gold_row_counts, write_metrics

    lines, lake, _ = _built_lake(spark, tables_dir, "gold-metrics", lake)
    metrics = gold_row_counts(spark, lake, lines.select("run_date").distinct())
    write_metrics(metrics, lake.metrics("gold"))
    return spark.read.parquet(lake.metrics("gold")).select("run_date", "gold_rows", "measured_at")


def malformed_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside the malformed lines of every date and build silver from the others; return the former."""
    from strata.plans.lifecycle import write_quarantine

    lines = read_bronze_lines(spark, tables_dir)
    lake = Lake.fresh(spark, "quarantine")
    build_silver(spark, lines, lake)
    return write_quarantine(spark, lines, lake)


def jsonl_snapshot_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every date's snapshot as JSON Lines with explicit nulls, read back, count nulls."""
    from strata.sources import jsonl
    from strata.sources.bronze import landing_lines, parse_records

    lines = read_bronze_lines(spark, tables_dir)
    lake = Lake.fresh(spark, "jsonl")
    recs = parse_records(landing_lines(lines)).select("run_date", "line", "fields")
    jsonl.write_snapshots(spark, jsonl.with_explicit_nulls(recs), lake.bronze)
    return jsonl.column_nulls(jsonl.read_snapshots(spark, lake.bronze))


def bronze_inferred_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, every field key of its snapshot with the type JSON inference gives."""
    from strata.functions.jsontypes import infer_key_types
    from strata.sources.bronze import landing_lines, parse_records

    lines = read_bronze_lines(spark, tables_dir)
    recs = parse_records(landing_lines(lines)).select("run_date", F.col("line").alias("text"), "malformed")
    return infer_key_types(recs, ["run_date"], "text", "malformed")


def reprocess_date(spark: SparkSession, tables_dir: str, run_date: str = REPROCESS_RUN_DATE) -> DataFrame:
    """Build all dates from their first landing, rebuild one from its latest; return all gold."""
    from strata.plans.lifecycle import initial_then_reprocess

    lines = read_bronze_lines(spark, tables_dir)
    return initial_then_reprocess(spark, lines, Lake.fresh(spark, "reprocess"), run_date)


def backfill_all_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans.lifecycle import backfill

    lines = read_bronze_lines(spark, tables_dir)
    objects = read_table(spark, tables_dir, "bronze_objects")
    return backfill(spark, lines, objects, Lake.fresh(spark, "backfill"))


def _all_reports(spark: SparkSession, tables_dir: str, name: str, lake: Lake | None) -> tuple[DataFrame, DataFrame]:
    """The bronze lines, and the reports of all layers, which are built first unless a lake has them."""
    lines, objects = read_bronze_lines(spark, tables_dir), read_table(spark, tables_dir, "bronze_objects")
    bronze = None
    if lake is None:
        lake = Lake.fresh(spark, name)
        bronze = V.build_and_report_bronze(spark, lines, objects, lake)
    return lines, V.all_reports(spark, lines, objects, lake, bronze=bronze)


def quality_scorecard(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Per day: rules passed, warned, failed and skipped across the three layers, in one aggregate."""
    _, reports = _all_reports(spark, tables_dir, "scorecard", lake)
    status = F.col("status")
    return reports.groupBy("run_date").agg(
        F.count_if(status == "pass").alias("passed"),
        F.count_if(status == "warn").alias("warned"),
        F.count_if(status == "fail").alias("failed"),
        F.count_if(status == "skipped").alias("skipped"),
        *[
            F.count_if((F.col("layer") == layer) & (status == "fail")).alias(f"{layer}_failed")
            for layer in ("bronze", "silver", "gold")
        ],
    )


def first_failed_check(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Per day: the first failed error rule, bronze then silver then gold; null when none fails."""
    lines, reports = _all_reports(spark, tables_dir, "first-failed", lake)
    return calendar_days(lines).join(Q.first_failures(reports), "run_date", "left")


# --- ingestion from the fetch log ---------------------------------------------------

DAILY_RUN_DATE = "20261202"


def fetch_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetch attempt: where and why it ended, what it returned, whether it ran late."""
    from strata.plans.ingest import resolved
    from strata.sources.fetchlog import read_fetch_log

    _, outcomes = resolved(read_fetch_log(spark, tables_dir))
    return outcomes


def ingest_run_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans.ingest import run_outcomes
    from strata.sources.fetchlog import read_fetch_log

    return run_outcomes(read_fetch_log(spark, tables_dir))


def paginated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every successful fetch attempt, page by page."""
    from strata.plans.ingest import successful_records
    from strata.sources.fetchlog import read_fetch_log

    recs = successful_records(read_fetch_log(spark, tables_dir))
    return recs.select("source", "run_date", "attempt", "page", "pos", "id")


def ingest_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans.ingest import page_counts
    from strata.sources.fetchlog import read_fetch_log

    return page_counts(read_fetch_log(spark, tables_dir))


def page_union_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    from strata.plans.ingest import union_columns
    from strata.sources.fetchlog import read_fetch_log

    return union_columns(read_fetch_log(spark, tables_dir))


def ingest_bronze_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every date whose sources all succeeded as a JSON Lines snapshot; return its records."""
    from strata.plans.ingest import land_snapshots, landed_records
    from strata.sources.fetchlog import read_fetch_log

    lake = Lake.fresh(spark, "ingest")
    recs, dates = landed_records(read_fetch_log(spark, tables_dir))
    land_snapshots(spark, recs, dates, lake)
    return recs.select("run_date", "source", "page", "pos", "id", "name", "brewery_type", "state", "city")


def ingest_with_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each date from the first successful try of each source, within six tries."""
    from strata.plans.ingest import DEFAULT_MAX_TRIES, land_snapshots, landed_records
    from strata.sources.fetchlog import read_fetch_log

    lake = Lake.fresh(spark, "ingest-retries")
    recs, dates = landed_records(read_fetch_log(spark, tables_dir), DEFAULT_MAX_TRIES)
    land_snapshots(spark, recs, dates, lake)
    return recs.select("run_date", "source", "attempt", "page", "pos", "id", "state", "brewery_type")


def daily_run(spark: SparkSession, tables_dir: str, run_date: str = DAILY_RUN_DATE) -> DataFrame:
    """Run one date end to end from the fetch log; return its stored gold table."""
    from strata.plans.daily import run_date_end_to_end
    from strata.sources.fetchlog import read_fetch_log

    pages = read_fetch_log(spark, tables_dir)
    return run_date_end_to_end(spark, pages, Lake.fresh(spark, "daily"), run_date)


# --- streams -----------------------------------------------------------------------


def _table_glob(tables_dir: str, name: str) -> str:
    """A glob naming one table file, as a file stream source needs a pattern or folder."""
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"


def stream_bronze_to_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold counts kept from bronze lines read as a stream; returns the final table."""
    from strata.streaming import bronze_stream as BS

    root = Lake.fresh(spark, "stream-gold").path("gold_stream")
    lines = BS.read_lines_stream(spark, _table_glob(tables_dir, "bronze_lines"))
    BS.run_to_end(BS.start(lines, BS.gold_counts, BS.gold_from_counts, root))
    return BS.stored_gold(spark, root)


def stream_bronze_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-date null counts of the required fields kept from bronze lines read as a stream."""
    from strata.streaming import bronze_stream as BS

    root = Lake.fresh(spark, "stream-nulls").path("null_profile_stream")
    lines = BS.read_lines_stream(spark, _table_glob(tables_dir, "bronze_lines"))
    BS.run_to_end(BS.start(lines, BS.null_counts, BS.profile_from_counts, root))
    return BS.stored_profile(spark, root)


def stream_pages_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze records landed from the fetch log read as a stream; returns the landed records."""
    from strata.streaming import bronze_stream as BS
    from strata.streaming import pages_stream as PS

    root = Lake.fresh(spark, "stream-pages").path("bronze_stream")
    BS.run_to_end(PS.start(PS.read_pages_stream(spark, _table_glob(tables_dir, "api_pages")), root))
    PS.land_fetched(spark, root)
    return PS.landed_bronze(spark, root)


# --- imputation --------------------------------------------------------------------


def brewery_type_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict a brewery type for every silver record that lacks one."""
    from strata.plans.imputation import impute_types
    from strata.plans.layers import silver_rows
    from strata.sources.bronze import snapshot_records

    lines = read_bronze_lines(spark, tables_dir)
    silver = silver_rows(snapshot_records(lines)).withColumn("state", F.nullif(F.col("state"), F.lit("")))
    return impute_types(silver)


def gold_day_over_day(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Change of each (state, brewery_type) count between consecutive stored gold tables."""
    from strata.plans.layer_reports import gold_day_over_day as changes

    _, lake, _ = _built_lake(spark, tables_dir, "gold-changes", lake)
    return changes(spark, lake)


def silver_type_trend(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Mix of normalised brewery types in each date's stored silver table."""
    from strata.plans.layer_reports import silver_type_trend as trend

    _, lake, _ = _built_lake(spark, tables_dir, "type-trend", lake, gold=False)
    return trend(spark, lake)


# --- the directory over time, and runs that stop ----------------------------------


def enforced_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every day as far as its checks pass; return where each stopped and the rows written."""
    from strata.plans.enforced import enforced_run as run

    lines = read_bronze_lines(spark, tables_dir)
    return run(spark, lines, read_table(spark, tables_dir, "bronze_objects"), Lake.fresh(spark, "enforced"))


def brewery_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every brewery, with the dates from and to which it was listed so."""
    from strata.plans.history import read_history, update_history

    lake = Lake.fresh(spark, "history")
    update_history(spark, read_bronze_lines(spark, tables_dir), lake)
    return read_history(spark, lake)


def business_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each brewery id, by shared phone or shared name and city."""
    from strata.plans.businesses import business_groups as groups

    return groups(read_bronze_lines(spark, tables_dir))


def migrate_table_format(
    spark: SparkSession, tables_dir: str, table_format: str = "orc", lake: Lake | None = None
) -> DataFrame:
    """Copy the stored silver and gold of every date to another format; return the comparison."""
    from strata.plans.migration import migrate_layers

    _, lake, _ = _built_lake(spark, tables_dir, "migration", lake)
    return migrate_layers(spark, lake, Lake(Lake.fresh(spark, f"migrated-{table_format}").root, table_format))


def gold_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged requests behind each gold count of the fetched dates."""
    from strata.plans.provenance import gold_provenance as provenance
    from strata.sources.fetchlog import read_fetch_log

    return provenance(spark, read_fetch_log(spark, tables_dir), Lake.fresh(spark, "provenance"))


def clean_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every date's directory with one tidy row per brewery."""
    from strata.plans.directory import clean_directory as clean

    return clean(spark, read_bronze_lines(spark, tables_dir), Lake.fresh(spark, "directory"))


def directory_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Breweries gained, lost and kept between any two dates, from stored summaries."""
    from strata.plans.directory import directory_churn as churn
    from strata.plans.directory import store_id_sketches

    lake = Lake.fresh(spark, "churn")
    store_id_sketches(spark, read_bronze_lines(spark, tables_dir), lake)
    return churn(spark, lake)


def store_inventory(spark: SparkSession, tables_dir: str, replaced_before: str = RETENTION_INSTANT) -> DataFrame:
    """Store every landing as a version, remove those replaced early, and list what the store holds."""
    from strata.plans.retention import VersionedStore

    store = VersionedStore(spark, Lake.fresh(spark, "inventory"))
    store.add_landings(read_bronze_lines(spark, tables_dir))
    store.remove_replaced(datetime.fromisoformat(replaced_before))
    return store.inventory()
