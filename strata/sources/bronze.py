"""Landed bronze lines and the snapshot records of each run date.

``bronze_lines`` holds one row per line of every landed snapshot object:
``run_date, landed_at, line_no, line``.  A date may have landed more than once;
the landing with the greatest ``landed_at`` replaces the earlier ones.

The snapshot of a date is its chosen landing's lines, minus blank ones; every
other line is a record, and a line that is not one JSON object is a record
whose fields are all null (it is *malformed*).
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.records import REQUIRED_FIELDS, field, fields_of, is_blank, with_fields_read_once
from strata.operators.joins import join_small, worked_out_once
from strata.sources.tables import with_setting

BRONZE_LINES_COLUMNS = ("run_date", "landed_at", "line_no", "line")

LATEST = "latest"
EARLIEST = "earliest"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_bronze_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_lines").select(*BRONZE_LINES_COLUMNS)


def landings(lines: DataFrame, which: str = LATEST) -> DataFrame:
    """One row per run date: the ``landed_at`` of its chosen landing."""
    pick = F.max if which == LATEST else F.min
    return lines.groupBy("run_date").agg(pick("landed_at").alias("landed_at"))


def landing_lines(lines: DataFrame, which: str = LATEST) -> DataFrame:
    """The lines of each date's chosen landing (latest by default).

    The landing table has one row per run date; it is worked out once and
    broadcast after its size is checked, so the lines are filtered where they
    are read and are never shuffled.
    """
    return join_small(lines, worked_out_once(landings(lines, which)), ["run_date", "landed_at"], "left_semi")


def parse_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Non-blank lines as records: the parsed field map and a malformed flag."""
    return (
        lines.where(~is_blank(line_col))
        .withColumn("fields", fields_of(line_col))
        .withColumn("malformed", F.col("fields").isNull())
    )


def snapshot_records(lines: DataFrame, which: str = LATEST) -> DataFrame:
    """Records of every date's snapshot, with the five required fields."""
    recs = parse_records(landing_lines(lines, which))
    return recs.select(
        *[c for c in recs.columns],
        *[field("fields", n).alias(n) for n in REQUIRED_FIELDS],
    )


def records_read_once(lines: DataFrame) -> DataFrame:
    """Non-blank lines as records with the five required fields, each parsed once.

    For results that are stored or aggregated as a whole; ``fields`` is only for the names a record carries.
    """
    recs = with_fields_read_once(lines.where(~is_blank("line")), "line", REQUIRED_FIELDS, "fields")
    return recs.select("*", *[field("fields", n).alias(n) for n in REQUIRED_FIELDS])


def parsed_by_all_cores(spark: SparkSession) -> AbstractContextManager[None]:
    """While this is open, files are read in several parts a core.

    Parsing takes far longer than reading, so with parts as large as for reading, most cores wait for the last ones.
    """
    return with_setting(spark, "spark.sql.files.minPartitionNum", str(4 * spark.sparkContext.defaultParallelism))


def landing_records(lines: DataFrame) -> DataFrame:
    """Records of every landing of every date (no landing is dropped).

    Aggregates keyed by ``(run_date, landed_at)`` can be computed over this in
    one pass and reduced to the latest landing afterwards, on the small
    aggregated rows instead of the lines.
    """
    return records_read_once(lines)


def keep_landing(per_landing: DataFrame, lines: DataFrame, which: str = LATEST) -> DataFrame:
    """Reduce rows keyed by ``(run_date, landed_at, ...)`` to each date's chosen landing.

    Meant for pre-aggregated rows, whose count is bounded by landings times
    groups, not by lines.  The chosen landing comes from the lines themselves,
    so a landing made only of blank lines still replaces an earlier one.
    """
    return per_landing.join(landings(lines, which), ["run_date", "landed_at"], "left_semi")


# Expected-result SQL (DuckDB) of the snapshot records, as common table expressions:
# each date's latest landing, blank lines skipped, the five fields read by
# exact key from JSON objects only.  Queries over the layers build on it.
SNAPSHOT_RECORDS_SQL = r"""
latest AS (
  SELECT run_date, landed_at, line_no, line FROM bronze_lines
  QUALIFY landed_at = {landing}
),
parsed AS (
  SELECT run_date, landed_at, line_no, line,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_object
  FROM latest
  WHERE NOT regexp_matches(line, '^\s*$')
),
snapshot AS (
  SELECT run_date, landed_at, line_no, line, NOT is_object AS malformed,
         CASE WHEN is_object THEN json_keys(line) ELSE []::VARCHAR[] END AS keys,
         CASE WHEN is_object THEN json_extract_string(line, '$.id') END AS id,
         CASE WHEN is_object THEN json_extract_string(line, '$.name') END AS name,
         CASE WHEN is_object THEN json_extract_string(line, '$.brewery_type') END AS brewery_type,
         CASE WHEN is_object THEN json_extract_string(line, '$.state') END AS state,
         CASE WHEN is_object THEN json_extract_string(line, '$.city') END AS city
  FROM parsed
),
silver AS (
  SELECT run_date, id, name, brewery_type, NULLIF(state, '') AS state, city
  FROM snapshot WHERE state IS NOT NULL
),
gold AS (
  SELECT run_date, state, brewery_type, count(*) AS count
  FROM silver GROUP BY run_date, state, brewery_type
),
span AS (
  SELECT strftime(d, '%Y%m%d') AS run_date
  FROM (SELECT min(strptime(run_date, '%Y%m%d')) AS lo, max(strptime(run_date, '%Y%m%d')) AS hi
        FROM bronze_lines) b,
       generate_series(b.lo, b.hi, INTERVAL 1 DAY) g(d)
),
listed AS (
  SELECT DISTINCT substr(key, 15, 8) AS run_date FROM bronze_objects
  WHERE regexp_full_match(key, 'breweries_raw_[0-9]{8}\.json')
    AND strftime(try_strptime(substr(key, 15, 8), '%Y%m%d'), '%Y%m%d') = substr(key, 15, 8)
)
"""


LATEST_LANDING_SQL = "max(landed_at) OVER (PARTITION BY run_date)"


def with_snapshot(sql: str, landing: str = LATEST_LANDING_SQL) -> str:
    """Prefix a query over ``snapshot``/``silver``/``gold``/``span``/``listed`` with their CTEs.

    ``landing`` is the SQL expression of the ``landed_at`` each date keeps.
    """
    return "WITH " + SNAPSHOT_RECORDS_SQL.strip().replace("{landing}", landing) + "\n" + sql
