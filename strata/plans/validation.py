"""Quality checks of the bronze, silver and gold layers.

Bronze is checked on each date's snapshot as landed; silver and gold on the
tables as stored and read back, never on the frames before writing.  Each
layer's facts come from a single scan: a first aggregate keyed by the unique
key (id, or state and type) carries the per-key row counts and the null
counts, and a second aggregate per date sums them and counts repeated keys.
Both aggregates combine map-side, so a hot key costs one partial row per
task.

Days run over the calendar from the least to the greatest run date of the
bronze lines, so a date that never ran still gets a row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from strata.functions.dates import calendar_days, snapshot_key, snapshot_key_date
from strata.functions.records import REQUIRED_FIELDS, has_key
from strata.operators import quality as Q
from strata.operators.joins import worked_out_once
from strata.operators.refine import union_by_name
from strata.plans.layers import build_layers, gold_manifest, read_gold, read_silver, silver_manifest
from strata.sources.bronze import landing_lines, parsed_by_all_cores, records_read_once, with_snapshot
from strata.sources.lake import Lake

GOLD_REQUIRED = ("state", "brewery_type", "count")


def listed_dates(objects: DataFrame) -> DataFrame:
    """Run dates whose snapshot object is listed under its exact key."""
    return (
        objects.select(snapshot_key_date("key").alias("run_date"))
        .where(F.col("run_date").isNotNull())
        .distinct()
    )


def bronze_facts(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per calendar day: listing, records, key presence, nulls, repeated ids."""
    return bronze_facts_for(lines, listed_dates(objects))


def bronze_records(lines: DataFrame) -> DataFrame:
    """The records of every snapshot with the required fields, and which of these each one carries."""
    recs = records_read_once(landing_lines(lines))
    return recs.select("run_date", *REQUIRED_FIELDS, *[has_key("fields", c).alias(f"has_{c}") for c in REQUIRED_FIELDS])


def bronze_facts_for(
    lines: DataFrame, listed: DataFrame, days: DataFrame | None = None, records: DataFrame | None = None
) -> DataFrame:
    """Bronze facts with the listed snapshot dates given as a ``run_date`` table.

    ``days`` defaults to the calendar span of the lines, and ``records`` to their :func:`bronze_records`.
    """
    recs = bronze_records(lines) if records is None else records
    per_id = recs.groupBy("run_date", "id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in REQUIRED_FIELDS],
        *[F.bool_or(f"has_{c}").alias(f"has_{c}") for c in REQUIRED_FIELDS],
    )
    per_day = per_id.groupBy("run_date").agg(
        F.sum("n").alias("records"),
        *[F.sum(f"nulls_{c}").alias(f"nulls_{c}") for c in REQUIRED_FIELDS],
        *[F.bool_or(f"has_{c}").alias(f"has_{c}") for c in REQUIRED_FIELDS],
        F.count_if(F.col("n") > 1).alias("repeated_ids"),
    )
    days = calendar_days(lines) if days is None else days.select("run_date")
    listed = listed.select("run_date").distinct().withColumn("listed", F.lit(True))
    facts = days.join(listed, "run_date", "left").join(per_day, "run_date", "left")
    return facts.select(
        "run_date",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        *[F.coalesce(f"nulls_{c}", F.lit(0)).cast("bigint").alias(f"nulls_{c}") for c in REQUIRED_FIELDS],
        *[F.coalesce(f"has_{c}", F.lit(False)).alias(f"has_{c}") for c in REQUIRED_FIELDS],
        F.coalesce("repeated_ids", F.lit(0)).cast("bigint").alias("repeated_ids"),
    )


def present_fields(names: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Array of the required field names some record carries."""
    return F.array_compact(F.array(*[F.when(F.col(f"has_{c}"), F.lit(c)) for c in names]))


def bronze_checks() -> list[Q.Check]:
    listed = F.col("listed")
    return [
        Q.exists(snapshot_key("run_date"), listed),
        Q.non_empty(F.col("records"), applies=listed),
        Q.required_columns(REQUIRED_FIELDS, present_fields(), applies=listed),
        *[
            Q.not_null(c, F.col(f"nulls_{c}"), Q.WARN, applies=listed & F.col(f"has_{c}"))
            for c in REQUIRED_FIELDS
        ],
        Q.unique(["id"], F.col("repeated_ids"), applies=listed & F.col("has_id")),
    ]


def bronze_report(lines: DataFrame, objects: DataFrame, with_order: bool = False) -> DataFrame:
    return Q.report(bronze_facts(lines, objects), "bronze", bronze_checks(), with_order)


def bronze_report_for(
    lines: DataFrame, listed: DataFrame, with_order: bool = False, days: DataFrame | None = None
) -> DataFrame:
    return Q.report(bronze_facts_for(lines, listed, days), "bronze", bronze_checks(), with_order)


def _stored(manifest: DataFrame) -> DataFrame:
    return manifest.select("run_date", F.lit(True).alias("stored"), F.col("columns"))


def silver_facts(
    spark: SparkSession, lake: Lake, days: DataFrame, run_dates: Sequence[str] | None = None, ids: bool = True
) -> DataFrame:
    """One row per day: stored or not, rows, null states and types, repeated ids.

    ``run_dates``, when the days are known, limits the read to their tables.  Without ``ids``, repeated
    ones are left out, and the ids are neither read nor shuffled.
    """
    silver = read_silver(spark, lake, run_dates)
    per_id = silver.groupBy("run_date", *(["id"] if ids else [])).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("state").isNull()).alias("null_state"),
        F.count_if(F.col("brewery_type").isNull()).alias("null_type"),
    )
    per_day = per_id.groupBy("run_date").agg(
        F.sum("n").alias("rows"),
        F.sum("null_state").alias("null_state"),
        F.sum("null_type").alias("null_type"),
        F.count_if(F.col("n") > 1).alias("repeated_ids"),
    )
    facts = days.join(_stored(silver_manifest(spark, lake)), "run_date", "left").join(
        per_day, "run_date", "left"
    )
    return facts.select(
        "run_date",
        F.coalesce("stored", F.lit(False)).alias("stored"),
        *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("rows", "null_state", "null_type", *(["repeated_ids"] if ids else []))
        ],
    )


def silver_checks() -> list[Q.Check]:
    stored = F.col("stored")
    return [
        Q.non_empty(F.col("rows"), present=stored),
        Q.not_null("state", F.col("null_state"), applies=stored),
        Q.not_null("brewery_type", F.col("null_type"), applies=stored),
        Q.unique(["id"], F.col("repeated_ids"), applies=stored),
    ]


def silver_report(
    spark: SparkSession, lake: Lake, days: DataFrame, with_order: bool = False,
    run_dates: Sequence[str] | None = None,
) -> DataFrame:
    return Q.report(silver_facts(spark, lake, days, run_dates), "silver", silver_checks(), with_order)


def gold_facts(
    spark: SparkSession, lake: Lake, days: DataFrame, run_dates: Sequence[str] | None = None
) -> DataFrame:
    """One row per day: stored or not, its columns, rows, non-positive counts, repeated pairs."""
    gold = read_gold(spark, lake, run_dates)
    per_pair = gold.groupBy("run_date", "state", "brewery_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("count") <= 0).alias("non_positive"),
    )
    per_day = per_pair.groupBy("run_date").agg(
        F.sum("n").alias("rows"),
        F.sum("non_positive").alias("non_positive"),
        F.count_if(F.col("n") > 1).alias("repeated_pairs"),
    )
    facts = days.join(_stored(gold_manifest(spark, lake)), "run_date", "left").join(
        per_day, "run_date", "left"
    )
    return facts.select(
        "run_date",
        F.coalesce("stored", F.lit(False)).alias("stored"),
        "columns",
        *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("rows", "non_positive", "repeated_pairs")
        ],
    )


def gold_checks() -> list[Q.Check]:
    stored = F.col("stored")
    has_count = F.coalesce(F.array_contains(F.col("columns"), "count"), F.lit(False))
    return [
        Q.non_empty(F.col("rows"), present=stored),
        Q.required_columns(GOLD_REQUIRED, F.col("columns"), applies=stored),
        Q.positive("count", F.col("non_positive"), applies=stored & has_count),
        Q.unique(["state", "brewery_type"], F.col("repeated_pairs"), applies=stored),
    ]


def gold_report(
    spark: SparkSession, lake: Lake, days: DataFrame, with_order: bool = False,
    run_dates: Sequence[str] | None = None,
) -> DataFrame:
    return Q.report(gold_facts(spark, lake, days, run_dates), "gold", gold_checks(), with_order)


def build_and_report_bronze(spark: SparkSession, lines: DataFrame, objects: DataFrame, lake: Lake) -> DataFrame:
    """Build silver and gold of every date and check bronze on the way, so that every line is parsed once."""
    with parsed_by_all_cores(spark):
        records = bronze_records(lines).persist(StorageLevel.DISK_ONLY)
        try:
            build_layers(spark, lines, lake, records=records)
            facts = bronze_facts_for(lines, listed_dates(objects), records=records)
            return worked_out_once(Q.report(facts, "bronze", bronze_checks(), with_order=True))
        finally:
            records.unpersist()


def all_reports(
    spark: SparkSession, lines: DataFrame, objects: DataFrame, lake: Lake, with_order: bool = True,
    bronze: DataFrame | None = None,
) -> DataFrame:
    """Bronze, silver and gold reports of every day, stacked; that of ``bronze`` may be there already."""
    days = calendar_days(lines)
    return union_by_name(
        [
            bronze_report(lines, objects, with_order) if bronze is None else bronze,
            silver_report(spark, lake, days, with_order),
            gold_report(spark, lake, days, with_order),
        ]
    )


# Expected-result SQL (DuckDB) of the per-rule checks, over the table views; the
# stored silver and gold are stated by what they must hold once read back.
_BRONZE_DAY_FACTS = r"""
, per_day AS (
  SELECT run_date, count(*) AS records,
         count(*) FILTER (WHERE id IS NULL) AS nulls_id,
         count(*) FILTER (WHERE name IS NULL) AS nulls_name,
         count(*) FILTER (WHERE brewery_type IS NULL) AS nulls_brewery_type,
         count(*) FILTER (WHERE state IS NULL) AS nulls_state,
         count(*) FILTER (WHERE city IS NULL) AS nulls_city,
         bool_or(list_contains(keys, 'id')) AS has_id,
         bool_or(list_contains(keys, 'name')) AS has_name,
         bool_or(list_contains(keys, 'brewery_type')) AS has_brewery_type,
         bool_or(list_contains(keys, 'state')) AS has_state,
         bool_or(list_contains(keys, 'city')) AS has_city
  FROM snapshot GROUP BY run_date
),
repeated AS (
  SELECT run_date, count(*) AS repeated_ids FROM (
    SELECT run_date, id FROM snapshot GROUP BY run_date, id HAVING count(*) > 1
  ) GROUP BY run_date
),
facts AS (
  SELECT s.run_date, coalesce(p.records, 0) AS records,
         coalesce(nulls_id, 0) AS nulls_id, coalesce(nulls_name, 0) AS nulls_name,
         coalesce(nulls_brewery_type, 0) AS nulls_brewery_type,
         coalesce(nulls_state, 0) AS nulls_state, coalesce(nulls_city, 0) AS nulls_city,
         coalesce(has_id, false) AS has_id, coalesce(has_name, false) AS has_name,
         coalesce(has_brewery_type, false) AS has_brewery_type,
         coalesce(has_state, false) AS has_state, coalesce(has_city, false) AS has_city,
         coalesce(r.repeated_ids, 0) AS repeated_ids
  FROM span s JOIN listed l USING (run_date)
  LEFT JOIN per_day p USING (run_date) LEFT JOIN repeated r USING (run_date)
)
"""

BRONZE_EXISTS_SQL = with_snapshot(r"""
SELECT s.run_date, CAST(CASE WHEN l.run_date IS NULL THEN 1 ELSE 0 END AS BIGINT) AS violations,
       CASE WHEN l.run_date IS NULL THEN 'fail' ELSE 'pass' END AS status
FROM span s LEFT JOIN listed l USING (run_date)
""")

BRONZE_NON_EMPTY_SQL = with_snapshot(_BRONZE_DAY_FACTS + r"""
SELECT run_date, records, CAST(CASE WHEN records = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations,
       CASE WHEN records = 0 THEN 'fail' ELSE 'pass' END AS status
FROM facts
""")

BRONZE_REQUIRED_COLUMNS_SQL = with_snapshot(_BRONZE_DAY_FACTS + r"""
, missing AS (
  SELECT run_date, list_filter(['id', 'name', 'brewery_type', 'state', 'city'],
           lambda c: NOT list_contains(list_value(
             CASE WHEN has_id THEN 'id' END, CASE WHEN has_name THEN 'name' END,
             CASE WHEN has_brewery_type THEN 'brewery_type' END,
             CASE WHEN has_state THEN 'state' END, CASE WHEN has_city THEN 'city' END), c)) AS missing
  FROM facts
)
SELECT run_date, missing, CAST(len(missing) AS BIGINT) AS violations,
       CASE WHEN len(missing) > 0 THEN 'fail' ELSE 'pass' END AS status
FROM missing
""")

BRONZE_NULL_PROFILE_SQL = with_snapshot(_BRONZE_DAY_FACTS + r"""
, stacked AS (
  SELECT run_date, records, 'id' AS "column", nulls_id AS nulls FROM facts
  UNION ALL SELECT run_date, records, 'name', nulls_name FROM facts
  UNION ALL SELECT run_date, records, 'brewery_type', nulls_brewery_type FROM facts
  UNION ALL SELECT run_date, records, 'state', nulls_state FROM facts
  UNION ALL SELECT run_date, records, 'city', nulls_city FROM facts
)
SELECT run_date, "column", records, nulls, CASE WHEN nulls > 0 THEN 'warn' ELSE 'pass' END AS status
FROM stacked
""")

BRONZE_UNIQUE_ID_SQL = with_snapshot(_BRONZE_DAY_FACTS + r"""
SELECT run_date, repeated_ids AS violations, CASE WHEN repeated_ids > 0 THEN 'fail' ELSE 'pass' END AS status
FROM facts
""")

_STORED_DAYS = r"""
, stored AS (SELECT DISTINCT run_date FROM snapshot)
"""

SILVER_NON_EMPTY_SQL = with_snapshot(r"""
, rows_ AS (SELECT run_date, count(*) AS n FROM silver GROUP BY run_date)
SELECT s.run_date, coalesce(r.n, 0) AS rows,
       CAST(CASE WHEN coalesce(r.n, 0) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations,
       CASE WHEN coalesce(r.n, 0) = 0 THEN 'fail' ELSE 'pass' END AS status
FROM span s LEFT JOIN rows_ r USING (run_date)
""")

SILVER_STATE_NOT_NULL_SQL = with_snapshot(_STORED_DAYS + r"""
, v AS (SELECT run_date, count(*) FILTER (WHERE state IS NULL) AS n FROM silver GROUP BY run_date)
SELECT d.run_date, coalesce(v.n, 0) AS violations, CASE WHEN coalesce(v.n, 0) > 0 THEN 'fail' ELSE 'pass' END AS status
FROM stored d LEFT JOIN v USING (run_date)
""")

SILVER_TYPE_NOT_NULL_SQL = with_snapshot(_STORED_DAYS + r"""
, v AS (SELECT run_date, count(*) FILTER (WHERE brewery_type IS NULL) AS n FROM silver GROUP BY run_date)
SELECT d.run_date, coalesce(v.n, 0) AS violations, CASE WHEN coalesce(v.n, 0) > 0 THEN 'fail' ELSE 'pass' END AS status
FROM stored d LEFT JOIN v USING (run_date)
""")

SILVER_UNIQUE_ID_SQL = with_snapshot(_STORED_DAYS + r"""
, v AS (SELECT run_date, count(*) AS n FROM (
          SELECT run_date, id FROM silver GROUP BY run_date, id HAVING count(*) > 1) GROUP BY run_date)
SELECT d.run_date, coalesce(v.n, 0) AS violations, CASE WHEN coalesce(v.n, 0) > 0 THEN 'fail' ELSE 'pass' END AS status
FROM stored d LEFT JOIN v USING (run_date)
""")

GOLD_NON_EMPTY_SQL = with_snapshot(r"""
, rows_ AS (SELECT run_date, count(*) AS n FROM gold GROUP BY run_date)
SELECT s.run_date, coalesce(r.n, 0) AS rows,
       CAST(CASE WHEN coalesce(r.n, 0) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations,
       CASE WHEN coalesce(r.n, 0) = 0 THEN 'fail' ELSE 'pass' END AS status
FROM span s LEFT JOIN rows_ r USING (run_date)
""")

GOLD_REQUIRED_COLUMNS_SQL = with_snapshot(_STORED_DAYS + r"""
SELECT run_date, []::VARCHAR[] AS missing, CAST(0 AS BIGINT) AS violations, 'pass' AS status FROM stored
""")

GOLD_POSITIVE_COUNT_SQL = with_snapshot(_STORED_DAYS + r"""
, v AS (SELECT run_date, count(*) FILTER (WHERE count <= 0) AS n FROM gold GROUP BY run_date)
SELECT d.run_date, coalesce(v.n, 0) AS violations, CASE WHEN coalesce(v.n, 0) > 0 THEN 'fail' ELSE 'pass' END AS status
FROM stored d LEFT JOIN v USING (run_date)
""")

GOLD_UNIQUE_GRAIN_SQL = with_snapshot(_STORED_DAYS + r"""
, v AS (SELECT run_date, count(*) AS n FROM (
          SELECT run_date, state, brewery_type FROM gold GROUP BY ALL HAVING count(*) > 1) GROUP BY run_date)
SELECT d.run_date, coalesce(v.n, 0) AS violations, CASE WHEN coalesce(v.n, 0) > 0 THEN 'fail' ELSE 'pass' END AS status
FROM stored d LEFT JOIN v USING (run_date)
""")
