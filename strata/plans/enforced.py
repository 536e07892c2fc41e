"""Runs that stop a day at its first failed check, while the other days go on.

Each layer is checked for all days at once; the next one is built, in one job, for the days
that passed.  So no layer of a day rests on one that failed, and its report shows why it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import calendar_days
from strata.operators import quality as Q
from strata.plans import validation as V
from strata.plans.layers import build_gold, build_silver, gold_manifest, silver_manifest
from strata.sources.bronze import with_snapshot
from strata.sources.lake import Lake

# What a stop is named after: the rule and, where a rule is applied to several, its column.
STOP_NAMES = {
    "bronze": {"unique id": "unique_id"},
    "silver": {"not_null state": "state_not_null", "not_null brewery_type": "type_not_null", "unique id": "unique_id"},
    "gold": {"positive count": "positive_count", "unique state,brewery_type": "unique_grain"},
}


def _stops(spark: SparkSession, lake: Lake, layer: str, report: DataFrame) -> dict[str, str]:
    """Keep a layer's report; return the days that fail and the name of the first rule they fail."""
    report = report.checkpoint()
    Q.write_report(report, lake.reports(layer))
    names = STOP_NAMES[layer]
    return {
        r["run_date"]: f"{layer}.{names.get(r['rule'] + ' ' + r['target'], r['rule'])}"
        for r in Q.first_failures(report).collect()
    }


def enforced_run(spark: SparkSession, lines: DataFrame, objects: DataFrame, lake: Lake) -> DataFrame:
    """Build every day of the span as far as its checks pass.

    Returns one row per day: run_date, stopped_at (``layer.rule``, null if nothing failed), and the
    rows of its silver and gold tables, null where none was written.  Null values in bronze are
    reported as warnings and stop nothing.
    """
    days = sorted(r[0] for r in calendar_days(lines).collect())
    stopped = _stops(spark, lake, "bronze", V.bronze_report(lines, objects, with_order=True))
    for layer, build, facts in (
        ("silver", lambda going: build_silver(spark, lines, lake, run_dates=going), V.silver_report),
        ("gold", lambda going: build_gold(spark, lake, going), V.gold_report),
    ):
        going = [d for d in days if d not in stopped]
        if going:
            build(going)
            reached = spark.createDataFrame([(d,) for d in going], "run_date string")
            stopped |= _stops(spark, lake, layer, facts(spark, lake, reached, with_order=True, run_dates=going))
    ends = spark.createDataFrame([(d, stopped.get(d)) for d in days], "run_date string, stopped_at string")
    silver = silver_manifest(spark, lake).select("run_date", F.col("rows").alias("silver_rows"))
    gold = gold_manifest(spark, lake).select("run_date", F.col("rows").alias("gold_rows"))
    return ends.join(silver, "run_date", "left").join(gold, "run_date", "left")


# Expected-result SQL (DuckDB): each day's first violated rule and the rows of the layers before it.
ENFORCED_RUN_SQL = with_snapshot(r"""
, b AS (
  SELECT run_date, count(*) AS records, list_distinct(flatten(list(keys))) AS keys FROM snapshot GROUP BY run_date
),
r AS (SELECT DISTINCT run_date FROM (SELECT run_date FROM snapshot GROUP BY run_date, id HAVING count(*) > 1)),
s AS (
  SELECT run_date, count(*) AS n, count(*) FILTER (WHERE state IS NULL) AS no_state,
         count(*) FILTER (WHERE brewery_type IS NULL) AS no_type
  FROM silver GROUP BY run_date
),
g AS (SELECT run_date, count(*) AS n FROM gold GROUP BY run_date),
stops AS (
  SELECT d.run_date, coalesce(s.n, 0) AS silver_rows, g.n AS gold_rows,
         CASE WHEN l.run_date IS NULL THEN 'bronze.exists'
              WHEN b.run_date IS NULL THEN 'bronze.non_empty'
              WHEN NOT list_has_all(b.keys, ['id', 'name', 'brewery_type', 'state', 'city']) THEN 'bronze.required_columns'
              WHEN r.run_date IS NOT NULL THEN 'bronze.unique_id'
              WHEN s.n IS NULL THEN 'silver.non_empty'
              WHEN no_state > 0 THEN 'silver.state_not_null'
              WHEN no_type > 0 THEN 'silver.type_not_null' END AS stopped_at
  FROM span d LEFT JOIN listed l USING (run_date) LEFT JOIN b USING (run_date) LEFT JOIN r USING (run_date)
  LEFT JOIN s USING (run_date) LEFT JOIN g USING (run_date)
)
SELECT run_date, stopped_at, CASE WHEN stopped_at LIKE 'bronze%' THEN NULL ELSE silver_rows END AS silver_rows,
       CASE WHEN stopped_at IS NULL THEN gold_rows END AS gold_rows
FROM stops
""")
