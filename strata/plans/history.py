"""The history of every brewery over the daily snapshots, kept as a table of versions.

A version is a stretch of successive dates on which an id was listed with the same name, type and
place.  Versions lie in the table of the last date they hold for, so a new day rewrites only
those that were current, and a date that lands again only those that ended on the date before
it or later.  Each of these is cut around the landed dates, the new records are put in
their place, and neighbours that agree are joined.

Every date whose snapshot has a record has a table, if an empty one, which is how the dates
are remembered.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.sources.bronze import snapshot_records, with_snapshot
from strata.sources.lake import Lake
from strata.sources.tables import read_dated_tables, read_manifest, write_dated_tables

FACTS = ["name", "brewery_type", "state", "city"]
VERSION_SCHEMA = StructType([StructField(c, StringType()) for c in ("id", "valid_from", *FACTS)])


def latest_per_id(lines: DataFrame, facts: Sequence[str] = FACTS) -> DataFrame:
    """One row per run date and id: the facts of its last record in the date's snapshot."""
    records = snapshot_records(lines).where(F.col("id").isNotNull())
    last = records.groupBy("run_date", "id").agg(F.max_by(F.struct(*facts), "line_no").alias("r"))
    return last.select("run_date", "id", "r.*")


def update_history(spark: SparkSession, lines: DataFrame, lake: Lake, run_dates: Sequence[str] | None = None) -> None:
    """Take the latest landings of some dates, by default all of the lines', into the history."""
    root = lake.path("history")
    landed = {r[0] for r in lines.select("run_date").distinct().collect()} if run_dates is None else set(run_dates)
    if not landed:
        return
    lines = lines.where(F.col("run_date").isin(sorted(landed)))
    before = {r[0] for r in read_manifest(spark, root).select("run_date").collect()}
    listed = {r[0] for r in snapshot_records(lines).select("run_date").distinct().collect()}
    dates = sorted((before - landed) | listed)
    every = sorted(before | landed)
    since = max((d for d in every if d < min(landed)), default=min(landed))

    # Dates are few, so their order is written into the plan: the place of each among all dates,
    # and among those that have records.
    place = F.create_map(*(F.lit(x) for i, d in enumerate(every) for x in (d, i)))
    rank = F.create_map(*(F.lit(x) for i, d in enumerate(dates) for x in (d, i)), F.lit(""), F.lit(-1))
    names = F.array(*(F.lit(d) for d in every))
    old = read_dated_tables(spark, root, VERSION_SCHEMA, (), run_dates=[d for d in before if d >= since])
    first, last = place[F.col("valid_from")], place[F.col("run_date")]
    cuts = F.filter(F.array(*(F.lit(every.index(d)) for d in sorted(landed))), lambda i: i.between(first, last))
    ends = F.concat(F.array(first - 1), cuts, F.array(last + 1))
    pieces = F.transform(
        F.slice(ends, 2, F.size(ends) - 1), lambda end, i: F.struct((F.get(ends, i) + 1).alias("a"), (end - 1).alias("b"))
    )
    kept = old.select("id", *FACTS, F.inline(F.filter(pieces, lambda p: p["a"] <= p["b"])))
    kept = kept.select("id", *FACTS, F.get(names, "a").alias("valid_from"), F.get(names, "b").alias("valid_to"))
    new = latest_per_id(lines).select("id", *FACTS, F.col("run_date").alias("valid_from"), F.col("run_date").alias("valid_to"))

    by_id, facts = Window.partitionBy("id").orderBy("valid_from"), F.struct(*FACTS)
    follows = rank[F.lag("valid_to").over(by_id)] + 1 == rank[F.col("valid_from")]
    starts = ~F.coalesce(follows, F.lit(False)) | ~F.lag(facts).over(by_id).eqNullSafe(facts)
    numbered = kept.unionByName(new).withColumn("starts", starts.cast("int"))
    numbered = numbered.withColumn("version", F.sum("starts").over(by_id))
    joined = numbered.groupBy("id", "version").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("run_date"), F.first(facts).alias("f")
    )
    versions = joined.select("run_date", "id", "valid_from", *(F.col("f")[c].alias(c) for c in FACTS))
    write_dated_tables(spark, versions, root, [d for d in dates if d >= since], ())
    gone = before - set(dates)
    write_dated_tables(spark, versions.limit(0), root, gone, (), withdraw_absent=True)


def read_history(spark: SparkSession, lake: Lake) -> DataFrame:
    """All versions: id, valid_from, valid_to, the facts, and whether the version is current."""
    root = lake.path("history")
    newest = read_manifest(spark, root).agg(F.max("run_date")).first()[0]
    found = read_dated_tables(spark, root, VERSION_SCHEMA, ())
    current = F.col("run_date").eqNullSafe(F.lit(newest))
    return found.select("id", "valid_from", F.col("run_date").alias("valid_to"), *FACTS, current.alias("current"))


# Expected-result SQL (DuckDB) of the history over all dates.
HISTORY_SQL = with_snapshot(r"""
, dates AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS i FROM (SELECT DISTINCT run_date FROM snapshot)),
listed_ids AS (
  SELECT s.run_date, i, id, name, brewery_type, state, city FROM snapshot s JOIN dates USING (run_date)
  WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY s.run_date, id ORDER BY line_no DESC) = 1
),
marked AS (
  SELECT *, CASE WHEN lag(i) OVER w = i - 1 AND lag(name) OVER w IS NOT DISTINCT FROM name
                      AND lag(brewery_type) OVER w IS NOT DISTINCT FROM brewery_type
                      AND lag(state) OVER w IS NOT DISTINCT FROM state
                      AND lag(city) OVER w IS NOT DISTINCT FROM city THEN 0 ELSE 1 END AS starts
  FROM listed_ids WINDOW w AS (PARTITION BY id ORDER BY i)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY i) AS version FROM marked)
SELECT id, min(run_date), max(run_date), any_value(name), any_value(brewery_type), any_value(state), any_value(city),
       max(i) = (SELECT max(i) FROM dates)
FROM numbered GROUP BY id, version
""")
