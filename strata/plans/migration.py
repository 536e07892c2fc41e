"""Moving the stored layers to another file format, with proof that no row changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.layers import gold_manifest, read_gold, read_silver, silver_manifest
from strata.sources.bronze import with_snapshot
from strata.sources.lake import Lake
from strata.sources.tables import write_dated_tables


def compare_tables(old: DataFrame, new: DataFrame, by: str = "run_date") -> DataFrame:
    """Per value of ``by``: the rows of each table, and how many have no equal row in the other.

    Repeats count, and null equals null.  Rows are added up with a sign for the side they come
    from, within tasks first, so no row is looked up in the other table.
    """
    side = lambda df, n: df.select(F.struct(*old.columns).alias("row"), F.lit(n).alias("side"))
    per_row = side(old, 1).unionByName(side(new, -1)).groupBy("row")
    counts = per_row.agg(F.count_if(F.col("side") == 1).alias("before"), F.count_if(F.col("side") == -1).alias("after"))
    return counts.groupBy(F.col("row")[by].alias(by)).agg(
        F.sum("before").alias("rows"),
        F.sum("after").alias("migrated_rows"),
        F.sum(F.abs(F.col("before") - F.col("after"))).alias("differing"),
    )


def migrate_layers(spark: SparkSession, old: Lake, new: Lake) -> DataFrame:
    """Copy every date's silver and gold table to the format of ``new`` and compare them.

    The old tables stay.  Returns run_date, layer, rows, migrated_rows and differing, also for
    tables without rows.
    """
    results = []
    for layer, read, manifest, root in (
        ("silver", read_silver, silver_manifest, new.silver),
        ("gold", read_gold, gold_manifest, new.gold),
    ):
        dates = manifest(spark, old).select("run_date")
        write_dated_tables(spark, read(spark, old), root, [r[0] for r in dates.collect()], fmt=new.table_format)
        counts = dates.join(compare_tables(read(spark, old), read(spark, new)), "run_date", "left")
        columns = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "migrated_rows", "differing")]
        results.append(counts.select("run_date", F.lit(layer).alias("layer"), *columns))
    return results[0].unionByName(results[1])


# Expected-result SQL (DuckDB): both copies hold what each date's layers must hold.
MIGRATED_SQL = with_snapshot(r"""
, d AS (SELECT DISTINCT run_date FROM snapshot),
n AS (SELECT run_date, 'silver' AS layer, count(*) AS n FROM silver GROUP BY run_date
      UNION ALL SELECT run_date, 'gold', count(*) FROM gold GROUP BY run_date)
SELECT run_date, layer, coalesce(n, 0) AS rows, coalesce(n, 0) AS migrated_rows, 0 AS differing
FROM (SELECT run_date, unnest(['silver', 'gold']) AS layer FROM d) LEFT JOIN n USING (run_date, layer)
""")
