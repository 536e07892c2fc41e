"""Physical plans: pruning, pushdown and the absence of line shuffles."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from strata.sources.bronze import landing_lines, read_bronze_lines
from strata.sources.tables import read_dated_tables, write_dated_tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_landing_is_a_broadcast_filter_of_lines(spark, data_dir):
    lines = read_bronze_lines(spark, os.path.join(data_dir, "sf0.001"))
    p = plan(landing_lines(lines))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "SortMergeJoin" not in p


def test_layers_are_written_by_many_tasks(spark, tmp_path):
    """Folders are spread over all cores at default settings, and a large one over several files."""
    states = F.concat(F.lit("S"), (F.col("id") % 40).cast("string"))
    rows = spark.range(4_000).select(
        F.when(F.col("id") % 2 == 0, "20250101").otherwise("20250102").alias("run_date"),
        F.when(F.col("id") % 4 == 0, "TX").when(F.col("id") != 7, states).alias("state"),
        F.col("id").cast("string").alias("id"),
    )
    written = write_dated_tables(spark, rows, str(tmp_path / "t"), rows_per_file=300)
    assert {r["run_date"]: r["rows"] for r in written.collect()} == {"20250101": 2_000, "20250102": 2_000}
    files = [f.name for f in (tmp_path / "t").rglob("part-*.parquet")]
    assert len({name.split("-")[1] for name in files}) >= min(8, spark.sparkContext.defaultParallelism)
    assert len(list((tmp_path / "t").glob("date=20250101/*/state=TX/part-*"))) in (2, 3, 4)
    assert len(list((tmp_path / "t").glob("date=*/*/state=S*/part-*"))) == 30
    back = read_dated_tables(spark, str(tmp_path / "t"), rows.select("id", "state").schema)
    assert back.exceptAll(rows.select("run_date", "id", "state")).count() == 0 and back.count() == 4_000
