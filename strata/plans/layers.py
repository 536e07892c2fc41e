"""Silver and gold builds, and reading the stored layers back.

Silver(D) is every record of D's snapshot whose ``state`` is not null, with
``id, name, brewery_type, state, city`` as read -- nothing trimmed, recased,
cast or deduplicated -- stored partitioned by state.  Gold(D) counts stored
silver rows per ``(state, brewery_type)``, null being a value, and is stored
partitioned by state too.  Both are read back through a declared schema, so a
state keeps its exact text (``01`` and ``1`` stay apart), except the empty
string, which a partition directory cannot hold and which reads back null.
"""

from __future__ import annotations

from datetime import datetime
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from strata.operators.refine import drop_null_rows, group_count, project_columns
from strata.sources.bronze import LATEST, landing_lines, parsed_by_all_cores, records_read_once, with_snapshot
from strata.sources.lake import Lake
from strata.sources.tables import (
    GOLD_SCHEMA,
    SILVER_SCHEMA,
    read_dated_tables,
    read_manifest,
    write_dated_tables,
)

SILVER_COLUMNS = tuple(SILVER_SCHEMA.names)


def silver_rows(records: DataFrame) -> DataFrame:
    """Records with a non-null state, projected to the silver columns."""
    return project_columns(drop_null_rows(records, ["state"]), ["run_date", *SILVER_COLUMNS])


def gold_rows(silver: DataFrame) -> DataFrame:
    """Rows of silver per run date, state and brewery type."""
    return group_count(silver, ["run_date", "state", "brewery_type"], "count")


def build_silver(
    spark: SparkSession,
    lines: DataFrame,
    lake: Lake,
    which: str = LATEST,
    run_dates: Sequence[str] | None = None,
    records: DataFrame | None = None,
) -> DataFrame:
    """Replace Silver(D) for every given date, by default all dates of the lines.

    A date whose records all lack a state gets a table without rows; one whose landing has no
    record loses its table.  Returns the dates that have a table afterwards.

    The rows are counted before they are written.  They stay on the executors' disks in between, so
    that every line is parsed once.  A caller that keeps the ``records`` of these dates itself, for more
    than silver, passes them.
    """
    if run_dates is None:
        run_dates = [r[0] for r in lines.select("run_date").distinct().collect()]
    if records is None:
        wanted = lines.where(F.col("run_date").isin(list(run_dates)))
        rows = records_read_once(landing_lines(wanted, which)).select("run_date", *SILVER_COLUMNS)
        kept = rows.persist(StorageLevel.DISK_ONLY)
    else:
        rows, kept = records.select("run_date", *SILVER_COLUMNS), None
    try:
        with parsed_by_all_cores(spark):
            return write_dated_tables(
                spark,
                rows,
                lake.silver,
                run_dates=run_dates,
                fmt=lake.table_format,
                commit_filter=F.col("state").isNotNull(),
                withdraw_absent=True,
            )
    finally:
        if kept is not None:
            kept.unpersist()


def build_gold(spark: SparkSession, lake: Lake, run_dates: Sequence[str]) -> DataFrame:
    """Replace Gold(D) from the stored Silver(D) of each given date.

    A date without a silver table loses its gold table too.
    """
    stored = {r[0] for r in silver_manifest(spark, lake).select("run_date").collect()}
    # Counts are few beside the rows they stand for, so they need no more parts than there are cores.
    counts = gold_rows(read_silver(spark, lake, run_dates)).coalesce(spark.sparkContext.defaultParallelism)
    gold = counts.persist(StorageLevel.DISK_ONLY)
    with_silver = [d for d in run_dates if d in stored]
    write = lambda rows, dates, absent: write_dated_tables(
        spark, rows, lake.gold, run_dates=dates, fmt=lake.table_format, withdraw_absent=absent
    )
    try:
        built = write(gold, with_silver, False)
        if len(with_silver) < len(run_dates):
            write(gold.limit(0), [d for d in run_dates if d not in stored], True)
        return built
    finally:
        gold.unpersist()


def build_layers(
    spark: SparkSession,
    lines: DataFrame,
    lake: Lake,
    which: str = LATEST,
    run_dates: Sequence[str] | None = None,
    records: DataFrame | None = None,
) -> list[str]:
    """Build silver then gold for the given dates; return those that have records."""
    if run_dates is None:
        run_dates = [r[0] for r in lines.select("run_date").distinct().collect()]
    written = build_silver(spark, lines, lake, which, run_dates, records)
    build_gold(spark, lake, run_dates)
    return sorted(r["run_date"] for r in written.select("run_date").collect())


def read_silver(
    spark: SparkSession, lake: Lake, run_dates: Sequence[str] | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Stored silver rows of every date that has a table: run_date + silver columns."""
    return read_dated_tables(
        spark, lake.silver, SILVER_SCHEMA, fmt=lake.table_format, run_dates=run_dates, as_of=as_of
    )


def read_gold(
    spark: SparkSession, lake: Lake, run_dates: Sequence[str] | None = None, as_of: datetime | None = None
) -> DataFrame:
    """Stored gold rows of every date that has a table: run_date, state, brewery_type, count."""
    return read_dated_tables(spark, lake.gold, GOLD_SCHEMA, fmt=lake.table_format, run_dates=run_dates, as_of=as_of)


def silver_manifest(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_manifest(spark, lake.silver)


def gold_manifest(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_manifest(spark, lake.gold)


# Expected-result SQL (DuckDB) of the stored layers as read back, over the table views.
SILVER_ROWS_SQL = with_snapshot("SELECT run_date, id, name, brewery_type, state, city FROM silver")
GOLD_COUNTS_SQL = with_snapshot("SELECT run_date, state, brewery_type, count FROM gold")
