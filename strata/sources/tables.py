"""Dated, partitioned snapshot tables (bronze snapshots, silver, gold and quarantine).

Each run date owns one table.  Writing it puts the rows into a new version folder,
``<root>/date=YYYYMMDD/version=V``, partitioned by the table's own columns, and then adds a
line to ``<root>/_manifest`` that makes the version the date's current one.  Readers open
only the current versions, so a write that fails at any point leaves every stored table as
it was, a date is always replaced whole, and other dates are never touched.

A date may have a table without rows, which leaves no folder, or may be withdrawn: then
it has no table, as if it had never been written.  Earlier versions stay until they are
removed, and can be read as of any time.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from contextlib import contextmanager
from typing import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from strata.functions.dates import validate_run_date
from strata.operators.joins import join_small

log = logging.getLogger(__name__)

DATE_DIR = "date"
VERSION_DIR = "version"

MANIFEST_SCHEMA = StructType(
    [
        StructField("run_date", StringType()),
        StructField("number", LongType()),
        StructField("version", StringType()),
        StructField("rows", LongType()),
        StructField("columns", ArrayType(StringType())),
        StructField("written_at", TimestampType()),
    ]
)

MANIFEST_IN_MEMORY = pa.schema(
    [
        ("run_date", pa.string()),
        ("number", pa.int64()),
        ("version", pa.string()),
        ("rows", pa.int64()),
        ("columns", pa.list_(pa.string())),
        ("written_at", pa.timestamp("us", "UTC")),
    ]
)

# A commit moves whole folders into place, which takes less time than creating each a second time there.
# Nothing reads them before the manifest names their version.
COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}

# In local and mounted folders, every file would get a second one with its checksums, which takes as long to
# create as the first.  Parquet pages hold checksums of their own; files of other formats keep the second.
PARQUET_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Creating a file takes about as long as writing thousands of rows.
FOLDERS_PER_TASK = 500

# From so many paths on, Spark lists them in one job, with their subfolders.  Below, it goes through
# them one after the other and starts a job for each that has many subfolders.
LISTING_THRESHOLD = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def manifest_path(root: str) -> str:
    return f"{root.rstrip('/')}/_manifest"


def _as_manifest(spark: SparkSession, lines: Sequence[tuple]) -> DataFrame:
    """Manifest lines as values within the plan.  A table made from plain tuples would start Python on every core."""
    named = [dict(zip(MANIFEST_SCHEMA.names, line)) for line in lines]
    return spark.createDataFrame(pa.Table.from_pylist(named, MANIFEST_IN_MEMORY), MANIFEST_SCHEMA)


def _manifest_lines(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path(root))
    except AnalysisException:
        return _as_manifest(spark, [])


def write_dated_tables(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    run_dates: Iterable[str] | None = None,
    partition_by: Sequence[str] = ("state",),
    date_col: str = "run_date",
    fmt: str = "parquet",
    commit_filter: Column | None = None,
    withdraw_absent: bool = False,
    rows_per_file: int = 2_000_000,
) -> DataFrame:
    """Replace the tables of the given run dates; return those that have one, with their ``rows``.

    ``run_dates`` lists the dates to replace (default: those in ``df``); rows of others are
    ignored.  A listed date without rows in ``df`` gets a table without rows, or none at all
    with ``withdraw_absent``.  ``commit_filter`` drops rows as they are written, so a date
    whose rows all fail it still has a table.

    All dates are written by one job.  The time of a write lies in its many folders, so they are
    dealt out to as many tasks as run at once, or more if there are very many rows; a folder gets
    its rows from one task, unless it has over ``rows_per_file``.  Counting them first also
    tells how many rows each table has.
    """
    wanted = None if run_dates is None else {validate_run_date(d) for d in run_dates}
    if wanted is not None and not wanted:
        return _as_manifest(spark, [])
    source = df if wanted is None else df.where(F.col(date_col).isin(sorted(wanted)))
    kept = F.lit(True) if commit_filter is None else F.coalesce(commit_filter, F.lit(False))
    folders = source.groupBy(date_col, *partition_by).agg(F.count_if(kept).alias("rows"))
    files = F.ceil(F.col("rows") / rows_per_file)
    totals = folders.groupBy(date_col).agg(F.sum("rows").alias("rows"), F.sum(files).alias("files"), F.max(files).alias("most"))
    sizes = {validate_run_date(r[0]): r for r in totals.collect()}

    version = uuid.uuid4().hex
    columns = [c for c in df.columns if c not in (date_col, *partition_by)]
    total, parts = sum(r["rows"] for r in sizes.values()), sum(r["files"] for r in sizes.values())
    if total:
        rows, spread = source.where(kept), [DATE_DIR, *partition_by]
        if any(r["most"] > 1 for r in sizes.values()):
            large = folders.where(files > 1).select(
                *(F.col(c).alias(f"large_{c}") for c in (date_col, *partition_by)), files.alias("files")
            )
            same = [rows[c].eqNullSafe(F.col(f"large_{c}")) for c in (date_col, *partition_by)]
            rows = join_small(rows, large, same, "left")
            spread.append(F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.coalesce("files", F.lit(1))))
        at_once = 2 * spark.sparkContext.defaultParallelism
        tasks = min(parts, max(at_once, -(-total // rows_per_file), parts // FOLDERS_PER_TASK))
        (
            rows.withColumns({DATE_DIR: F.col(date_col), VERSION_DIR: F.lit(version)})
            .repartition(tasks, *spread)
            .select(*columns, DATE_DIR, VERSION_DIR, *partition_by)
            .write.format(fmt)
            .options(**COMMIT_OPTIONS, **(PARQUET_OPTIONS if fmt == "parquet" else {}))
            .mode("append")
            .partitionBy(DATE_DIR, VERSION_DIR, *partition_by)
            .save(root)
        )
    number = (_manifest_lines(spark, root).agg(F.max("number")).first()[0] or 0) + 1
    now = _dt.datetime.now(_dt.timezone.utc)
    lines = [
        (
            d,
            number,
            None if withdraw_absent and d not in sizes else version,
            sizes[d]["rows"] if d in sizes else 0,
            [*columns, *partition_by],
            now,
        )
        for d in sorted(sizes if wanted is None else wanted)
    ]
    if lines:
        # One file, so that all dates switch to the new version at once.
        _as_manifest(spark, lines).coalesce(1).write.mode("append").parquet(manifest_path(root))
    log.info("%s: %d rows written for %d dates", root, total, len(lines))
    return _as_manifest(spark, [x for x in lines if x[2]])


def read_manifest(spark: SparkSession, root: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """The current version of each date that has a table and its rows, or the one current at ``as_of``.

    Writes are numbered, so the last one counts even if a clock was set back.
    """
    lines, kept = _manifest_lines(spark, root), F.col("rows").isNotNull()
    if as_of is not None:
        lines = lines.where((F.col("written_at") <= F.lit(as_of)) | ~kept)
    line = F.when(kept, F.struct("number", "written_at", "version", "rows", "columns"))
    stored = lines.groupBy("run_date", "version").agg(F.max(line).alias("m"), F.bool_and(kept).alias("kept"))
    latest = stored.where("kept").groupBy("run_date").agg(F.max("m").alias("m")).where("m.version is not null")
    return latest.select("run_date", "m.version", "m.rows", "m.columns", "m.written_at")


def version_path(root: str, run_date: str, version: str) -> str:
    return f"{root.rstrip('/')}/{DATE_DIR}={run_date}/{VERSION_DIR}={version}"


def forget_versions(spark: SparkSession, root: str, versions: Sequence[tuple[str, str]]) -> None:
    """Note in the manifest that versions, given as ``(run_date, version)``, can no longer be read.

    Their files are the caller's to delete afterwards.
    """
    now = _dt.datetime.now(_dt.timezone.utc)
    lines = [(run_date, None, version, None, None, now) for run_date, version in versions]
    if lines:
        _as_manifest(spark, lines).coalesce(1).write.mode("append").parquet(manifest_path(root))


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting of the session another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def _load(
    spark: SparkSession, root: str, paths: list[str], fmt: str, schema: StructType, partition_by: Sequence[str]
) -> DataFrame | None:
    """Rows under some folders of a root, or None if there are none."""
    data = [f for f in schema.fields if f.name not in partition_by]
    folders = [StructField(DATE_DIR, StringType()), StructField(VERSION_DIR, StringType())]
    folders += [f for f in schema.fields if f.name in partition_by]
    reader = spark.read.format(fmt).schema(StructType(data + folders)).option("basePath", root)
    try:
        with with_setting(spark, LISTING_THRESHOLD, "0"):
            return reader.load(paths) if paths else None
    except AnalysisException:
        return None


def read_dated_tables(
    spark: SparkSession,
    root: str,
    schema: StructType,
    partition_by: Sequence[str] = ("state",),
    fmt: str = "parquet",
    run_dates: Sequence[str] | None = None,
    as_of: _dt.datetime | None = None,
) -> DataFrame:
    """Rows of the current tables of all dates, or of ``run_dates``, with ``run_date`` first.

    ``schema`` names the table's columns, partition columns included; it is declared so that
    partition values stay the exact text written (``01`` and ``1`` stay apart) and no
    inference pass runs.  Only the folders of the versions read are listed.
    """
    current = read_manifest(spark, root, as_of).where("rows > 0")
    if run_dates is not None:
        current = current.where(F.col("run_date").isin(list(run_dates)))
    paths = [
        version_path(root, r["run_date"], r["version"])
        for r in current.select("run_date", "version").collect()
    ]
    found = _load(spark, root, sorted(paths), fmt, schema, partition_by)
    if found is None:
        return spark.createDataFrame([], StructType([StructField("run_date", StringType()), *schema.fields]))
    return found.select(F.col(DATE_DIR).alias("run_date"), *schema.names)


SILVER_SCHEMA = StructType(
    [StructField(n, StringType()) for n in ("id", "name", "brewery_type", "state", "city")]
)
GOLD_SCHEMA = StructType(
    [
        StructField("state", StringType()),
        StructField("brewery_type", StringType()),
        StructField("count", LongType()),
    ]
)
