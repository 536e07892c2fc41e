"""Bronze records landed from a streamed fetch log.

Log rows arrive late, repeated and out of order.  Each batch adds its rows to a page log,
under its batch id, so that one that runs again replaces its own part; copies of a request
are dropped when the log is read.  A date is taken to be fetched once a batch brings nothing
new for it, or all available rows have been read.  Only then are its attempts resolved and
its snapshot written, or withdrawn if it does not land; later rows reopen it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from strata.plans.ingest import landed_records
from strata.sources.fetchlog import PAGE_LOG_SCHEMA
from strata.sources.tables import read_dated_tables, write_dated_tables

RECORD_SCHEMA = StructType(
    [StructField("source", StringType()), StructField("page", IntegerType()), StructField("pos", IntegerType())]
    + [StructField(name, StringType()) for name in ("id", "state", "brewery_type")]
)


def read_pages_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAGE_LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def land_fetched(spark: SparkSession, root: str, before_batch: int | None = None) -> list[str]:
    """Resolve the dates with rows newer than their snapshot; return them.

    With ``before_batch``, dates that have rows of that batch or a later one stay open.
    """
    try:
        log = spark.read.schema(f"{PAGE_LOG_SCHEMA}, batch bigint, date string").parquet(f"{root}/page_log")
    except AnalysisException:
        return []
    newest = log.groupBy("date").agg(F.max("batch").alias("batch"))
    try:
        settled = spark.read.schema("date string, batch bigint").parquet(f"{root}/settled")
        newest = newest.join(settled, ["date", "batch"], "left_anti")
    except AnalysisException:
        pass  # nothing has landed yet
    if before_batch is not None:
        newest = newest.where(F.col("batch") < before_batch)
    ready = newest.collect()
    dates = sorted(r["date"] for r in ready)
    if dates:
        records, _ = landed_records(log.where(F.col("date").isin(dates)).drop("batch", "date"))
        rows = records.select("run_date", *RECORD_SCHEMA.names)
        write_dated_tables(spark, rows, f"{root}/bronze", dates, partition_by=(), withdraw_absent=True)
        done = spark.createDataFrame(ready, "date string, batch bigint")
        done.coalesce(1).write.mode("append").parquet(f"{root}/settled")
    return dates


def start(pages: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Collect the streamed pages under ``root`` and land each date once it is fetched."""

    def collect(batch: DataFrame, batch_id: int) -> None:
        part = batch.withColumns({"batch": F.lit(batch_id).cast("long"), "date": F.col("run_date")})
        writer = part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch", "date").parquet(f"{root}/page_log")
        land_fetched(batch.sparkSession, root, before_batch=batch_id)

    writer = pages.writeStream.option("checkpointLocation", f"{root}/progress").foreachBatch(collect)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def landed_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Records of the dates that have landed."""
    return read_dated_tables(spark, f"{root}/bronze", RECORD_SCHEMA, partition_by=())
