"""Fetching live endpoints for many run dates at once, with retries, and landing what is complete.

Every source and run date makes its tries side by side.  A try asks for pages from 1 up, some at a
time, as the number of pages is unknown.  It succeeds at the first empty page; an error status, no
response or a body that is not a JSON array fails it, and the next try begins at page 1.  Each wave
of answers is stored once, in a fetch log of this run, so nothing is requested twice by Spark, and
a repeated run never mixes its pages with earlier ones.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import join_small
from strata.plans.ingest import DEFAULT_MAX_TRIES, land_snapshots
from strata.sources import fetchlog as FL
from strata.sources.lake import Lake
from strata.sources.paginated import DEFAULT_PER_PAGE, fetch_pages

TARGET = ["run_date", "source"]


def fetch_tries(
    spark: SparkSession,
    targets: DataFrame,
    log_path: str,
    answer: Callable[[DataFrame], DataFrame] = fetch_pages,
    max_tries: int = DEFAULT_MAX_TRIES,
    wait_seconds: float = 60.0,
    wave_pages: int = 16,
    task_pages: int = 4,
) -> DataFrame:
    """Fetch every target (``run_date, source``) into a log; return how each ended.

    Columns: run_date, source, attempt (the last try), first_page, outcome and end_page.  ``answer``
    turns a table of requests into one of answers.  After a wave with failures, ``wait_seconds`` pass.
    """
    state = targets.select(*TARGET).distinct().withColumns(
        {"attempt": F.lit(1), "first_page": F.lit(1), "outcome": F.lit(None).cast("string"), "end_page": F.lit(None).cast("int")}
    )
    state, wave = state.checkpoint(), 0
    while waiting := state.where("outcome is null").count():
        pages = F.sequence("first_page", F.col("first_page") + wave_pages - 1)
        asked = state.where("outcome is null").select(*TARGET, "attempt", F.explode(pages).alias("page"))
        asked = asked.withColumn("per_page", F.lit(DEFAULT_PER_PAGE))
        tasks = -(-waiting * wave_pages // task_pages)
        answers = answer(asked.repartition(tasks, *TARGET, "page"))
        elements = F.when(F.col("status") == 200, F.json_array_length("body"))
        wave += 1
        answers.withColumn("elements", elements).write.parquet(f"{log_path}/wave={wave}")
        ended = (
            spark.read.parquet(f"{log_path}/wave={wave}")
            .where("coalesce(elements, 0) = 0")
            .groupBy(*TARGET)
            .agg(F.min(F.struct("page", F.col("elements").isNull().alias("error"))).alias("end"))
        )
        going, error = F.col("outcome").isNull(), F.col("end.error")
        again = going & error & (F.col("attempt") < max_tries)
        after = {
            "outcome": F.when(going & ~error, FL.OK).when(going & error & ~again, FL.FAILED).otherwise(F.col("outcome")),
            "end_page": F.when(going & ~again, F.col("end.page")).otherwise(F.col("end_page")),
            "first_page": F.when(again, 1).when(going, F.col("first_page") + wave_pages).otherwise(F.col("first_page")),
            "attempt": F.when(again, F.col("attempt") + 1).otherwise(F.col("attempt")),
        }
        # All four are worked out from the state before this wave.
        state = join_small(state, ended, TARGET, "left").select(*TARGET, *(c.alias(n) for n, c in after.items()))
        state = state.checkpoint()
        if wait_seconds and state.where("outcome is null and first_page = 1").count():
            time.sleep(wait_seconds)
    return state


def ingest_live(
    spark: SparkSession,
    targets: DataFrame,
    lake: Lake,
    answer: Callable[[DataFrame], DataFrame] = fetch_pages,
    **fetching,
) -> DataFrame:
    """Fetch every target and land each run date whose sources all succeed.

    A date that does not land keeps its earlier snapshot.  Returns one row per target: run_date,
    source, tries, outcome, and the pages and records of a success.
    """
    log_path = lake.path("fetch_log", f"run={uuid.uuid4().hex}")
    ends = fetch_tries(spark, targets, log_path, answer, **fetching)
    good = ends.where(F.col("outcome") == FL.OK).select(*TARGET, "attempt", "end_page")
    if good.isEmpty():
        counts = good.select(*TARGET, F.lit(None).cast("long").alias("records"))
    else:
        log = spark.read.parquet(log_path)
        pages = join_small(log, good, [*TARGET, "attempt"]).where("page < end_page")
        counts = pages.groupBy(*TARGET).agg(F.sum("elements").cast("long").alias("records"))
        dates = sorted(r[0] for r in FL.landed_dates(ends).collect())
        if dates:
            records = FL.page_records(pages.where(F.col("run_date").isin(dates))).checkpoint()
            land_snapshots(spark, records, dates, lake)
    ok = F.col("outcome") == FL.OK
    return ends.join(counts, TARGET, "left").select(
        *TARGET,
        F.col("attempt").alias("tries"),
        "outcome",
        F.when(ok, F.col("end_page") - 1).alias("pages"),
        F.when(ok, F.coalesce("records", F.lit(0).cast("long"))).alias("records"),
    )
