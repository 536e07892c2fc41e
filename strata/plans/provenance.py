"""Which logged request supplied how much of each gold count.

Records keep the id of the request that brought them while they are refined and counted, so
the counts of one state and type add up to the gold table's count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from strata.operators.refine import drop_null_rows
from strata.plans.ingest import landed_records
from strata.sources.lake import Lake
from strata.sources.tables import read_dated_tables, write_dated_tables

PROVENANCE_SCHEMA = StructType(
    [
        StructField("state", StringType()),
        StructField("brewery_type", StringType()),
        StructField("request_id", LongType()),
        StructField("source", StringType()),
        StructField("page", IntegerType()),
        StructField("records", LongType()),
    ]
)


def gold_provenance(spark: SparkSession, pages: DataFrame, lake: Lake) -> DataFrame:
    """Per landed date, state, brewery type and request: the records that it supplied.

    ``pages`` is the fetch log.  Each date's rows are kept as a table beside its gold table.
    """
    records, dates = landed_records(pages)
    # As gold reads it back, an empty state is none.
    silver = drop_null_rows(records, ["state"]).withColumn("state", F.nullif("state", F.lit("")))
    request = ["request_id", "source", "page"]
    counts = silver.groupBy("run_date", "state", "brewery_type", *request).agg(F.count("*").alias("records"))
    root = lake.path("gold_provenance")
    write_dated_tables(spark, counts.withColumn("page", F.col("page").cast("int")), root, dates, ())
    return read_dated_tables(spark, root, PROVENANCE_SCHEMA, ())


# Expected-result SQL (DuckDB) over the fetch log.
PROVENANCE_SQL = r"""
WITH log AS (
  SELECT DISTINCT ON (request_id) request_id, source, run_date, attempt, page,
         CASE WHEN status = 200 AND json_valid(body) THEN CASE WHEN json_type(body) = 'ARRAY' THEN body END END AS body
  FROM api_pages
),
last AS (SELECT * FROM log QUALIFY attempt = max(attempt) OVER (PARTITION BY source, run_date)),
ends AS (
  SELECT source, run_date, min(page) FILTER (WHERE body IS NULL) AS bad,
         min(page) FILTER (WHERE CASE WHEN body IS NULL THEN false ELSE json_array_length(body) = 0 END) AS done
  FROM last GROUP BY source, run_date
),
outcomes AS (
  SELECT e.source, e.run_date, done,
         coalesce(done < coalesce(bad, done + 1), false) AND
         (SELECT count(DISTINCT page) FROM last l
          WHERE l.source = e.source AND l.run_date = e.run_date AND l.page BETWEEN 1 AND e.done) = done AS ok
  FROM ends e
),
landed AS (SELECT run_date FROM outcomes GROUP BY run_date HAVING bool_and(ok)),
records AS (
  SELECT l.run_date, request_id, l.source, page, unnest(CAST(body AS JSON[])) AS r
  FROM last l JOIN outcomes o USING (source, run_date) JOIN landed USING (run_date)
  WHERE page < done
)
SELECT run_date, nullif(r ->> '$.state', '') AS state, r ->> '$.brewery_type' AS brewery_type, request_id,
       source, page, count(*) AS records
FROM records WHERE r ->> '$.state' IS NOT NULL GROUP BY ALL
"""
