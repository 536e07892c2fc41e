"""Inventory of the objects under a store prefix, as a table.

``binaryFile`` lists files without reading their content when only metadata
columns are selected.  A prefix that does not exist lists nothing (an empty
table, not an error).  Zero-byte files are not listed by ``binaryFile``; a
prefix that exists but lists nothing still counts as present for the
existence check, so an empty snapshot is reported by the emptiness check.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = "key string, size_bytes bigint, last_modified timestamp"


def list_objects(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """One row per file under ``root`` (recursively): key relative to root, size, modification time."""
    base = root.rstrip("/")
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", pattern)
            .load(base)
            .select("path", "length", "modificationTime")
        )
    except AnalysisException:
        return spark.createDataFrame([], LISTING_SCHEMA)
    marker = base.split("://")[-1].split(":", 1)[-1] + "/"
    return files.select(
        F.substring_index(F.col("path"), marker, -1).alias("key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    )
