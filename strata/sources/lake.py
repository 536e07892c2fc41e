"""Where the layers live.

Every table the pipeline writes sits under one lake root, a Hadoop URI that
all executors can reach.  Jobs that are not given a root take a fresh one
under the session's ``spark.checkpoint.dir``, the folder the cluster shares
for lineage-cutting state, so concurrent runs never see each other's tables.

Layout under the root::

    bronze/date=YYYYMMDD/version=V/part-*          landed JSON Lines snapshot
    silver/date=YYYYMMDD/version=V/state=S/part-*  refined records, partitioned by state
    gold/date=YYYYMMDD/version=V/state=S/part-*    counts per state and type
    quarantine/date=YYYYMMDD/version=V/part-*      lines that are not JSON objects
    <table>/_manifest/part-*                       the current version of each date
    reports/<layer>/date=YYYYMMDD/         quality reports
    metrics/gold/date=YYYYMMDD/            timestamped gold row counts
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

SHARED_DIR_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Falls back to the checkpoint folder set on the running context.
    """
    root = spark.conf.get(SHARED_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{SHARED_DIR_CONF} is not set; point it at a folder every executor shares"
        )
    return root.rstrip("/")


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder for one run, under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/strata/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Lake:
    """Paths of the layers under one root, and the format of silver and gold tables.

    Any file format that Spark can write partitioned will do, such as ``parquet`` or ``orc``.
    """

    root: str
    table_format: str = "parquet"

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "Lake":
        return cls(new_run_root(spark, name))

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def gold(self) -> str:
        return self.path("gold")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    def reports(self, layer: str) -> str:
        return self.path("reports", layer)

    def metrics(self, name: str) -> str:
        return self.path("metrics", name)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run has written itself; never one that it was told of."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
