"""Which table versions the store keeps, and what they take up.

Every landing of a date gives its silver and gold table a new version, and the date's next landing
replaces it.  Versions replaced long ago can be removed; what the store then holds is read from
a live listing of its files, not from what was written.
"""

from __future__ import annotations

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.records import is_blank
from strata.operators.joins import join_small, worked_out_once
from strata.plans.layers import build_gold, build_silver
from strata.sources.bronze import with_snapshot
from strata.sources.lake import Lake, remove_own_folder
from strata.sources.listing import list_objects
from strata.sources.tables import forget_versions, version_path

log = logging.getLogger(__name__)

INVENTORY = "run_date string, layer string, landed_at timestamp_ntz, status string, rows long, version string"


class Version(NamedTuple):
    run_date: str
    layer: str
    landed_at: dt.datetime
    version: str
    rows: int
    replaced_at: dt.datetime | None


class VersionedStore:
    """The layers of a lake with a version per landing, as built by this run.

    Only versions that it has written itself are ever removed.
    """

    def __init__(self, spark: SparkSession, lake: Lake):
        self.spark = spark
        self.roots = {"silver": lake.silver, "gold": lake.gold}
        self.lake = lake
        self.versions: list[Version] = []
        self.removed: set[Version] = set()

    def add_landings(self, lines: DataFrame) -> None:
        """Store the layers of every landing, in order: each date's first, then each second, and so on.

        A landing without a line that is not blank stores nothing.
        """
        by_date = Window.partitionBy("run_date").orderBy("landed_at")
        landings = lines.where(~is_blank("line")).select("run_date", "landed_at").distinct()
        landings = landings.withColumns({"turn": F.row_number().over(by_date), "next": F.lead("landed_at").over(by_date)})
        # Finding them reads the text of every line, which is not to be done again for each turn.
        landings = worked_out_once(landings)
        turns = {}
        for r in landings.collect():
            turns.setdefault(r["turn"], {})[r["run_date"]] = r
        for turn in sorted(turns):
            landed = turns[turn]
            chosen = landings.where(F.col("turn") == turn).select("run_date", "landed_at")
            now = join_small(lines, chosen, ["run_date", "landed_at"])
            written = {
                "silver": build_silver(self.spark, now, self.lake, run_dates=sorted(landed)),
                "gold": build_gold(self.spark, self.lake, sorted(landed)),
            }
            for layer, tables in written.items():
                for t in tables.collect():
                    at = landed[t["run_date"]]
                    self.versions.append(Version(t["run_date"], layer, at["landed_at"], t["version"], t["rows"], at["next"]))

    def remove_replaced(self, before: dt.datetime) -> None:
        """Remove the versions that were replaced before an instant."""
        old = [v for v in self.versions if v.replaced_at and v.replaced_at < before and v not in self.removed]
        for layer, root in self.roots.items():
            # First out of the manifest: a stop in between leaves files, not unreadable tables.
            forget_versions(self.spark, root, [(v.run_date, v.version) for v in old if v.layer == layer])
        for v in old:
            remove_own_folder(self.spark, version_path(self.roots[v.layer], v.run_date, v.version))
        self.removed |= set(old)

    def files(self) -> DataFrame:
        """The stored files of both layers: layer, version (null if in no version's folder), and bytes."""
        found = None
        for layer, root in self.roots.items():
            listed = list_objects(self.spark, root).where(~F.col("key").startswith("_"))
            version = F.nullif(F.regexp_extract("key", r"^date=[0-9]{8}/version=([0-9a-f]+)/", 1), F.lit(""))
            some = listed.select(F.lit(layer).alias("layer"), version.alias("version"), "key", F.col("size_bytes").alias("bytes"))
            found = some if found is None else found.unionByName(some)
        return found

    def stray_files(self, files: DataFrame | None = None) -> DataFrame:
        """Stored files, as listed now or before, that belong to none of the versions that should be there."""
        known = [(v.layer, v.version) for v in self.versions if v not in self.removed]
        names = self.spark.createDataFrame(known, "layer string, version string").distinct()
        return (self.files() if files is None else files).join(names, ["layer", "version"], "left_anti")

    def inventory(self) -> DataFrame:
        """One row per version: its status, the rows written, and the files and bytes still stored."""
        status = lambda v: "current" if v.replaced_at is None else "removed" if v in self.removed else "kept"
        rows = [(v.run_date, v.layer, v.landed_at, status(v), v.rows, v.version) for v in self.versions]
        files = self.files()
        held = files.withColumn("run_date", F.regexp_extract("key", r"^date=([0-9]{8})/", 1))
        held = held.groupBy("run_date", "layer", "version").agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
        if stray := self.stray_files(files).count():
            log.warning("%d stored files belong to no version", stray)
        found = self.spark.createDataFrame(rows, INVENTORY).join(held, ["run_date", "layer", "version"], "left")
        counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("files", "bytes")]
        return found.select("run_date", "layer", "landed_at", "status", "rows", *counts)


# Expected-result SQL (DuckDB) of the versions with their status and rows; files and bytes depend on the store.
VERSIONS_SQL = with_snapshot(
    r"""
, landings AS (
  SELECT run_date, landed_at, lead(landed_at) OVER (PARTITION BY run_date ORDER BY landed_at) AS next
  FROM (SELECT DISTINCT run_date, landed_at FROM snapshot)
),
silver_versions AS (
  SELECT run_date, landed_at, nullif(state, '') AS state, brewery_type FROM snapshot WHERE state IS NOT NULL
),
written AS (
  SELECT run_date, landed_at, 'silver' AS layer, count(*) AS rows FROM silver_versions GROUP BY ALL
  UNION ALL
  SELECT run_date, landed_at, 'gold', count(*) FROM (SELECT DISTINCT * FROM silver_versions) GROUP BY ALL
)
SELECT l.run_date, l.layer, l.landed_at,
       CASE WHEN next IS NULL THEN 'current' WHEN next < TIMESTAMP '2026-11-20 00:00:00' THEN 'removed' ELSE 'kept' END AS status,
       coalesce(rows, 0) AS rows
FROM (SELECT *, unnest(['silver', 'gold']) AS layer FROM landings) l LEFT JOIN written USING (run_date, landed_at, layer)
""",
    landing="CASE WHEN true THEN landed_at ELSE max(landed_at) OVER () END",
)
