"""Jobs and table writes against answers worked out by hand; all records are made up."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from strata.plans import jobs
from strata.plans.layers import build_layers, read_gold, read_silver
from strata.plans.lifecycle import write_quarantine
from strata.sources.lake import Lake
from strata.sources.tables import SILVER_SCHEMA, read_dated_tables, write_dated_tables

T0, T1 = dt.datetime(2025, 1, 1, 3), dt.datetime(2025, 1, 4, 3)
LINES = "run_date string, landed_at timestamp_ntz, line_no bigint, line string"


def line(i, state="TX", kind="micro", **more):
    return json.dumps({"id": str(i), "name": f"n{i}", "brewery_type": kind, "state": state, "city": "c", **more})


def test_a_failed_rewrite_leaves_the_old_rows(spark):
    lake = Lake.fresh(spark, "failed-write")
    row = lambda state: spark.createDataFrame([("20250101", "1", "n", "micro", state, "c")], ["run_date", *("id", "name", "brewery_type", "state", "city")])
    write_dated_tables(spark, row("TX"), lake.silver)
    before = dt.datetime.now(dt.timezone.utc)
    with pytest.raises(Exception):  # no file system takes so long a folder name
        write_dated_tables(spark, row("x" * 300), lake.silver)
    read = lambda **when: [r["state"] for r in read_dated_tables(spark, lake.silver, SILVER_SCHEMA, **when).collect()]
    assert read() == ["TX"]
    write_dated_tables(spark, row("CA"), lake.silver)
    assert read() == ["CA"] and read(as_of=before) == ["TX"]


def test_a_landing_without_records_replaces_the_old_tables(spark):
    for form in ("parquet", "orc"):
        lake = Lake(Lake.fresh(spark, "blank").root, table_format=form)
        rows = [("20250101", T0, 0, line(1)), ("20250101", T0, 1, '{"id'), ("20250102", T0, 0, line(2))]
        build_layers(spark, spark.createDataFrame(rows, LINES), lake)
        assert write_quarantine(spark, spark.createDataFrame(rows, LINES), lake).count() == 1
        rows.append(("20250101", T1, 0, "  "))
        assert build_layers(spark, spark.createDataFrame(rows, LINES), lake, run_dates=["20250101"]) == []
        assert write_quarantine(spark, spark.createDataFrame(rows, LINES), lake).count() == 0
        for layer in (read_silver(spark, lake), read_gold(spark, lake)):
            assert {r["run_date"] for r in layer.collect()} == {"20250102"}


def test_gold_as_of_shows_the_earlier_landing(spark, tmp_path):
    rows = [("20250101", T0, 0, line(1)), ("20250101", T1, 0, line(1, "CA")), ("20250102", T1, 0, line(2))]
    spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_path}/bronze_lines.parquet")
    found = jobs.gold_as_of(spark, str(tmp_path), "2025-01-02 00:00:00").collect()
    assert [tuple(r) for r in found] == [("20250101", "TX", "micro", 1)]
