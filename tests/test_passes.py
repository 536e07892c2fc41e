"""How often the layer builds go over their input.  The lines below are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from strata.functions import records as R
from strata.functions.records import fields_of
from strata.plans import jobs, layers
from strata.plans import validation as V
from strata.plans.layers import build_gold, build_silver, read_silver
from strata.plans.lifecycle import write_quarantine
from strata.plans.retention import VersionedStore
from strata.sources.bronze import landing_lines, parsed_by_all_cores, records_read_once
from strata.sources.lake import Lake
from strata.sources.tables import read_manifest

DATES = ("20250101", "20250102", "20250103")


@pytest.fixture
def counted(spark):
    """Builds bronze lines, with a counter of how often the text of one is read."""

    def build(texts, dates=DATES[:1]):
        reads = spark.sparkContext.accumulator(0)

        def read(text):
            reads.add(1)
            return text

        rows = [(d, dt.datetime(2025, 1, 9), i, t) for d in dates for i, t in enumerate(texts)]
        table = spark.createDataFrame(rows, "run_date string, landed_at timestamp_ntz, line_no long, line string")
        return table.withColumn("line", F.udf(read, "string").asNondeterministic()("line")), reads

    return build


def records(n, states=1):
    return [json.dumps({"id": str(i), "state": f"S{i % states}"}) for i in range(n)]


def test_silver_reads_every_line_once(spark, counted):
    lines, reads = counted([*records(20), '{"id": "cut'])
    lake = Lake.fresh(spark, "once")
    (table,) = build_silver(spark, lines, lake, run_dates=DATES[:1]).collect()
    assert (table["rows"], reads.value) == (20, 21)
    assert read_silver(spark, lake).count() == 20


def test_ordinary_records_are_parsed_once(spark, monkeypatch):
    lines = spark.createDataFrame([(t,) for t in ['{"id":"5a","state":"TX","latitude":1.50}', '{"id":7}', " "]], "line string")
    monkeypatch.setattr(R, "fields_of", lambda text: F.raise_error(F.concat(F.lit("parsed again: "), text)))
    assert [(r["id"], r["state"]) for r in records_read_once(lines).collect()] == [("5a", "TX"), ("7", None)]


def test_records_parsed_once_have_the_same_values(spark):
    texts = ['{"id":1.50}', '{"id":1e3}', '{"id":1e999}', '{"id":-0.0}', '{"id":{"a":1.50}}', '{"id":["x"]}', '{"id":NaN}']
    texts += ['{"id":"a"} x', '{"id":"a"},{"id":"b"}', '{"id":"a"}]', '{"id":"a"}],"objects":[{"id":"b"}', '{"id":"a"}}']
    texts += ['{"id":"a","id":"b"}', '{"id":"cut', '{"id":tru}', "null", "5", "{}", "{'id':'a'}", '{"\\u0069d":2.50}', '{"id":01}']
    lines = spark.createDataFrame([(t,) for t in texts], "line string").withColumn("right", fields_of("line"))
    read = records_read_once(lines).withColumn("right_id", F.col("right")["id"])
    for r in read.collect():
        assert (r["fields"] is None, r["id"]) == (r["right"] is None, r["right_id"]), r["line"]


def test_quarantine_reads_every_line_once(spark, counted):
    lines, reads = counted([*records(20), '{"id": "cut'])
    found = write_quarantine(spark, lines, Lake.fresh(spark, "once"))
    assert [r["line"] for r in found.collect()] == ['{"id": "cut']
    assert reads.value == 21


def test_stored_dates_are_listed_by_one_job(spark, counted):
    """With 33 states, a date has more folders than Spark lists without a job."""
    lines, _ = counted(records(33, states=33), DATES)
    lake = Lake.fresh(spark, "listing")
    build_silver(spark, lines, lake, run_dates=DATES)

    def jobs(dates):
        group = f"listing-{len(dates)}"
        spark.sparkContext.setJobGroup(group, "reads the stored dates")
        try:
            assert read_silver(spark, lake, dates).select("state").distinct().count() == 33
            return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert jobs(DATES) <= jobs(DATES[:1]) + 1


def test_values_are_searched_once_for_numbers_written_anew(spark, capsys):
    lines = spark.createDataFrame([('{"id":"a\\n5.","name":1.50,"city":7}',), ('{"id":"b","city":1e3}',)], "line string")
    read = records_read_once(lines)
    assert [(r["id"], r["name"], r["city"]) for r in read.collect()] == [("a\n5.", "1.50", "7"), ("b", None, "1e3")]
    capsys.readouterr()
    read.explain()
    assert capsys.readouterr().out.count("Infinity") == 1


def test_a_stored_parquet_file_is_the_only_one_of_its_folder(spark, counted, tmp_path):
    """Other formats keep a file of checksums beside it."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.file.impl")
    conf.set("fs.file.impl", "org.apache.hadoop.fs.LocalFileSystem")
    try:
        for fmt, files in (("parquet", 3), ("orc", 6)):
            lake = Lake(str(tmp_path / fmt), fmt)
            build_silver(spark, counted(records(6, states=3))[0], lake, run_dates=DATES[:1])
            stored = [f for f in (tmp_path / fmt / "silver").glob("date=*/*/state=*/*")]
            stored += [f for f in (tmp_path / fmt / "silver").glob("date=*/*/state=*/.*") if f not in stored]
            assert len(stored) == files
            assert read_silver(spark, lake).count() == 6
    finally:
        conf.set("fs.file.impl", before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_landings_and_a_missing_manifest_are_values_in_the_plan(spark, counted, tmp_path):
    lines = counted(records(3))[0]
    assert "LocalTableScan" in plan(landing_lines(lines)) and landing_lines(lines).count() == 3
    assert "LocalTableScan" in plan(read_manifest(spark, str(tmp_path))) and read_manifest(spark, str(tmp_path)).count() == 0


def test_files_are_parsed_in_several_parts_a_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(200_000).coalesce(1).write.option("parquet.block.size", 10_000).parquet(str(tmp_path / "t"))
    opening = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(opening)
    spark.conf.set(opening, "1")
    try:
        assert spark.read.parquet(str(tmp_path / "t")).rdd.getNumPartitions() <= cores + 1
        with parsed_by_all_cores(spark):
            assert spark.read.parquet(str(tmp_path / "t")).rdd.getNumPartitions() >= 3 * cores
        assert spark.read.parquet(str(tmp_path / "t")).rdd.getNumPartitions() <= cores + 1
    finally:
        spark.conf.set(opening, before)


def test_gold_counts_are_kept_in_few_parts(spark, counted, monkeypatch):
    lake, parts = Lake.fresh(spark, "parts"), []
    build_silver(spark, counted(records(6, states=3))[0], lake, run_dates=DATES[:1])
    write = layers.write_dated_tables
    monkeypatch.setattr(layers, "write_dated_tables", lambda s, rows, *a, **k: parts.append(rows.rdd.getNumPartitions()) or write(s, rows, *a, **k))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    try:
        (table,) = build_gold(spark, lake, DATES[:1]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert table["rows"] == 3 and parts[0] <= spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("check", [jobs.silver_non_empty_check, jobs.silver_state_not_null_check, jobs.silver_type_not_null_check])
def test_checks_without_ids_do_not_read_them(spark, counted, monkeypatch, check):
    lines, lake = counted(records(4))[0], Lake.fresh(spark, "no-ids")
    build_silver(spark, lines, lake, run_dates=DATES[:1])
    monkeypatch.setattr(jobs, "read_bronze_lines", lambda *_: lines)
    found = check(spark, "", lake)
    assert "struct<id" in plan(V.silver_facts(spark, lake, lines.select("run_date"))) and "struct<id" not in plan(found)
    assert [r["violations"] for r in found.collect()] == [4 if check is jobs.silver_type_not_null_check else 0]


def test_bronze_report_and_layers_parse_every_line_once(spark, counted):
    lines, reads = counted([*records(20), '{"id": "cut'])
    objects = spark.createDataFrame([("breweries_raw_20250101.json",)], "key string")
    report = V.build_and_report_bronze(spark, lines, objects, Lake.fresh(spark, "once"))
    nulls = {r["target"]: r["violations"] for r in report.collect() if r["rule"] == "not_null"}
    assert (nulls["id"], nulls["state"], reads.value) == (1, 1, 21)



def test_stored_landings_are_found_once(spark, counted):
    lines, reads = counted(records(20))
    store = VersionedStore(spark, Lake.fresh(spark, "landings"))
    store.add_landings(lines)
    assert [(v.layer, v.rows) for v in store.versions] == [("silver", 20), ("gold", 1)]
    assert reads.value == 40  # once to find the landings that are not blank, once to parse
