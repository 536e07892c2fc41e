"""The directory over time, and runs that stop, on small snapshots whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from strata.operators.joins import join_counted
from strata.plans.businesses import business_groups
from strata.plans.enforced import enforced_run
from strata.plans.history import read_history, update_history
from strata.plans.layers import build_layers, read_gold, read_silver
from strata.plans.migration import compare_tables, migrate_layers
from strata.plans.provenance import gold_provenance
from strata.plans.retention import VersionedStore
from strata.sources.lake import Lake

ONE, TWO, THREE, FOUR = "20250101", "20250102", "20250104", "20250105"


def record(i, name="n", kind="micro", state="TX", city="c", **more) -> dict:
    return {"id": i, "name": name, "brewery_type": kind, "state": state, "city": city, **more}


def landed(spark, snapshots: dict, hour: int = 1):
    """Bronze lines of made-up snapshots; texts are taken as they are."""
    rows = [
        (day, dt.datetime(2025, 2, 1, hour), n, line if isinstance(line, str) else json.dumps(line))
        for day, lines in snapshots.items()
        for n, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, "run_date string, landed_at timestamp_ntz, line_no long, line string")


def rows(df) -> set:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_a_day_stops_at_its_first_failed_check(spark):
    lines = landed(
        spark,
        {
            ONE: [record("a"), record("b", state="CA"), record("c", state=None), record("d", name=None)],
            TWO: [record("a"), record("a")],
            "20250103": [record("a", state=None)],
            THREE: [record("a", kind=None)],
            FOUR: [record("a")],
            "20250106": [" "],
            "20250107": [{"id": "a", "name": "n", "brewery_type": "micro", "state": "TX", "City": "c"}],
            "20250109": [record("a", state="")],
        },
    )
    keys = [f"breweries_raw_202501{d:02}.json" for d in (1, 2, 3, 4, 6, 7, 9)]
    lake = Lake.fresh(spark, "enforced")
    objects = spark.createDataFrame([(k, 1) for k in keys], "key string, size_bytes long")
    assert rows(enforced_run(spark, lines, objects, lake)) == {
        (ONE, None, 3, 2),
        (TWO, "bronze.unique_id", None, None),
        ("20250103", "silver.non_empty", 0, None),
        (THREE, "silver.type_not_null", 1, None),
        (FOUR, "bronze.exists", None, None),
        ("20250106", "bronze.non_empty", None, None),
        ("20250107", "bronze.required_columns", None, None),
        ("20250108", "bronze.exists", None, None),
        ("20250109", "silver.state_not_null", 1, None),
    }
    assert {r["run_date"] for r in read_silver(spark, lake).collect()} == {ONE, THREE, "20250109"}
    assert rows(read_gold(spark, lake)) == {(ONE, "TX", "micro", 2), (ONE, "CA", "micro", 1)}
    reported = {layer: spark.read.parquet(lake.reports(layer)) for layer in ("bronze", "silver", "gold")}
    assert [df.select("run_date").distinct().count() for df in reported.values()] == [9, 4, 1]
    assert reported["bronze"].where("run_date = '20250101' and status = 'warn'").count() == 2


def test_history_of_changes_gaps_and_returns(spark):
    snapshots = {
        ONE: [record("a"), record("b"), record("c", name="old"), record("c", name=None)],
        TWO: [record("a"), record("b", name="new"), record("c", name=None), record(None)],
        THREE: [record("a"), record("c", name=None), "broken"],
        FOUR: [record("a"), record("b", name="new"), record("c", name=None, city="elsewhere")],
    }
    at = lambda i, start, end, name="n", city="c", current=False: (i, start, end, name, "micro", "TX", city, current)
    expected = {
        at("a", ONE, FOUR, current=True),
        at("b", ONE, ONE),
        at("b", TWO, TWO, "new"),
        at("b", FOUR, FOUR, "new", current=True),
        at("c", ONE, THREE, None),
        at("c", FOUR, FOUR, None, "elsewhere", True),
    }
    whole = Lake.fresh(spark, "history")
    update_history(spark, landed(spark, snapshots), whole)
    assert rows(read_history(spark, whole)) == expected

    # Day by day, with one day landed late and another wrongly at first.
    grown = Lake.fresh(spark, "history-grown")
    for day, lines in ((ONE, snapshots[ONE]), (THREE, [record("b")]), (FOUR, snapshots[FOUR]), (TWO, snapshots[TWO])):
        update_history(spark, landed(spark, {day: lines}), grown)
    assert at("a", FOUR, FOUR, current=True) in rows(read_history(spark, grown))
    update_history(spark, landed(spark, {THREE: snapshots[THREE]}), grown)
    assert rows(read_history(spark, grown)) == expected

    # A day that lands again without any record is no date any more: what it parted is joined.
    update_history(spark, landed(spark, {THREE: [" "]}), grown)
    assert at("b", TWO, FOUR, "new", current=True) in rows(read_history(spark, grown))


def test_ids_are_grouped_by_phone_and_by_name_and_city(spark):
    lines = landed(
        spark,
        {
            ONE: [
                record("e", "Alpha", phone="555-0100"),
                record("d", "Beta", phone="(555) 0100"),
                record("c", " beTA ", city="C "),
                record("b", "Beta", city="other", phone="none"),
                record("a", None, phone=None),
                record(None, "Alpha", phone="555-0100"),
            ],
            TWO: [record("b", "Gamma"), record("f", "gamma", phone=5550111), record("g", " ", city="c"), record("h", " ")],
        },
    )
    assert rows(business_groups(lines)) == {
        *((i, "c", 3) for i in "cde"),
        *((i, "b", 2) for i in "bf"),
        *((i, i, 1) for i in "agh"),
    }


def test_one_phone_of_very_many_ids(spark):
    ids = spark.range(20_000).select(F.format_string("%06d", "id").alias("id"))
    line = F.to_json(F.struct("id", F.lit("1").alias("phone")))
    lines = ids.select(F.lit(ONE).alias("run_date"), F.lit("2025-01-01").cast("timestamp_ntz").alias("landed_at"),
                       F.lit(1).cast("long").alias("line_no"), line.alias("line"))
    groups = business_groups(lines)
    assert groups.where("group_id = '000000' and ids = 20000").count() == 20_000


def test_keys_with_many_rows_are_joined_apart(spark):
    big = spark.range(100).select((F.col("id") % 10 * F.col("id") % 7).alias("k"), "id")
    groups = big.groupBy("k").agg(F.count("*").alias("n"))
    for hot in (0, 12, 1_000):
        assert rows(join_counted(big, groups, "k", "n", hot)) == rows(big.join(groups, "k"))


def test_tables_are_compared_row_by_row(spark):
    schema = "run_date string, a string, b int"
    old = spark.createDataFrame([("1", "x", 1), ("1", "x", 1), ("1", None, None), ("2", "y", 2)], schema)
    new = spark.createDataFrame([("1", "x", 1), ("1", None, None), ("2", "y", 3), ("3", "z", 0)], schema)
    assert rows(compare_tables(old, new)) == {("1", 3, 2, 1), ("2", 1, 1, 2), ("3", 0, 1, 1)}


@pytest.mark.parametrize("target", ["orc", "json"])
def test_layers_move_to_another_format(spark, target):
    old, new = Lake.fresh(spark, "old"), Lake(Lake.fresh(spark, "new").root, target)
    snapshots = {ONE: [record("a", state="01"), record("a", state="01"), record("b", state="1"), record("c", state="")], TWO: [record("a", state=None)]}
    build_layers(spark, landed(spark, snapshots), old)
    before = rows(read_gold(spark, old))
    assert rows(migrate_layers(spark, old, new)) == {
        (ONE, "silver", 4, 4, 0), (ONE, "gold", 3, 3, 0), (TWO, "silver", 0, 0, 0), (TWO, "gold", 0, 0, 0),
    }
    assert read_silver(spark, new).schema == read_silver(spark, old).schema
    assert rows(read_gold(spark, new)) == rows(read_gold(spark, old)) == before == {
        (ONE, "01", "micro", 2), (ONE, "1", "micro", 1), (ONE, None, "micro", 1),
    }
    assert all("state=" in f and f.endswith(f".{target}") or ".orc" in f for f in read_gold(spark, new).inputFiles())


def test_gold_counts_are_traced_to_requests(spark):
    # Made-up pages of two endpoints; the first try of one of them fails.
    texas, empty = record("a"), record("b", state="")
    pages = [
        (1, "x", ONE, 1, 1, 200, [texas, record("c", state=None)]), (2, "x", ONE, 1, 2, 503, None),
        (3, "x", ONE, 2, 1, 200, [texas, texas, empty]), (4, "x", ONE, 2, 2, 200, [texas]), (5, "x", ONE, 2, 3, 200, []),
        (6, "y", ONE, 1, 1, 200, [empty]), (7, "y", ONE, 1, 2, 200, []), (6, "y", ONE, 1, 1, 200, [empty]),
        (8, "y", TWO, 1, 1, 500, None), (9, "x", TWO, 1, 1, 200, []),
    ]
    schema = "request_id long, source string, run_date string, attempt int, page int, status int, body string, fetched_at timestamp_ntz"
    log = [(*p[:6], None if p[6] is None else json.dumps(p[6]), dt.datetime(2025, 1, 1)) for p in pages]
    found = gold_provenance(spark, spark.createDataFrame(log, schema), Lake.fresh(spark, "provenance"))
    assert rows(found) == {
        (ONE, "TX", "micro", 3, "x", 1, 2), (ONE, None, "micro", 3, "x", 1, 1),
        (ONE, "TX", "micro", 4, "x", 2, 1), (ONE, None, "micro", 6, "y", 1, 1),
    }


def test_replaced_versions_are_removed_and_the_others_stay_readable(spark):
    lake, day = Lake.fresh(spark, "inventory"), lambda n: dt.datetime(2025, 2, 1, n)
    lines = landed(spark, {ONE: [record("a")] * 3, TWO: [record("a", state=None)]}, hour=1)
    lines = lines.union(landed(spark, {ONE: [record("a"), record("b", state="CA")]}, hour=2))
    lines = lines.union(landed(spark, {ONE: [record("c")], TWO: [" "]}, hour=3))
    store = VersionedStore(spark, lake)
    store.add_landings(lines)
    first = spark.read.parquet(lake.silver + "/_manifest").agg(F.min("written_at")).first()[0]
    assert read_silver(spark, lake, as_of=first).count() == 3
    store.remove_replaced(day(3))
    found = {tuple(r)[:5]: (r["files"], r["bytes"] > 0) for r in store.inventory().collect()}
    assert found == {
        (ONE, "silver", day(1), "removed", 3): (0, False), (ONE, "gold", day(1), "removed", 1): (0, False),
        (ONE, "silver", day(2), "kept", 2): (2, True), (ONE, "gold", day(2), "kept", 2): (2, True),
        (ONE, "silver", day(3), "current", 1): (1, True), (ONE, "gold", day(3), "current", 1): (1, True),
        (TWO, "silver", day(1), "current", 0): (0, False), (TWO, "gold", day(1), "current", 0): (0, False),
    }
    assert [r["id"] for r in read_silver(spark, lake).collect()] == ["c"]
    assert read_silver(spark, lake, as_of=first).count() == 0
    assert store.stray_files().count() == 0
    spark.range(1).write.parquet(f"{lake.gold}/date=20250101/version=abc")
    assert store.stray_files().select("layer", "version").distinct().collect() == [("gold", "abc")]
