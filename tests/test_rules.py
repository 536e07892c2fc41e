"""Operators and checks on small hand-built inputs, one test per edge case.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions.jsontypes import infer_key_types
from strata.functions.records import fields_of
from strata.operators import quality as Q
from strata.operators.refine import (
    conditional_counts,
    drop_null_rows,
    duplicate_key_count,
    union_by_name,
)
from strata.plans import validation as V
from strata.plans.layers import build_layers, read_gold, read_silver
from strata.sources.lake import Lake
from strata.sources.tables import read_dated_tables, write_dated_tables, SILVER_SCHEMA

LINES_SCHEMA = "run_date string, landed_at timestamp_ntz, line_no bigint, line string"
T0 = dt.datetime(2025, 1, 1, 6, 0)
T1 = dt.datetime(2025, 1, 2, 9, 0)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, LINES_SCHEMA)


def objects_df(spark, keys):
    return spark.createDataFrame(
        [(k, 10, T0, "e") for k in keys], "key string, size_bytes bigint, last_modified timestamp_ntz, etag string"
    )


def test_repeated_keys_not_surplus_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "id string")
    assert duplicate_key_count(df, ["id"]).first()["violations"] == 2


def test_non_positive_counts_ignore_null(spark):
    df = spark.createDataFrame([(1,), (0,), (-1,), (None,)], "count bigint")
    got = conditional_counts(df, {"bad": F.col("count") <= 0}).first()["bad"]
    assert got == 2


def test_repeated_grain_counts_pairs(spark):
    df = spark.createDataFrame(
        [("TX", "micro", 5), ("CA", "micro", 1), ("CA", "micro", 1)], "state string, brewery_type string, count bigint"
    )
    assert duplicate_key_count(df, ["state", "brewery_type"]).first()["violations"] == 1


def test_drop_null_rows_keeps_empty_strings_and_drops_nan(spark):
    df = spark.createDataFrame([("", 1.0), (None, 2.0), ("x", float("nan"))], "state string, v double")
    assert drop_null_rows(df, ["state"]).count() == 2
    assert drop_null_rows(df, ["state", "v"]).count() == 1


def test_union_by_name_widens_conflicting_types(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, name string")
    b = spark.createDataFrame([("abc",)], "id string")
    out = union_by_name([a, b])
    assert dict(out.dtypes)["id"] == "string"
    assert sorted(r["id"] for r in out.collect()) == ["1", "abc"]


def test_partition_values_round_trip_exactly(spark):
    lake = Lake.fresh(spark, "roundtrip")
    states = ["01", "1", "São Paulo", "a/b=c", "California ", "california", ""]
    rows = [("20250101", str(i), "n", "micro", s, "c") for i, s in enumerate(states)]
    df = spark.createDataFrame(rows, "run_date string, id string, name string, brewery_type string, state string, city string")
    write_dated_tables(spark, df, lake.silver, ["20250101"])
    back = read_dated_tables(spark, lake.silver, SILVER_SCHEMA)
    got = sorted((r["state"] is None, r["state"] or "") for r in back.collect())
    want = sorted((s == "", s) for s in states)
    assert got == want


def test_rerun_replaces_a_date_whole_and_leaves_others(spark):
    lake = Lake.fresh(spark, "rerun")
    cols = "run_date string, id string, name string, brewery_type string, state string, city string"
    first = spark.createDataFrame(
        [("20250101", "1", "a", "micro", "TX", "c"), ("20250101", "2", "b", "micro", "CA", "c"),
         ("20250102", "3", "c", "micro", "CA", "c")], cols)
    write_dated_tables(spark, first, lake.silver, ["20250101", "20250102"])
    again = spark.createDataFrame([("20250101", "1", "a", "micro", "TX", "c")], cols)
    write_dated_tables(spark, again, lake.silver, ["20250101"])
    back = sorted((r["run_date"], r["state"]) for r in read_dated_tables(spark, lake.silver, SILVER_SCHEMA).collect())
    assert back == [("20250101", "TX"), ("20250102", "CA")]


def _bronze_report(spark, lines, keys):
    rows = V.bronze_report(lines_df(spark, lines), objects_df(spark, keys)).collect()
    return {(r["run_date"], r["rule"], r["target"]): (r["violations"], r["status"]) for r in rows}


def test_required_columns_name_the_missing_fields(spark):
    # Made up for the test: a record without a type and a city.
    rep = _bronze_report(
        spark, [("20250101", T0, 0, '{"id": "b-7", "name": "Old Mill", "state": "OR"}')], ["breweries_raw_20250101.json"]
    )
    assert rep[("20250101", "required_columns", "id,name,brewery_type,state,city")] == (2, "fail")
    assert rep[("20250101", "not_null", "city")] == (None, "skipped")


def test_required_columns_are_case_sensitive(spark):
    line = '{"ID": "1", "name": "n", "brewery_type": "micro", "state": "TX", "city": "c"}'
    rep = _bronze_report(spark, [("20250101", T0, 0, line)], ["breweries_raw_20250101.json"])
    assert rep[("20250101", "required_columns", "id,name,brewery_type,state,city")] == (1, "fail")


def test_always_null_field_is_present_but_warns(spark):
    line = '{"id": "1", "name": "n", "brewery_type": "micro", "state": "TX", "city": null}'
    rep = _bronze_report(spark, [("20250101", T0, 0, line)], ["breweries_raw_20250101.json"])
    assert rep[("20250101", "required_columns", "id,name,brewery_type,state,city")] == (0, "pass")
    assert rep[("20250101", "not_null", "city")] == (1, "warn")


def test_unlisted_day_skips_everything_after_exists(spark):
    rep = _bronze_report(
        spark,
        [("20250101", T0, 0, '{"id": "1"}'), ("20250103", T0, 0, '{"id": "2"}')],
        ["breweries_raw_20250101.json", "breweries_raw_20250103.json"],
    )
    assert rep[("20250102", "exists", "breweries_raw_20250102.json")] == (1, "fail")
    assert rep[("20250102", "non_empty", "*")] == (None, "skipped")


def test_malformed_line_warns_and_is_dropped_from_silver(spark):
    lines = [
        ("20250101", T0, 0, '{"id": "1", "name": "a", "brewery_type": "micro", "state": "TX", "city": "c"}'),
        ("20250101", T0, 1, '{"id": "2", "name": "Trunc'),
    ]
    rep = _bronze_report(spark, lines, ["breweries_raw_20250101.json"])
    assert rep[("20250101", "not_null", "state")] == (1, "warn")
    lake = Lake.fresh(spark, "malformed")
    build_layers(spark, lines_df(spark, lines), lake)
    assert [r["id"] for r in read_silver(spark, lake).collect()] == ["1"]


def test_all_null_states_give_empty_silver_and_gold(spark):
    lines = [("20250101", T0, 0, '{"id": "1", "state": null}'), ("20250101", T0, 1, '{"id": "2"}')]
    lake = Lake.fresh(spark, "empty-silver")
    build_layers(spark, lines_df(spark, lines), lake)
    days = spark.createDataFrame([("20250101",)], "run_date string")
    silver = {r["rule"]: r["status"] for r in V.silver_report(spark, lake, days).collect()}
    gold = {r["rule"]: r["status"] for r in V.gold_report(spark, lake, days).collect()}
    assert silver["non_empty"] == "fail" and gold["non_empty"] == "fail"
    assert silver["unique"] == "pass"


def test_empty_state_is_kept_and_reads_back_null(spark):
    lines = [("20250101", T0, 0, '{"id": "1", "brewery_type": "micro", "state": ""}')]
    lake = Lake.fresh(spark, "empty-state")
    build_layers(spark, lines_df(spark, lines), lake)
    days = spark.createDataFrame([("20250101",)], "run_date string")
    rep = {(r["rule"], r["target"]): r["violations"] for r in V.silver_report(spark, lake, days).collect()}
    assert rep[("not_null", "state")] == 1
    assert [(r["state"], r["count"]) for r in read_gold(spark, lake).collect()] == [(None, 1)]


def test_enforce_raises_on_first_failed_error_rule(spark):
    lines = [("20250101", T0, 0, '{"id": "1"}'), ("20250101", T0, 1, '{"id": "1"}')]
    report = V.bronze_report(lines_df(spark, lines), objects_df(spark, ["breweries_raw_20250101.json"]), with_order=True)
    with pytest.raises(Q.QualityError, match="required_columns"):
        Q.enforce(report)


def test_json_type_widening(spark):
    texts = [
        '{"n": 1, "mix": 1, "none": null, "list": [], "o": {"b": 1, "A": "x"}, "om": {"a": 1}, "big": 1}',
        '{"n": 1.5, "mix": "x", "none": null, "list": [null], "o": {"c": true}, "om": "s", "big": 1e5, "N": 2}',
        '{"cut": 1',
        "[1]",
    ]
    rows = spark.createDataFrame([("d", t, not t.endswith("}")) for t in texts], "g string, text string, bad boolean")
    types = {r["column"]: r["data_type"] for r in infer_key_types(rows, ["g"], "text", "bad").collect()}
    assert types == {
        "n": "double",
        "mix": "string",
        "none": "string",
        "list": "array<string>",
        "o": "struct<A:string,b:bigint,c:boolean>",
        "om": "string",
        "big": "double",
        "N": "bigint",
        "_corrupt_record": "string",
    }


def test_day_without_states_still_gets_an_empty_table(spark):
    lines = [
        ("20250101", T0, 0, '{"id": "1", "brewery_type": "micro", "state": "TX"}'),
        ("20250102", T0, 0, '{"id": "2", "brewery_type": "micro"}'),
        ("20250103", T0, 0, "  "),
    ]
    lake = Lake.fresh(spark, "mixed-days")
    build_layers(spark, lines_df(spark, lines), lake)
    days = spark.createDataFrame([("20250101",), ("20250102",), ("20250103",)], "run_date string")
    rep = {(r["run_date"], r["rule"]): r["status"] for r in V.silver_report(spark, lake, days).collect()}
    assert rep[("20250101", "non_empty")] == "pass"
    assert rep[("20250102", "non_empty")] == "fail" and rep[("20250102", "unique")] == "pass"
    assert rep[("20250103", "non_empty")] == "fail" and rep[("20250103", "unique")] == "skipped"


def test_small_operators(spark):
    from strata.functions.dates import run_date_key
    from strata.operators.refine import (
        filter_at_most,
        filter_is_null,
        groups_having_repeats,
        is_empty_table,
        project_columns,
    )

    df = spark.createDataFrame(
        [("a", 1, "2025-01-02"), ("a", -1, None), ("b", None, "")], "k string, n bigint, d string"
    )
    assert project_columns(df, ["n", "k"]).columns == ["n", "k"]
    with pytest.raises(ValueError):
        project_columns(df, ["K"])
    assert filter_is_null(df, "n").count() == 1
    assert filter_at_most(df, "n", 0).count() == 1
    assert [r["k"] for r in groups_having_repeats(df, ["k"]).collect()] == ["a"]
    assert is_empty_table(df).first()["empty"] is False
    assert is_empty_table(df.limit(0)).first()["empty"] is True
    keys = df.select(run_date_key("d", F.lit("2025-03-04")).alias("key")).collect()
    assert [r["key"] for r in keys] == ["20250102", "20250304", "20250304"]


def test_only_whole_json_objects_are_records(spark):
    bad = ['{"id":"1"} {"id":"2"}', '{"id":"1"}}', '{"id": NaN}', '{"a":1}] [{"b":2}', '{"a":1},2] {"b":3}', "[1]", "{'a':1}", '{"a"', "1"]
    texts = spark.createDataFrame([(t,) for t in [*bad, "{}", ' {"a":"}"} ']], "t string")
    found = {r["t"]: r["f"] for r in texts.select("t", fields_of("t").alias("f")).collect()}
    assert found == {**dict.fromkeys(bad), "{}": {}, ' {"a":"}"} ': {"a": "}"}}


def test_numbers_keep_their_digits(spark):
    line = r'{"id":1.10,"a": 1e5 ,"n":-12345678901234567890,"c":"say \": 1.50, x","s":"1.0","x":0.00001,"z":7}'
    fields = spark.createDataFrame([(line,)], "t string").select(fields_of("t").alias("f")).first()["f"]
    assert fields == {
        "id": "1.10", "a": "1e5", "n": "-12345678901234567890", "c": 'say ": 1.50, x', "s": "1.0", "x": "0.00001", "z": "7",
    }


def test_a_repeated_key_keeps_its_types(spark):
    rows = spark.createDataFrame([("d", '{"a":1,"a":2,"b":true}'), ("d", '{"c":1}}')], "day string, text string")
    assert {tuple(r) for r in infer_key_types(rows, ["day"]).collect()} == {("d", "a", "bigint"), ("d", "b", "boolean")}
