"""Restarts, backfills, streams and imputation, checked against batch results."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from strata.plans.imputation import held_out_accuracy, impute_types
from strata.plans.layers import read_gold, silver_rows
from strata.plans.lifecycle import backfill
from strata.sources.bronze import read_bronze_lines, read_table, snapshot_records
from strata.sources.lake import Lake

from conftest import normalise


def _split_table(src: str, folder: str, parts: int, seed: int = 3) -> None:
    """Copy a table as several files, rows shuffled, so a stream sees many batches."""
    table = pq.read_table(src)
    order = table.to_pandas().sample(frac=1.0, random_state=seed).index.to_list()
    table = table.take(order)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_backfill_resumes_after_a_stop(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    lines = read_bronze_lines(spark, tables)
    objects = read_table(spark, tables, "bronze_objects")
    lake = Lake.fresh(spark, "backfill-resume")
    partial = backfill(spark, lines, objects, lake, batch_days=10, stop_after_batches=1)
    assert partial.count() == 10
    resumed = normalise(backfill(spark, lines, objects, lake, batch_days=10).collect())
    straight = normalise(backfill(spark, lines, objects, Lake.fresh(spark, "backfill-once"), batch_days=10).collect())
    assert resumed == straight
    statuses = {r[1] for r in straight}
    assert statuses == {"built", "no_data"}
    gold = read_gold(spark, lake).groupBy("run_date").sum("count").collect()
    by_day = {r[0]: (r[2], r[3]) for r in straight}
    for row in gold:
        assert by_day[row["run_date"]][0] == row["sum(count)"]


def test_imputation_is_no_worse_than_the_most_frequent_type(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    silver = silver_rows(snapshot_records(read_bronze_lines(spark, tables)))
    score = held_out_accuracy(silver).first()
    assert score["held_out_rows"] > 0
    assert score["accuracy"] >= score["majority_accuracy"]
    untyped = silver.where("brewery_type IS NULL").count()
    predicted = impute_types(silver)
    assert predicted.count() == untyped
    assert predicted.where("predicted_type IS NULL").count() == 0


def test_imputation_learns_types_from_names(spark):
    # Made-up directory where the name gives the type away.
    rows = []
    for i in range(400):
        kind = ["brewpub", "micro", "nano"][i % 3]
        word = {"brewpub": "Pub", "micro": "Works", "nano": "Tiny"}[kind]
        rows.append(("20250101", f"id{i}", f"Name{i} {word}", kind, "TX", "c"))
    for i in range(400, 430):
        word = ["Pub", "Works", "Tiny"][i % 3]
        rows.append(("20250101", f"id{i}", f"Name{i} {word}", None, "TX", "c"))
    silver = spark.createDataFrame(rows, "run_date string, id string, name string, brewery_type string, state string, city string")
    got = {r["id"]: (r["predicted_type"], r["method"]) for r in impute_types(silver).collect()}
    want = {f"id{i}": ["brewpub", "micro", "nano"][i % 3] for i in range(400, 430)}
    assert {k: v[0] for k, v in got.items()} == want
    assert {v[1] for v in got.values()} == {"name_model"}
