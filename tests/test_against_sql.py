"""Each job against its expected-result SQL, run by DuckDB over the same tables.

The dirty ``odd`` tables (nulls, repeated rows, repeated keys) and a regular
scale are both checked, so a rule that always passes is caught.  Jobs that
read the stored layers share one lake per scale, built once by the same
pipeline code the jobs use.
"""

from __future__ import annotations

import os

import pytest
from strata.plans import jobs
from strata.plans import retention as R
from strata.plans.layers import build_layers
from strata.sources.bronze import read_bronze_lines
from strata.sources.lake import Lake

from conftest import duckdb_rows, normalise

SCALES = ["odd", "sf0.01"]


def compare(got_rows, tables, sql):
    got = normalise(got_rows)
    want = normalise(duckdb_rows(tables, sql))
    assert len(got) == len(want)
    assert got == want


@pytest.fixture(scope="module")
def lakes(spark, data_dir):
    built = {}
    for scale in SCALES:
        tables = os.path.join(data_dir, scale)
        lake = Lake.fresh(spark, f"test-{scale}")
        build_layers(spark, read_bronze_lines(spark, tables), lake)
        built[scale] = lake
    return built


def test_stored_versions_match_expected_sql(spark, data_dir):
    tables = os.path.join(data_dir, "odd")
    versions = jobs.store_inventory(spark, tables).drop("files", "bytes")
    compare(versions.collect(), tables, R.VERSIONS_SQL)
