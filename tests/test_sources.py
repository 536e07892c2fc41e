"""The paginated endpoint source and the object listing, without a network."""

from __future__ import annotations

import json
import os
import sys

from pyspark import cloudpickle

from strata.plans.live import ingest_live
from strata.sources.listing import list_objects
from strata.sources.paginated import fetch_pages

# Page fetchers below stand in for a live endpoint; their records are made up.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pages_of(sizes):
    def fetch(url, page, per_page, timeout):
        if page > len(sizes):
            return 200, "[]"
        n = sizes[page - 1]
        if n is None:
            return 500, '{"message": "error"}'
        return 200, json.dumps([{"id": f"{page}-{i}", "state": "TX", "brewery_type": "micro"} for i in range(n)])

    return fetch


def fetch(spark, lake, fetcher, targets=(("20250101", "http://one.example/v1"),), **options):
    table = spark.createDataFrame(list(targets), "run_date string, source string")
    answer = lambda requests: fetch_pages(requests, fetcher)
    rows = ingest_live(spark, table, lake, answer, **{"wait_seconds": 0, **options}).collect()
    return {(r["run_date"], r["source"]): tuple(r)[2:] for r in rows}


def test_listing_keys_and_missing_prefix(spark, tmp_path):
    root = tmp_path / "store"
    (root / "archive").mkdir(parents=True)
    (root / "breweries_raw_20250101.json").write_text('{"id": "1"}\n')
    (root / "archive" / "breweries_raw_20250102.json").write_text('{"id": "2"}\n')
    got = sorted((r["key"], r["size_bytes"]) for r in list_objects(spark, str(root)).collect())
    assert got == [("archive/breweries_raw_20250102.json", 12), ("breweries_raw_20250101.json", 12)]
    assert list_objects(spark, str(tmp_path / "nothing")).count() == 0
