"""Operations over whole tables against brute force, with odd rows that the tests make up."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from strata.llm import ann, sharding, simhash, warc
from strata.operators.components import connected_components
from strata.sources.lake import new_run_root


def groups_of(nodes, linked) -> dict:
    """The smallest node reachable from each, by plain search."""
    root = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            n = todo.pop()
            if n not in root:
                root[n] = start
                todo += [m for m in nodes if m not in root and linked(n, m)]
    return root


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(3, 3), (None, 4), (5, 6), (6, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    pairs = {frozenset(e) for e in edges}
    nodes = {n for e in edges for n in e if None not in e and e[0] != e[1]}
    assert dict(found) == groups_of(nodes, lambda a, b: {a, b} in pairs) and len(found) == len(nodes)
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_fingerprint_counts_bits_of_shingle_hashes():
    for text in (b"One two THREE four  two three four", b"a b", b"\xc3\x89t\xc3\xa9"):
        words = text.lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        expected = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
        assert simhash.fingerprint_of(text, 3) % (1 << 64) == expected
    assert simhash.fingerprint_of(b" \n", 3) == 0


@pytest.mark.parametrize("dense", [1, 5, 1000])
def test_links_connect_what_all_pairs_would(spark, dense):
    rng = random.Random(dense)
    values = {rng.getrandbits(64) - (1 << 63) for _ in range(60)}
    for f in list(values)[:25]:
        for _ in range(6):  # flips of up to three bits, so some stay apart
            g = f
            for _ in range(rng.randint(1, 3)):
                g ^= 1 << rng.randrange(63)
            values.add(g)
    prints = dict(enumerate(sorted(values)))
    table = spark.createDataFrame([(f, n) for n, f in prints.items()], "f long, node long")
    found = simhash.links(table, 2, dense).collect()
    near = lambda a, b: ((prints[a] ^ prints[b]) % (1 << 64)).bit_count() <= 2
    assert all(near(a, b) for a, b in found)
    expected = groups_of(prints, near)
    linked = defaultdict(set)
    for a, b in found:
        linked[a].add(b)
        linked[b].add(a)
    assert groups_of(prints, lambda a, b: b in linked[a]) == expected


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (2, text.upper()), (9, text), (9, text), (1, None), (4, " "), (None, text), (7, "other")]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in rows], "doc_id int, text string, f int, id int")
    found = simhash.near_duplicates(docs, shingle_words=3).collect()
    assert sorted((r.component_id, r.doc_id or 0) for r in found) == [(1, 1), (1, 4), (2, 0), (2, 2), (2, 5), (2, 9), (2, 9), (7, 7)]
    kept = simhash.drop_near_duplicates(docs, shingle_words=3)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        simhash.links(docs, 3)


def test_unrelated_documents_without_own_ids_are_kept(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (3, text("c")), (3, text("d")), (None, text("d")), (4, text("e"))]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    kept = simhash.drop_near_duplicates(docs, shingle_words=3).collect()
    assert sorted((r.text[0], r.doc_id or 0) for r in kept) == [("a", 0), ("b", 0), ("c", 3), ("d", 3), ("e", 4)]


def test_choosing_one_of_each_group_shuffles_texts_once(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "four five six")], "doc_id int, text string")
    plan = simhash.drop_near_duplicates(docs)._jdf.queryExecution().executedPlan().toString()
    moved = [part for part in plan.split("Exchange")[1:] if "first(text" in part.split("\n")[1]]
    assert len(moved) == 1 and "ArrowEvalPython" not in plan


def test_shards_are_contiguous_and_balanced(spark):
    rng = random.Random(8)
    rows = [(i if i % 50 else None, rng.randint(1, 90), "x") for i in range(1000)] + [(3, 7, "x")] * 200
    placed = sharding.shard_by_bytes(spark.createDataFrame(rows, "id int, size int, part string"), "id", "size", 7).collect()
    assert len(placed) == len(rows)
    shards = defaultdict(list)
    for r in placed:
        shards[r.shard].append(r)
    target, last = sum(r[1] for r in rows) / 7, -1
    for s in range(7):
        held = sorted(shards[s], key=lambda r: r.slot)
        assert [r.slot for r in held] == list(range(len(held)))
        assert abs(sum(r.size for r in held) - target) <= 90
        ids = [r.id or -1 for r in held]
        assert ids == sorted(ids) and ids[0] >= last
        last = ids[-1]
    assert sharding.shard_by_bytes(spark.createDataFrame([], "id int, size int"), "id", "size", 7).count() == 0


def test_archives_give_back_what_was_written(spark):
    long = "<p>" + "long page " * 60_000
    pages = [(1, "http://a/b c\r\nX: y", "<p>one"), (2, None, "<p>one"), (3, "u", None), (8, "u", ""), (5, "u", long), (6, "é", "\r\n\r\n"), (6, "é", "\r\n\r\n"), (None, "u", "<p>none")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id int, url string, html string, digest string")
    folder = new_run_root(spark, "warc")
    archives = warc.write_archives(table.repartition(3), folder)
    found = warc.read_archives(archives, folder).collect()
    assert sum(r.records for r in archives.collect()) == len(found) == len(pages)
    kinds = {(r.page_id, r.record_type, r.refers_to) for r in found}
    assert kinds == {
        ("1", "revisit", "2"), ("2", "response", None), ("3", "revisit", "8"), ("8", "response", None),
        ("5", "response", None), ("6", "response", None), (None, "response", None),
    }
    held = {p[0]: (p[2] or "").encode() for p in pages}
    for r in found:
        payload = held[int(r.page_id) if r.page_id else None]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert r.payload == (payload if r.record_type == "response" else None)
    assert warc.read_archives(warc.write_archives(table.limit(0), folder), folder).count() == 0


def test_repeated_queries_get_different_neighbours(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 6)))]
    table = spark.createDataFrame(rows + rows[20:21] * 19 + [(40, rows[7][1])], "vec_id long, embedding array<double>")
    found = ann.nearest(table, table.where("vec_id in (20, 40)"), k=10).collect()
    ids = [r.vec_id for r in found if r.query_id == 20]
    assert len(ids) == len({*ids}) == 10
    assert sorted(r["rank"] for r in found if r.query_id == 40) == sorted([*range(1, 11)] * 2)


def test_few_candidates_are_all_found():
    rng = np.random.default_rng(4)
    for n in range(2, 21):
        rows = rng.normal(size=(n, 8)) * rng.uniform(0.1, 3, (n, 1))
        longest = np.sqrt((rows**2).sum(axis=1)).max()
        assert len(ann.search_block(np.arange(n), rows, np.arange(n), rows, 20, longest)) == n * (n - 1)


def test_nearest_finds_nine_tenths_of_the_true_ones(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1500, 12)) * rng.uniform(0.5, 2, (1500, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 12), (9003, [float("nan")] * 12), (9004, [None] * 12), (None, rows[0][1]), (1, rows[1][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = ann.nearest(table, table.where("vec_id % 20 = 0"), k=10, block_rows=600, block_queries=40).collect()
    by_query = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id])
        by_query[r.query_id].append(r.vec_id)
    hits = 0
    for q, ids in by_query.items():
        products = vectors @ vectors[q]
        products[q] = -np.inf
        hits += len({*np.argsort(-products)[:10].tolist()} & {*ids})
    assert len(by_query) == 75 and all(len(x) == 10 and q not in x for q, x in by_query.items())
    assert hits >= 0.9 * 750
    few = table.where("vec_id < 3 or vec_id > 9000")
    assert ann.nearest(few, few.where("vec_id = 0"), k=10).count() == 3
    assert ann.nearest(table.limit(0), table.limit(0)).count() == 0
