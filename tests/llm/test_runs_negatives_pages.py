"""Periodic runs, hard negatives and main texts against brute force and made-up odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from strata.llm import negatives, periodic


def all_runs(words) -> list[tuple[int, int, int]]:
    """Every run, by comparing the words with themselves at every distance."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def repetitive(rng: random.Random) -> list[int]:
    words = []
    while len(words) < rng.randint(5, 260):
        pattern = [rng.randrange(4) for _ in range(rng.randint(1, 25))]
        words += (pattern * 20)[: rng.randint(1, 120)] if rng.random() < 0.5 else pattern
    return words


def test_runs_do_not_depend_on_how_words_arrive():
    rng = random.Random(1)
    for _ in range(300):
        words = repetitive(rng)
        whole, grown, at = periodic.SquareCatcher(), periodic.SquareCatcher(), 0
        whole.append(np.array(words))
        while at < len(words):
            step = rng.choice([1, 1, 2, 7, 40])
            grown.append(np.array(words[at : at + step]))
            at += step
        assert whole.runs() == grown.runs() == all_runs(words)


def test_words_whose_hashes_agree_are_told_apart():
    # Sums of powers agree for both halves of this sequence, whatever the base.
    words = [bin(i).count("1") % 2 for i in range(1 << 13)]
    catcher = periodic.SquareCatcher()
    catcher.append(np.array(words * 3 + [7]))
    assert catcher.runs() == [(0, 3 << 13, 1 << 13)]


def test_runs_of_odd_texts(spark):
    rng = random.Random(2)
    texts = [" ".join(map(str, repetitive(rng))) for _ in range(40)]
    texts += [None, "", " \n\t", "a b " * 40, "one", "x " * 100_000, texts[0], "a\x0bb\r\n" * 30]
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, runs int")
    for row in docs.withColumn("t", periodic.periodic_runs("text")).collect():
        words = (row.text or "").encode().split()
        runs = all_runs(words) if len(words) < 1000 else [(0, 100_000, 1)]
        repeats = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(r) for r in row.t.runs] == runs and row.t.n_words == len(words)
        assert row.t.collapsed == b" ".join(w for i, w in enumerate(words) if i not in repeats).decode()
    assert docs.limit(0).select(periodic.periodic_runs("text")).count() == 0


def all_negatives(rows, asked, positives, negatives, percent) -> set:
    rows = [r for r in rows if None not in r and all(x is not None and np.isfinite(x) for x in r[2])]
    found = set()
    for anchor in {(i, l, tuple(v)) for i, l, v in rows if i in asked}:
        scored = [(-float(np.dot(anchor[2], v)), i, l) for i, l, v in rows if i != anchor[0]]
        for p, i, _ in sorted(s for s in scored if s[2] == anchor[1])[:positives]:
            fit = sorted(s for s in scored if s[2] != anchor[1] and -percent * p <= -100 * s[0] <= -100 * p)
            found |= {(anchor[0], i, rank, j, -p, -s) for rank, (s, j, _) in enumerate(fit[:negatives], 1)}
    return found


@pytest.mark.parametrize("spread", [1, 30])
def test_negatives_equal_those_of_all_products(spark, spread):
    rng = np.random.default_rng(spread)
    centres = rng.integers(-40, 40, (4, 6))
    vectors = (centres[rng.integers(0, 4, 300)] + rng.integers(-spread, spread + 1, (300, 6))).astype(float).tolist()
    rows = [(i, int(rng.integers(0, 3)), v) for i, v in enumerate(vectors)]
    # Ties, an equal row under another id, and rows that take no part.
    rows += [(i + 300, l, v) for i, l, v in rows[:40]]
    rows += [(None, 1, vectors[0]), (900, None, vectors[0]), (901, 1, None), (902, 1, [None] * 6), (903, 1, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    asked = {i for i in range(0, 904, 9)}
    anchors = table.where("vec_id % 9 = 0")
    for blocks in ({}, {"block_rows": 70, "block_anchors": 11}):
        found = negatives.hard_negatives(table, anchors.union(anchors), 4, 3, 80, **blocks).collect()
        assert len(found) == len(set(found)) and set(map(tuple, found)) == all_negatives(rows, asked, 4, 3, 80)
    assert negatives.hard_negatives(table.limit(0), anchors).count() == 0
    assert negatives.hard_negatives(table, anchors.limit(0)).count() == 0


def test_bounds_spare_far_rows():
    rng = np.random.default_rng(5)
    centres = 50 * np.eye(8)
    rows, anchors = np.repeat(centres, 100, axis=0), np.repeat(centres, 5, axis=0)
    rows, anchors = rows + rng.normal(size=rows.shape), anchors + rng.normal(size=anchors.shape)
    scored = 0
    for anchor, at, scores in negatives.walk(rows, anchors, lambda a, low, high: high > 2000):
        assert np.allclose(scores, rows[at] @ anchors[anchor])
        assert set(np.flatnonzero(rows @ anchors[anchor] > 2000)) <= set(at)
        scored += len(at)
    assert scored < 0.5 * len(rows) * len(anchors)


# A made-up page with all that does not belong to its article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="no-sidebar"><form>
<header>Site</header><nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">We use cookies</div>
<!-- <p>hidden</p> --><article class="post"><header><h1 id="comments-on-tea">Tea &amp; more</h1></header>
<p>One  two&nbsp;three <b>fo</b>ur<br>five <span class="ad">BUY</span>six<script>var t = "</p>";</script><p>a &lt; b &#8364; &bogus;
<aside>Aside</aside><div class="share">Share</div><form><label>Mail</label><input></form><footer>Tags</footer></article>
<section id="comments"><article>Nice!</article></section></form><footer>&copy; Site</footer>"""
