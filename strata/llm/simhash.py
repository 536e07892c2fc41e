"""Near-duplicates by SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in few bits agree almost wholly on one of their halves.  Each
half is a table keyed by its value; a fingerprint looks up every value within a small
Hamming ball of its own half, and the matches are verified on all 64 bits.  Equal
fingerprints are merged first, so copies cost one row per task.

A half that very many different fingerprints share would match all of its pairs.  Those
fingerprints are linked through midpoints instead: two of them differ by at most ``2 r``
bits exactly if some value lies within ``r`` bits of both, and at most a few dozen
fingerprints lie that near to one value.  This finds the same groups in linear time.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import unused
from strata.operators.components import connected_components

HALF_BITS = 32
SEED = 42
BLOCK = 1 << 15


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number.

    A bit is set if it is set in over half of the XXH64 values of the lower-cased (A-Z)
    text's word shingles, repeats included.  A text with fewer words is one shingle; one
    without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    count = len(words) - size + 1
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), "<u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK):
        octets = hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, shingle_words: int = 5) -> Column:
    """The SimHash of a text column (null: as empty), as a long."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        octets = texts.cast(pa.large_binary())
        return pa.array([fingerprint_of(x.as_py() or b"", shingle_words) for x in octets], pa.int64())

    return run(F.col(text) if isinstance(text, str) else text)


def _ball(bits: int, radius: int) -> list[int]:
    """All masks with at most ``radius`` of ``bits`` bits set, as signed 64-bit numbers."""
    masks = [sum(1 << b for b in c) for r in range(radius + 1) for c in combinations(range(bits), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _flipped(value: Column, bits: int, radius: int) -> Column:
    masks = F.array(*(F.lit(m).cast("long") for m in _ball(bits, radius)))
    return F.transform(masks, lambda m: value.bitwiseXOR(m))


def links(prints: DataFrame, max_distance: int = 2, dense: int = 64) -> DataFrame:
    """Pairs ``a, b`` of node ids whose fingerprints are near, enough to connect every group.

    ``prints`` holds distinct fingerprints ``f`` with a node id ``node``.  All pairs within
    ``max_distance`` bits (an even number) are returned, but for fingerprints that share a
    half with over ``dense`` others, which are linked to one neighbour of each midpoint.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even")
    radius = max_distance // 2
    low = F.col("f").bitwiseAND(F.lit((1 << HALF_BITS) - 1))
    high = F.shiftrightunsigned("f", HALF_BITS)
    # Distance d splits into d' + d'': either d' <= d/2 on the first half or d'' < d/2 on the other.
    tables = [(0, high, radius)] + ([(1, low, radius - 1)] if radius else [])
    entry = F.explode(F.array(*(F.struct(F.lit(t).alias("t"), k.alias("key")) for t, k, _ in tables)))
    table = prints.select("f", "node", entry.alias("e")).select("f", "node", "e.*")
    # Of two entries with different keys, the one with the smaller key looks up the other.
    upward = lambda key, r: F.filter(_flipped(key, HALF_BITS, r), lambda k: k >= key)
    keys_of = lambda t, k, r: F.transform(upward(k, r), lambda x: F.struct(F.lit(t).alias("t"), x.alias("key")))
    looked_up = F.concat(*(keys_of(*table) for table in tables))
    probes = prints.select("f", "node", F.explode(looked_up).alias("e")).select("f", "node", "e.*")

    crowded = table.groupBy("t", "key").count().where(F.col("count") > dense).select("t", "key").checkpoint()
    sparse = table.join(crowded, ["t", "key"], "left_anti").withColumnsRenamed({"f": "g", "node": "b"})
    a, b = probes.alias("a"), sparse.alias("b")
    near = F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= max_distance
    same = (F.col("a.t") == F.col("b.t")) & (F.col("a.key") == F.col("b.key"))
    found = a.join(b, same & near & (F.col("f") != F.col("g"))).select(F.col("node").alias("a"), "b")

    inside = probes.join(crowded, ["t", "key"], "left_semi").select("f", "node").distinct()
    middle = inside.select("node", F.explode(_flipped(F.col("f"), 64, radius)).alias("middle"))
    centre = F.min("node").over(Window.partitionBy("middle"))
    through = middle.select(F.col("node").alias("a"), centre.alias("b")).where("a != b")
    return found.unionByName(through)


def _groups(rows: DataFrame, max_distance: int) -> DataFrame:
    """``f, first`` for each fingerprint ``f`` of ``rows``: the first document of its group.

    Documents are known by ``none, id, f``, so those without an id come last, and unrelated
    ones that share an id stay apart.
    """
    node = F.struct(F.col("id").isNull().alias("none"), "id", "f")
    prints = rows.groupBy("f").agg(F.min(node).alias("node"))
    groups = connected_components(links(prints, max_distance), "a", "b").withColumnRenamed("node", "n")
    named = prints.join(groups, F.col("node") == F.col("n"), "left")
    return named.select("f", F.coalesce("component", "node").alias("first"))


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    max_distance: int = 2,
) -> DataFrame:
    """Each row's ``id_column``, ``fingerprint`` (a long) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits; the
    component is the smallest id that can be reached, the document's own included.  Texts
    without words, null ones too, have fingerprint 0 and are linked like any others.
    Repeated rows are returned as often as they come.  Sharing an id links no documents,
    though groups whose smallest id is the same have the same name.  A null id never names a
    component: it gets the component of its group, or null if no row there has an id.
    """
    rows = docs.select(F.col(id_column).alias("id"), fingerprint(text, shingle_words).alias("f")).checkpoint()
    named = _groups(rows, max_distance).select("f", F.col("first.id").alias("component_id"))
    return rows.join(named, "f").select(F.col("id").alias(id_column), F.col("f").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    max_distance: int = 2,
) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id.

    One without an id is kept only if none of its group has one.  Unrelated documents that
    share an id, or have none, are all kept.  Columns are those of ``docs``.
    """
    (own,) = unused(docs, "own")
    # The digest of id and text finds the chosen rows again without a stored key.
    name = F.coalesce(F.concat(F.lit("id "), F.col(id_column).cast("string")), F.lit("none"))
    digest = F.unhex(F.md5(F.concat(name, F.lit("\n"), F.coalesce(F.col(text), F.lit("")))))
    prints = fingerprint(text, shingle_words)
    rows = docs.select(F.col(id_column).alias("id"), prints.alias("f"), digest.alias(own)).checkpoint()
    first = _groups(rows, max_distance).select("first.f").distinct()
    # Of the documents with a group's first fingerprint, the one that gave the group its name.
    named = rows.groupBy("f").agg(F.min(F.struct(F.col("id").isNull(), "id", own)).alias("named"))
    chosen = named.join(first, "f", "left_semi").select(f"named.{own}")
    # Repeated rows are merged first, in each task too, and the join needs no second shuffle.
    return docs.withColumn(own, digest).dropDuplicates([own]).join(chosen, own, "left_semi").drop(own)
