"""A training corpus from raw documents: judged, identified, deduplicated, pseudonymised, packed.

Each stage reads what the one before it wrote and returns the documents that it keeps with
their columns; the last one returns where their tokens lie in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import langid, packing, pii, quality, simhash
from strata.llm.columns import unused
from strata.sources.lake import new_run_root


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    (verdict,) = unused(docs, "verdict")
    judged = quality.judge(docs, quality.language_mixes(docs), out=verdict)
    return judged.where(F.col(verdict)["kept"]).drop(verdict)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a known language that holds at least half of their letters."""
    (found,) = unused(docs, "found")
    named = docs.withColumn(found, langid.identify("text", langid.fit(docs)))
    known = (F.col(found)["lang"] != langid.UNKNOWN) & (F.col(found)["score"] >= 0.5)
    return named.where(known).drop(found)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most two bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def hide_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with personal values replaced by pseudonyms, which only the key's owner can undo."""
    return pii.pseudonymise(docs, pii.secret_key())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 1024, one row per piece."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.cut_into_pieces(docs.select("doc_id", "text"), ranks, end_id=2, capacity=1024)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024)


STAGES = [
    ("quality_rules", keep_well_formed),
    ("language_id", keep_identified),
    ("near_duplicates", drop_near_copies),
    ("personal_values", hide_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; what each returns is stored and read again."""
    root = new_run_root(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
