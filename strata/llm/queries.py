"""The corpus operations applied to the tables of one folder.

Every function takes ``(spark, sf_dir)`` and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    ann,
    bpe,
    langid,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    warc,
    wordpiece,
)
from strata.sources.lake import new_run_root


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's repetition counts, distances from its language's mix, and verdict."""
    docs = _table(spark, sf_dir, "documents")
    judged = quality.judge(docs, quality.language_mixes(docs), out="quality")
    return judged.select("doc_id", "quality.*")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language; a quarter of the documents is held out from the training."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = langid.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), langid.identify("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's fingerprint over three-word shingles and its near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def pseudonymised_documents(spark: SparkSession, sf_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal values replaced, and how many there were."""
    docs = _table(spark, sf_dir, "documents")
    return pii.pseudonymise(docs, key or pii.secret_key(), count="n_replaced").select("doc_id", "text", "n_replaced")


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of at most 1024 tokens."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    pieces = packing.cut_into_pieces(docs, vocabulary, end_id=2, capacity=1024)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=1024)


def balanced_shards(spark: SparkSession, sf_dir: str, shards: int = 16) -> DataFrame:
    """The shard and slot of each document; shards are id ranges of nearly equal byte size."""
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = _table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(content) + 1).cast("long").alias("size"), F.crc32(content).alias("text_crc32")
    )
    placed = sharding.shard_by_bytes(docs, order="doc_id", size="size", shards=shards)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as read back from the archives that it was written to."""
    folder = new_run_root(spark, "warc")
    found = warc.read_archives(warc.write_archives(_table(spark, sf_dir, "pages"), folder), folder, payloads=False)
    ids = {c: F.col(c).cast("long") for c in ("page_id", "refers_to")}
    return found.withColumns(ids).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _table(spark, sf_dir, "documents").select("doc_id", bpe.encode_decode("text", vocabulary).alias("t"))
    ids = F.array_join(F.col("t.ids").cast("array<string>"), " ")
    return docs.select(
        "doc_id",
        F.size("t.ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def word_piece_counts(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Words, word-piece tokens and unknown words of each document."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = wordpiece.token_counts("text", wordpiece.from_model(model))
    return _table(spark, sf_dir, "documents").select("doc_id", counts.alias("t")).select("doc_id", "t.*")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one, among all."""
    vectors = _table(spark, sf_dir, "embeddings")
    return ann.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)
