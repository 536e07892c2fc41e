"""Brewery-type imputation for silver records that lack a type.

Two sources of evidence, both computed on Spark:

1. *The same brewery on other dates.*  Every run date is a full snapshot, so a
   brewery usually appears on many dates, and most of its records carry a
   type.  The most frequent normalised type (trimmed, lower case) among an
   id's typed records is taken; the per-(id, type) counts are a map-side
   combined aggregate, then reduced per id with ``max_by``.
2. *The brewery's name.*  For ids never seen with a type, a multinomial naive
   Bayes model over hashed name tokens, trained on the typed records, gives
   the type.  Training is distributed (one pass of sufficient statistics).
   The model is used only if, on typed ids held out from its training, it
   beats always answering the most frequent type; otherwise that type is the
   answer.

The output keeps every untyped silver record, with the predicted type and
the method that produced it, so gold counts can be rebuilt with fewer
missing types.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BY_ID = "same_id"
BY_NAME = "name_model"
BY_PRIOR = "most_frequent"


def normalised_type(col) -> F.Column:
    t = F.lower(F.trim(col))
    return F.when(t != "", t)


def type_by_id(typed: DataFrame) -> DataFrame:
    """Per id: its most frequent normalised type across all typed records."""
    counts = (
        typed.where(F.col("id").isNotNull())
        .groupBy("id", "label_type")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy("id").agg(
        F.max_by("label_type", F.struct("n", "label_type")).alias("id_type")
    )


def name_model(typed: DataFrame, num_features: int = 1 << 14):
    """Fit a naive Bayes model of the normalised type from name tokens.

    Returns a function that adds ``name_type`` to any frame with ``name_text``.
    """
    indexer = StringIndexer(inputCol="label_type", outputCol="label", handleInvalid="skip").fit(typed)
    tokens = RegexTokenizer(inputCol="name_text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+")
    hashed = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)

    def features(df: DataFrame) -> DataFrame:
        return hashed.transform(tokens.transform(df))

    bayes = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
    model = bayes.fit(features(indexer.transform(typed)))
    to_type = IndexToString(inputCol="prediction", outputCol="name_type", labels=indexer.labels)

    def predict(df: DataFrame) -> DataFrame:
        scored = to_type.transform(model.transform(features(df)))
        return scored.drop("tokens", "features", "rawPrediction", "probability", "prediction")

    return predict


def impute_types(silver: DataFrame) -> DataFrame:
    """Predict a type for every silver row without one.

    ``silver`` has run_date, id, name, brewery_type, state, city.  Returns the
    untyped rows with ``predicted_type`` and ``method``.
    """
    # Read many times below, so the few columns are parsed and stored once.
    silver = silver.select("run_date", "id", "name", "brewery_type", "state", "city").checkpoint()
    prepared = silver.withColumn("label_type", normalised_type(F.col("brewery_type"))).withColumn(
        "name_text", F.coalesce(F.col("name"), F.lit(""))
    )
    typed = prepared.where(F.col("label_type").isNotNull())
    untyped = prepared.where(F.col("brewery_type").isNull())
    by_id = untyped.join(type_by_id(typed), "id", "left")
    prior = most_frequent_type(typed)
    if names_beat_prior(typed, prior):
        scored = name_model(typed)(by_id)
        fallback, method = F.col("name_type"), BY_NAME
    else:
        scored, fallback, method = by_id, F.lit(prior), BY_PRIOR
    return scored.select(
        "run_date",
        "id",
        "name",
        "state",
        "city",
        F.coalesce(F.col("id_type"), fallback).alias("predicted_type"),
        F.when(F.col("id_type").isNotNull(), BY_ID).otherwise(method).alias("method"),
    )


def most_frequent_type(typed: DataFrame) -> str | None:
    """The most frequent normalised type (one small aggregate row)."""
    top = typed.groupBy("label_type").count().orderBy(F.desc("count"), "label_type").first()
    return top["label_type"] if top else None


def names_beat_prior(typed: DataFrame, prior: str | None, fraction: float = 0.2, seed: int = 11) -> bool:
    """Whether the name model, scored on held-out typed ids, beats the most frequent type."""
    held = typed.where(F.col("id").isNotNull()).select("id").distinct().sample(fraction=fraction, seed=seed)
    train = typed.join(held, "id", "left_anti")
    test = typed.join(held, "id", "left_semi")
    if prior is None or train.isEmpty() or test.isEmpty():
        return False
    scored = name_model(train)(test)
    row = scored.agg(
        F.avg((F.col("name_type") == F.col("label_type")).cast("double")).alias("model"),
        F.avg((F.lit(prior) == F.col("label_type")).cast("double")).alias("prior"),
    ).first()
    return row["model"] is not None and row["model"] > row["prior"]


def held_out_accuracy(silver: DataFrame, fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Hide the types of a sample of typed ids, predict them, and score.

    Whole ids are held out (their records on every date), so the same-id
    evidence cannot leak the answer; returns one row with the accuracy of
    the predictions and of always guessing the most frequent type.
    """
    prepared = silver.withColumn("label_type", normalised_type(F.col("brewery_type")))
    typed = prepared.where(F.col("label_type").isNotNull() & F.col("id").isNotNull())
    ids = typed.select("id").distinct()
    held = ids.sample(fraction=fraction, seed=seed)
    test = typed.join(held, "id", "left_semi")
    train = prepared.join(held, "id", "left_anti")
    hidden = test.withColumn("brewery_type", F.lit(None).cast("string")).drop("label_type")
    predicted = impute_types(train.drop("label_type").unionByName(hidden)).join(
        test.select("run_date", "id", F.col("label_type").alias("truth")).distinct(), ["run_date", "id"]
    )
    top = (
        train.where(F.col("label_type").isNotNull())
        .groupBy("label_type")
        .count()
        .orderBy(F.desc("count"), "label_type")
        .first()
    )
    majority = F.lit(top["label_type"] if top else None)
    return predicted.agg(
        F.avg((F.col("predicted_type") == F.col("truth")).cast("double")).alias("accuracy"),
        F.avg((majority == F.col("truth")).cast("double")).alias("majority_accuracy"),
        F.count(F.lit(1)).alias("held_out_rows"),
    )
