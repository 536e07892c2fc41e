"""The type of every field over groups of JSON records, as a permissive JSON read infers it.

Spark infers one schema per read; the layers need one per run date, over very many records.
Each record is parsed into a variant and its fields are merged by Spark's own schema
aggregate, which combines within tasks first.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.records import is_one_object

# Variant types on the left print as the column types on the right.  A decimal is a number
# with a fraction; a mix of kinds, and a field without any value, is read as text.
COLUMN_TYPES = {
    r"DECIMAL\(\d+,\d+\)": "double",
    "DOUBLE": "double",
    "FLOAT": "double",
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "VARIANT": "string",
    "VOID": "string",
}


def column_type(variant_schema: Column) -> Column:
    """A variant's schema as the type string of a column."""
    text = F.regexp_replace(variant_schema, "(^|<|: )ARRAY<", "$1array<")
    text = F.regexp_replace(F.regexp_replace(text, "(^|<|: )ARRAY<", "$1array<"), "(^|<|: )OBJECT<", "$1struct<")
    for variant, column in COLUMN_TYPES.items():
        text = F.regexp_replace(text, f"(^|<|: ){variant}(?=$|>|, )", f"$1{column}")
    return F.regexp_replace(F.regexp_replace(text, ": ", ":"), ", ", ",")


def infer_key_types(
    records: DataFrame, group_cols: Sequence[str], text_col: str = "text", malformed_col: str | None = None
) -> DataFrame:
    """One row per (group, key): the key's inferred type as a Spark type string.

    Keys are exact and case-sensitive, and the fields of an object are sorted by name.  A record that
    repeats a key adds the types of all its values; one that is not a JSON object adds none.  With
    ``malformed_col``, groups that hold a record flagged there also get ``_corrupt_record``
    typed ``string``.
    """
    fields = records.where(is_one_object(text_col)).select(
        *group_cols, F.explode(F.from_json(text_col, "map<string,variant>")).alias("key", "value")
    )
    merged = fields.groupBy(*group_cols, "key").agg(F.schema_of_variant_agg("value").alias("schema"))
    out = merged.select(*group_cols, F.col("key").alias("column"), column_type(F.col("schema")).alias("data_type"))
    if malformed_col is not None:
        flagged = records.where(F.col(malformed_col)).select(*group_cols).distinct()
        corrupt = flagged.select(
            *group_cols, F.lit("_corrupt_record").alias("column"), F.lit("string").alias("data_type")
        )
        out = out.unionByName(corrupt)
    return out
