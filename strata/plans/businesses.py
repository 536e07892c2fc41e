"""Ids that seem to belong to one business, found through what their records share.

Each phone number, and each name in a city, is a star: its ids are linked to the smallest of
them and not to each other, so one shared by very many ids costs one link for each.  The
groups are the connected components of these links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.records import field
from strata.operators.components import connected_components
from strata.operators.joins import join_counted
from strata.sources.bronze import landing_lines, parse_records


def _folded(text: Column) -> Column:
    """The text in lower case without white space at its ends; null if nothing is left."""
    bare = F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
    return F.when(bare != "", bare)


def business_groups(lines: DataFrame) -> DataFrame:
    """One row per id of any date's snapshot: id, group_id (the least id) and ids, the group's size.

    Records share a phone if its digits agree, or a name and city if these agree but for case
    and white space at their ends.  An id that shares nothing is a group of its own.
    """
    records = parse_records(landing_lines(lines))
    value = lambda name: field("fields", name)
    phone = F.regexp_replace(value("phone"), "[^0-9]", "")
    shared = F.array(
        F.when(phone != "", F.struct(F.lit("phone").alias("kind"), phone.alias("a"), F.lit("").alias("b"))),
        F.when(
            _folded(value("name")).isNotNull() & _folded(value("city")).isNotNull(),
            F.struct(F.lit("name").alias("kind"), _folded(value("name")).alias("a"), _folded(value("city")).alias("b")),
        ),
    )
    # The same records come back every day: keep each value of an id once.
    held = records.select(value("id").alias("id"), F.explode_outer(F.array_compact(shared)).alias("shared"))
    held = held.where(F.col("id").isNotNull()).distinct().checkpoint()

    stars = held.where(F.col("shared").isNotNull()).groupBy("shared").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    links = join_counted(held, stars.where("n > 1"), "shared", "n").where("id != least")
    groups = connected_components(links, "id", "least").withColumnsRenamed({"node": "id", "component": "group_id"})
    ids = held.select("id").distinct().join(groups, "id", "left")
    ids = ids.select("id", F.coalesce("group_id", "id").alias("group_id")).checkpoint()
    sizes = ids.groupBy("group_id").agg(F.count("*").alias("ids"))
    return join_counted(ids, sizes, "group_id", "ids").select("id", "group_id", "ids")
