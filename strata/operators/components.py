"""Connected components of a graph given as a table of edges.

Alternates two local steps until nothing changes: every node's larger neighbours are moved
to its smallest neighbour, then its smaller ones.  A long chain shrinks by a constant
factor each time, so the number of steps grows with the logarithm of its length.  Each step
is a minimum per node and a join, so a node with very many edges is never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that has an edge; the component is its smallest node.

    Edges have no direction; loops, nulls and repeated edges change nothing.  The state
    between steps is kept in the checkpoint folder.
    """
    pair = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).alias("x"), F.col(b).alias("y"))
    state = pair.where("x != y").select("u", "v").distinct().checkpoint()
    seen = None
    while True:
        marks = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if marks == seen or marks[0] == 0:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                state.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = marks
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        moved = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        moved = moved.distinct()
        lowest = moved.groupBy("u").agg(F.min("v").alias("m"))
        below = moved.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        state = below.unionByName(lowest.withColumnRenamed("m", "v")).distinct().checkpoint()
