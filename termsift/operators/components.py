"""Connected components of an edge list, for graphs of any size and shape.

Each round hangs every node's larger neighbours onto the smallest node it
knows, then does the same with the smaller ones (alternating large and small
stars).  Both steps keep the graph's components and shorten its paths by a
constant factor, so the number of rounds grows with the logarithm of the
longest chain, and a node with very many neighbours is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Attach each node ``u``'s neighbours on one side of it to the smallest of ``u`` and them."""
    swapped = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    around = edges.unionByName(swapped) if larger else edges
    smallest = around.groupBy("u").agg(F.min("v").alias("low"))
    low = F.least("u", "low")
    if larger:
        moved = swapped.join(smallest, "u").select(F.col("v").alias("u"), low.alias("v"))
    else:
        moved = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        moved = moved.unionByName(smallest.select("u", F.col("low").alias("v")))
    return moved.where(F.col("u") != F.col("v")).distinct()


def _state(edges: DataFrame):
    return edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.count_distinct("v")).first()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of an edge; ``component`` is its smallest node.

    Edges may repeat and point either way; rows with a null end are ignored,
    and a node joined only to itself is a component of its own.
    """
    edges = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    loops = edges.where("u = v").select("u").distinct()
    # Every edge points from the larger node to the smaller.
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = edges.checkpoint(eager=True)
    before = _state(edges)
    while before[0]:
        edges = _star(_star(edges, larger=True), larger=False).checkpoint(eager=True)
        after = _state(edges)
        if after == before:
            break
        before = after
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    found = members.unionByName(roots)
    alone = loops.withColumnRenamed("u", "node").join(found.select("node"), "node", "left_anti")
    return found.unionByName(alone.withColumn("component", F.col("node")))
