"""Connected components of an undirected graph given as an edge list.

Every round merges each node into the first of itself and its neighbours, replaces the ends
of all edges by what they were merged into and drops edges that became loops. The edge list
shrinks with every round, and the loop ends when no edge is left, however many rounds that
takes. The first rounds order nodes by id, which finishes stars and other shallow groups. A long
chain of ascending ids would lose only one node a round that way, so later rounds order nodes by a
hash, which about halves any chain. Each round's tables are written out, which keeps plans short
and lets adaptive execution split the partitions of nodes with very many edges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfuse.session import materialize

# Rounds that order nodes by id before the order by hash begins.
ID_ROUNDS = 2


def _place(node: str, hashed: bool) -> Column:
    """Where a node stands in the order of a round; the node itself is its last field."""
    return F.struct(*([F.xxhash64(node).alias("hash")] if hashed else []), F.col(node).alias("node"))


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge of `edges` (`src`, `dst`) that leads to another
    node; component is the smallest node id reachable from the node."""
    edges = materialize(edges.select("src", "dst").where(F.col("src") != F.col("dst")))
    labels = None
    done = 0
    while True:
        hashed = done >= ID_ROUNDS
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        first = both.groupBy(F.col("src").alias("_from")).agg(F.min(_place("dst", hashed)).alias("_first"))
        step = materialize(first.select("_from", F.least(_place("_from", hashed), "_first").getField("node").alias("_to")))
        if labels is None:
            labels = step.select(F.col("_from").alias("node"), F.col("_to").alias("component"))
        else:
            labels = materialize(
                labels.join(step, F.col("component") == F.col("_from"), "left").select(
                    "node", F.coalesce("_to", "component").alias("component")
                )
            )
        merged = edges.join(step, F.col("src") == F.col("_from")).select(F.col("_to").alias("src"), "dst")
        merged = merged.join(step, F.col("dst") == F.col("_from")).select("src", F.col("_to").alias("dst"))
        edges = materialize(merged.where(F.col("src") != F.col("dst")).distinct())
        done += 1
        if edges.isEmpty():
            break
    if done <= ID_ROUNDS:
        return labels  # the smallest node of each component is what remained
    smallest = materialize(labels.groupBy("component").agg(F.min("node").alias("_smallest")))
    return labels.join(smallest, "component").select("node", F.col("_smallest").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component, size): component is the smallest node id reachable from the node,
    size the number of nodes sharing it. `nodes` has column `node`; `edges` has `src`, `dst`
    (node ids of the same type, comparable). Isolated nodes form components of size 1."""
    labels = component_labels(edges)
    sizes = materialize(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    sized = labels.join(sizes, "component").select("node", "component", "size")
    return nodes.select("node").distinct().join(sized, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.coalesce("size", F.lit(1)).cast("long").alias("size")
    )
