"""Connected components of a large graph with DataFrame joins.

Implements the alternating Large-Star / Small-Star algorithm (Kiveris et al.,
"Connected Components in MapReduce and Beyond", SoCC 2014): each round is a
group-by and a join over the edge list, the number of rounds grows
logarithmically with the graph, and no node ever gathers its component in one
place.  Each round's edges are checkpointed to the session's checkpoint
folder, which cuts lineage and lets a lost executor recompute one round only.

Tables with a row per node compress well once most nodes share a component, and
would then be taken for small and sent through the driver; merge joins keep them
on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h1"),
                    F.sum(F.pmod(F.hash("u", "v").cast("long"), F.lit(2147483647))).alias("h2")).first()
    return row["n"], row["h1"], row["h2"]


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("_m"))
    low = low.select("u", F.least(F.col("u"), F.col("_m")).alias("_m"))
    return (both.join(low.hint("merge"), "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("_m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        F.col("u") != F.col("v"))
    low = oriented.groupBy("u").agg(F.min("v").alias("_m"))
    low = low.select("u", F.least(F.col("u"), F.col("_m")).alias("_m"))
    spokes = oriented.join(low.hint("merge"), "u").select(F.col("v").alias("u"), F.col("_m").alias("v"))
    centre = low.select(F.col("u"), F.col("_m").alias("v"))
    return spokes.unionByName(centre).where(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Component of every node: `(node, component)` where component is the smallest node id.

    `nodes` has one column `node`; `edges` has `u`, `v` of the same
    (orderable) type.  Isolated nodes are their own component.
    """
    current = edges.select("u", "v").where(F.col("u") != F.col("v")).distinct().checkpoint()
    sig = _signature(current)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        nsig = _signature(nxt)
        current = nxt
        if nsig == sig:
            break
        sig = nsig
    else:
        raise RuntimeError("connected components did not converge")
    parent = current.groupBy("u").agg(F.min("v").alias("component"))
    return (nodes.join(parent.hint("merge"), nodes["node"] == parent["u"], "left")
            .select("node", F.coalesce(F.least(F.col("component"), F.col("node")), F.col("node")).alias("component")))
