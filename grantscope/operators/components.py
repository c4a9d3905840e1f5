"""Connected components of an undirected graph given as an edge DataFrame.

Labels start as the node itself and shrink to the smallest label among
neighbours each round; a pointer-jumping step (label of the label) then
shortcuts long paths, so rounds grow with the logarithm of the path length.
Labels only decrease, so the loop ends when a round changes nothing.
Every round is grouped aggregations and joins, and its result is written to
the checkpoint folder so lineage stays short and a lost executor only loses
one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.plans.materialize import materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node with an edge; ``component`` is the smallest node of its component."""
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    )
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = materialize(both)
    labels = materialize(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed("a", "node"))
    changed = 1
    while changed:
        # Smallest label among each node's neighbours.
        offered = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("offer"))
        merged = labels.join(offered.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label")
        )
        # Pointer jumping: adopt the label of the current label.
        hop = merged.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        jumped = merged.join(hop, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))).alias("label")
        )
        jumped = materialize(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
    return labels.select("node", F.col("label").alias("component"))
