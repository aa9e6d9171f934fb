"""Connected components of large graphs, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantload.llm.tables import written


def star(edges: DataFrame, large: bool) -> DataFrame:
    """Ties the neighbours of every node to the least of them; edges are ``high, low``.

    Large stars move the higher neighbours of a node, small stars the lower ones and the node.
    """
    near = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    if large:
        near = near.unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("other")))
    least = near.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    tied = near.join(least, "node")
    moved = tied.where("other > node" if large else "other > least").select(F.col("other").alias("high"), F.col("least").alias("low"))
    if not large:
        moved = moved.unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    return moved.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node of ``links`` (columns ``a, b``), with the least node's name.

    The number of steps grows with the logarithm of the longest path, and no step gathers a
    component in one place. Loops and repeated links change nothing; no links give no rows.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    edges, before = written(links.select(high, low).where("high > low").distinct(), "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = written(star(star(edges, large=True), large=False), "edges")
    roots = edges.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
