"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salarium.plans import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of `edges` (columns ``a, b``) with the smallest node that it reaches: ``node, root``.

    Every pass points each node's neighbours at the smallest node around it, first
    for the larger neighbours, then for the smaller ones. The number of passes grows
    with the logarithm of the longest path, and a node with many neighbours is never
    gathered in one place. Passes are written to the shared work folder.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stage(edges, "edges"), None
    while True:
        around = edges.union(edges.select("b", "a"))
        low = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = around.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a <> b").distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stage(smaller.union(low).where("a <> b").distinct(), "edges")
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        before = now
