"""Connected components of a graph given as a table of links, in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from groupaudit.functions.joins import materialize


def _stars(links: DataFrame, neighbours: DataFrame, keep) -> DataFrame:
    """Tie the neighbours that ``keep`` selects to the least node in reach of each centre."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("near")).withColumn("least", F.least("a", "near")).drop("near")
    return neighbours.join(least, "a").filter(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``); a component is named for its least node.

    Alternates two steps until nothing changes. The first ties each node's
    larger neighbours to the least node in its reach, the second ties a node
    and its smaller neighbours to the least of them. The number of rounds grows
    with the logarithm of the nodes. No step gathers the neighbours of a node:
    a node with very many links is a minimum over them and a join that adaptive
    execution can split. Links of a node to itself are ignored.
    """
    pairs = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(pairs, both, F.col("b") > F.col("a")).filter("a > b").distinct()
        # A node's smaller neighbours, and the node itself, go to the least of them.
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b")
        pairs = materialize(small.union(least.select("a", F.col("least").alias("b"))).distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
