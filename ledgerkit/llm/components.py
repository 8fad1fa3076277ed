"""Connected components of a large graph, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.lineage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of the edges ``a, b`` with the smallest node it is linked to: ``node, component``.

    In every round, all neighbours of a node move to its smallest neighbour;
    first the larger ones, then the smaller ones.  The graph ends up as stars
    around the smallest nodes, after a number of rounds that grows with the
    logarithm of its size.  Nodes with many neighbours are summed up before
    the shuffle.  Links of a node to itself keep it in the result.
    """
    links = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links, state = links.where("a != b"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(least, "a")
        links = saved(
            moved.select("a", F.col("m").alias("b")).unionByName(moved.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()
        )
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
