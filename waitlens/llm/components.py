"""Connected components of a graph given as links, by alternating large-star and small-star steps.

Both steps hang nodes onto smaller neighbours. Only minima are grouped and no neighbourhood is ever collected, so a
node with very many links costs no task more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.session import stored


def star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (``large``) or smaller neighbours, and itself, to the smallest of them."""
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    turned = both.select(F.col("other").alias("node"), F.col("node").alias("other"))
    if large:
        near = both.union(turned)
        moved = F.col("other") > F.col("node")
    else:
        near = both.union(turned).where("other < node")
        moved = F.lit(True)
    least = near.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    linked = near.where(moved).join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return linked.union(own).where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named after its smallest node.

    Links may repeat, point either way or join a node to itself; only nodes with a link to another one are returned.
    """
    def state(of: DataFrame):
        return tuple(of.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    links, before = stored(links.where("a <> b").select("a", "b").distinct(), "links"), None
    while (now := state(links)) != before:
        links, before = stored(star(star(links, large=True), large=False), "links"), now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
