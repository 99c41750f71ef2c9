"""Connected components of a graph held as a table of links.

Links are rewired in alternating star steps: first every node's larger neighbours are
tied to its smallest neighbour, then its smaller ones are. Each pass shortens paths by
a factor, so a chain of n nodes takes about log n passes in any id order. No step
gathers a component or a node's neighbours in one task: minima are aggregated in part
before the shuffle and joined back to the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from salesmart.session import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Every node that appears in ``links``, with the smallest node it can reach.

    Returns ``node`` and ``component``. Links may repeat, point either way or join a
    node to itself; links with a NULL end are ignored. No links give no rows.
    """
    pairs = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    pairs = stored(pairs.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "links")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    tree, before = pairs.where("a <> b"), None
    while True:
        tree = stored(_small_star(_large_star(tree)), "stars")
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(tree.select(F.col("a").alias("node"), "b"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )


def _large_star(tree: DataFrame) -> DataFrame:
    """Ties each node's larger neighbours to the smallest node next to it, itself included."""
    both = tree.union(tree.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(tree: DataFrame) -> DataFrame:
    """Ties each node and its smaller neighbours to the smallest of them."""
    lowest = tree.groupBy("a").agg(F.min("b").alias("low"))
    moved = tree.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest).distinct()
