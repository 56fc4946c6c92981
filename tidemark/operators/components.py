"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node that each node of a graph can reach: (node, root).

    Large-star and small-star steps in turn join every node to smaller ones
    until each is joined to its root alone; their number grows with the
    logarithm of the longest path.  Each step's links are written and read
    back, so plans stay short.  Links with a null end and loops are left out;
    nodes without another link don't appear.
    """
    links = _distinct(edges.select(F.col(a).alias("u"), F.col(b).alias("v")))
    links = stored(links, "components")
    before = None
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        # Nodes only ever move to smaller ones, so equal sums mean no change.
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _distinct(links: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller node."""
    return (links.filter("u != v")
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Join the larger neighbours of each node to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return _distinct(both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")))


def _small_star(links: DataFrame) -> DataFrame:
    """Join each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    moved = links.join(least, "u")
    return _distinct(moved.select(F.col("v").alias("u"), F.col("least").alias("v"))
                     .unionByName(least.select("u", F.col("least").alias("v"))))
