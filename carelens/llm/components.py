"""Connected components of a link table, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among it and them.

    With ``both_ways`` only neighbours larger than the node move, otherwise the smaller
    ones and the node itself; alternating the two turns every component into a star.
    """
    around = links.union(links.select("b", "a")) if both_ways else links
    smallest = around.groupBy("a").agg(F.min("b").alias("low")).select(
        "a", F.least("a", "low").alias("low"))
    joined = around.join(smallest, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            smallest.select("a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two columns of integer nodes).

    A component is named by its smallest node.  Links from a node to itself and links
    with a null are dropped.  The number of rounds follows the logarithm of the longest
    chain; each round is cut off by a checkpoint.
    """
    a, b = links.columns
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
             .checkpoint())
    state = None
    while True:
        links = _to_smallest(_to_smallest(links, True), False).checkpoint()
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 30))).first()
        if found == state:
            break
        state = found
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
