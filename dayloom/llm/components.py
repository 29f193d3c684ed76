"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm.tables import saved


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on the smallest node around each node.

    With ``larger``, only a node's larger neighbours move; else the node and its smaller ones.
    """
    if larger:
        near = links.union(links.select("b", "a").toDF("a", "b"))
        least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        moved = near.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = near.groupBy("a").agg(F.min("b").alias("least"))
        moved = near.join(least, "a").select("b", "least").toDF("a", "b").union(least.toDF("a", "b"))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node in links ``a``, ``b``.

    Rounds of large and small stars halve distances until each node hangs on its smallest.
    """
    links = saved(links.select("a", "b").where("a != b").distinct(), "links")
    state = None
    while True:
        links = saved(_towards_smallest(_towards_smallest(links, True), False), "links")
        row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if row == state:
            break
        state = row
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
