"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import settle


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node of a link that isn't
    itself the root.

    Alternates large-star and small-star steps until the links no longer change: each node's
    neighbours are hung on its smallest neighbour, which takes about as many rounds as the
    logarithm of the longest chain. Each round is written to the shared folder. Links from a node
    to itself and links with a null end are ignored.
    """
    now = settle(links.where(F.col(a) != F.col(b))
                      .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                      .distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now
        before = state
        both = now.unionByName(now.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("low"))
        large = (both.join(smallest, "node").where(F.col("root") > F.col("node"))
                     .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(lowest, "node")
                      .select(F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                                                F.struct(F.col("root").alias("node"),
                                                         F.col("low").alias("root")))).alias("x"))
                      .select("x.*").where("node != root").distinct())
        now = settle(small, "links")
