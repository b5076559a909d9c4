"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): each linked node and the smallest node it can reach.

    ``links`` has two columns of node ids, in any order and direction; nodes
    without links don't appear in the result.  In each round every node passes
    its smallest neighbour on to all its neighbours, so chains shorten by half
    or more, until every node is linked to the smallest of its component alone.
    Rounds are written to shared storage and joined by merging, as links compress
    to files that look small enough to broadcast; only a count and a checksum
    reach the driver.
    """
    a, b = (F.col(name) for name in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node != low").distinct()
    links, before = stored(links, "links"), None
    while True:
        state = tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, low))")).first())
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), "node").alias("lowest"))
        passed = both.join(lowest.hint("merge"), "node").select(F.col("low").alias("node"), F.col("lowest").alias("low"))
        links = passed.unionByName(lowest.toDF("node", "low")).where("node > low").distinct()
        links = stored(links, "links")
    lows = links.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return links.toDF("node", "component").unionByName(lows)
