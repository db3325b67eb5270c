"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.scratch import saved


def _point_to_least(links: DataFrame) -> DataFrame:
    """Tie each node's greater neighbours, then its lesser ones, to the least of them.

    ``links`` has ``node > to``.  Both halves keep the components and shorten the
    paths to each component's least node.
    """
    both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    links = (both.where("to > node").join(least, "node")
             .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    return (links.join(least, "node").where("to > least")
            .select(F.col("to").alias("node"), F.col("least").alias("to"))
            .union(least.select("node", F.col("least").alias("to"))).distinct())


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the least node of its component: (node, component).

    ``links`` holds pairs (a, b) of longs; direction, repeats and loops don't matter.
    Nodes without links don't appear.  A component of n nodes takes about log(n)
    passes, each a few grouped minimums; only two numbers per pass reach the driver.
    """
    a, b = links.columns
    now = saved(links.where(f"{a} <> {b}")
                .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        now = saved(_point_to_least(now), "links")
    return (now.select("node", F.col("to").alias("component"))
            .union(now.select(F.col("to").alias("node"), F.col("to").alias("component"))).distinct())
