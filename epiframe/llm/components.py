"""Connected components of a graph of links, by rounds of joins and grouped minima.

Each round ties every node to the smallest node that it or a neighbour knows,
first looking to larger neighbours and then to smaller ones, until the links
form stars around each component's smallest node. Groups are reduced by ``min``
before they are shuffled and joins may be split by Spark, so no node's
neighbours are gathered in one task. The driver sees two sums a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.sources.scratch import ScratchTables


def _to_smallest(links: DataFrame) -> DataFrame:
    """One round over links (a > b): both kinds of star, as links (a > b)."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return small.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame, scratch: ScratchTables, name: str = "components") -> DataFrame:
    """Map each linked node to its component's smallest node.

    ``links`` has two integer columns ``a`` and ``b`` in any order; repeated
    links, loops and nulls do no harm. Returns (node, component_id) for every
    node with a link to another one; all others are components of their own.
    """
    mark = [F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("s")]
    now = scratch.save(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0"
    )
    seen, k = now.agg(*mark).first(), 0
    while seen["n"]:
        k += 1
        after = scratch.save(_to_smallest(now), f"{name}-{k}")
        scratch.drop(f"{name}-{k - 1}")
        now, before, seen = after, seen, after.agg(*mark).first()
        if seen == before:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component_id"))
