"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.llm.tables import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest node around it, then its smaller ones. Each step
    takes minima and joins, so no node's neighbours meet in one place, and the
    number of steps grows with the logarithm of the longest path. Minima are
    checkpointed before they are joined, so both sides of a join come from a shuffle
    and a node with very many links can be split. Nodes without a link are not in the result.
    """
    tidy = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    state, seen = checkpointed(tidy.distinct()), None
    while True:
        mark = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").bitwiseAND(0xFFFFFFFF))).first())
        if mark == seen or not mark[0]:
            break
        seen = mark
        both = state.union(state.select("lo", "hi")).toDF("u", "v")
        low = checkpointed(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = checkpointed(large.groupBy("u").agg(F.min("v").alias("m")))
        small = large.join(low, "u").where("v > m").select("v", "m").union(low)
        state = checkpointed(small.toDF("hi", "lo").distinct())
    return state.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        state.select("lo", "lo").distinct())
