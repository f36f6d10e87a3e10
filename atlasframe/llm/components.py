"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasframe.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge list (two columns of whole numbers) with one node of its component.

    Each round draws a random rank for every node and merges it into the
    neighbour, or itself, of lowest rank.  Edges inside a merged node vanish and
    the rest connect the merged nodes, so a group of copies is gone after a
    round or two and the number of rounds grows with the logarithm of the longest
    chain.  Returns ``node`` and ``component``; nodes without an edge to
    another node are absent.
    """
    a, b = edges.columns
    left = stored(edges.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b"))
    merges: list[DataFrame] = []
    while not left.isEmpty():
        rank = F.xxhash64("b", F.lit(len(merges)))
        around = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = around.groupBy("a").agg(F.min_by("b", rank).alias("b"))
        own = F.xxhash64("a", F.lit(len(merges)))
        merged = stored(lowest.select(F.col("a").alias("node"), F.when(own < rank, F.col("a")).otherwise(F.col("b")).alias("into")))
        merges.append(merged)
        left = stored(left.join(merged.select(F.col("node").alias("a"), F.col("into").alias("to_a")), "a")
                      .join(merged.select(F.col("node").alias("b"), F.col("into").alias("to_b")), "b")
                      .where("to_a <> to_b")
                      .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    if not merges:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    first, *later = merges
    return reduce(_follow, later, first.select("node", F.col("into").alias("component")))


def _follow(labels: DataFrame, merged: DataFrame) -> DataFrame:
    next_round = merged.select(F.col("node").alias("component"), "into")
    return labels.join(next_round, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
