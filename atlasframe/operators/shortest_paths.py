"""Betweenness of graphs that no single machine has to hold.

The search starts at many sources at once and moves by joins: a row per source
and node holds the shortest distance found so far, and only rows that got
shorter offer their neighbours a new one.  The edges on shortest paths then form
a graph without cycles for every source, through which path counts spread
forwards and dependencies backwards, one edge at a time.

Most edges of a network with hubs never lie on a shortest path, as the way over a
hub is shorter, and many nodes are left with a single edge.  Such edges are left out
first, and nodes at the end of a single edge are counted with their neighbour, so the
search covers only what remains.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasframe.operators.flows import sized_broadcast
from atlasframe.session import written_once

#: Edges of one node that meet a search in one task; those of busier nodes are dealt to several.
HUB = 10_000
#: Lengths that differ by no more than this share are equal but for rounding.
ROUNDING = 1e-12
#: Nodes over which every edge is compared with a way round.
WAYPOINTS = 8


def _without_detours(edges: DataFrame) -> DataFrame:
    """The rows ``src, dst, length`` but for edges that are longer than the way over one of the best linked nodes."""
    pull = edges.groupBy("src").agg(F.sum(1 / F.col("length")).alias("pull"))
    best = [row["src"] for row in pull.orderBy(F.desc("pull"), "src").limit(WAYPOINTS).collect()]
    if not best:
        return edges
    there = [F.when(F.col("src") == node, 0.0).otherwise(F.coalesce(F.min(F.when(F.col("dst") == node, F.col("length"))), F.lit(float("inf"))))
             for node in best]
    ways = written_once(edges.groupBy("src").agg(*(way.alias(f"w{k}") for k, way in enumerate(there))))
    other = ways.toDF("dst", *(f"v{k}" for k in range(len(best))))
    round_about = F.least(*(F.col(f"w{k}") + F.col(f"v{k}") for k in range(len(best))), F.lit(float("inf")))
    both = edges.join(sized_broadcast(ways), "src").join(sized_broadcast(other), "dst")
    return both.where(F.col("length") <= round_about * (1 + 1000 * ROUNDING)).select("src", "dst", "length")


def _holders(edges: DataFrame) -> DataFrame:
    """``node, home, held`` for every node: its only neighbour if that has others too, else itself, and whether it is the neighbour."""
    ends = edges.groupBy("src").agg(F.count("*").alias("edges"), F.first("dst").alias("next"))
    beyond = ends.select(F.col("src").alias("next"), F.col("edges").alias("beyond"))
    held = (F.col("edges") == 1) & (F.col("beyond") > 1)
    return ends.join(beyond, "next").select(F.col("src").alias("node"), F.when(held, F.col("next")).otherwise(F.col("src")).alias("home"), held.alias("held"))


def _dealt(edges: DataFrame) -> DataFrame:
    """``src, part, dst, length, parts``: the part of its source's edges that an edge is in, and the number of its target's."""
    dealt = edges.groupBy("src").agg(F.ceil(F.count("*") / HUB).cast("int").alias("parts"))
    own, other = dealt.toDF("src", "own_parts"), dealt.toDF("dst", "parts")
    part = F.pmod(F.xxhash64("dst"), F.col("own_parts")).cast("int")
    return edges.join(own, "src").join(other, "dst").select("src", part.alias("part"), "dst", "length", "parts")


def _over_edges(reached: DataFrame, edges: DataFrame) -> DataFrame:
    """Every row ``source, node, dist, parts`` once for each edge that leaves its node."""
    each = reached.select("source", F.col("node").alias("src"), "dist", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return each.join(edges, ["src", "part"])


def _distances(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """``source, node, dist, parts`` for every node that a source reaches."""
    reached = written_once(starts.select("source", F.col("source").alias("node"), F.lit(0.0).alias("dist"), "parts", F.lit(True).alias("shorter")))
    while not reached.where("shorter").isEmpty():
        offers = _over_edges(reached.where("shorter"), edges).groupBy("source", F.col("dst").alias("node")).agg(
            F.min(F.col("dist") + F.col("length")).alias("dist"), F.first("parts").alias("parts"), F.lit(None).cast("double").alias("old"))
        both = reached.select("source", "node", "dist", "parts", F.col("dist").alias("old")).unionByName(offers)
        best = both.groupBy("source", "node").agg(F.min("dist").alias("dist"), F.first("parts").alias("parts"), F.min("old").alias("old"))
        shorter = F.col("old").isNull() | (F.col("dist") < F.col("old") * (1 - ROUNDING))
        reached = written_once(best.select("source", "node", F.when(shorter, F.col("dist")).otherwise(F.col("old")).alias("dist"),
                                           "parts", shorter.alias("shorter")))
    return reached.drop("shorter")


def _spread(amounts: DataFrame, links: DataFrame, start: str, end: str) -> DataFrame:
    """What arrives at every node over all walks of one link or more: ``source, node, amount``, a row for each number of links."""
    rounds = [amounts.where("false")]
    while not amounts.isEmpty():
        moved = amounts.join(links.withColumnRenamed(start, "node"), ["source", "node"])
        amounts = written_once(moved.groupBy("source", F.col(end).alias("node")).agg(F.sum("amount").alias("amount")))
        rounds.append(amounts)
    return reduce(DataFrame.unionByName, rounds)


def estimated_betweenness(edges: DataFrame, sources: DataFrame, length: str = "inverse") -> DataFrame:
    """Normalised betweenness ``(node, betweenness)`` of an undirected graph, from the shortest paths of some sources.

    ``edges`` are ``(src, dst, weight)`` rows in both directions; those without a weight above zero
    are left out.  ``length`` is ``inverse`` (heavy links are short) or ``weight``.  ``sources`` has one column of
    node names.  The sums are scaled up by nodes over sources, so with every node as a source the result is the exact one.
    """
    lengths = {"inverse": 1 / F.col("weight"), "weight": F.col("weight")}
    usable = edges.where((F.col("weight") > 0) & (F.col("src") != F.col("dst"))).select("src", "dst", lengths[length].alias("length"))
    short = written_once(_without_detours(usable))
    nodes = written_once(_holders(short))
    homes = written_once(nodes.groupBy(F.col("home").alias("node")).agg(F.count("*").alias("size")))
    between = short.join(homes.select(F.col("node").alias("src")), "src").join(homes.select(F.col("node").alias("dst")), "dst")
    dealt = written_once(_dealt(between))
    parts = dealt.groupBy(F.col("dst").alias("source")).agg(F.first("parts").alias("parts"))
    starts = written_once(sources.toDF("node").distinct().join(nodes, "node").groupBy(F.col("home").alias("source"))
                          .agg(F.count("*").alias("starts"), F.count_if("held").alias("held_starts"))
                          .join(parts, "source", "left").fillna(1, ["parts"]))
    reached = _distances(starts.select("source", "parts"), dealt)
    ends = reached.select("source", F.col("node").alias("dst"), F.col("dist").alias("whole"))
    on_path = F.col("dist") + F.col("length") <= F.col("whole") * (1 + ROUNDING)
    links = written_once(_over_edges(reached, dealt).join(ends, ["source", "dst"]).where(on_path).select("source", "src", "dst"))

    start = starts.select("source", F.col("source").alias("node"), F.lit(1.0).alias("amount"))
    paths = written_once(_spread(start, links, "src", "dst").groupBy("source", "node").agg(F.sum("amount").alias("paths")).join(homes, "node"))
    behind = _spread(paths.select("source", "node", (F.col("size") / F.col("paths")).alias("amount")), links, "dst", "src")
    shares = paths.join(behind.groupBy("source", "node").agg(F.sum("amount").alias("amount")), ["source", "node"], "left")
    # paths to the nodes held by a node lead through it, as do those from them to all others
    through = F.coalesce(F.col("amount") * F.col("paths"), F.lit(0.0)) + F.col("size") - 1
    passed = shares.join(starts, "source").select("node", (F.col("starts") * through).alias("sum"))
    met = paths.groupBy("source").agg(F.sum("size").alias("met"))
    left = starts.join(homes.withColumnRenamed("node", "source"), "source").join(met, "source", "left").select(
        F.col("source").alias("node"), (F.col("held_starts") * (F.col("size") + F.coalesce("met", F.lit(0)) - 2)).cast("double").alias("sum"))
    sums = passed.unionByName(left).groupBy("node").agg(F.sum("sum").alias("sum"))
    count, started = nodes.count(), starts.agg(F.sum("starts")).first()[0]
    scale = count / started / ((count - 1) * (count - 2)) if count > 2 and started else 0.0
    return nodes.select("node").join(sums, "node", "left").select("node", (F.coalesce("sum", F.lit(0.0)) * scale).alias("betweenness"))
