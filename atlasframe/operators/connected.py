"""Connected parts of a graph, whatever its size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasframe.session import written_once

#: Edges that a task merges at a time.
EDGES_AT_ONCE = 2_000_000


def _roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of ``n`` numbered nodes is connected with."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (further := root[root]).tobytes() != root.tobytes():
            root = further


def _merged(edges: DataFrame, at_once: int) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is connected with by edges ``a, b`` that came to the same task."""

    def merge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= at_once:
                yield merged(pd.concat(held))
                held = []
        if held:
            yield merged(pd.concat(held))

    def merged(frame: pd.DataFrame) -> pd.DataFrame:
        codes, nodes = pd.factorize(np.concatenate([frame["a"].to_numpy(), frame["b"].to_numpy()]), sort=True)
        return pd.DataFrame({"node": nodes, "root": nodes[_roots(codes[:len(frame)], codes[len(frame):], len(nodes))]})

    kind = edges.schema["a"].dataType.simpleString()
    return edges.mapInPandas(merge, f"node {kind}, root {kind}")


def connected_parts(edges: DataFrame, a: str, b: str, at_once: int = EDGES_AT_ONCE) -> DataFrame:
    """``node`` and ``part``, the smallest node that it is connected with, for every node of an edge list.

    Nodes are numbers or texts, and not null.  Edges are dealt out in the order of their
    nodes, and every task first merges those that it holds, ``at_once`` at a time, so parts
    whose nodes follow each other are done at once.  Only where a node was met in several
    places do the merged groups have to be connected.
    """
    ordered = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).repartitionByRange(
        int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), "a", "b")
    found = written_once(_merged(ordered, at_once))
    nodes = written_once(found.groupBy("node").agg(F.min("root").alias("part"), F.max("root").alias("last")))
    shared = nodes.where("part < last").select("node", "part")
    links = written_once(found.join(shared, "node").where("root <> part").select(F.col("root").alias("a"), F.col("part").alias("b")).distinct())
    n = links.count()
    if not n:
        return nodes.select("node", "part")
    joined = _merged(links.coalesce(1), at_once) if n <= at_once else _spread_labels(links).withColumnRenamed("part", "root")
    return nodes.join(joined.select(F.col("node").alias("part"), "root"), "part", "left").select("node", F.coalesce("root", "part").alias("part"))


def _spread_labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``part`` of edges ``a, b`` too many for one task.

    In each round every node takes the smallest label among its neighbours, and then the
    label of the node that its label names, so labels travel twice as far each time.
    """
    ways = edges.select(F.col("a").alias("node"), F.col("b").alias("next"))
    ways = written_once(ways.union(ways.select("next", "node")).distinct())
    labels = written_once(ways.groupBy("node").agg(F.min("next").alias("next")).select("node", F.least("node", "next").alias("part"), F.lit(True).alias("changed")))
    while not labels.where("changed").isEmpty():
        around = ways.join(labels.select(F.col("node").alias("next"), "part"), "next").groupBy("node").agg(F.min("part").alias("near"))
        nearer = written_once(labels.join(around, "node").select("node", "part", F.least("part", "near").alias("near")))
        named = nearer.select(F.col("node").alias("near"), F.col("near").alias("further"))
        labels = written_once(nearer.join(named, "near").select("node", F.least("near", "further").alias("part"),
                                                                (F.least("near", "further") < F.col("part")).alias("changed")))
    return labels.select("node", "part")
