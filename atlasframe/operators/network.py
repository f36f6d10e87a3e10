"""Network analysis of flow graphs: edge lists, degree, betweenness and eigenvector centrality.

Graphs are edge DataFrames ``(src, dst, weight)`` listing each undirected
edge in both directions.  Degree is one aggregation.  Betweenness runs one
shortest-path search per source node, with the sources spread over tasks and
the (size-checked) graph shipped to each task.  Eigenvector centrality is a
power iteration: graphs under a size bound iterate inside one task, larger
ones run each round as a distributed join and aggregation with the vector
checkpointed to cut lineage.
"""

from __future__ import annotations

import heapq
import math
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasframe.plans.workspace import checkpoint_dir

#: Edges above which a graph is not shipped whole to every task.
MAX_SHIPPED_EDGES = 5_000_000
#: Edges up to which the power iteration runs inside one task instead of one job per round.
LOCAL_ITERATION_EDGES = 1_000_000


def flow_graph(pairs: DataFrame, a: str = "country_a", b: str = "country_b", weight: str = "num_routes") -> DataFrame:
    """Undirected weighted graph as ``(src, dst, weight)`` rows, each pair in both directions."""
    w = F.col(weight).cast("double")
    return pairs.select(F.explode(F.array(
        F.struct(F.col(a).alias("src"), F.col(b).alias("dst"), w.alias("weight")),
        F.struct(F.col(b).alias("src"), F.col(a).alias("dst"), w.alias("weight")),
    )).alias("e")).select("e.*")


def weighted_degree(edges: DataFrame, out: str = "weighted_degree") -> DataFrame:
    return edges.groupBy(F.col("src").alias("country")).agg(F.sum("weight").alias(out))


def _edge_arrays(edges: DataFrame, length: str) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Collect a size-checked edge list as node names and integer endpoint arrays."""
    n_edges = edges.count()
    if n_edges > MAX_SHIPPED_EDGES:
        raise ValueError(f"graph of {n_edges} directed edges exceeds {MAX_SHIPPED_EDGES}; see shortest_paths.estimated_betweenness")
    pdf = edges.select("src", "dst", "weight").toPandas()
    nodes = sorted(set(pdf["src"]).union(pdf["dst"]))
    index = {v: i for i, v in enumerate(nodes)}
    src = pdf["src"].map(index).to_numpy(np.int64)
    dst = pdf["dst"].map(index).to_numpy(np.int64)
    w = pdf["weight"].to_numpy(float)
    lengths = 1.0 / w if length == "inverse" else w
    return nodes, src, dst, lengths


def _single_source_dependencies(s: int, adj: list[list[tuple[int, float]]], inverse_counts: bool = False) -> np.ndarray:
    """Brandes' dependency accumulation from source ``s`` with Dijkstra on edge lengths.

    With ``inverse_counts``, lengths are inverses of whole numbers, and paths whose
    lengths agree but for rounding are compared as exact fractions.
    """
    known: dict[int, Fraction] = {s: Fraction(0)}

    def exact(v: int) -> Fraction:
        if v not in known:
            u = preds[v][0]
            known[v] = exact(u) + edge(u, v)
        return known[v]

    def edge(u: int, v: int) -> Fraction:
        return Fraction(1, round(1 / next(length for w, length in adj[u] if w == v)))

    n = len(adj)
    dist = np.full(n, math.inf)
    sigma = np.zeros(n)
    preds: list[list[int]] = [[] for _ in range(n)]
    dist[s], sigma[s] = 0.0, 1.0
    order: list[int] = []
    heap = [(0.0, s)]
    done = np.zeros(n, dtype=bool)
    while heap:
        d, v = heapq.heappop(heap)
        if done[v] or d > dist[v]:
            continue
        done[v] = True
        order.append(v)
        for u, length in adj[v]:
            nd = d + length
            if inverse_counts and not done[u] and u != s and abs(nd - dist[u]) <= 1e-12 * nd:
                known.pop(u, None)
                longer = exact(v) + edge(v, u) - exact(u)
                known.pop(u)
                nd = dist[u] if longer == 0 else math.nextafter(dist[u], 0.0 if longer < 0 else math.inf)
            if nd < dist[u]:
                dist[u], sigma[u], preds[u] = nd, sigma[v], [v]
                heapq.heappush(heap, (nd, u))
            elif nd == dist[u] and not done[u]:
                sigma[u] += sigma[v]
                preds[u].append(v)
    delta = np.zeros(n)
    for w in reversed(order):
        for v in preds[w]:
            delta[v] += sigma[v] / sigma[w] * (1 + delta[w])
    delta[s] = 0.0
    return delta


def betweenness(edges: DataFrame, length: str = "weight", exact: bool = False) -> DataFrame:
    """Normalised shortest-path betweenness ``(country, betweenness)`` of an undirected graph.

    ``length`` is ``weight`` (edge length = weight, so heavy links are long) or
    ``inverse`` (length = 1 / weight).  Each source's search runs in a task;
    their dependencies are summed by node.  ``exact`` compares inverse
    lengths as fractions, so that 1/3 + 1/6 ties with 1/2; weights must be whole numbers.
    """
    if length not in ("weight", "inverse"):
        raise ValueError("length must be 'weight' or 'inverse'")
    spark = edges.sparkSession
    nodes, src, dst, lengths = _edge_arrays(edges, length)
    n = len(nodes)
    adj: list[list[tuple[int, float]]] = [[] for _ in range(n)]
    for a, b, w in zip(src.tolist(), dst.tolist(), lengths.tolist()):
        adj[a].append((b, w))
    shipped = spark.sparkContext.broadcast((nodes, adj))
    starts = spark.createDataFrame([(v,) for v in nodes], "source string")
    starts = starts.repartition(max(1, min(n, int(spark.conf.get("spark.sql.shuffle.partitions")))))

    def kernel(batches):
        names, graph = shipped.value
        idx = {v: i for i, v in enumerate(names)}
        for pdf in batches:
            total = np.zeros(len(names))
            for s in pdf["source"]:
                if s in idx:
                    total += _single_source_dependencies(idx[s], graph, exact and length == "inverse")
            keep = total != 0
            yield pd.DataFrame({"country": np.array(names, dtype=object)[keep], "delta": total[keep]})

    sums = starts.mapInPandas(kernel, "country string, delta double").groupBy("country").agg(
        F.sum("delta").alias("delta"))
    scale = 1.0 / ((n - 1) * (n - 2)) if n >= 3 else 0.0
    all_nodes = spark.createDataFrame([(v,) for v in nodes], "country string")
    return all_nodes.join(sums, "country", "left").select(
        "country", (F.coalesce(F.col("delta"), F.lit(0.0)) * scale).alias("betweenness"))


def _power_iteration(src: np.ndarray, dst: np.ndarray, w: np.ndarray, n: int, max_iter: int, tol: float) -> np.ndarray:
    x = np.full(n, 1.0 / n)
    for _ in range(max_iter):
        last = x
        x = last.copy()
        np.add.at(x, dst, last[src] * w)
        norm = math.sqrt(float((x * x).sum())) or 1.0
        x = x / norm
        if float(np.abs(x - last).sum()) < n * tol:
            return x
    raise RuntimeError(f"power iteration did not converge in {max_iter} rounds")


def eigenvector_centrality(edges: DataFrame, max_iter: int = 500, tol: float = 1e-6) -> DataFrame:
    """Principal eigenvector of the weighted adjacency by power iteration with (A + I).

    Starts from 1/n, scales to unit Euclidean norm each round and stops after
    the first round whose summed absolute change is below n·tol; fails after
    ``max_iter`` rounds.
    """
    n_edges = edges.count()
    if n_edges <= LOCAL_ITERATION_EDGES:
        return _eigenvector_in_task(edges, max_iter, tol)
    return _eigenvector_distributed(edges, max_iter, tol)


def _eigenvector_in_task(edges: DataFrame, max_iter: int, tol: float) -> DataFrame:
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        nodes = sorted(set(pdf["src"]).union(pdf["dst"]))
        index = {v: i for i, v in enumerate(nodes)}
        x = _power_iteration(pdf["src"].map(index).to_numpy(np.int64), pdf["dst"].map(index).to_numpy(np.int64),
                             pdf["weight"].to_numpy(float), len(nodes), max_iter, tol)
        return pd.DataFrame({"country": nodes, "eigenvector": x})

    return (edges.select("src", "dst", "weight").groupBy(F.lit(0).alias("g"))
            .applyInPandas(lambda pdf: solve(pdf), "country string, eigenvector double"))


def _eigenvector_distributed(edges: DataFrame, max_iter: int, tol: float) -> DataFrame:
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = edges.select("src", "dst", "weight").persist()
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    n = nodes.count()
    x = nodes.withColumn("x", F.lit(1.0 / n)).checkpoint()
    try:
        for _ in range(max_iter):
            spread = (e.join(x.withColumnRenamed("node", "src"), "src")
                      .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("weight") * F.col("x")).alias("ax")))
            raw = (x.join(spread, "node", "left")
                   .select("node", F.col("x").alias("last"), (F.col("x") + F.coalesce("ax", F.lit(0.0))).alias("raw"))
                   .checkpoint())
            norm = math.sqrt(raw.agg(F.sum(F.col("raw") * F.col("raw"))).first()[0]) or 1.0
            nxt = raw.select("node", (F.col("raw") / norm).alias("x"), "last")
            change = nxt.agg(F.sum(F.abs(F.col("x") - F.col("last")))).first()[0]
            x = nxt.select("node", "x").checkpoint()
            if change < n * tol:
                return x.select(F.col("node").alias("country"), F.col("x").alias("eigenvector"))
        raise RuntimeError(f"power iteration did not converge in {max_iter} rounds")
    finally:
        e.unpersist()
