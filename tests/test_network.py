"""Centralities of the flow graph against brute force on small made-up graphs."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from atlasframe.operators import network, shortest_paths
from atlasframe.plans import flow_analysis

EDGES = [("A", "B", 3.0), ("B", "C", 1.0), ("A", "C", 5.0), ("C", "D", 2.0), ("D", "E", 1.0), ("B", "E", 4.0),
         ("E", "F", 2.0)]


def graph(spark):
    pairs = spark.createDataFrame(EDGES, "country_a string, country_b string, num_routes double")
    return network.flow_graph(pairs)


def brute_betweenness():
    nodes = sorted({a for a, _, _ in EDGES} | {b for _, b, _ in EDGES})
    n = len(nodes)
    adj = {v: {} for v in nodes}
    for a, b, w in EDGES:
        adj[a][b] = w
        adj[b][a] = w

    def all_paths(s, t):
        best, paths = math.inf, []
        def walk(v, seen, dist):
            nonlocal best, paths
            if dist > best + 1e-12:
                return
            if v == t:
                if dist < best - 1e-12:
                    best, paths = dist, [list(seen)]
                else:
                    paths.append(list(seen))
                return
            for u, w in adj[v].items():
                if u not in seen:
                    seen.append(u)
                    walk(u, seen, dist + w)
                    seen.pop()
        walk(s, [s], 0.0)
        return paths

    score = dict.fromkeys(nodes, 0.0)
    for s, t in itertools.combinations(nodes, 2):
        paths = all_paths(s, t)
        for v in nodes:
            if v not in (s, t):
                score[v] += sum(v in p for p in paths) / len(paths)
    return {v: 2 * x / ((n - 1) * (n - 2)) for v, x in score.items()}


def test_betweenness_matches_brute_force(spark):
    got = {r["country"]: r["betweenness"] for r in network.betweenness(graph(spark)).collect()}
    want = brute_betweenness()
    assert got.keys() == want.keys()
    for v in want:
        assert got[v] == pytest.approx(want[v], abs=1e-12)


@pytest.mark.parametrize("length", ["weight", "inverse"])
def test_joined_searches_from_every_node_give_the_exact_betweenness(spark, monkeypatch, length):
    monkeypatch.setattr(shortest_paths, "HUB", 3)
    draw = random.Random(8)
    pairs = {tuple(sorted(draw.sample(range(25), 2))): float(draw.choice([1, 2, 3, 6])) for _ in range(60)}
    pairs |= {(0, node): 2.0 for node in range(1, 25, 2)} | {(30, 31): 1.0}  # a hub, and two nodes apart from the rest
    rows = spark.createDataFrame([(f"n{a}", f"n{b}", w) for (a, b), w in pairs.items()], "country_a string, country_b string, num_routes double")
    edges = network.flow_graph(rows)
    want = {row["country"]: row["betweenness"] for row in network.betweenness(edges, length, exact=True).collect()}
    found = shortest_paths.estimated_betweenness(edges, edges.select("src"), length).collect()
    assert {row["node"]: pytest.approx(row["betweenness"], abs=1e-12) for row in found} == want


def test_searches_leave_out_what_hubs_make_longer(spark, monkeypatch):
    draw = random.Random(4)
    pairs = {(a, b): 1.0 for a in range(40) for b in range(a + 1, 40) if draw.random() < 0.8}
    pairs |= {(hub, node): float(draw.choice([20, 30, 60])) for hub in (0, 1) for node in range(2, 40) if hub == 0 or draw.random() < 0.7} | {(0, 1): 90.0, (50, 51): 1.0}
    rows = spark.createDataFrame([(f"n{a}", f"n{b}", w) for (a, b), w in pairs.items()], "country_a string, country_b string, num_routes double")
    edges = network.flow_graph(rows)
    searched, dealt = [], shortest_paths._dealt
    monkeypatch.setattr(shortest_paths, "_dealt", lambda found: searched.append(found.count()) or dealt(found))
    want = {row["country"]: row["betweenness"] for row in network.betweenness(edges, "inverse", exact=True).collect()}
    found = shortest_paths.estimated_betweenness(edges, edges.select("src")).collect()
    assert {row["node"]: pytest.approx(row["betweenness"], abs=1e-12) for row in found} == want
    assert searched[0] < edges.count() / 4


def test_sampled_betweenness_covers_every_airport_of_the_network(spark, tables):
    found = flow_analysis.sampled_betweenness(spark, tables, fraction=0.3).collect()
    codes = {row["src"] for row in flow_analysis.airport_graph(spark, tables).select("src").distinct().collect()}
    assert {row["code"] for row in found} == codes and len(found) == len(codes)
    assert max(row["betweenness"] for row in found) > 0


def test_weighted_degree(spark):
    got = {r["country"]: r["weighted_degree"] for r in network.weighted_degree(graph(spark)).collect()}
    assert got["A"] == 8.0 and got["E"] == 7.0 and got["F"] == 2.0


def test_eigenvector_matches_numpy_and_both_ways_agree(spark):
    g = graph(spark)
    local = {r["country"]: r["eigenvector"] for r in network.eigenvector_centrality(g).collect()}
    spread = {r["country"]: r["eigenvector"] for r in network._eigenvector_distributed(g, 500, 1e-6).collect()}
    nodes = sorted(local)
    idx = {v: i for i, v in enumerate(nodes)}
    a = np.zeros((len(nodes), len(nodes)))
    for s, t, w in EDGES:
        a[idx[s], idx[t]] = a[idx[t], idx[s]] = w
    vals, vecs = np.linalg.eigh(a)
    principal = np.abs(vecs[:, np.argmax(vals)])
    for v in nodes:
        assert local[v] == pytest.approx(principal[idx[v]], abs=1e-4)
        assert spread[v] == pytest.approx(local[v], abs=1e-9)


def small_graph(spark):
    pairs = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("a", "c", 5.0), ("c", "d", 2.0)],
                                  "country_a string, country_b string, num_routes double")
    return network.flow_graph(pairs)


def test_known_betweenness(spark):
    got = {r["country"]: r["betweenness"] for r in network.betweenness(small_graph(spark)).collect()}
    assert got == pytest.approx({"a": 0.0, "b": 2 / 3, "c": 2 / 3, "d": 0.0})


def test_known_eigenvector(spark):
    got = {r["country"]: r["eigenvector"] for r in network.eigenvector_centrality(small_graph(spark)).collect()}
    assert got == pytest.approx({"a": 0.64330, "b": 0.23312, "c": 0.68829, "d": 0.24100}, abs=1e-5)
