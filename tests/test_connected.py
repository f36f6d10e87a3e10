"""Connected parts, and the jobs that rest on them, against a plain search."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from atlasframe.operators import connected
from atlasframe.operators.connected import connected_parts
from atlasframe.plans import flow_analysis, places, preprocess
from atlasframe.session import written_once
from atlasframe.sources.tables import read_table


def parts_of(edges) -> dict:
    near, part = defaultdict(set), {}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    for first in sorted(near):
        waiting = [first] if first not in part else []
        while waiting:
            node = waiting.pop()
            if node not in part:
                part[node] = first
                waiting += near[node]
    return part


def test_parts_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40, 0, -1)] + [(200, i) for i in range(100, 130)] + [(50, 50), (61, 60)]
    found = connected_parts(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {row.node: row.part for row in found} == parts_of(edges)


@pytest.mark.parametrize("at_once", [1_000, 50])
def test_a_long_chain_and_many_small_parts_need_no_round_for_each_step(spark, monkeypatch, at_once):
    order = np.random.default_rng(3).permutation(600)
    edges = [(f"n{a}", f"n{b}") for a, b in zip(order[:-1].tolist(), order[1:].tolist())] + [(f"x{i}", f"y{i}") for i in range(200)]
    written = []
    monkeypatch.setattr(connected, "written_once", lambda df: written.append(1) or written_once(df))
    found = connected_parts(spark.createDataFrame(edges, "a string, b string"), "a", "b", at_once).collect()
    assert {row.node: row.part for row in found} == parts_of(edges)
    assert at_once < 1_000 or len(written) <= 3


def test_airline_hubs(spark, tables):
    flown = defaultdict(list)
    for row in preprocess.geocoded_routes(spark, tables).select("airline", "src_iata", "dst_iata").collect():
        if row.airline is not None and row.src_iata != row.dst_iata:
            flown[row.airline].append((row.src_iata, row.dst_iata))
    want = {}
    for airline, routes in flown.items():
        ends = Counter(code for route in routes for code in route)
        hub = min(ends, key=lambda code: (-ends[code], code))
        want[airline] = (len(routes), len(ends), hub, ends[hub] / len(routes), len(set(parts_of(routes).values())))
    assert {row.airline: tuple(row)[1:] for row in flow_analysis.airline_hubs(spark, tables).collect()} == want


def test_underserved_regions(spark, tables):
    far = {row.zone_id: row.distance_km for row in places.service_access(spark, tables).collect() if row.distance_km is not None}
    limit = np.percentile(list(far.values()), 90)
    remote = {zone for zone, km in far.items() if km > limit}
    holders = defaultdict(set)
    for row in read_table(spark, tables, "zone_features").select("zone_id", F.flatten(F.flatten("geometry")).alias("vertices")).collect():
        if row.zone_id in remote:
            for vertex in row.vertices or ():
                holders[vertex.x, vertex.y].add(row.zone_id)
    part = parts_of([*((min(zones), zone) for zones in holders.values() for zone in zones), *((zone, zone) for zone in remote)])
    found = {row.region_id: (row.n_zones, row.max_km) for row in places.underserved_regions(spark, tables).collect()}
    assert {region: n for region, (n, _) in found.items()} == Counter(part.values())
    assert all(km == max(far[zone] for zone in part if part[zone] == region) for region, (_, km) in found.items())
