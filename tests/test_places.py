"""Countries of points, nearest airports and the climate of zones, against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from atlasframe.functions import geometry as G
from atlasframe.plans import places, preprocess

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def test_polygon_contains_edges_and_holes(spark):
    def square(lo, hi):
        return [{"x": lo, "y": lo}, {"x": hi, "y": lo}, {"x": hi, "y": hi}, {"x": lo, "y": hi}]

    shape = [[square(0.0, 4.0), square(1.0, 2.0)], [square(6.0, 7.0)]]
    cases = [(3.0, 3.0, True), (1.5, 1.5, False), (1.0, 1.5, True), (0.0, 2.0, True), (4.0, 4.0, True),
             (5.0, 5.0, False), (6.5, 6.5, True), (-1.0, 0.0, False), (5.0, 4.0, False)]
    df = spark.createDataFrame([(shape, x, y, want) for x, y, want in cases], f"g {GEOM}, x double, y double, want boolean")
    got = df.select("x", "y", "want", G.polygon_contains(F.col("g"), F.col("x"), F.col("y")).alias("got")).collect()
    assert all(r["got"] == r["want"] for r in got), got


def test_located_points_match_a_full_search(spark, tables):
    countries = preprocess.world_countries(spark, tables).select("feature_id", "geometry")
    points = places.locate_points(spark, tables)
    where = preprocess.stations(spark, tables).select(F.col("station_id").alias("point_id"), "lon", "lat").distinct()
    every = (where.crossJoin(F.broadcast(countries)).where(G.polygon_contains(F.col("geometry"), F.col("lon"), F.col("lat")))
             .groupBy("point_id", "lon", "lat").agg(F.min("feature_id").alias("want")))
    want = sorted((r["point_id"], r["want"] or -1) for r in where.join(every, ["point_id", "lon", "lat"], "left").collect())
    got = sorted({(r["point_id"], r["feature_id"] or -1) for r in points.where("source = 'station'").collect()})
    assert got == sorted(set(want)) and any(feature > 0 for _, feature in got)


def test_nearest_airport_matches_a_full_search(spark, tables):
    ports = preprocess.airports(spark, tables).where("lat between -90 and 90 and lon between -180 and 180").toPandas()
    zones = places.zone_places(spark, tables).toPandas()
    got = {r["zone_id"]: r for r in places.service_access(spark, tables).collect()}
    assert len(got) == len(zones)
    lat, lon = np.radians(ports["lat"].to_numpy(float)), np.radians(ports["lon"].to_numpy(float))
    for zone in zones.itertuples():
        row = got[zone.zone_id]
        if math.isnan(zone.cx):
            assert row["airport_id"] is None and row["distance_km"] is None
            continue
        x, y = math.radians(zone.cx), math.radians(zone.cy)
        part = np.sin((lat - y) / 2) ** 2 + np.cos(lat) * math.cos(y) * np.sin((lon - x) / 2) ** 2
        apart = 2 * 6371.0 * np.arcsin(np.sqrt(part))
        assert row["distance_km"] == pytest.approx(apart.min(), abs=1e-6)
        assert row["airport_id"] == ports["airport_id"][apart <= apart.min() + 1e-7].min()


def test_crowded_cubes_are_dealt_to_several_lists(spark, monkeypatch):
    monkeypatch.setattr(places, "CUBE_LIST", 5)
    airports = spark.range(200).select(F.col("id").alias("airport"), *(F.lit(0.1).alias(a) for a in "xyz"))
    lists = places._listed(places._in_cells(airports, 0.5, around=True), "airport").collect()
    assert len({(r["i"], r["j"], r["k"]) for r in lists}) == 27 and max(len(r["airports"]) for r in lists) < 20
    assert sorted(p["airport"] for r in lists if (r["i"], r["j"], r["k"]) == (0, 0, 0) for p in r["airports"]) == list(range(200))


def test_zone_climate_classes_are_terciles(spark, tables):
    rows = places.district_climate_risk(spark, tables, res=20).toPandas()
    for measure, name in (("temp", "temp_class"), ("density", "pop_class")):
        breaks = np.unique(np.quantile(rows[measure], [1 / 3, 2 / 3]))
        near = np.min(np.abs(rows[measure].to_numpy()[:, None] - breaks), axis=1) < 1e-9
        assert ((rows[measure].to_numpy()[:, None] > breaks).sum(axis=1) == rows[name])[~near].all()
    assert (rows["risk_class"] == rows["pop_class"] + 3 * rows["temp_class"]).all()
