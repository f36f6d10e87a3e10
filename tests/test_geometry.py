"""Projections, area and centroids against known answers and properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from atlasframe.functions import geometry as G
from atlasframe.functions.projections import projector
from atlasframe.operators.enrich import area_km2

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def ring(*pts):
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def layer(spark, rows):
    return spark.createDataFrame(rows, f"id long, geometry {GEOM}")


def test_one_degree_cell_area(spark):
    df = layer(spark, [(1, [[ring((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))]])])
    got = df.select(area_km2(F.col("geometry")).alias("a")).first()["a"]
    assert got == pytest.approx(12308.464, abs=1e-3)


def test_area_ignores_winding_and_closing(spark):
    cw_open = [[ring((0, 0), (0, 1), (1, 1), (1, 0))]]
    ccw_closed = [[ring((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))]]
    rows = layer(spark, [(1, cw_open), (2, ccw_closed), (3, None)]).select(
        "id", area_km2(F.col("geometry")).alias("a")).orderBy("id").collect()
    assert rows[0]["a"] == pytest.approx(rows[1]["a"])
    assert rows[2]["a"] is None


def test_centroid_with_hole(spark):
    geom = [[ring((0, 0), (4, 0), (4, 4), (0, 4)), ring((1, 1), (1, 2), (2, 2), (2, 1))]]
    c = layer(spark, [(1, geom)]).select(G.polygon_centroid(F.col("geometry")).alias("c")).first()["c"]
    assert c["x"] == pytest.approx(2.033333, abs=1e-6)
    assert c["y"] == pytest.approx(2.033333, abs=1e-6)


def test_two_parts_add(spark):
    geom = [[ring((0, 0), (2, 0), (2, 2), (0, 2))], [ring((10, 0), (11, 0), (11, 1), (10, 1))]]
    row = layer(spark, [(1, geom)]).select(G.polygon_area(F.col("geometry")).alias("a")).first()
    assert row["a"] == pytest.approx(5.0)


def points(spark, coords):
    return spark.createDataFrame([(float(lon), float(lat)) for lon, lat in coords], "lon double, lat double")


def project(spark, crs, coords):
    x, y = projector(crs)(F.col("lon"), F.col("lat"))
    return [(r["x"], r["y"]) for r in points(spark, coords).select(x.alias("x"), y.alias("y")).collect()]


def test_mercator_known_values(spark):
    (x, y), (_, pole) = project(spark, "web_mercator", [(180, 0), (0, 90)])
    assert x == pytest.approx(20037508.34, abs=0.01)
    assert y == pytest.approx(0.0, abs=1e-6)
    assert pole is None


def test_robinson_nodes(spark):
    # At the 5-degree nodes the tabulated X and Y are exact.
    (x0, y0), (x90, y90) = project(spark, "robinson", [(180, 0), (0, 90)])
    a = 6378137.0
    assert x0 == pytest.approx(0.8487 * a * math.pi, rel=1e-9)
    assert y90 == pytest.approx(1.3523 * a, rel=1e-9)


@pytest.mark.parametrize("crs", ["albers_equal_area", "lambert_conformal_conic", "winkel_tripel", "mollweide",
                                 "eckert4", "EPSG:6933"])
def test_projections_are_finite_and_origin_symmetric(spark, crs):
    pts = project(spark, crs, [(10, 20), (-10, 20), (10, -20), (0, 0)])
    assert all(math.isfinite(v) for p in pts for v in p)
    if crs in ("winkel_tripel", "mollweide", "eckert4", "EPSG:6933"):
        (x1, y1), (x2, y2), (x3, y3), (x0, y0) = pts
        assert x1 == pytest.approx(-x2) and y1 == pytest.approx(y2)
        assert y3 == pytest.approx(-y1) and abs(x0) < 1e-6 and abs(y0) < 1e-6


def test_equal_area_projections_agree_on_area(spark):
    # A densified square ring, so straight projected edges follow the true outline closely.
    n = 40
    side = [(10 + i * 10 / n, 20) for i in range(n)] + [(20, 20 + i * 10 / n) for i in range(n)] + \
        [(20 - i * 10 / n, 30) for i in range(n)] + [(10, 30 - i * 10 / n) for i in range(n)]
    df = layer(spark, [(1, [[ring(*side)]])])
    areas = [df.select(G.polygon_area(G.project_geometry(F.col("geometry"), crs)).alias("a")).first()["a"]
             for crs in ("EPSG:6933", "albers_equal_area")]
    assert areas[0] == pytest.approx(areas[1], rel=1e-3)


def test_tissot_grid_area_ratios(spark):
    from atlasframe.plans.geometry_jobs import tissot_grid

    rows = tissot_grid(spark).collect()
    assert len(rows) == 3 * 11 * 5
    albers = [r["area_ratio"] for r in rows if r["projection"] == "albers_equal_area"]
    assert all(v == pytest.approx(1.0, rel=2e-3) for v in albers)
    lambert = {(r["lon"], r["lat"]): r["area_ratio"] for r in rows if r["projection"] == "lambert_conformal_conic"}
    assert lambert[(0.0, 60.0)] > lambert[(0.0, 30.0)]


@pytest.mark.parametrize("crs,lon,lat,x,y,tol", [
    ("albers_equal_area", -75, 35, 1885428.39, -70816.0, 2.0),
    ("lambert_conformal_conic", -75, 35, 1894366.82, -222000.0, 2.0),
    ("winkel_tripel", 180, 0, 16396891.17, None, 0.01),
    ("winkel_tripel", 0, 90, None, 10018754.0, 1.0),
    ("mollweide", 180, 0, 18040095.70, None, 0.01),
    ("mollweide", 0, 90, None, 9020047.0, 1.0),
    ("eckert4", 180, 0, 16921202.92, None, 0.01),
    ("eckert4", 0, 90, None, 8460601.0, 1.0),
    ("EPSG:6933", 180, 0, 17367530.45, None, 0.01),
    ("EPSG:6933", 0, 90, None, 7342230.14, 0.01),
])
def test_projection_known_values(spark, crs, lon, lat, x, y, tol):
    (gx, gy), = project(spark, crs, [(lon, lat)])
    if x is not None:
        assert gx == pytest.approx(x, abs=tol)
    if y is not None:
        assert gy == pytest.approx(y, abs=tol)
