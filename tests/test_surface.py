"""Interpolated surfaces: exactness on affine fields, bounds, blur and contours."""

from __future__ import annotations

import pickle

import numpy as np
import pytest

from atlasframe.operators import spline_tiles


def stations(spark, n=40, seed=0, field=lambda x, y: 3 + 0.1 * x - 0.2 * y):
    rng = np.random.default_rng(seed)
    lon = rng.uniform(-170, 170, n)
    lat = rng.uniform(-80, 80, n)
    rows = [(f"S{i}", float(a), float(b), float(field(a, b))) for i, (a, b) in enumerate(zip(lon, lat))]
    return spark.createDataFrame(rows, "station_id string, lon double, lat double, mean_temp_c double")


def _brute_segments(values, xs, ys, level):
    """Marching squares over a small dense grid, written directly from the definition."""
    out = {}
    ny, nx = values.shape
    for iy in range(ny - 1):
        for ix in range(nx - 1):
            c = [(ix, iy), (ix + 1, iy), (ix + 1, iy + 1), (ix, iy + 1)]
            v = [values[j, i] for i, j in c]
            if any(np.isnan(v)):
                continue
            up = [t >= level for t in v]
            pts = []
            for a, b in ((0, 1), (1, 2), (2, 3), (3, 0)):
                if up[a] != up[b]:
                    t = (level - v[a]) / (v[b] - v[a])
                    (ia, ja), (ib, jb) = c[a], c[b]
                    pts.append((xs[ia] + t * (xs[ib] - xs[ia]), ys[ja] + t * (ys[jb] - ys[ja])))
                else:
                    pts.append(None)
            got = [p for p in pts if p is not None]
            if len(got) == 2:
                out[(ix, iy, 0)] = (got[0], got[1])
            elif len(got) == 4:
                mean_up = sum(v) / 4 >= level
                if up[1] != mean_up:
                    out[(ix, iy, 0)], out[(ix, iy, 1)] = (pts[0], pts[1]), (pts[2], pts[3])
                else:
                    out[(ix, iy, 0)], out[(ix, iy, 1)] = (pts[0], pts[3]), (pts[1], pts[2])
    return out


def test_tiled_spline_returns_every_node_with_stations_in_one_hemisphere(spark):
    rows = [(float(-170 + 9 * i % 160), float(-80 + 13 * i % 160), float(i % 30)) for i in range(120)]
    stations = spark.createDataFrame(rows, "lon double, lat double, mean_temp_c double")
    nodes = spline_tiles.tiled_spline_interpolate(stations, 20, max_per_tile=30).collect()
    assert len({(n.ix, n.iy) for n in nodes}) == len(nodes) == 2 * 20 * 20
    assert all(n.value is not None for n in nodes)


def test_small_tiles_with_repeated_places_keep_a_plane(spark):
    rng = np.random.default_rng(5)
    rows = [(float(x), float(y), float(3 + 0.1 * x - 0.2 * y)) for x, y in rng.uniform(0, 20, (300, 2)).round(1)]
    stations = spark.createDataFrame(rows * 2, "lon double, lat double, mean_temp_c double")
    nodes = spline_tiles.tiled_spline_interpolate(stations, 60, max_per_tile=50).collect()
    assert all(n.value == pytest.approx(3 + 0.1 * n.x - 0.2 * n.y, abs=1e-6) for n in nodes)


@pytest.mark.parametrize("tile", [(0, 0, 0), (1, 1, 0), (3, 0, 3), (6, 40, 1)])
def test_a_tile_and_the_cells_around_it_cover_the_world_once(tile):
    level, tx, ty = tile
    finest = level + spline_tiles.DETAIL
    world = np.zeros((max(1 << finest >> 1, 1), 1 << finest), int)
    for at, cx, cy in [*spline_tiles._surroundings(*tile).tolist(), tile]:
        side = 1 << (finest - at)
        world[cy * side:(cy + 1) * side, cx * side:(cx + 1) * side] += 1
    assert (world == 1).all()


def test_tiled_spline_without_a_plane_through_the_stations_is_their_mean(spark):
    on_a_line = spark.createDataFrame([(0.0, 0.0, 1.0), (10.0, 10.0, 3.0)], "lon double, lat double, mean_temp_c double")
    assert {n.value for n in spline_tiles.tiled_spline_interpolate(on_a_line, 4).collect()} == {2.0}
    assert spline_tiles.tiled_spline_interpolate(on_a_line.where("false"), 4).count() == 0
