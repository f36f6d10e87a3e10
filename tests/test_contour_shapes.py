"""Whole contour lines and filled bands against the cells they come from."""

from __future__ import annotations

import math

import numpy as np
import pytest

from atlasframe.operators import contour_shapes


def grid_of(spark, values: np.ndarray):
    """A surface with one unit between nodes; NaN stands for a node without a value."""
    rows = [(ix, iy, float(ix), float(iy), None if math.isnan(v) else float(v)) for (iy, ix), v in np.ndenumerate(values)]
    return spark.createDataFrame(rows, "ix int, iy int, x double, y double, value double")


def rough_values(whole: bool) -> np.ndarray:
    """Made-up hills and saddles with holes in the middle and two cells that touch at a corner only."""
    values = np.random.default_rng(7).uniform(0, 10, (17, 23))
    values = np.round(values) if whole else values
    values[5:7, 5:8] = np.nan
    values[9, 14] = values[11, 12] = np.nan
    values[0, :] = np.nan
    return values


def test_a_cone_has_closed_rings(spark):
    y, x = np.mgrid[:31, :31]
    lines = contour_shapes.contour_paths(grid_of(spark, np.hypot(x - 15, y - 15)), [5.0, 10.0]).collect()
    assert {(line["level"], line["closed"]) for line in lines} == {(5.0, True), (10.0, True)} and len(lines) == 2
    assert all(line["length"] == pytest.approx(2 * math.pi * line["level"], rel=0.01) for line in lines)


def test_bands_of_one_cell(spark):
    found = contour_shapes.contour_areas(grid_of(spark, np.array([[0.0, 4.0], [0.0, 4.0]])), [0.0, 1.0, 4.0]).collect()
    assert {row["band"]: row["area"] for row in found} == {0: pytest.approx(0.25), 1: pytest.approx(0.75)}
    flat = contour_shapes.contour_areas(grid_of(spark, np.full((2, 2), 4.0)), [0.0, 1.0, 4.0]).collect()
    assert [(row["band"], row["area"]) for row in flat] == [(1, 1.0)]


@pytest.mark.parametrize("whole", [False, True])
def test_bands_cover_all_cells_once(spark, whole):
    values = rough_values(whole)
    levels = [0.0, 2.0, 3.5, 5.0, 8.0, 10.0]
    bands = contour_shapes.contour_areas(grid_of(spark, values), levels).collect()
    cells = ~np.isnan(values[:-1, :-1] + values[1:, :-1] + values[:-1, 1:] + values[1:, 1:])
    assert sum(band["area"] for band in bands) == pytest.approx(cells.sum())
    assert all(len(polygon) >= 1 for band in bands for polygon in band["geometry"])

    def depth(points: np.ndarray, band) -> np.ndarray:
        """In how many of the band's polygons each point is, outside their holes."""
        total = np.zeros(len(points))
        for shell, *holes in band["geometry"]:
            rings = [np.array([(p["x"], p["y"]) for p in ring]) for ring in (shell, *holes)]
            total += [contour_shapes._inside(p[None], rings[0]) - sum(contour_shapes._inside(p[None], hole) for hole in rings[1:]) for p in points]
        return total

    places = np.random.default_rng(3).uniform((0, 0), (22, 16), (400, 2))
    in_cells = cells[places[:, 1].astype(int), places[:, 0].astype(int)]
    assert np.array_equal(sum(depth(places, band) for band in bands), in_cells)
    if not whole:  # just beside a node lies the node's band
        nodes = [(ix + 1e-7, iy + 1e-7) for iy, ix in np.argwhere(cells)]
        own = np.searchsorted(levels, [values[int(y), int(x)] for x, y in nodes], side="right") - 1
        for band in bands:
            assert np.array_equal(depth(np.array(nodes), band), own == band["band"])
