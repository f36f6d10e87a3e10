"""Thin-plate spline surfaces from any number of stations, by tiles that follow the stations' density.

The world is a square that splits into four wherever it holds too many
stations, and each part again.  Every tile gets a fit of its own: to its own
stations one by one, and to all others merged by cells, which are small next to
the tile and grow with their distance from it, but never hold more than a small
share of all stations.  So each fit sees the whole world, a dense city changes
the tiles around it only, and a tile without stations takes its surface from
those around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasframe.operators.surface import (DEFAULT_RESOLUTION, PARTIAL_SCHEMA, evaluate_thin_plate, grid_axes, solve_thin_plate,
                                          with_grid_coords)
from atlasframe.session import written_once

#: Level of the smallest tiles, 360 / 2**16 degrees wide.
DEEPEST = 16
#: The cells that touch a tile are merged this many levels below it, and those further away one less.
DETAIL = 3
#: A cell with more than one in this many of all places is merged in parts.
CROWD = 32
#: How far a tile's surface reaches over its edges to blend with its neighbours, as a share of its width.
OVERLAP = 0.2

TILE = ["level", "tx", "ty"]
CELL = ["at", "cx", "cy"]


def _cell(lon: Column, lat: Column, level: Column) -> tuple[Column, Column]:
    """Column and row of the cell that holds a point, in a square of 360 degrees with the world as its lower half."""
    count = F.pow(F.lit(2.0), level)
    rows = F.greatest(count / 2, F.lit(1.0))
    return tuple(F.least(F.floor((value + half) / 360 * count), most - 1).cast("long")
                 for value, half, most in ((lon, 180.0, count), (lat, 90.0, rows)))


def _merged(points: DataFrame, first: int, last: int) -> DataFrame:
    """The points of every cell from level ``first`` to ``last`` as one, at their mean place with their mean value."""
    levels = points.withColumn("at", F.explode(F.sequence(F.lit(first), F.lit(last))))
    cx, cy = _cell(F.col("px"), F.col("py"), F.col("at"))
    weighted = [(F.sum(F.col(name) * F.col("n")) / F.sum("n")).alias(name) for name in ("px", "py", "pv")]
    return levels.groupBy("at", cx.alias("cx"), cy.alias("cy")).agg(*weighted, F.sum("n").alias("n"), F.count("*").alias("places"))


def _tiles(points: DataFrame, most: int, res: int) -> DataFrame:
    """The smallest set of tiles with at most ``most`` places each, without those that reach no node."""
    full = written_once(_merged(points, 0, DEEPEST - 1).where(F.col("places") > most).select(*CELL))
    quarters = F.explode(F.array(*(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (0, 1) for j in (0, 1))))
    parts = full.withColumn("q", quarters).select((F.col("at") + 1).alias("at"), (2 * F.col("cx") + F.col("q.i")).alias("cx"),
                                                  (2 * F.col("cy") + F.col("q.j")).alias("cy"))
    world = points.sparkSession.range(1).select(F.lit(0).alias("at"), F.lit(0).cast("long").alias("cx"), F.lit(0).cast("long").alias("cy"))
    inside = F.col("cy") < F.greatest(F.pow(F.lit(2.0), F.col("at") - 1), F.lit(1.0))
    leaves = parts.unionByName(world).where(inside).join(full, CELL, "left_anti")
    width = F.lit(360.0) / F.pow(F.lit(2.0), F.col("at"))

    def reaches_node(cell: str, size: float, steps: int) -> Column:
        low, high = ((F.col(cell) - OVERLAP) * width, (F.col(cell) + 1 + OVERLAP) * width)
        return F.floor(high / size * steps) >= F.ceil(low / size * steps)

    near = reaches_node("cx", 360.0, 2 * res - 1) & reaches_node("cy", 180.0, res - 1)
    return leaves.where(near).toDF(*TILE)


def _surroundings(level: int, tx: int, ty: int) -> np.ndarray:
    """The cells (``at, cx, cy``) that cover the world but for the tile: the nearer, the smaller."""
    covered, touching = (tx, tx, ty, ty), (tx - 1, tx + 1, ty - 1, ty + 1)  # first and last column and row
    found = [_ring(level, touching, covered, DETAIL)]
    covered = touching
    for up in range(level, 0, -1):
        x, y = tx >> (level - up + 1), ty >> (level - up + 1)
        larger = (x - 1, x + 1, y - 1, y + 1)  # the cells one level up that touch the tile's
        found.append(_ring(up, (2 * larger[0], 2 * larger[1] + 1, 2 * larger[2], 2 * larger[3] + 1), covered, DETAIL - 1))
        covered = larger
    return np.concatenate(found)


def _ring(level: int, box: tuple[int, ...], hole: tuple[int, ...], detail: int) -> np.ndarray:
    """Cells ``detail`` levels down that cover ``box`` but for ``hole``; both count cells of ``level``, ends included."""
    fine = 1 << detail
    columns = np.arange(max(box[0], 0) * fine, (min(box[1], (1 << level) - 1) + 1) * fine)
    rows = np.arange(max(box[2], 0) * fine, (min(box[3], max(1 << level >> 1, 1) - 1) + 1) * fine)
    cx, cy = (part.ravel() for part in np.meshgrid(columns, rows))
    outside = (cx < hole[0] * fine) | (cx >= (hole[1] + 1) * fine) | (cy < hole[2] * fine) | (cy >= (hole[3] + 1) * fine)
    return np.column_stack([np.full(outside.sum(), level + detail), cx[outside], cy[outside]])


def _cells_around(tiles: DataFrame) -> DataFrame:
    def around(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for tile in frame.itertuples(index=False):
                cells = pd.DataFrame(_surroundings(*(int(v) for v in tile)), columns=CELL)
                yield cells.assign(**dict(zip(TILE, tile, strict=True)))[TILE + CELL]

    return tiles.mapInPandas(around, "level int, tx long, ty long, at int, cx long, cy long")


def _parts_of_crowded(points: DataFrame) -> DataFrame:
    """For every cell (``at, cx, cy``) with a large share of all places, the merged points of its largest parts without."""
    most = F.greatest(F.lit(points.count() / CROWD), F.lit(1.0))
    crowded = written_once(_merged(points, 0, DEEPEST + DETAIL - 1).where(F.col("places") > most).select(*CELL))
    last = crowded.agg(F.max("at")).first()[0]
    parts = _merged(points, 1, 1 if last is None else last + 1).where(F.col("places") <= most)
    above = [(F.col("at") - 1).alias("at"), F.shiftright("cx", 1).alias("cx"), F.shiftright("cy", 1).alias("cy"), "px", "py", "pv", "n"]
    parts = parts.select(*above).join(F.broadcast(crowded), CELL)  # fewer than CROWD cells on each level
    up = parts.withColumn("up", F.explode(F.sequence(F.lit(0), F.col("at"))))
    width = F.pow(F.lit(2.0), F.col("up"))
    return up.select((F.col("at") - F.col("up")).alias("at"), F.floor(F.col("cx") / width).alias("cx"), F.floor(F.col("cy") / width).alias("cy"),
                     "px", "py", "pv", "n")


def _surface_of_tile(res: int, smoothing: float):
    def surface(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        level, tx, ty = (int(v) for v in key)
        width = 360.0 / (1 << level)
        xs, ys = grid_axes(res)
        away = [np.abs(axis - (low + (cell + 0.5) * width)) / width - 0.5 for axis, low, cell in ((xs, -180.0, tx), (ys, -90.0, ty))]
        shares = [np.clip(1 - out / OVERLAP, 0, 1) for out in away]  # 1 on the tile, falling to 0 beyond its edges
        ix, iy = np.flatnonzero(shares[0]), np.flatnonzero(shares[1])
        nx, ny = (part.ravel() for part in np.meshgrid(ix, iy))
        pdf = pdf.sort_values(["px", "py", "pv"], kind="mergesort")
        px, py, pv, n = (pdf[c].to_numpy(float) for c in ("px", "py", "pv", "n"))
        try:
            weights, affine = solve_thin_plate(px, py, pv, smoothing / n)
            values = evaluate_thin_plate(px, py, weights, affine, xs[nx], ys[ny])
        except ValueError:  # fewer than three places, or all on one line
            values = np.full(len(nx), np.average(pv, weights=n))
        share = shares[0][nx] * shares[1][ny] * 16.0 ** level  # where tiles overlap, the smaller one knows more
        return pd.DataFrame({"ix": nx.astype(np.int32), "iy": ny.astype(np.int32), "a": share * values, "b": share})

    return surface


def tiled_spline_interpolate(stations: DataFrame, res: int = DEFAULT_RESOLUTION, smoothing: float = 10.0, max_per_tile: int = 1_000,
                             lon: str = "lon", lat: str = "lat", value: str = "mean_temp_c") -> DataFrame:
    """Spline surface at every grid node, ``(ix, iy, x, y, value)``, from tiles of at most ``max_per_tile`` stations.

    Stations at one place, or within some 80 m, count as their mean with the smoothing divided
    by their number.  Up to ``max_per_tile`` places there is one tile: the fit to all
    stations.  With more, the surface stays close to that fit.  If there are fewer than three places, or
    all lie on one line, the surface is their mean value; without stations there are no rows.
    """
    raw = stations.select(F.col(lon).cast("double").alias("px"), F.col(lat).cast("double").alias("py"),
                          F.col(value).cast("double").alias("pv"), F.lit(1).alias("n"))
    points = written_once(_merged(raw, DEEPEST + DETAIL, DEEPEST + DETAIL).select("px", "py", "pv", "n"))
    tiles = written_once(_tiles(points, max_per_tile, res))
    deepest = tiles.agg(F.max("level")).first()[0] or 0
    parts = written_once(_parts_of_crowded(points))
    cells = _merged(points, 1, deepest + DETAIL).select(*CELL, "px", "py", "pv", "n").join(parts, CELL, "left_anti")
    around = _cells_around(tiles).join(cells.unionByName(parts), CELL)
    level = F.col("level")
    tx, ty = _cell(F.col("px"), F.col("py"), level)
    own = (points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(deepest)))).withColumn("tx", tx).withColumn("ty", ty)
           .join(tiles, TILE))
    columns = [*TILE, "px", "py", "pv", "n"]
    fitted = own.select(columns).unionByName(around.select(columns)).groupBy(*TILE).applyInPandas(_surface_of_tile(res, smoothing), PARTIAL_SCHEMA)
    sums = fitted.groupBy("ix", "iy").agg((F.sum("a") / F.sum("b")).alias("value"))
    return with_grid_coords(sums, res).select("ix", "iy", "x", "y", "value")
