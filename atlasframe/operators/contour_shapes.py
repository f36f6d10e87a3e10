"""Whole contour lines and filled contour bands, from the segments that isolines leave in each grid cell."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasframe.operators.surface import grid_cells, grid_edge, isoline_segments
from atlasframe.session import written_once

# ---------------------------------------------------------------------------
# Lines
# ---------------------------------------------------------------------------

PATH_SCHEMA = ("level double, ix int, iy int, seg int, closed boolean, n_segments bigint, length double, "
               "points array<struct<x: double, y: double>>")


def _line_of_segment(segments: DataFrame) -> DataFrame:
    """``id`` and ``line`` of every segment, the smallest id on its line.

    Each segment is walked both ways.  A walk knows the segment after it, and in every round the one twice as
    far away, with the smallest id on the way: after as many rounds as the number of segments has binary
    digits, it has been everywhere.
    """
    ends = [(F.lit(way).alias("way"), F.col(f"{start}.edge").alias("start"), F.col(f"{end}.edge").alias("end"))
            for way, start, end in ((0, "p", "q"), (1, "q", "p"))]
    ways = segments.select("id", "level", F.explode(F.array(*(F.struct(*end) for end in ends))).alias("w")).select(
        (F.col("id") * 2 + F.col("w.way")).alias("walk"), "id", "level", "w.start", "w.end")
    after = ways.select(F.col("walk").alias("next"), F.col("id").alias("next_id"), F.col("level").alias("same"), F.col("start").alias("met"))
    follows = (F.col("level") == F.col("same")) & (F.col("end") == F.col("met")) & (F.col("id") != F.col("next_id"))
    walks = written_once(ways.join(after, follows, "left").select("walk", F.col("id").alias("least"), "next"))
    for _ in range(segments.count().bit_length()):
        if walks.where("next is not null").isEmpty():
            break
        further = walks.select(F.col("walk").alias("next"), F.col("least").alias("there"), F.col("next").alias("beyond"))
        walks = written_once(walks.join(further, "next", "left").select(
            "walk", F.least("least", "there").alias("least"), F.col("beyond").alias("next")))
    return walks.groupBy(F.floor(F.col("walk") / 2).alias("id")).agg(F.min("least").alias("line"))


def _joined(line: pd.DataFrame) -> pd.DataFrame:
    """One line's segments in their order, as a row of ``PATH_SCHEMA``."""
    line = line.sort_values(["iy", "ix", "seg"]).reset_index(drop=True)
    ends: dict[int, list[tuple[int, int]]] = {}  # segments at an edge, and which of their ends it is
    for side, name in enumerate(("p_edge", "q_edge")):
        for row, edge in enumerate(line[name].tolist()):
            ends.setdefault(edge, []).append((row, side))
    free = sorted(at[0] for at in ends.values() if len(at) == 1)
    edges, places = line[["p_edge", "q_edge"]].to_numpy(), line[["p_x", "p_y", "q_x", "q_y"]].to_numpy().reshape(-1, 2, 2)
    row, side = free[0] if free else (0, 0)
    points = [places[row, side]]
    for _ in range(len(line)):
        points.append(places[row, 1 - side])
        row, side = next((at for at in ends[edges[row, 1 - side]] if at != (row, 1 - side)), (row, side))
    steps = places[:, 1] - places[:, 0]
    return pd.DataFrame({**line.loc[[0], ["level", "ix", "iy", "seg"]].to_dict("list"), "closed": [not free], "n_segments": [len(line)],
                         "length": [float(np.hypot(steps[:, 0], steps[:, 1]).sum())], "points": [[{"x": x, "y": y} for x, y in points]]})


def contour_paths(surface: DataFrame, levels: Sequence[float]) -> DataFrame:
    """Isoline segments joined into whole lines, open or closed, a row for each; see ``PATH_SCHEMA``.

    Segments of a level are joined where they end on the same grid edge, not where their
    ends merely have equal coordinates.  ``ix, iy, seg`` name a line's first segment, by row, column and number.
    A closed line repeats its first point.
    """
    segments = written_once(isoline_segments(surface, levels).withColumn("id", F.monotonically_increasing_id()))
    ends = [F.col(f"{end}.{name}").alias(f"{end}_{name}") for end in "pq" for name in ("x", "y", "edge")]
    flat = segments.select("id", "level", "ix", "iy", "seg", *ends)
    return flat.join(_line_of_segment(segments), "id").groupBy("line").applyInPandas(lambda line: _joined(line), PATH_SCHEMA)


# ---------------------------------------------------------------------------
# Bands
# ---------------------------------------------------------------------------

AREA_SCHEMA = ("band int, lower double, upper double, area double, "
               "geometry array<array<array<struct<x: double, y: double>>>>")


def _border(surface: DataFrame) -> DataFrame:
    """Edges with a cell on one side only, in the direction that has it on the left: ``edge`` and its ends ``a`` and ``b``.

    An end has ``x, y``, value ``v`` and a ``node``: two numbers, the same for the pieces of border that meet there.
    Where two cells touch at a corner only, each keeps the corner to itself.
    """
    cells = grid_cells(surface)
    corner = [(0, 0), (1, 0), (1, 1), (0, 1)]
    cell = F.col("iy").cast("long") * (1 << 31) + F.col("ix")

    def end(k: int) -> Column:
        at = (F.col("iy") + corner[k][1]).cast("long") * (1 << 31) + F.col("ix") + corner[k][0]
        return F.struct(F.col(f"x{k}").alias("x"), F.col(f"y{k}").alias("y"), F.col(f"v{k}").alias("v"), (-1 - at).alias("corner"))

    sides = cells.select(cell.alias("cell"), F.explode(F.array(*(F.struct(
        F.lit(k).alias("k"), grid_edge(F.col("ix"), F.col("iy"), k).alias("edge"), end(k).alias("a"), end((k + 1) % 4).alias("b"))
        for k in range(4)))).alias("side")).select("cell", "side.*")
    outer = written_once(sides.groupBy("edge").agg(F.count("*").alias("cells"), *(F.first(name).alias(name) for name in ("cell", "k", "a", "b")))
                         .where("cells = 1"))
    around = outer.groupBy("cell").agg(F.collect_set("k").alias("open"))

    def node(name: str, other: Column) -> Column:
        own = F.when(F.array_contains("open", other), F.col("cell")).otherwise(-1)
        return F.struct(f"{name}.x", f"{name}.y", f"{name}.v", F.array(F.col(f"{name}.corner"), own).alias("node")).alias(name)

    return outer.join(around, "cell").select("edge", node("a", (F.col("k") + 3) % 4), node("b", (F.col("k") + 1) % 4))


def _band_outlines(surface: DataFrame, levels: Sequence[float]) -> DataFrame:
    """All pieces of the bands' boundaries, each with its band on the left: ``band``, start ``p`` and end ``q``."""
    numbers = F.array(*(F.lit(float(level)) for level in levels))
    last = len(levels) - 1
    segments = isoline_segments(surface, levels, above_top=False).withColumn("at", (F.array_position(numbers, F.col("level")) - 1).cast("int"))

    def crossing(end: str) -> Column:
        return F.struct(f"{end}.x", f"{end}.y", F.array(F.col(f"{end}.edge"), F.col("at").cast("long")).alias("node"))

    # Above a level lies to the left from where values fall to where they rise.
    falls, rises = (F.when(F.col("p.rises") == up, crossing("p")).otherwise(crossing("q")) for up in (False, True))
    both = segments.select(F.explode(F.array(F.struct(F.col("at").alias("band"), falls.alias("p"), rises.alias("q")),
                                             F.struct((F.col("at") - 1).alias("band"), rises.alias("p"), falls.alias("q")))).alias("s")).select("s.*")

    def band_of(value: Column) -> Column:  # values equal to the last level are in the last band
        below = F.size(F.filter(numbers, lambda level: level <= value)) - 1
        return F.when(value == float(levels[-1]), last - 1).otherwise(below)

    border = _border(surface).withColumn("from", band_of(F.col("a.v"))).withColumn("to", band_of(F.col("b.v")))
    border = border.withColumn("band", F.explode(F.sequence(F.least("from", "to"), F.greatest("from", "to"))))

    def reached(end: str, own: str) -> Column:
        """The end itself if it is in the band, else where the edge enters the band on that side."""
        at = F.when(F.col(own) < F.col("band"), F.col("band")).otherwise(F.col("band") + 1)
        share = (F.get(numbers, at) - F.col("a.v")) / (F.col("b.v") - F.col("a.v"))
        place = [(F.col(f"a.{c}") + share * (F.col(f"b.{c}") - F.col(f"a.{c}"))).alias(c) for c in "xy"]
        cut = F.struct(*place, F.array(F.col("edge"), at.cast("long")).alias("node"))
        return F.when(F.col(own) == F.col("band"), F.struct(f"{end}.x", f"{end}.y", f"{end}.node")).otherwise(cut)

    pieces = both.unionByName(border.where((F.col("band") >= 0) & (F.col("band") < last)).select(
        "band", reached("a", "from").alias("p"), reached("b", "to").alias("q")))
    return pieces.where((F.col("band") >= 0) & (F.col("band") < last))


def _twice_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1])


def _inside(points: np.ndarray, ring: np.ndarray) -> float:
    """The share of ``points`` inside ``ring``."""
    (x0, y0), (x1, y1) = ring[:-1].T, ring[1:].T
    x, y = points[:, :1], points[:, 1:]
    across = (y0 > y) != (y1 > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        left = x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)
    return float(((across & left).sum(axis=1) % 2).mean())


def _rings(pieces: pd.DataFrame) -> list[np.ndarray]:
    """Follow the pieces from end to start until each ring is closed."""
    starts = {tuple(node): row for row, node in enumerate(pieces["start"])}
    following = [starts[tuple(node)] for node in pieces["end"]]
    places = pieces[["x", "y"]].to_numpy()
    left, rings = np.ones(len(pieces), bool), []
    for first in range(len(pieces)):
        ring, row = [], first
        while left[row]:
            left[row] = False
            ring.append(row)
            row = following[row]
        if ring:
            points = places[[*ring, first]]
            moved = np.r_[True, np.any(points[1:] != points[:-1], axis=1)]
            rings.append(points[moved])
    return [ring for ring in rings if len(ring) > 3 and abs(_twice_area(ring)) > 1e-12]


def _polygons(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    """Shells, which run counter-clockwise, each with the holes for which it is the smallest shell around."""
    shells = sorted((ring for ring in rings if _twice_area(ring) > 0), key=_twice_area)
    polygons = [[shell] for shell in shells]
    for hole in (ring for ring in rings if _twice_area(ring) < 0):
        middles = (hole[1:] + hole[:-1]) / 2
        low, high = hole.min(axis=0), hole.max(axis=0)
        around = (parts for parts in polygons if -_twice_area(hole) < _twice_area(parts[0])
                  and np.all(parts[0].min(axis=0) <= low) and np.all(parts[0].max(axis=0) >= high) and _inside(middles, parts[0]) > 0.5)
        next(around).append(hole)
    return polygons


def contour_areas(surface: DataFrame, levels: Sequence[float]) -> DataFrame:
    """The filled contours: one row per value band with an area above zero; see ``AREA_SCHEMA``.

    A band's polygons are outlined by the isolines of its two levels and by the border of the cells
    whose corners all have values.  A row holds a band's whole geometry, and so does the task that makes it.
    """
    levels = [float(level) for level in levels]
    if len(levels) < 2:
        return surface.sparkSession.createDataFrame([], AREA_SCHEMA)

    def fill(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        polygons = _polygons(_rings(pieces.sort_values(["x", "y"], kind="mergesort").reset_index(drop=True)))
        if not polygons:
            return pd.DataFrame({name.split()[0]: [] for name in ("band", "lower", "upper", "area", "geometry")})
        area = sum(_twice_area(ring) for parts in polygons for ring in parts) / 2
        geometry = [[[{"x": x, "y": y} for x, y in ring.tolist()] for ring in parts] for parts in polygons]
        return pd.DataFrame({"band": [key[0]], "lower": [levels[key[0]]], "upper": [levels[key[0] + 1]], "area": [area], "geometry": [geometry]})

    outlines = _band_outlines(surface, levels).select("band", F.col("p.x").alias("x"), F.col("p.y").alias("y"), F.col("p.node").alias("start"),
                                                      F.col("q.node").alias("end"))
    return outlines.groupBy("band").applyInPandas(fill, AREA_SCHEMA)
