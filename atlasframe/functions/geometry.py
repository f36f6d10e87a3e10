"""Polygon geometry as column expressions over the parts → rings → vertices layout.

Geometry values are ``ARRAY<ARRAY<ARRAY<STRUCT<x, y>>>>``: a list of parts,
each a list of rings whose first ring is the shell and the rest holes.  All
functions here are built from Spark's higher-order array functions, so they
run inside the executors next to the data with no Python round trip.
Rings may be open or closed: every sum wraps from the last vertex back to
the first, so a repeated closing vertex only adds a zero-length edge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from atlasframe.functions.projections import Projector, projector


def map_vertices(geometry: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply ``fn(vertex) -> STRUCT<x, y>`` to every vertex, keeping nesting and order."""
    return F.transform(geometry, lambda part: F.transform(
        part, lambda ring: F.transform(ring, fn)))


def project_geometry(geometry: Column, crs: str | None) -> Column:
    """Every vertex projected to ``crs`` (no densifying); WGS84 returns the input unchanged."""
    if crs in (None, "EPSG:4326"):
        return geometry
    proj: Projector = projector(crs)

    def vertex(v: Column) -> Column:
        x, y = proj(v["x"], v["y"])
        return F.struct(x.alias("x"), y.alias("y"))

    return map_vertices(geometry, vertex)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once and bound to a lambda variable.

    Nested array expressions are not de-duplicated by the optimizer, so a
    term used several times is bound here instead of being repeated.
    """
    return F.get(F.transform(F.array(value), body), 0)


def _zero_moments() -> Column:
    return F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))


def _ring_moments(ring: Column) -> Column:
    """``STRUCT<a, mx, my>``: signed shoelace area and first moments of one ring.

    Coordinates are taken relative to the ring's first vertex before the
    cross products, which keeps the sum exact enough for rings far from the
    origin (projected metres); the moments are shifted back afterwards.
    """
    n = F.size(ring)

    def moments(x0: Column, y0: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            a, b = F.get(ring, i), F.get(ring, F.when(i + 1 == n, F.lit(0)).otherwise(i + 1))
            return let(F.struct((a["x"] - x0).alias("xi"), (a["y"] - y0).alias("yi"),
                                (b["x"] - x0).alias("xj"), (b["y"] - y0).alias("yj")),
                       lambda e: let(e["xi"] * e["yj"] - e["xj"] * e["yi"], lambda c: F.struct(
                           (acc["a"] + c).alias("a"),
                           (acc["mx"] + (e["xi"] + e["xj"]) * c).alias("mx"),
                           (acc["my"] + (e["yi"] + e["yj"]) * c).alias("my"))))

        return F.aggregate(F.sequence(F.lit(0), n - 1), _zero_moments(), step, lambda s: F.struct(
            (s["a"] / 2).alias("a"),
            (s["mx"] / 6 + x0 * s["a"] / 2).alias("mx"),
            (s["my"] / 6 + y0 * s["a"] / 2).alias("my")))

    first = F.get(ring, 0)
    return F.when(n >= 3, let(first, lambda v: moments(v["x"], v["y"]))).otherwise(_zero_moments())


def ring_signed_area(ring: Column) -> Column:
    return _ring_moments(ring)["a"]


def _shell_sign(k: Column) -> Column:
    return F.when(k == 0, F.lit(1.0)).otherwise(F.lit(-1.0))


def polygon_area(geometry: Column) -> Column:
    """Planar area: per part the shell adds |A| and each hole subtracts |A|; parts add."""
    def part_area(part: Column) -> Column:
        signed = F.transform(part, lambda ring, k: F.abs(ring_signed_area(ring)) * _shell_sign(k))
        return F.aggregate(signed, F.lit(0.0), lambda acc, v: acc + v)

    return F.aggregate(F.transform(geometry, part_area), F.lit(0.0), lambda acc, v: acc + v)


def polygon_centroid(geometry: Column) -> Column:
    """Area-weighted planar centroid ``STRUCT<x, y>``; null for zero total area.

    Each ring's area and moments are first made positive-oriented, then shells
    weigh +1 and holes −1, so the winding of the input does not matter.
    Callers should put the struct in a column before taking ``x`` and ``y``.
    """
    def ring_terms(ring: Column, k: Column) -> Column:
        return let(_ring_moments(ring), lambda m: let(
            F.when(m["a"] < 0, F.lit(-1.0)).otherwise(F.lit(1.0)) * _shell_sign(k),
            lambda sign: F.struct((m["a"] * sign).alias("a"), (m["mx"] * sign).alias("mx"),
                                  (m["my"] * sign).alias("my"))))

    def add(acc: Column, t: Column) -> Column:
        return F.struct((acc["a"] + t["a"]).alias("a"), (acc["mx"] + t["mx"]).alias("mx"),
                        (acc["my"] + t["my"]).alias("my"))

    per_part = F.transform(geometry, lambda part: F.aggregate(F.transform(part, ring_terms), _zero_moments(), add))
    return F.aggregate(per_part, _zero_moments(), add, lambda t: F.when(
        t["a"] != 0, F.struct((t["mx"] / t["a"]).alias("x"), (t["my"] / t["a"]).alias("y"))))


def circle_ring(cx: Column, cy: Column, radius: float, segments: int) -> Column:
    """Closed ring of ``segments`` points on a planar circle, the first point repeated last."""
    import math

    step = 2 * math.pi / segments
    return F.transform(F.sequence(F.lit(0), F.lit(segments)), lambda k: F.struct(
        (cx + F.cos(F.when(k == segments, 0).otherwise(k) * step) * radius).alias("x"),
        (cy + F.sin(F.when(k == segments, 0).otherwise(k) * step) * radius).alias("y")))


def _ring_place(ring: Column, x: Column, y: Column) -> Column:
    """Where a point lies: 1 inside the ring by the even-odd rule, 0 on its edge, -1 outside."""
    n = F.size(ring)

    def step(acc: Column, i: Column) -> Column:
        a, b = F.get(ring, i), F.get(ring, F.when(i + 1 == n, F.lit(0)).otherwise(i + 1))

        def judge(e: Column) -> Column:
            turn = (e["bx"] - e["ax"]) * (y - e["ay"]) - (e["by"] - e["ay"]) * (x - e["ax"])
            on_edge = ((turn == 0) & x.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
                       & y.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"])))
            crossed = ((e["ay"] > y) != (e["by"] > y)) & ((turn > 0) == (e["by"] > e["ay"]))
            return (F.when((acc == 0) | on_edge, F.lit(0)).when(crossed, -acc).otherwise(acc))

        return let(F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")), judge)

    return F.when(n >= 1, F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(-1), step)).otherwise(F.lit(-1))


def polygon_contains(geometry: Column, x: Column, y: Column) -> Column:
    """Whether some part holds the point: in its shell or on the edge, and not strictly inside a hole."""
    def part_holds(part: Column) -> Column:
        holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))
        return (_ring_place(F.get(part, 0), x, y) >= 0) & ~F.exists(holes, lambda hole: _ring_place(hole, x, y) > 0)

    return F.exists(F.filter(geometry, lambda part: F.size(part) > 0), part_holds)
