"""Map projections as native Spark column expressions.

Each projection is a function ``(lon, lat) -> (x, y)`` over ``Column``s in
degrees, returning metres.  Constants that depend only on the projection's
parameters are computed once in Python, so the per-row expression is plain
arithmetic that stays inside whole-stage code generation when used on flat
point columns.  Formulas follow Snyder, *Map Projections: A Working Manual*
(1987).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: WGS84 semi-major axis (m) and flattening; e² = f(2 − f).
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)
WGS84_E = math.sqrt(WGS84_E2)

DEG = math.pi / 180.0

Projector = Callable[[Column, Column], tuple[Column, Column]]


def wrap_degrees(lon: Column) -> Column:
    """Longitude difference wrapped into [−180, 180]; values already inside are untouched."""
    return F.when(F.abs(lon) > 180, F.pmod(lon + 180.0, F.lit(360.0)) - 180.0).otherwise(lon)


def _m(phi: float, e2: float) -> float:
    return math.cos(phi) / math.sqrt(1 - e2 * math.sin(phi) ** 2)


def _q(phi: float, e2: float) -> float:
    e = math.sqrt(e2)
    s = math.sin(phi)
    return (1 - e2) * (s / (1 - e2 * s * s) - math.log((1 - e * s) / (1 + e * s)) / (2 * e))


def _q_col(sin_phi: Column, e2: float) -> Column:
    e = math.sqrt(e2)
    es = sin_phi * e
    return (1 - e2) * (sin_phi / (1 - sin_phi * sin_phi * e2) - F.log((1 - es) / (1 + es)) / (2 * e))


def _t(phi: float, e: float) -> float:
    s = math.sin(phi)
    return math.tan(math.pi / 4 - phi / 2) / ((1 - e * s) / (1 + e * s)) ** (e / 2)


def _t_col(phi: Column, e: float) -> Column:
    s = F.sin(phi)
    return F.tan(math.pi / 4 - phi / 2) / F.pow((1 - s * e) / (1 + s * e), e / 2)


def albers(lat1: float = 29.5, lat2: float = 45.5, lat0: float = 37.5, lon0: float = -96.0,
           a: float = WGS84_A, e2: float = WGS84_E2) -> Projector:
    """Albers equal-area conic on an ellipsoid."""
    p1, p2, p0 = lat1 * DEG, lat2 * DEG, lat0 * DEG
    m1, m2 = _m(p1, e2), _m(p2, e2)
    q1, q2, q0 = _q(p1, e2), _q(p2, e2), _q(p0, e2)
    n = (m1 * m1 - m2 * m2) / (q2 - q1)
    c = m1 * m1 + n * q1
    rho0 = a * math.sqrt(c - n * q0) / n

    def project(lon: Column, lat: Column) -> tuple[Column, Column]:
        q = _q_col(F.sin(lat * DEG), e2)
        rho = F.sqrt(c - q * n) * (a / n)
        theta = wrap_degrees(lon - lon0) * (DEG * n)
        return rho * F.sin(theta), rho0 - rho * F.cos(theta)

    return project


def lambert(lat1: float = 33.0, lat2: float = 45.0, lat0: float = 39.0, lon0: float = -96.0,
            a: float = WGS84_A, e2: float = WGS84_E2) -> Projector:
    """Lambert conformal conic on an ellipsoid; the south pole has no image (null)."""
    e = math.sqrt(e2)
    p1, p2, p0 = lat1 * DEG, lat2 * DEG, lat0 * DEG
    m1, m2 = _m(p1, e2), _m(p2, e2)
    t1, t2, t0 = _t(p1, e), _t(p2, e), _t(p0, e)
    n = math.log(m1 / m2) / math.log(t1 / t2)
    big_f = m1 / (n * t1 ** n)
    rho0 = a * big_f * t0 ** n

    def project(lon: Column, lat: Column) -> tuple[Column, Column]:
        rho = F.pow(_t_col(lat * DEG, e), n) * (a * big_f)
        theta = wrap_degrees(lon - lon0) * (DEG * n)
        defined = lat > -90.0
        return (F.when(defined, rho * F.sin(theta)),
                F.when(defined, rho0 - rho * F.cos(theta)))

    return project


def winkel_tripel(a: float = WGS84_A) -> Projector:
    cos_phi1 = 2 / math.pi

    def project(lon: Column, lat: Column) -> tuple[Column, Column]:
        lam = wrap_degrees(lon) * DEG
        phi = lat * DEG
        alpha = F.acos(F.cos(phi) * F.cos(lam / 2))
        s = F.when(alpha == 0, F.lit(1.0)).otherwise(alpha / F.sin(alpha))
        x = (lam * cos_phi1 + s * F.cos(phi) * F.sin(lam / 2) * 2) * (a / 2)
        y = (phi + s * F.sin(phi)) * (a / 2)
        return x, y

    return project


def equal_area_grid(a: float = WGS84_A, e2: float = WGS84_E2, lat_ts: float = 30.0) -> Projector:
    """Cylindrical equal-area on the ellipsoid, true scale at ``lat_ts`` (EPSG:6933)."""
    k = math.cos(lat_ts * DEG) / math.sqrt(1 - e2 * math.sin(lat_ts * DEG) ** 2)

    def project(lon: Column, lat: Column) -> tuple[Column, Column]:
        return (wrap_degrees(lon) * (DEG * a * k),
                _q_col(F.sin(lat * DEG), e2) * (a / (2 * k)))

    return project


def web_mercator(a: float = WGS84_A) -> Projector:
    """Spherical Mercator; the poles have no image (null y)."""

    def project(lon: Column, lat: Column) -> tuple[Column, Column]:
        y = F.log(F.tan(lat * (DEG / 2) + math.pi / 4)) * a
        return wrap_degrees(lon) * (DEG * a), F.when(F.abs(lat) < 90.0, y)

    return project


def _solve_monotone(target: Column, f: Callable[[Column], Column], rounds: int = 56) -> Column:
    """θ in [−π/2, π/2] with f(θ) = target for an increasing f, by bisection.

    56 halvings of an interval of width π leave less than 1e-16 rad, well
    inside the 1e-12 rad asked for, and need no derivative, so the slow
    convergence of Newton's method near the poles does not arise.
    """
    start = F.struct(F.lit(-math.pi / 2).alias("lo"), F.lit(math.pi / 2).alias("hi"))

    def step(acc: Column, _: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / 2
        below = f(mid) < target
        return F.struct(F.when(below, mid).otherwise(acc["lo"]).alias("lo"),
                        F.when(below, acc["hi"]).otherwise(mid).alias("hi"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, step,
                       lambda acc: (acc["lo"] + acc["hi"]) / 2)


def mollweide(a: float = WGS84_A) -> Projector:
    def project(lon: Column, lat: Column) -> tuple[Column, Column]:
        lam = wrap_degrees(lon) * DEG
        phi = lat * DEG
        theta = (F.when(lat >= 90.0, F.lit(math.pi / 2))
                 .when(lat <= -90.0, F.lit(-math.pi / 2))
                 .otherwise(_solve_monotone(F.sin(phi) * math.pi,
                                            lambda t: t * 2 + F.sin(t * 2))))
        return (lam * F.cos(theta) * (2 * math.sqrt(2) / math.pi * a),
                F.sin(theta) * (math.sqrt(2) * a))

    return project


def eckert4(a: float = WGS84_A) -> Projector:
    cx = 2 / math.sqrt(math.pi * (4 + math.pi))
    cy = 2 * math.sqrt(math.pi / (4 + math.pi))

    def project(lon: Column, lat: Column) -> tuple[Column, Column]:
        lam = wrap_degrees(lon) * DEG
        phi = lat * DEG
        theta = (F.when(lat >= 90.0, F.lit(math.pi / 2))
                 .when(lat <= -90.0, F.lit(-math.pi / 2))
                 .otherwise(_solve_monotone(F.sin(phi) * (2 + math.pi / 2),
                                            lambda t: t + F.sin(t) * F.cos(t) + F.sin(t) * 2)))
        return (lam * (1 + F.cos(theta)) * (cx * a), F.sin(theta) * (cy * a))

    return project


#: Robinson table: X (parallel length) and Y (distance from the equator) every 5° of latitude, 0° to 90°.
ROBINSON_X = [1.0, 0.9986, 0.9954, 0.99, 0.9822, 0.973, 0.96, 0.9427, 0.9216, 0.8962,
              0.8679, 0.835, 0.7986, 0.7597, 0.7186, 0.6732, 0.6213, 0.5722, 0.5322]
ROBINSON_Y = [0.0, 0.062, 0.124, 0.186, 0.248, 0.31, 0.372, 0.434, 0.4958, 0.5571,
              0.6176, 0.6769, 0.7346, 0.7903, 0.8435, 0.8936, 0.9394, 0.9761, 1.0]


def robinson(a: float = WGS84_A) -> Projector:
    """Robinson, interpolated linearly between the 5° table nodes."""
    xs = F.array(*[F.lit(v) for v in ROBINSON_X])
    ys = F.array(*[F.lit(v) for v in ROBINSON_Y])

    def project(lon: Column, lat: Column) -> tuple[Column, Column]:
        alat = F.abs(lat)
        idx = F.least(F.floor(alat / 5).cast("int"), F.lit(17))
        frac = (alat - idx * 5) / 5
        x_lo, x_hi = F.get(xs, idx), F.get(xs, idx + 1)
        y_lo, y_hi = F.get(ys, idx), F.get(ys, idx + 1)
        big_x = x_lo + (x_hi - x_lo) * frac
        big_y = y_lo + (y_hi - y_lo) * frac
        lam = wrap_degrees(lon) * DEG
        return big_x * lam * (0.8487 * a), big_y * F.signum(lat) * (1.3523 * a)

    return project


def identity() -> Projector:
    return lambda lon, lat: (lon, lat)


#: Named coordinate systems a layer can be projected to; a missing name means WGS84 degrees.
CRS_ALIASES: dict[str, Callable[[], Projector]] = {
    "robinson": robinson,
    "albers_equal_area": albers,
    "lambert_conformal_conic": lambert,
    "winkel_tripel": winkel_tripel,
    "web_mercator": web_mercator,
    "mollweide": mollweide,
    "eckert4": eckert4,
    "EPSG:6933": equal_area_grid,
    "EPSG:4326": identity,
}
WGS84 = "EPSG:4326"


def projector(name: str | None) -> Projector:
    """The projector registered under ``name``; ``None`` means WGS84. Unknown names raise."""
    key = WGS84 if name is None else name
    if key not in CRS_ALIASES:
        raise ValueError(f"unknown coordinate system {name!r}; known: {sorted(CRS_ALIASES)}")
    return CRS_ALIASES[key]()
