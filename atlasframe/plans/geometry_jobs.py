"""Geometry jobs: points, projections, reprojection, area, centroids, buffers and ring repair.

All of them rewrite each row's coordinates with native nested-array
expressions: no shuffle beyond collapsing repeated zone rows, and no Python
in the data path.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasframe.functions import geometry as G
from atlasframe.operators import geometry as ops
from atlasframe.operators.enrich import area_km2
from atlasframe.plans import preprocess
from atlasframe.plans.classification import zones
from atlasframe.plans.workspace import new_version, newest_version
from atlasframe.sources.map_layer import read_window, write_map_layer
from atlasframe.sources.tables import read_table, table_state

#: The four projections the country maps are drawn in.
MAP_PROJECTIONS = ("robinson", "albers_equal_area", "lambert_conformal_conic", "winkel_tripel")


def make_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station row as a WGS84 point, without validation."""
    raw = read_table(spark, tables_dir, "weather_stations")
    return ops.make_points(raw).select("station_id", "point", F.col("srid").cast("int"))


def project_stations(spark: SparkSession, tables_dir: str, crs: str) -> DataFrame:
    """``(station_id, x, y)`` of every clean station in ``crs``."""
    return ops.project_points(preprocess.stations(spark, tables_dir), crs).select("station_id", "x", "y")


def project_robinson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robinson x and y in metres of every clean station."""
    return project_stations(spark, tables_dir, "robinson")


def project_mercator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spherical web Mercator x and y of every clean station."""
    return project_stations(spark, tables_dir, "web_mercator")


def project_mollweide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mollweide x and y of every clean station."""
    return project_stations(spark, tables_dir, "mollweide")


def project_eckert4(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eckert IV x and y of every clean station."""
    return project_stations(spark, tables_dir, "eckert4")


def reproject_layer(spark: SparkSession, tables_dir: str, target: str | None = "robinson") -> DataFrame:
    """Zones reprojected to ``target`` with the target's name in ``crs``; unknown names raise."""
    return ops.reproject(zones(spark, tables_dir).select("zone_id", "geometry"), target)


def project_zones(spark: SparkSession, tables_dir: str, crs: str) -> DataFrame:
    return reproject_layer(spark, tables_dir, crs).select("zone_id", "geometry")


def project_albers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone polygon vertex in the Albers equal-area conic."""
    return project_zones(spark, tables_dir, "albers_equal_area")


def project_lambert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone polygon vertex in the Lambert conformal conic."""
    return project_zones(spark, tables_dir, "lambert_conformal_conic")


def project_winkel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone polygon vertex in the Winkel Tripel projection."""
    return project_zones(spark, tables_dir, "winkel_tripel")


def project_equal_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every zone polygon vertex on the cylindrical equal-area grid used for areas."""
    return project_zones(spark, tables_dir, "EPSG:6933")


def polygon_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area in km² of every zone on the equal-area grid; holes subtract, parts add."""
    return (read_table(spark, tables_dir, "zone_features").select("zone_id", area_km2(F.col("geometry")).alias("area_km2"))
            .dropDuplicates(["zone_id"]))  # copies agree; the narrow row is shuffled


def polygon_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area-weighted planar centroid of every zone in degrees."""
    c = G.polygon_centroid(F.col("geometry"))
    return (read_table(spark, tables_dir, "zone_features").select("zone_id", c.alias("c"))
            .select("zone_id", F.col("c.x").alias("cx"), F.col("c.y").alias("cy")).dropDuplicates(["zone_id"]))


def buffer_points(spark: SparkSession, tables_dir: str, radius: float = 4.0, segments: int = 64) -> DataFrame:
    """A planar circle of fixed radius in degrees around every clean station."""
    return ops.buffer_points(preprocess.stations(spark, tables_dir), radius, segments).select(
        "station_id", "geometry")


def clean_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone rings repaired for contiguity, with a self-intersection flag and a count of fixes."""
    cleaned = ops.clean_polygons(zones(spark, tables_dir).select("zone_id", "geometry"), key="zone_id")
    return cleaned.select("zone_id", "geometry", "self_intersects", "n_fixes")


def projection_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master countries in each map projection, stacked with a ``projection`` column.

    The master is read once and each projection is a projection of it; the
    union adds no shuffle.
    """
    master = preprocess.master(spark, tables_dir).select(
        "feature_id", "iso_a3", F.col("co2_per_capita").alias("value"), "geometry")
    layers = [master.select(F.lit(name).alias("projection"), "feature_id", "iso_a3", "value",
                            F.col("value").isNull().alias("no_data"),
                            G.project_geometry(F.col("geometry"), name).alias("geometry"))
              for name in MAP_PROJECTIONS]
    out = layers[0]
    for layer in layers[1:]:
        out = out.unionByName(layer)
    return out


#: Projections whose distortion the indicatrix lattice shows, and its centres (degrees).
TISSOT_PROJECTIONS = ("robinson", "albers_equal_area", "lambert_conformal_conic")
TISSOT_LONS = tuple(range(-150, 151, 30))
TISSOT_LATS = tuple(range(-60, 61, 30))


def tissot_grid(spark: SparkSession, radius: float = 4.0, segments: int = 64,
                projections: tuple[str, ...] = TISSOT_PROJECTIONS) -> DataFrame:
    """Equal circles on a 30° lattice in each projection, with their projected over true area.

    Each circle is a planar ring of ``radius`` degrees around a lattice centre;
    ``area_ratio`` is its planar area in the projection divided by its area on
    the equal-area grid, so 1 means no areal distortion.  One row per
    projection and centre, with the projected ring for drawing.
    """
    centres = spark.createDataFrame([(float(x), float(y)) for y in TISSOT_LATS for x in TISSOT_LONS],
                                    "lon double, lat double")
    circles = ops.buffer_points(centres, radius, segments)
    true_area = G.polygon_area(G.project_geometry(F.col("geometry"), "EPSG:6933"))
    rows = [circles.select(F.lit(name).alias("projection"), "lon", "lat",
                           G.project_geometry(F.col("geometry"), name).alias("projected"),
                           true_area.alias("true_area"))
            for name in projections]
    stacked = rows[0]
    for r in rows[1:]:
        stacked = stacked.unionByName(r)
    return stacked.select("projection", "lon", "lat", F.col("projected").alias("geometry"),
                          (G.polygon_area(F.col("projected")) / F.col("true_area")).alias("area_ratio"))


def map_window(spark: SparkSession, tables_dir: str, west: float = 0.0, south: float = 20.0, east: float = 60.0, north: float = 60.0,
               out_dir: str | None = None) -> DataFrame:
    """Zones to draw on a map of one region, read from a stored layer.

    The layer is stored on the first call and again when the zone table changes; later calls
    open only the files that reach into the window.  A window with ``west`` above ``east`` crosses the date line.
    """
    name = f"zone_layer_{preprocess.run_key(tables_dir, 0, table_state(spark, tables_dir, 'zone_features'))}"
    path = newest_version(spark, name, out_dir, finished="index/_SUCCESS")
    if path is None:
        path = new_version(spark, name, out_dir)
        write_map_layer(zones(spark, tables_dir), path)
    return read_window(spark, path, west, south, east, north)


# ---------------------------------------------------------------------------
# The same results stated as SQL (DuckDB dialect, raw tables registered as views by name).
# ---------------------------------------------------------------------------

POLYGON_AREA_SQL = f"""WITH {preprocess.ZONE_VERTICES_CTE},
{preprocess.ring_terms_sql(preprocess.EASE_X_SQL, preprocess.EASE_Y_SQL)},
areas AS (
    SELECT zone_id, sum(abs(a2) / 2 * CASE WHEN ri = 1 THEN 1 ELSE -1 END) AS area FROM ring_terms GROUP BY zone_id
)
SELECT z.zone_id, CASE WHEN z.geometry IS NOT NULL THEN coalesce(a.area, 0) / 1e6 END AS area_km2
FROM zones z LEFT JOIN areas a USING (zone_id)"""

POLYGON_CENTROID_SQL = f"""WITH {preprocess.ZONE_VERTICES_CTE},
{preprocess.ring_terms_sql("pt.x", "pt.y")},
signed AS (
    SELECT zone_id, sign(a2) * CASE WHEN ri = 1 THEN 1 ELSE -1 END AS s, a2, mx6, my6 FROM ring_terms
),
totals AS (
    SELECT zone_id, sum(s * a2 / 2) AS a, sum(s * mx6 / 6) AS mx, sum(s * my6 / 6) AS my FROM signed GROUP BY zone_id
)
SELECT z.zone_id, CASE WHEN t.a <> 0 THEN t.mx / t.a END AS cx, CASE WHEN t.a <> 0 THEN t.my / t.a END AS cy
FROM zones z LEFT JOIN totals t USING (zone_id)"""

MAKE_POINTS_SQL = """
SELECT station_id,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN {'x': lon, 'y': lat} END AS point,
       CAST(4326 AS INTEGER) AS srid
FROM weather_stations"""

PROJECT_MERCATOR_SQL = f"""WITH clean AS ({preprocess.CLEAN_STATIONS_SQL})
SELECT station_id, 6378137.0 * radians(lon) AS x,
       CASE WHEN abs(lat) < 90 THEN 6378137.0 * ln(tan(pi() / 4 + radians(lat) / 2)) END AS y
FROM clean"""

_RX, _RY = preprocess.robinson_sql("lon", "lat")

PROJECT_ROBINSON_SQL = f"""WITH clean AS ({preprocess.CLEAN_STATIONS_SQL})
SELECT station_id, {_RX} AS x, {_RY} AS y FROM clean"""

PROJECT_EQUAL_AREA_SQL = f"""
SELECT zone_id, list_transform(geometry, lambda part: list_transform(part, lambda ring: list_transform(ring,
           lambda pt: {{'x': {preprocess.EASE_X_SQL}, 'y': {preprocess.EASE_Y_SQL}}}))) AS geometry
FROM (SELECT DISTINCT zone_id, geometry FROM zone_features)"""

BUFFER_POINTS_SQL = f"""WITH clean AS ({preprocess.CLEAN_STATIONS_SQL})
SELECT station_id,
       [[list_transform(range(0, 65), lambda k: {{'x': lon + 4.0 * cos(CASE WHEN k = 64 THEN 0 ELSE k END * (2 * pi() / 64)),
                                                 'y': lat + 4.0 * sin(CASE WHEN k = 64 THEN 0 ELSE k END * (2 * pi() / 64))}})]]
           AS geometry
FROM clean"""


# Map projections written out in SQL from their textbook formulas (Snyder 1987), for the statements below.
_A = 6378137.0
_E2 = (1 / 298.257223563) * (2 - 1 / 298.257223563)
_E = _E2 ** 0.5


def _m(phi_deg: float) -> float:
    s, c = math.sin(math.radians(phi_deg)), math.cos(math.radians(phi_deg))
    return c / math.sqrt(1 - _E2 * s * s)


def _q(phi_deg: float) -> float:
    s = math.sin(math.radians(phi_deg))
    return (1 - _E2) * (s / (1 - _E2 * s * s) - math.log((1 - _E * s) / (1 + _E * s)) / (2 * _E))


def _t(phi_deg: float) -> float:
    p, s = math.radians(phi_deg), math.sin(math.radians(phi_deg))
    return math.tan(math.pi / 4 - p / 2) / ((1 - _E * s) / (1 + _E * s)) ** (_E / 2)


def _lam_sql(lon: str, lon0: float) -> str:
    d = f"({lon} - ({lon0}))"
    return f"radians(CASE WHEN abs({d}) > 180 THEN (({d} + 180) % 360 + 360) % 360 - 180 ELSE {d} END)"


def albers_sql(lon: str, lat: str) -> tuple[str, str]:
    n = (_m(29.5) ** 2 - _m(45.5) ** 2) / (_q(45.5) - _q(29.5))
    big_c = _m(29.5) ** 2 + n * _q(29.5)
    rho0 = _A * math.sqrt(big_c - n * _q(37.5)) / n
    s = f"sin(radians({lat}))"
    q = f"((1 - {_E2!r}) * ({s} / (1 - {_E2!r} * {s} * {s}) - ln((1 - {_E!r} * {s}) / (1 + {_E!r} * {s})) / (2 * {_E!r})))"
    rho = f"({_A!r} * sqrt({big_c!r} - {n!r} * {q}) / {n!r})"
    lam = _lam_sql(lon, -96.0)
    return f"({rho} * sin({n!r} * {lam}))", f"({rho0!r} - {rho} * cos({n!r} * {lam}))"


def lambert_sql(lon: str, lat: str) -> tuple[str, str]:
    n = math.log(_m(33.0) / _m(45.0)) / math.log(_t(33.0) / _t(45.0))
    big_f = _m(33.0) / (n * _t(33.0) ** n)
    rho0 = _A * big_f * _t(39.0) ** n
    s = f"sin(radians({lat}))"
    t = f"(tan(pi() / 4 - radians({lat}) / 2) / power((1 - {_E!r} * {s}) / (1 + {_E!r} * {s}), {_E / 2!r}))"
    rho = f"({_A * big_f!r} * power({t}, {n!r}))"
    lam = _lam_sql(lon, -96.0)
    pole = f"{lat} = -90"
    return (f"(CASE WHEN {pole} THEN NULL ELSE {rho} * sin({n!r} * {lam}) END)",
            f"(CASE WHEN {pole} THEN NULL ELSE {rho0!r} - {rho} * cos({n!r} * {lam}) END)")


def winkel_sql(lon: str, lat: str) -> tuple[str, str]:
    lam, phi = _lam_sql(lon, 0.0), f"radians({lat})"
    alpha = f"acos(cos({phi}) * cos({lam} / 2))"
    s = f"(CASE WHEN {alpha} = 0 THEN 1.0 ELSE {alpha} / sin({alpha}) END)"
    x = f"({_A!r} * ({lam} * {2 / math.pi!r} + 2 * {s} * cos({phi}) * sin({lam} / 2)) / 2)"
    y = f"({_A!r} * ({phi} + {s} * sin({phi})) / 2)"
    return x, y


def _map_vertices_sql(geometry: str, proj) -> str:
    x, y = proj("pt.x", "pt.y")
    return (f"list_transform({geometry}, lambda part: list_transform(part, lambda ring: "
            f"list_transform(ring, lambda pt: {{'x': {x}, 'y': {y}}})))")


def _zones_projected_sql(proj) -> str:
    return (f"SELECT zone_id, {_map_vertices_sql('geometry', proj)} AS geometry\n"
            "FROM (SELECT DISTINCT zone_id, geometry FROM zone_features)")


PROJECT_ALBERS_SQL = _zones_projected_sql(albers_sql)
PROJECT_LAMBERT_SQL = _zones_projected_sql(lambert_sql)
PROJECT_WINKEL_SQL = _zones_projected_sql(winkel_sql)

REPROJECT_LAYER_SQL = (f"SELECT zone_id, {_map_vertices_sql('geometry', preprocess.robinson_sql)} AS geometry, "
                       "'robinson' AS crs\nFROM (SELECT DISTINCT zone_id, geometry FROM zone_features)")

PROJECTION_LAYERS_SQL = f"WITH master AS ({preprocess.master_sql(', geometry')})\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS projection, feature_id, iso_a3, co2_per_capita AS value, co2_per_capita IS NULL AS no_data, "
        f"{_map_vertices_sql('geometry', proj)} AS geometry FROM master"
        for name, proj in (("robinson", preprocess.robinson_sql), ("albers_equal_area", albers_sql),
                           ("lambert_conformal_conic", lambert_sql), ("winkel_tripel", winkel_sql)))


def _newton_theta_sql(lat: str, f: str, df: str, rhs: str) -> str:
    """θ solving f(θ) = rhs by 100 Newton steps from φ, ±π/2 at the poles (``th`` names θ in f and df)."""
    step = f"CASE WHEN {df} = 0 THEN th ELSE th - ({f} - {rhs}) / ({df}) END"
    return (f"(CASE WHEN {lat} >= 90 THEN pi() / 2 WHEN {lat} <= -90 THEN -pi() / 2 "
            f"ELSE list_reduce(range(0, 100), lambda th, i: {step}, radians({lat})) END)")


_MOLL_THETA = _newton_theta_sql("lat", "2 * th + sin(2 * th)", "2 + 2 * cos(2 * th)", "pi() * sin(radians(lat))")
_ECK_THETA = _newton_theta_sql("lat", "th + sin(th) * cos(th) + 2 * sin(th)", "1 + cos(2 * th) + 2 * cos(th)",
                               "(2 + pi() / 2) * sin(radians(lat))")

PROJECT_MOLLWEIDE_SQL = f"""WITH clean AS ({preprocess.CLEAN_STATIONS_SQL}),
solved AS (SELECT station_id, lon, {_MOLL_THETA} AS theta FROM clean)
SELECT station_id, 2 * sqrt(2) / pi() * 6378137.0 * {_lam_sql("lon", 0.0)} * cos(theta) AS x,
       sqrt(2) * 6378137.0 * sin(theta) AS y
FROM solved"""

PROJECT_ECKERT4_SQL = f"""WITH clean AS ({preprocess.CLEAN_STATIONS_SQL}),
solved AS (SELECT station_id, lon, {_ECK_THETA} AS theta FROM clean)
SELECT station_id, 2 * 6378137.0 * {_lam_sql("lon", 0.0)} * (1 + cos(theta)) / sqrt(pi() * (4 + pi())) AS x,
       2 * 6378137.0 * sqrt(pi() / (4 + pi())) * sin(theta) AS y
FROM solved"""


def _orient_sql(a: str, b: str, c: str) -> str:
    return f"(({b}.x - {a}.x) * ({c}.y - {a}.y) - ({b}.y - {a}.y) * ({c}.x - {a}.x))"


def _within_sql(a: str, b: str, p: str) -> str:
    return (f"({p}.x >= least({a}.x, {b}.x) AND {p}.x <= greatest({a}.x, {b}.x) "
            f"AND {p}.y >= least({a}.y, {b}.y) AND {p}.y <= greatest({a}.y, {b}.y))")


def _touch_sql(a: str, b: str, c: str, d: str) -> str:
    o1, o2, o3, o4 = _orient_sql(a, b, c), _orient_sql(a, b, d), _orient_sql(c, d, a), _orient_sql(c, d, b)
    proper = f"((({o1} > 0 AND {o2} < 0) OR ({o1} < 0 AND {o2} > 0)) AND (({o3} > 0 AND {o4} < 0) OR ({o3} < 0 AND {o4} > 0)))"
    return (f"({proper} OR ({o1} = 0 AND {_within_sql(a, b, c)}) OR ({o2} = 0 AND {_within_sql(a, b, d)}) "
            f"OR ({o3} = 0 AND {_within_sql(c, d, a)}) OR ({o4} = 0 AND {_within_sql(c, d, b)}))")


_SELF_TOUCH_SQL = ("len(list_filter(range(1, len(r)), lambda i: len(list_filter(range(1, len(r)), lambda j: "
                   "j > i + 1 AND NOT (i = 1 AND j = len(r) - 1) AND "
                   f"{_touch_sql('r[i]', 'r[i + 1]', 'r[j]', 'r[j + 1]')})) > 0)) > 0")

CLEAN_POLYGONS_SQL = f"""WITH zones AS (SELECT DISTINCT zone_id, geometry FROM zone_features WHERE geometry IS NOT NULL),
parts AS (SELECT zone_id, generate_subscripts(geometry, 1) AS pi, unnest(geometry) AS part FROM zones),
rings AS (SELECT zone_id, pi, generate_subscripts(part, 1) AS ri, unnest(part) AS ring FROM parts),
deduped AS (
    SELECT zone_id, pi, ri, len(ring) AS n0,
           list_filter(ring, lambda v, i: i = 1 OR v <> ring[i - 1]) AS d FROM rings
),
closed AS (
    SELECT zone_id, pi, ri, n0 - len(d) AS dropped, len(d) > 0 AND d[len(d)] <> d[1] AS closes,
           CASE WHEN len(d) > 0 AND d[len(d)] <> d[1] THEN list_append(d, d[1]) ELSE d END AS c
    FROM deduped
),
measured AS (
    SELECT *, len(c) >= 4 AS keep,
           list_sum(list_transform(range(1, len(c) + 1), lambda i:
               (c[i].x - c[1].x) * (c[i % len(c) + 1].y - c[1].y) - (c[i % len(c) + 1].x - c[1].x) * (c[i].y - c[1].y)))
               AS a2
    FROM closed
),
oriented AS (
    SELECT zone_id, pi, ri, keep, flip, CASE WHEN flip THEN list_reverse(c) ELSE c END AS r,
           dropped + CAST(closes AS INTEGER) + CAST(NOT keep AS INTEGER) + CAST(flip AS INTEGER) AS fixes
    FROM (SELECT *, keep AND CASE WHEN ri = 1 THEN a2 < 0 ELSE a2 > 0 END AS flip FROM measured)
),
flagged AS (SELECT *, keep AND {_SELF_TOUCH_SQL} AS touches FROM oriented),
part_rows AS (
    SELECT zone_id, pi, bool_or(ri = 1 AND keep) AS shell_kept, sum(fixes) AS fixes, bool_or(touches) AS touches,
           list(r ORDER BY ri) FILTER (WHERE keep) AS rings
    FROM flagged GROUP BY zone_id, pi
),
zone_rows AS (
    SELECT zone_id, list(rings ORDER BY pi) FILTER (WHERE shell_kept) AS geometry,
           bool_or(touches AND shell_kept) AS self_intersects, CAST(sum(fixes) AS BIGINT) AS n_fixes
    FROM part_rows GROUP BY zone_id
)
SELECT zone_id, geometry, coalesce(self_intersects, false) AS self_intersects, n_fixes
FROM zone_rows WHERE geometry IS NOT NULL AND len(geometry) > 0"""
