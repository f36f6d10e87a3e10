"""Questions about places: which country holds a point, the nearest airport, and the climate of every zone."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlasframe.functions import geometry as G
from atlasframe.operators import classify as C
from atlasframe.operators import spatial, surface
from atlasframe.operators.connected import connected_parts
from atlasframe.operators.enrich import area_km2
from atlasframe.operators.quantiles import percentile_list
from atlasframe.plans import preprocess
from atlasframe.session import written_once
from atlasframe.sources.tables import read_table

#: Zones of a smaller area, such as bow ties whose halves cancel out, have no place.
LEAST_AREA_KM2 = 1e-6
EARTH_RADIUS_KM = 6371.0
#: Side in degrees of the cells in which points meet the countries near them.
CELL_DEGREES = 5.0
#: Zones, or airports near them, that meet in one step; those of busier cubes are dealt to several.
CUBE_LIST = 1000


def zone_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per zone id: ``zone_id, pop_est, area, cx, cy``; zones without area have a null centroid."""
    placed = (read_table(spark, tables_dir, "zone_features")
              .select("zone_id", "pop_est", area_km2(F.col("geometry")).alias("area"),
                      G.polygon_centroid(F.col("geometry")).alias("c"))
              .dropDuplicates(["zone_id"]))
    has_place = F.col("area") >= LEAST_AREA_KM2
    return placed.select("zone_id", "pop_est", "area", F.when(has_place, F.col("c.x")).alias("cx"),
                         F.when(has_place, F.col("c.y")).alias("cy"))


# ---------------------------------------------------------------------------
# Countries of points
# ---------------------------------------------------------------------------


def _cell(v: Column) -> Column:
    return F.floor(v / CELL_DEGREES).cast("int")


def locate_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country polygon that holds each clean airport and station, checked against the record's own country.

    Every part of a country is listed in the cells that its bounding box
    touches, so a point is only tested against the few parts near it.  On a
    shared border the smallest feature id wins.  The country table is small
    and does not grow, so it is broadcast.
    """
    airports = preprocess.airports(spark, tables_dir).select(
        F.lit("airport").alias("source"), F.col("airport_id").cast("string").alias("point_id"), "lon", "lat", "country")
    stations = preprocess.stations(spark, tables_dir).select(
        F.lit("station").alias("source"), F.col("station_id").alias("point_id"), "lon", "lat", "country")
    points = airports.unionByName(stations).withColumn("cx", _cell(F.col("lon"))).withColumn("cy", _cell(F.col("lat")))
    countries = preprocess.world_countries(spark, tables_dir).select("feature_id", "country_name", "geometry")
    shell = F.get(F.col("part"), 0)
    xs, ys = F.transform(shell, lambda v: v["x"]), F.transform(shell, lambda v: v["y"])
    parts = (countries.select("feature_id", "country_name", F.explode("geometry").alias("part"))
             .withColumn("cx", F.explode(F.sequence(_cell(F.array_min(xs)), _cell(F.array_max(xs)))))
             .withColumn("cy", F.explode(F.sequence(_cell(F.array_min(ys)), _cell(F.array_max(ys))))))
    near = F.broadcast(parts.groupBy("cx", "cy").agg(
        F.array_sort(F.collect_list(F.struct("feature_id", "country_name", "part"))).alias("near")))
    holders = F.filter("near", lambda c: G.polygon_contains(F.array(c["part"]), F.col("lon"), F.col("lat")))
    found = (points.join(near, ["cx", "cy"], "left").withColumn("found", F.get(holders, 0))
             .select("source", "point_id", F.col("found.feature_id").alias("feature_id"),
                     F.col("found.country_name").alias("located_country"), F.col("country").alias("named_country")))

    def plain(name: str) -> Column:
        return F.lower(F.regexp_replace(F.col(name), r"^\s+|\s+$", ""))

    return found.withColumn("agrees", plain("located_country") == plain("named_country"))


# ---------------------------------------------------------------------------
# Nearest airports
# ---------------------------------------------------------------------------


def _on_sphere(df: DataFrame, lon: str, lat: str) -> DataFrame:
    """Add ``x, y, z`` of the point on the unit sphere."""
    lam, phi = F.radians(lon), F.radians(lat)
    return (df.withColumn("x", F.cos(phi) * F.cos(lam)).withColumn("y", F.cos(phi) * F.sin(lam))
            .withColumn("z", F.sin(phi)))


def _in_cells(df: DataFrame, side: float, around: bool = False) -> DataFrame:
    """Add the cube of edge ``side`` that holds each point, or all 27 cubes around it."""
    own = [F.floor(F.col(axis) / side).cast("int") for axis in "xyz"]
    if not around:
        return df.withColumns(dict(zip(("i", "j", "k"), own, strict=True)))
    for name, cell in zip(("i", "j", "k"), own, strict=True):
        df = df.withColumn(name, F.explode(F.sequence(cell - 1, cell + 1)))
    return df


def _listed(placed: DataFrame, name: str) -> DataFrame:
    """``i, j, k`` and the points ``x, y, z, name`` of every cube, in lists of some ``CUBE_LIST`` at most."""
    cube = ["i", "j", "k"]
    lists = placed.groupBy(*cube).agg(F.ceil(F.count("*") / CUBE_LIST).alias("lists"))
    dealt = placed.join(lists, cube).withColumn("list", F.pmod(F.xxhash64(name), "lists"))
    return written_once(dealt.groupBy(*cube, "list").agg(F.sort_array(F.collect_list(F.struct(name, "x", "y", "z"))).alias(f"{name}s")).drop("list"))


@F.pandas_udf(T.StructType([T.StructField("port", T.ArrayType(T.IntegerType())), T.StructField("apart", T.ArrayType(T.DoubleType()))]))
def _nearest(x: pd.Series, y: pd.Series, z: pd.Series, px: pd.Series, py: pd.Series, pz: pd.Series) -> pd.DataFrame:
    """Place in the second list of the point nearest to each one of the first, the first of equally near ones, and its distance."""
    ports, aparts = [], []
    for own, other in zip(zip(x, y, z), zip(px, py, pz)):
        apart = np.sqrt(sum((a[:, None] - b) ** 2 for a, b in zip(own, other)))
        port = np.round(apart, 12).argmin(axis=1)
        ports.append(port.astype(np.int32))
        aparts.append(apart[np.arange(len(port)), port])
    return pd.DataFrame({"port": ports, "apart": aparts})


def service_access(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airport nearest to every zone's centroid, and how far it is along the sphere.

    Points on the unit sphere are dealt into cubes.  Airports are listed in their own
    cube and the 26 around it, so a zone finds everything within one edge length in the
    list of its cube; a zone that finds none so near looks again in cubes of twice the size.
    The first size suits the number of airports, so most zones are done at once and
    no zone is compared with all airports.  Zones without a place, and all zones if
    there is no airport, get nulls.
    """
    clean = preprocess.airports(spark, tables_dir).where("lat between -90 and 90 and lon between -180 and 180")
    # of airports at one place only the first can be an answer
    airports = written_once(_on_sphere(clean.groupBy("lat", "lon").agg(F.min(F.struct("airport_id", "iata")).alias("airport")),
                                       "lon", "lat").select("x", "y", "z", "airport"))
    zones = written_once(_on_sphere(zone_places(spark, tables_dir), "cx", "cy").select("zone_id", "x", "y", "z"))
    n = airports.count()
    left, answers = zones.where("x is not null"), []
    side = min(2.0, 2 * math.sqrt(4 * math.pi / max(n, 1)))
    while n and not left.isEmpty():
        lists = _listed(_in_cells(left, side), "zone_id").join(_listed(_in_cells(airports, side, around=True), "airport"), ["i", "j", "k"])
        found = lists.withColumn("found", _nearest(*(F.col(f"{points}.{a}") for points in ("zone_ids", "airports") for a in "xyz")))
        best = F.zip_with("found.port", "found.apart", lambda port, apart: F.struct(
            F.round(apart, 12).alias("near"), F.get("airports", port)["airport"].alias("airport"), apart.alias("apart")))
        met = found.select(F.explode(F.arrays_zip(F.col("zone_ids.zone_id").alias("zone_id"), best.alias("best"))).alias("m")).select("m.*")
        if side < 2.0:  # farther airports may have nearer ones outside the cubes
            met = met.where(F.col("best.apart") <= side)
        nearest = written_once(met.groupBy("zone_id").agg(F.min("best").alias("best")))
        answers.append(nearest)
        left = written_once(left.join(nearest.select("zone_id"), "zone_id", "left_anti"))
        side = min(2.0, side * 2)
    found = answers[0] if answers else zones.select("zone_id", F.lit(None).cast(
        "struct<near: double, airport: struct<airport_id: bigint, iata: string>, apart: double>").alias("best")).limit(0)
    for more in answers[1:]:
        found = found.unionByName(more)
    half = F.col("best.apart") / 2
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.when(half > 1, 1.0).otherwise(half))
    return zones.select("zone_id").join(found, "zone_id", "left").select(
        "zone_id", F.col("best.airport.airport_id").alias("airport_id"), F.col("best.airport.iata").alias("iata"),
        distance.alias("distance_km"))


def underserved_regions(spark: SparkSession, tables_dir: str, share: float = 0.9) -> DataFrame:
    """Connected areas of the zones that are farthest from any airport, with their people.

    A zone is underserved if its distance is above the percentile ``share`` of all
    distances; underserved zones that meet at a vertex are one region, named after
    its smallest zone.
    """
    access = written_once(service_access(spark, tables_dir).where("distance_km is not null").select("zone_id", "distance_km"))
    far = percentile_list(access, "distance_km", [share])[0]
    people = F.when(F.col("pop_est") > 0, F.col("pop_est").cast("double")).otherwise(F.lit(0.0))
    zones = read_table(spark, tables_dir, "zone_features").dropDuplicates(["zone_id"]).select("zone_id", people.alias("people"), "geometry")
    remote = written_once(zones.join(access.where(F.col("distance_km") > F.lit(far).cast("double")), "zone_id"))
    parts = connected_parts(spatial.queen_neighbors(remote), "zone_id", "neighbor_id").withColumnRenamed("node", "zone_id")
    return (remote.join(parts, "zone_id", "left").groupBy(F.coalesce("part", "zone_id").alias("region_id"))
            .agg(F.count("*").alias("n_zones"), F.sum("people").alias("population"), F.max("distance_km").alias("max_km")))


# ---------------------------------------------------------------------------
# Climate risk of zones
# ---------------------------------------------------------------------------


def sample_grid(points: DataFrame, grid: DataFrame, res: int, x: str = "cx", y: str = "cy",
                out: str = "temp") -> DataFrame:
    """Add the grid's value at each point, bilinear between the four nodes around it.

    The grid has a fixed size set by its resolution, and is broadcast.
    """
    step_x, step_y = 360.0 / (2 * res - 1), 180.0 / (res - 1)
    corners = F.array(*(F.struct((F.col("ix") - dx).alias("ix"), (F.col("iy") - dy).alias("iy"),
                                 F.lit(2 * dy + dx).alias("corner"), "value") for dy in (0, 1) for dx in (0, 1)))
    cells = (grid.select(F.explode(corners).alias("c")).select("c.*").groupBy("ix", "iy")
             .pivot("corner", [0, 1, 2, 3]).agg(F.first("value")))
    at_x, at_y = (F.col(x) + 180.0) / step_x, (F.col(y) + 90.0) / step_y
    placed = (points.withColumn("ix", F.greatest(F.lit(0), F.least(F.floor(at_x), F.lit(2 * res - 2))).cast("int"))
              .withColumn("iy", F.greatest(F.lit(0), F.least(F.floor(at_y), F.lit(res - 2))).cast("int")))
    right, up = at_x - F.col("ix"), at_y - F.col("iy")
    low = F.col("`0`") + (F.col("`1`") - F.col("`0`")) * right
    high = F.col("`2`") + (F.col("`3`") - F.col("`2`")) * right
    return placed.join(F.broadcast(cells), ["ix", "iy"], "left").select(*points.columns, (low + (high - low) * up).alias(out))


def district_climate_risk(spark: SparkSession, tables_dir: str, res: int = surface.DEFAULT_RESOLUTION) -> DataFrame:
    """Temperature crossed with population density in 3 × 3 classes, for every zone that has an area.

    Temperature is the inverse-distance surface of all stations at the zone's
    centroid.  Both measures are split into terciles over all zones.
    """
    grid = surface.idw_interpolate(preprocess.stations(spark, tables_dir), res, 2.0)
    zones = zone_places(spark, tables_dir).where(F.col("cx").isNotNull())
    people = F.when(F.col("pop_est") > 0, F.col("pop_est")).otherwise(F.lit(0.0))
    rows = written_once(sample_grid(zones, grid, res).select("zone_id", "temp", (people / F.col("area")).alias("density")))
    temp_class = C.class_of(F.col("temp"), C.breaks_quantiles(rows, "temp", 3)).cast("int")
    pop_class = C.class_of(F.col("density"), C.breaks_quantiles(rows, "density", 3)).cast("int")
    return (rows.withColumn("temp_class", temp_class).withColumn("pop_class", pop_class)
            .withColumn("risk_class", F.col("pop_class") + 3 * F.col("temp_class")))
