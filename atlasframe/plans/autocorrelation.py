"""Spatial autocorrelation of zone population: contiguity, weights, Moran's I and LISA clusters.

Zones with a missing population or geometry are dropped before neighbours
are found, as the analysis requires, which can leave islands; islands count
in n with a lag of 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasframe.operators import geometry as geo_ops
from atlasframe.operators import spatial
from atlasframe.plans import preprocess
from atlasframe.plans.workspace import output_dir, store
from atlasframe.session import written_once
from atlasframe.sources.tables import read_table


def analysed_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(zone_id, y, geometry)`` for zones with both a population and a geometry; copies of a zone stay."""
    return (read_table(spark, tables_dir, "zone_features")
            .filter(F.col("pop_est").isNotNull() & F.col("geometry").isNotNull())
            .select("zone_id", F.col("pop_est").alias("y"), "geometry"))


def queen_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered pairs of zones that share at least one vertex."""
    return spatial.queen_neighbors(analysed_zones(spark, tables_dir))


def row_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queen weights scaled so that each zone's neighbours share weight one."""
    return spatial.row_standardize(queen_neighbors(spark, tables_dir))


def _lagged(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    z = analysed_zones(spark, tables_dir)
    weights = spatial.row_standardize(spatial.queen_neighbors(z)).transform(written_once)
    lagged = spatial.spatial_lag(z.select("zone_id", "y").dropDuplicates(["zone_id"]), weights).transform(written_once)
    return lagged, weights


def spatial_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moran scatter data: centred value, neighbour mean and the fitted slope per zone."""
    return _lagged(spark, tables_dir)[0]


def global_moran(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global Moran's I of zone population with its normal-approximation test."""
    lagged, weights = _lagged(spark, tables_dir)
    return spatial.global_moran(lagged, weights)


def local_moran(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local Moran's I and scatter quadrant per zone."""
    return spatial.local_moran(_lagged(spark, tables_dir)[0])


def local_moran_pvalues(spark: SparkSession, tables_dir: str, permutations: int = spatial.PERMUTATIONS,
                        seed: int = spatial.SEED) -> DataFrame:
    """Pseudo p-values of local Moran's I from conditional permutations."""
    lagged, weights = _lagged(spark, tables_dir)
    p = spatial.local_moran_pvalues(lagged, weights, permutations=permutations, seed=seed)
    return p.join(lagged.select("zone_id", "is_island"), "zone_id")


def _clusters(lagged: DataFrame, weights: DataFrame) -> DataFrame:
    local = spatial.local_moran(lagged)
    p = spatial.local_moran_pvalues(lagged, weights)
    return local.join(p, "zone_id").select(
        "zone_id", "local_i", "quadrant", "p_sim",
        spatial.cluster_label(F.col("quadrant"), F.col("p_sim")).alias("cluster"), "is_island")


def lisa_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LISA cluster label per zone where its local statistic is significant."""
    lagged, weights = _lagged(spark, tables_dir)
    return _clusters(lagged, weights).select("zone_id", "quadrant", "p_sim", "cluster", "is_island")


def emissions_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Global Moran's I of per-capita emissions among neighbouring countries, for every year of the panel.

    A year's neighbours are only those with a value in that year.  Contiguity is
    found once and filtered by year, and all years are summed together.
    """
    countries = preprocess.world_countries(spark, tables_dir).select("feature_id", "iso_a3", "geometry")
    borders = spatial.queen_neighbors(countries, key="feature_id")
    codes = (preprocess.emissions(spark, tables_dir, year=None).where(F.col("co2_per_capita").isNotNull())
             .groupBy("iso_a3", "year").agg(F.avg("co2_per_capita").alias("value")))
    values = countries.select("feature_id", "iso_a3").join(codes, "iso_a3").select("year", "feature_id", "value")
    return spatial.yearly_moran(written_once(values), borders)


def moran_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole analysis: drop missing values, repair rings, weights, global and local statistics.

    Rings are repaired once, before contiguity (vertices never move, so shared
    vertices stay shared).  The weights, the per-zone statistics and the
    global row are stored; the per-zone table is returned.
    """
    root = out_dir or output_dir(spark)
    repaired = written_once(geo_ops.clean_polygons(analysed_zones(spark, tables_dir).dropDuplicates(["zone_id"]), key="zone_id"))
    weights = store(spark, spatial.row_standardize(spatial.queen_neighbors(repaired)), "moran_weights", root)
    lagged = store(spark, spatial.spatial_lag(repaired.select("zone_id", "y"), weights), "moran_lag", root)
    store(spark, spatial.global_moran(lagged, weights), "moran_global", root)
    per_zone = _clusters(lagged, weights).join(
        repaired.select("zone_id", "self_intersects", "n_fixes"), "zone_id")
    return store(spark, per_zone.join(lagged.select("zone_id", "z", "lag"), "zone_id"), "moran_zones", root)


# ---------------------------------------------------------------------------
# The same results stated as SQL (DuckDB dialect, raw tables registered as views by name).
# ---------------------------------------------------------------------------

_WEIGHTS_CTE = """
zones AS (
    SELECT DISTINCT zone_id, pop_est AS y, geometry FROM zone_features
    WHERE pop_est IS NOT NULL AND geometry IS NOT NULL
),
zone_vertices AS (
    SELECT DISTINCT zone_id, v.x AS x, v.y AS y
    FROM (SELECT zone_id, unnest(flatten(flatten(geometry))) AS v FROM zones)
),
neighbors AS (
    SELECT DISTINCT a.zone_id, b.zone_id AS neighbor_id
    FROM zone_vertices a JOIN zone_vertices b ON a.x = b.x AND a.y = b.y AND a.zone_id <> b.zone_id
),
weights AS (
    SELECT zone_id, neighbor_id, 1.0 / count(*) OVER (PARTITION BY zone_id) AS weight FROM neighbors
),
centred AS (SELECT zone_id, y - avg(y) OVER () AS z FROM zones),
lags AS (
    SELECT w.zone_id, sum(w.weight * c.z) AS lag FROM weights w JOIN centred c ON c.zone_id = w.neighbor_id
    GROUP BY w.zone_id
),
scatter AS (
    SELECT c.zone_id, c.z, coalesce(l.lag, 0.0) AS lag, l.lag IS NULL AS is_island
    FROM centred c LEFT JOIN lags l USING (zone_id)
)"""

QUEEN_NEIGHBORS_SQL = f"WITH {_WEIGHTS_CTE}\nSELECT zone_id, neighbor_id FROM neighbors"

ROW_STANDARDIZE_SQL = f"WITH {_WEIGHTS_CTE}\nSELECT zone_id, neighbor_id, weight FROM weights"

SPATIAL_LAG_SQL = f"""WITH {_WEIGHTS_CTE}
SELECT zone_id, z, lag, (SELECT regr_slope(lag, z) FROM scatter) AS slope, is_island FROM scatter"""

LOCAL_MORAN_SQL = f"""WITH {_WEIGHTS_CTE},
m AS (SELECT count(*) AS n, sum(z * z) AS zz FROM scatter)
SELECT zone_id, (n - 1) * z * lag / zz AS local_i,
       CAST(CASE WHEN z > 0 AND lag > 0 THEN 1 WHEN z <= 0 AND lag > 0 THEN 2
                 WHEN z <= 0 AND lag <= 0 THEN 3 ELSE 4 END AS INTEGER) AS quadrant,
       is_island
FROM scatter, m"""

GLOBAL_MORAN_SQL = f"""WITH {_WEIGHTS_CTE},
sums AS (SELECT count(*) AS n, sum(z * lag) AS zl, sum(z * z) AS zz FROM scatter),
s0 AS (SELECT sum(weight) AS s0 FROM weights),
s1 AS (
    SELECT sum(power(coalesce(a.weight, 0) + coalesce(b.weight, 0), 2)) / 2 AS s1
    FROM weights a FULL OUTER JOIN weights b ON a.zone_id = b.neighbor_id AND a.neighbor_id = b.zone_id
),
node_sums AS (
    SELECT node, sum(w) AS s FROM (
        SELECT zone_id AS node, weight AS w FROM weights UNION ALL SELECT neighbor_id AS node, weight AS w FROM weights)
    GROUP BY node
),
s2 AS (SELECT sum(s * s) AS s2 FROM node_sums),
stats AS (
    SELECT n, n / s0 * zl / zz AS moran_i, -1.0 / (n - 1) AS expected_i,
           (n * n * s1 - n * s2 + 3 * s0 * s0) / ((n * n - 1.0) * s0 * s0) - 1.0 / ((n - 1.0) * (n - 1.0)) AS variance
    FROM sums, s0, s1, s2
),
scored AS (SELECT *, (moran_i - expected_i) / sqrt(variance) AS z_score FROM stats)
SELECT CAST(n AS BIGINT) AS n, moran_i, expected_i, variance, z_score, p_value, p_value < 0.05 AS significant
FROM (SELECT *, -- erfc(|z|/√2) is the mean of exp(-z²/(2·sin²θ)) over θ from 0 to π/2
    (SELECT avg(exp(-z_score * z_score / 2 / power(sin((i + 0.5) * pi() / 20000), 2))) FROM range(10000) t(i))
    AS p_value FROM scored)"""
