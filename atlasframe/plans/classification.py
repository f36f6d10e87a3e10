"""Classification and scaling jobs over zone measures.

Values are the zones' population, one row per zone id, with missing and
non-positive values left out of the breaks.  Every scheme reduces the values
to a handful of breaks in distributed jobs and applies them to each row as
literals, so classifying a row is a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atlasframe.operators import classify as C
from atlasframe.operators import scale
from atlasframe.operators.enrich import area_km2
from atlasframe.plans import preprocess
from atlasframe.plans.workspace import output_dir
from atlasframe.session import written_once
from atlasframe.sources.files import write_report_csv
from atlasframe.sources.tables import read_table

DEFAULT_K = 5
#: Schemes compared in the classification report.
COMPARED_SCHEMES = ("quantiles", "equal_interval", "natural_breaks", "jenks_caspall")


def zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per zone id (exact copies of a zone collapse)."""
    return read_table(spark, tables_dir, "zone_features").dropDuplicates(["zone_id"])


def positive_values(spark: SparkSession, tables_dir: str, column: str = "pop_est") -> DataFrame:
    """``(zone_id, v)`` for zones whose value is present and above 0."""
    return (zones(spark, tables_dir).select("zone_id", F.col(column).alias("v"))
            .filter(F.col("v").isNotNull() & (F.col("v") > 0)))


def _breaks_table(spark: SparkSession, tables_dir: str, scheme: str, k: int) -> DataFrame:
    values = positive_values(spark, tables_dir).transform(written_once)
    breaks = C.breaks_for(values, "v", scheme, k)
    return C.class_table(values, "v", breaks)


def breaks_quantiles(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Equal-count class upper bounds of zone population with the count per class."""
    return _breaks_table(spark, tables_dir, "quantiles", k)


def breaks_equal_interval(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Equal-width class upper bounds of zone population with the count per class."""
    return _breaks_table(spark, tables_dir, "equal_interval", k)


def breaks_natural(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Natural-breaks (one-dimensional k-means) classes of zone population."""
    return _breaks_table(spark, tables_dir, "natural_breaks", k)


def breaks_jenks_caspall(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Jenks-Caspall classes of zone population: values move to the nearest class median."""
    return _breaks_table(spark, tables_dir, "jenks_caspall", k)


def breaks_fisher_jenks(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Least-squares optimal (Fisher-Jenks) classes of zone population."""
    return _breaks_table(spark, tables_dir, "fisher_jenks", k)


def breaks_maximum(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Maximum-breaks classes of zone population: cuts in the widest gaps."""
    return _breaks_table(spark, tables_dir, "maximum_breaks", k)


def approx_quantile_breaks(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                           rel_error: float = 0.001) -> DataFrame:
    """Quantile breaks from Spark's Greenwald–Khanna sketch, the last one the exact maximum.

    Each task summarises its values in a sketch of bounded size and the
    sketches merge, so the cost is one pass with no sort.  Counts per class
    are exact for the returned bounds.
    """
    values = positive_values(spark, tables_dir).transform(written_once)
    probs = [i / k for i in range(1, k)]
    approx = values.approxQuantile("v", probs, rel_error) if probs else []
    hi = values.agg(F.max("v")).first()[0]
    if hi is None:
        return C.class_table(values, "v", [])
    return C.class_table(values, "v", C._merge(sorted(approx) + [float(hi)]))


def classify_rows(spark: SparkSession, tables_dir: str, scheme: str = "quantiles", k: int = DEFAULT_K) -> DataFrame:
    """Every zone with its class under ``scheme``; missing (null or ≤ 0) values get 'No data'."""
    if scheme not in C.SCHEMES:
        raise ValueError(f"unknown classification scheme {scheme!r}; known: {C.SCHEMES}")
    z = zones(spark, tables_dir).select(
        "zone_id", F.when(F.col("pop_est") > 0, F.col("pop_est")).alias("value")).transform(written_once)
    breaks = C.breaks_for(z.filter(F.col("value").isNotNull()), "value", scheme, k)
    cls = C.class_of(F.col("value"), breaks)
    return z.select("zone_id", "value", cls.alias("class_id"), C.label_of(cls).alias("label"))


def _round(x: float | None, digits: int) -> float | None:
    return None if x is None else round(x, digits)


def compare_classifications(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                            out_dir: str | None = None) -> DataFrame:
    """Breaks, ADCM, ADCM gain over maximum breaks, and GVF per scheme, also written as CSV."""
    values = positive_values(spark, tables_dir).select("v").transform(written_once)
    quantiles = C.breaks_quantiles(values, "v", k)
    breaks = {"quantiles": quantiles, "equal_interval": C.breaks_equal_interval(values, "v", k),
              "natural_breaks": C.breaks_natural(values, "v", k, start=quantiles),
              "jenks_caspall": C.breaks_jenks_caspall(values, "v", k, start=quantiles)}
    breaks["maximum_breaks"] = C.breaks_maximum(values, "v", k)
    fits = C.class_fits(values, "v", breaks)
    baseline = fits["maximum_breaks"]["adcm"]
    rows = []
    for scheme in COMPARED_SCHEMES:
        fit = fits[scheme]
        gain = None if scheme == "equal_interval" or not baseline else 1 - fit["adcm"] / baseline
        gvf = 1 - fit["sse"] / fit["sst"] if fit["sst"] else None
        rows.append((scheme, k, ", ".join(f"{b:.2f}" for b in breaks[scheme]), _round(fit["adcm"], 3),
                     _round(gain, 3), _round(gvf, 3)))
    report = spark.createDataFrame(
        rows, "scheme string, k int, breaks string, adcm double, adcm_gain double, gvf double")
    write_report_csv(report, f"{out_dir or output_dir(spark)}/classification_comparison")
    return report


def bivariate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tercile classes of population and GDP (missing or negative → 0) and their 3 × 3 combination."""
    z = zones(spark, tables_dir).select(
        "zone_id", scale.floor_missing(F.col("pop_est")).alias("a"),
        scale.floor_missing(F.col("gdp_md")).alias("b")).transform(written_once)
    ca = C.class_of(F.col("a"), C.breaks_quantiles(z, "a", 3)).cast("int")
    cb = C.class_of(F.col("b"), C.breaks_quantiles(z, "b", 3)).cast("int")
    return z.select("zone_id", ca.alias("class_a"), cb.alias("class_b"), (ca + 3 * cb).alias("combined"))


def minmax_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone population rescaled to 0…1 by its minimum and maximum."""
    z = zones(spark, tables_dir).select("zone_id", "pop_est")
    return scale.minmax_normalize(z, "pop_est").select("zone_id", "t")


def capped_color_scale(spark: SparkSession, tables_dir: str, fraction: float = 0.95) -> DataFrame:
    """Zone density on a ramp from 0 to its 95th percentile, saturating above."""
    z = zones(spark, tables_dir).select("zone_id", "pop_est", area_km2(F.col("geometry")).alias("area"))
    density = F.when((F.col("pop_est") >= 0) & (F.col("area") != 0), F.col("pop_est") / F.col("area"))
    dens = z.select("zone_id", density.alias("density")).transform(written_once)
    return scale.capped_ramp(dens, "density", fraction)


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population null → 0 and floored at 0; GDP null → mean of the present GDP values."""
    z = zones(spark, tables_dir).select("zone_id", "pop_est", "gdp_md")
    mean = z.agg(F.avg("gdp_md").alias("_m"))
    return z.crossJoin(F.broadcast(mean)).select(
        "zone_id", scale.floor_missing(F.col("pop_est")).alias("pop_filled"),
        F.coalesce(F.col("gdp_md"), F.col("_m")).alias("gdp_filled"))



# ---------------------------------------------------------------------------
# The same results stated as SQL (DuckDB dialect, raw tables registered as views by name).
# ---------------------------------------------------------------------------

#: Positive zone populations, one value per distinct zone.
_ZONE_VALUES_CTE = """
zone_values AS (
    SELECT pop_est AS v FROM (SELECT DISTINCT zone_id, pop_est FROM zone_features) WHERE pop_est > 0
)"""


def _classes_sql(breaks_cte: str) -> str:
    """Count per right-closed class from a CTE ``breaks(b)`` of ascending distinct upper bounds."""
    return f"""WITH {_ZONE_VALUES_CTE},
{breaks_cte},
ordered AS (SELECT CAST(row_number() OVER (ORDER BY b) - 1 AS INTEGER) AS class_id, b FROM (SELECT DISTINCT b FROM breaks)),
bounds AS (SELECT class_id, b, lag(b) OVER (ORDER BY class_id) AS prev FROM ordered)
SELECT class_id, b AS upper_bound,
       CAST((SELECT count(*) FROM zone_values WHERE v <= b AND (prev IS NULL OR v > prev)) AS BIGINT) AS count
FROM bounds ORDER BY class_id"""


BREAKS_QUANTILES_SQL = _classes_sql("""breaks AS (
    SELECT unnest(quantile_cont(v, [0.2, 0.4, 0.6, 0.8, 1.0])) AS b FROM zone_values
)""")

BREAKS_EQUAL_INTERVAL_SQL = f"""WITH {_ZONE_VALUES_CTE},
mm AS (SELECT min(v) AS lo, max(v) AS hi FROM zone_values),
breaks AS (
    SELECT CAST(i AS INTEGER) - 1 AS class_id,
           CASE WHEN i = 5 THEN hi ELSE lo + i * (hi - lo) / 5 END AS upper_bound
    FROM mm, range(1, 6) t(i)
)
SELECT class_id, upper_bound,
       CAST((SELECT count(*) FROM zone_values
             WHERE (class_id = 0 AND v <= upper_bound)
                OR (class_id > 0 AND v <= upper_bound AND v > (SELECT lo + class_id * (hi - lo) / 5 FROM mm)))
            AS BIGINT) AS count
FROM breaks ORDER BY class_id"""

BREAKS_MAXIMUM_SQL = _classes_sql("""gaps AS (
    SELECT v, lead(v) OVER (ORDER BY v) AS nv FROM (SELECT DISTINCT v FROM zone_values)
),
breaks AS (
    SELECT b FROM (SELECT (v + nv) / 2 AS b FROM gaps WHERE nv IS NOT NULL ORDER BY nv - v DESC, v LIMIT 4)
    UNION ALL SELECT max(v) FROM zone_values
)""")

CLASSIFY_ROWS_SQL = """
WITH zones AS (SELECT DISTINCT zone_id, pop_est FROM zone_features),
valued AS (SELECT zone_id, CASE WHEN pop_est > 0 THEN pop_est END AS value FROM zones),
breaks AS (
    SELECT list_distinct(quantile_cont(value, [0.2, 0.4, 0.6, 0.8, 1.0])) AS bs FROM valued WHERE value IS NOT NULL
),
classed AS (
    SELECT zone_id, value,
           CASE WHEN value IS NOT NULL THEN CAST(len(list_filter(bs, lambda b: b < value)) AS INTEGER) END AS class_id
    FROM valued, breaks
)
SELECT zone_id, value, class_id,
       CASE WHEN class_id IS NULL THEN 'No data' ELSE 'Class ' || CAST(class_id + 1 AS VARCHAR) END AS label
FROM classed"""

MINMAX_NORMALIZE_SQL = """
WITH zones AS (SELECT DISTINCT zone_id, pop_est FROM zone_features),
mm AS (SELECT min(pop_est) AS lo, max(pop_est) AS hi FROM zones)
SELECT zone_id, (pop_est - lo) / (hi - lo + 1e-9) AS t FROM zones, mm"""

FILL_MISSING_SQL = """
WITH zones AS (SELECT DISTINCT zone_id, pop_est, gdp_md FROM zone_features),
m AS (SELECT avg(gdp_md) AS mean_gdp FROM zones)
SELECT zone_id, greatest(coalesce(pop_est, 0), 0) AS pop_filled, coalesce(gdp_md, mean_gdp) AS gdp_filled
FROM zones, m"""

BIVARIATE_CLASSES_SQL = """
WITH zones AS (
    SELECT zone_id, greatest(coalesce(pop_est, 0), 0) AS a, greatest(coalesce(gdp_md, 0), 0) AS b
    FROM (SELECT DISTINCT zone_id, pop_est, gdp_md FROM zone_features)
),
breaks AS (
    SELECT list_distinct(quantile_cont(a, [1 / 3, 2 / 3, 1.0])) AS ba,
           list_distinct(quantile_cont(b, [1 / 3, 2 / 3, 1.0])) AS bb FROM zones
),
classed AS (
    SELECT zone_id, CAST(len(list_filter(ba, lambda x: x < a)) AS INTEGER) AS class_a,
           CAST(len(list_filter(bb, lambda x: x < b)) AS INTEGER) AS class_b
    FROM zones, breaks
)
SELECT zone_id, class_a, class_b, class_a + 3 * class_b AS combined FROM classed"""

CAPPED_COLOR_SCALE_SQL = f"""WITH {preprocess.ZONE_VERTICES_CTE},
{preprocess.ring_terms_sql(preprocess.EASE_X_SQL, preprocess.EASE_Y_SQL)},
areas AS (
    SELECT zone_id, sum(abs(a2) / 2 * CASE WHEN ri = 1 THEN 1 ELSE -1 END) / 1e6 AS area FROM ring_terms GROUP BY zone_id
),
dens AS (
    SELECT z.zone_id,
           CASE WHEN z.pop_est >= 0 AND a.area <> 0 THEN z.pop_est / a.area END AS density
    FROM (SELECT DISTINCT zone_id, pop_est, geometry FROM zone_features) z LEFT JOIN areas a USING (zone_id)
),
cap AS (SELECT quantile_cont(density, 0.95) AS cap FROM dens WHERE density IS NOT NULL)
SELECT zone_id, density,
       CASE WHEN density IS NULL THEN NULL WHEN cap = 0 THEN 0.0 ELSE least(greatest(density / cap, 0.0), 1.0) END AS ramp
FROM dens, cap"""

#: Jenks-Caspall in SQL: the sorted values as one list, class ids as a parallel list, one recursion step per
#: round (class medians from contiguous index ranges, then every value to its nearest median) until the
#: class sizes stop changing.
BREAKS_JENKS_CASPALL_SQL = f"""WITH RECURSIVE {_ZONE_VALUES_CTE},
sorted AS (SELECT list(v ORDER BY v) AS vs, list_distinct(quantile_cont(v, [0.2, 0.4, 0.6, 0.8, 1.0])) AS bs
           FROM zone_values),
rounds(it, cls, sizes, prev) AS (
    SELECT 0, cl, list_transform(list_sort(list_distinct(cl)), lambda c: len(list_filter(cl, lambda x: x = c))),
           CAST(NULL AS BIGINT[])
    FROM (SELECT list_transform(vs, lambda v: len(list_filter(bs, lambda b: b < v))) AS cl FROM sorted)
    UNION ALL
    SELECT it + 1, ncl, list_transform(list_sort(list_distinct(ncl)), lambda c: len(list_filter(ncl, lambda x: x = c))),
           sizes
    FROM (
        SELECT it, sizes, list_transform(vs, lambda v: len(list_filter(range(2, len(meds) + 1),
                   lambda j: abs(v - meds[j]) < abs(v - meds[j - 1])))) AS ncl
        FROM (
            SELECT it, sizes, vs, list_transform(list_sort(list_distinct(cls)), lambda c:
                       (vs[list_position(cls, c) + (len(list_filter(cls, lambda x: x = c)) - 1) // 2]
                        + vs[list_position(cls, c) + len(list_filter(cls, lambda x: x = c)) // 2]) / 2) AS meds
            FROM rounds, sorted
            WHERE (prev IS NULL OR sizes <> prev) AND it < 1000
        )
    )
),
final AS (SELECT cls FROM rounds ORDER BY it DESC LIMIT 1),
pairs AS (SELECT unnest(vs) AS v, unnest(cls) AS c FROM sorted, final)
SELECT CAST(row_number() OVER (ORDER BY c) - 1 AS INTEGER) AS class_id, max(v) AS upper_bound,
       CAST(count(*) AS BIGINT) AS count
FROM pairs GROUP BY c ORDER BY c"""


def _fisher_jenks_sql(k: int) -> str:
    """Least-squares classes by the suffix dynamic programme over distinct values, one CTE per number of
    classes, then a walk from the smallest value taking the earliest end that stays optimal (within rounding)."""
    layers = ["best1 AS (SELECT s, cost AS b FROM spans, size WHERE e = m)"]
    for j in range(2, k + 1):
        layers.append(f"""best{j} AS (
    SELECT p.s, min(p.cost + nb.b) AS b FROM spans p JOIN best{j - 1} nb ON nb.s = p.e + 1 GROUP BY p.s
)""")
    best_union = "\n    UNION ALL ".join(f"SELECT {j} AS j, s, b FROM best{j}" for j in range(1, k + 1))
    return f"""WITH RECURSIVE {_ZONE_VALUES_CTE},
distinct_values AS (SELECT v, CAST(count(*) AS DOUBLE) AS c FROM zone_values GROUP BY v),
centred AS (
    SELECT CAST(row_number() OVER (ORDER BY v) AS BIGINT) AS i, v, c,
           v - (SELECT sum(v * c) / sum(c) FROM distinct_values) AS x
    FROM distinct_values
),
prefix AS (
    SELECT i, v, c, sum(c) OVER w AS cw, sum(c * x) OVER w AS cs, sum(c * x * x) OVER w AS cq FROM centred
    WINDOW w AS (ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    UNION ALL SELECT CAST(0 AS BIGINT), NULL, 0.0, 0.0, 0.0, 0.0
),
size AS (
    SELECT max(i) AS m, least({k}, max(i)) AS kk, greatest(max_by(cq, i), 1.0) * 1e-12 AS tol FROM prefix
),
spans AS (
    SELECT a.i + 1 AS s, b.i AS e,
           greatest((b.cq - a.cq) - (b.cs - a.cs) * (b.cs - a.cs) / (b.cw - a.cw), 0.0) AS cost
    FROM prefix a JOIN prefix b ON b.i > a.i
),
{",".join(layers)},
best AS ({best_union}),
walk(j, s, e) AS (
    SELECT 0, CAST(1 AS BIGINT), CAST(0 AS BIGINT)
    UNION ALL
    SELECT w.j + 1, w.e + 1,
           CASE WHEN kk - w.j = 1 THEN m ELSE (
               SELECT min(p.e) FROM spans p JOIN best nb ON nb.j = kk - w.j - 1 AND nb.s = p.e + 1
               WHERE p.s = w.e + 1
                 AND p.cost + nb.b <= (SELECT b FROM best WHERE best.j = kk - w.j AND best.s = w.e + 1) + tol) END
    FROM walk w, size WHERE w.j < kk
),
classes AS (SELECT j - 1 AS class_id, s, e FROM walk WHERE j > 0)
SELECT CAST(class_id AS INTEGER) AS class_id, (SELECT v FROM prefix WHERE prefix.i = e) AS upper_bound,
       CAST((SELECT sum(c) FROM prefix WHERE prefix.i BETWEEN s AND e) AS BIGINT) AS count
FROM classes ORDER BY class_id"""


BREAKS_FISHER_JENKS_SQL = _fisher_jenks_sql(DEFAULT_K)
