"""Map-ready layers and descriptive reports built on the master table and the clean tables.

Each drawing of a thematic map becomes the table it would draw: projected
geometry or positions, classes, sizes and colour-ramp positions.  Whole-
column statistics (breaks, percentiles, min and max) are computed by
distributed aggregations and applied to the rows as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from atlasframe.functions import geometry as G
from atlasframe.functions.projections import projector
from atlasframe.operators import classify as C
from atlasframe.operators import clean, flows, scale
from atlasframe.operators.quantiles import exact_percentiles, percentile_list
from atlasframe.plans import preprocess
from atlasframe.plans.workspace import new_version, output_dir, store
from atlasframe.session import written_once
from atlasframe.sources.files import feature_json, read_geojson
from atlasframe.sources.tables import read_table

#: Years of the animation frames.
FRAME_YEARS = list(range(1990, 2021, 5))
#: The six measures offered by the dashboard.
DASHBOARD_METRICS = ("co2_per_capita", "co2_total", "total_ghg", "gdp_per_capita", "pop_density",
                     "energy_per_capita")
#: Numeric columns of the emissions panel checked for coverage.
PANEL_MEASURES = ("co2", "co2_per_capita", "methane", "nitrous_oxide", "total_ghg", "population", "gdp",
                  "energy_per_capita", "share_global_co2", "cumulative_co2")
#: Fixed temperature range of the station colour ramp, °C.
TEMP_RAMP = (-15.0, 35.0)
#: Income at which the burden index reaches 0, USD per person.
BURDEN_INCOME_CAP = 50_000.0


def choropleth_layer(spark: SparkSession, tables_dir: str, scheme: str = "quantiles", k: int = 5) -> DataFrame:
    """Master countries in Robinson with the class of their per-capita emissions."""
    if scheme not in C.SCHEMES:
        raise ValueError(f"unknown classification scheme {scheme!r}; known: {C.SCHEMES}")
    master = preprocess.master(spark, tables_dir).select(
        "feature_id", "iso_a3", F.col("co2_per_capita").alias("value"), "geometry").transform(written_once)
    breaks = C.breaks_for(master.filter(F.col("value").isNotNull()), "value", scheme, k)
    return master.select("feature_id", "iso_a3", "value", C.class_of(F.col("value"), breaks).alias("class_id"),
                         F.col("value").isNull().alias("no_data"),
                         G.project_geometry(F.col("geometry"), "robinson").alias("geometry"))


def classify_by_year(spark: SparkSession, tables_dir: str, scheme: str = "quantiles", k: int = 5) -> DataFrame:
    """Per-capita emissions of every country and year, in classes of their own for each year.

    Rows are those of the yearly snapshots; revisions of a country's figure stay.
    """
    rows = written_once(preprocess.emissions(spark, tables_dir, year=None).select("year", "iso_a3", "country", "co2_per_capita"))
    classed = C.grouped_classes(rows, "co2_per_capita", ["year"], scheme, k)
    return classed.select("year", "iso_a3", "country", "co2_per_capita", F.col("class_id").cast("int"), "upper_bound",
                          C.label_of(F.col("class_id")).alias("label"))


def measure_choropleths(spark: SparkSession, tables_dir: str, measures: Sequence[str] = DASHBOARD_METRICS,
                        scheme: str = "quantiles", k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Classes of any numeric country measures, each under its own breaks.

    Stores a layer ``choropleth_<measure>`` with Robinson geometry for each
    measure, and returns the classes of all of them without geometry.
    """
    master = preprocess.master_measures(spark, tables_dir, geometry=True)
    numeric = {f.name for f in master.schema.fields if isinstance(f.dataType, NumericType)}
    if unknown := [name for name in measures if name not in numeric]:
        raise ValueError(f"no numeric measure {unknown}; known: {sorted(numeric)}")
    keys = ["feature_id", "iso_a3", "country_name"]
    rows = written_once(master.select(*keys, *dict.fromkeys(measures),
                                      G.project_geometry(F.col("geometry"), "robinson").alias("_geometry")))
    long = rows.select(*keys, F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                                                  for m in measures))).alias("m")).select(*keys, "m.*")
    breaks = {r["metric"]: r["breaks"] for r in C.grouped_breaks(long, "value", ["metric"], scheme, k).collect()}
    layers = []
    for measure in measures:
        bounds, value = breaks.get(measure, []), F.col(measure).cast("double")
        classed = (rows.select(*keys, F.lit(measure).alias("metric"), value.alias("value"),
                               C.class_of(value, bounds).cast("int").alias("class_id"), F.col("_geometry").alias("geometry"))
                   .withColumn("upper_bound", F.get(F.array(*map(F.lit, bounds)).cast("array<double>"), F.col("class_id")))
                   .withColumn("label", C.label_of(F.col("class_id"))))
        layers.append(store(spark, classed, f"choropleth_{measure}", out_dir))
    return reduce(DataFrame.unionByName, layers).select(*keys, "metric", "value", "class_id", "upper_bound", "label")


def burden_layer(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Quintiles of ``100·(1 − min(gdp per person, 50 000)/50 000)``; a missing income stays missing."""
    g = F.col("gdp_per_capita")
    capped = F.when(g > BURDEN_INCOME_CAP, F.lit(BURDEN_INCOME_CAP)).otherwise(g)
    index = (1 - capped / BURDEN_INCOME_CAP) * 100
    rows = preprocess.master(spark, tables_dir).select("feature_id", "iso_a3", index.alias("burden_index")).transform(written_once)
    breaks = C.breaks_quantiles(rows.filter(F.col("burden_index").isNotNull()), "burden_index", k)
    cls = C.class_of(F.col("burden_index"), breaks)
    return rows.select("feature_id", "iso_a3", "burden_index", cls.alias("class_id"), C.label_of(cls).alias("label"))


def metric_layer(spark: SparkSession, tables_dir: str, metrics: Sequence[str] = DASHBOARD_METRICS) -> DataFrame:
    """One row per master row and measure, flagged when the value is missing."""
    master = preprocess.master_measures(spark, tables_dir).select("feature_id", "iso_a3", "country_name", *metrics)
    long = master.unpivot(["feature_id", "iso_a3", "country_name"], list(metrics), "metric", "value")
    return long.withColumn("has_data", F.col("value").isNotNull())


def geojson_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the master layer as one GeoJSON Feature per line into a text folder and read it back."""
    path = new_version(spark, "master_world_geojson", out_dir)
    lines = preprocess.master(spark, tables_dir).select(
        feature_json(["feature_id", "iso_a3", "country_name", "co2_per_capita"]).alias("feature"))
    lines.write.text(path)
    return spark.read.text(path).withColumnRenamed("value", "feature")


def geojson_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the exported master layer back from its GeoJSON lines and compare every row with the master table.

    Returns one row per line; ``same`` tells whether the master has such a row,
    as often as the files do.  Master rows that the files lack, or hold less often,
    are stored as ``geojson_missing``.
    """
    properties = ["feature_id", "iso_a3", "country_name", "co2_per_capita"]
    path = new_version(spark, "master_world_geojson", out_dir)
    master = written_once(preprocess.master(spark, tables_dir).select(*properties, "geometry"))
    master.select(feature_json(properties)).write.text(path)
    lines = read_geojson(spark, path, master.select(*properties).schema, line_delimited=True, upper_case=False)
    both = (lines.withColumn("written", F.lit(1)).withColumn("known", F.lit(0))
            .unionByName(master.withColumn("written", F.lit(0)).withColumn("known", F.lit(1))))
    counted = written_once(both.groupBy(*properties, "geometry").agg(F.sum("written").alias("written"), F.sum("known").alias("known")))
    store(spark, counted.where("known > written"), "geojson_missing", out_dir)
    repeated = counted.where("written > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("written").cast("int"))))
    return repeated.select(*properties, "geometry", (F.col("written") == F.col("known")).alias("same"))


def time_slices(spark: SparkSession, tables_dir: str, years: Sequence[int] = FRAME_YEARS) -> DataFrame:
    """Per-capita emissions of real countries in the frame years; exact copies count once."""
    panel = read_table(spark, tables_dir, "emission_panel")
    rows = panel.filter(F.col("year").isin(list(years)) & clean.real_country_codes(F.col("iso_code"))
                        & F.col("co2_per_capita").isNotNull()).distinct()
    return rows.select(F.col("year").cast("string").alias("frame"), "iso_code", "country", "co2_per_capita")


def animation_frames(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Quintile class within each frame and a colour ramp capped at the 95th percentile of all frames."""
    slices = time_slices(spark, tables_dir).transform(written_once)
    vmax = percentile_list(slices, "co2_per_capita", [0.95])[0]
    ramp = scale.clamp01(F.col("co2_per_capita") / F.lit(vmax)) if vmax else F.lit(0.0)
    classed = C.grouped_classes(slices, "co2_per_capita", ["frame"], "quantiles", k)
    return classed.select("frame", "iso_code", "co2_per_capita", ramp.alias("ramp"),
                          F.col("class_id").cast("int"))


def column_coverage(spark: SparkSession, tables_dir: str, columns: Sequence[str] = PANEL_MEASURES,
                    min_values: int = 100) -> DataFrame:
    """Non-null share of each numeric panel column, in one aggregation pass."""
    panel = read_table(spark, tables_dir, "emission_panel")
    counts = panel.agg(F.count(F.lit(1)).alias("_total"), *[F.count(c).alias(c) for c in columns])
    long = counts.unpivot(["_total"], list(columns), "column_name", "non_null")
    return long.select("column_name", F.col("non_null").cast("bigint"), F.col("_total").cast("bigint").alias("total"),
                       (F.col("non_null") / F.col("_total")).alias("share"),
                       (F.col("non_null") > min_values).alias("enough"))


def describe_measures(spark: SparkSession, tables_dir: str,
                      columns: Sequence[str] = ("mean_temp_c", "lat", "lon")) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per station column.

    The columns are stacked into one long table so that one aggregation and
    one distributed rank computation serve them all.
    """
    st = preprocess.stations(spark, tables_dir)
    long = st.unpivot([], list(columns), "column_name", "v").filter(F.col("v").isNotNull()).transform(written_once)
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    q = exact_percentiles(long, "v", [0.25, 0.5, 0.75], by=["column_name"])
    quartiles = q.groupBy("column_name").pivot("i", [0, 1, 2]).agg(F.first("value"))
    return moments.join(quartiles, "column_name").select(
        "column_name", F.col("count").cast("bigint"), "mean", "std", "min",
        F.col("0").alias("p25"), F.col("1").alias("p50"), F.col("2").alias("p75"), "max")


def station_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean stations in Robinson with their position on the fixed temperature ramp."""
    st = preprocess.stations(spark, tables_dir)
    x, y = projector("robinson")(F.col("lon"), F.col("lat"))
    return st.select("station_id", x.alias("x"), y.alias("y"), "mean_temp_c",
                     scale.fixed_ramp(F.col("mean_temp_c"), *TEMP_RAMP).alias("ramp"))


def circle_cartogram(spark: SparkSession, tables_dir: str, labelled: int = 10) -> DataFrame:
    """A circle per country at its Robinson centroid, sized by population, coloured by capped emissions."""
    rows = (preprocess.master(spark, tables_dir)
            .filter(F.col("co2_per_capita").isNotNull() & (F.col("pop_final") > 0))
            .select("feature_id", "iso_a3", "pop_final", "co2_per_capita",
                    G.polygon_centroid(G.project_geometry(F.col("geometry"), "robinson")).alias("c"))
            .transform(written_once))
    sized = scale.scale_symbols(rows, "pop_final", 5, 3000, "area")
    colored = scale.capped_ramp(sized, "co2_per_capita", 0.95, out="color")
    top = rows.orderBy(F.col("pop_final").desc(), F.col("feature_id")).limit(labelled) \
        .select("feature_id", "pop_final").collect()
    if top:
        last = top[-1]
        is_top = (F.col("pop_final") > last["pop_final"]) | (
            (F.col("pop_final") == last["pop_final"]) & (F.col("feature_id") <= last["feature_id"]))
    else:
        is_top = F.lit(False)
    return colored.select("feature_id", "iso_a3", F.col("c.x").alias("cx"), F.col("c.y").alias("cy"),
                          "size", "color", is_top.alias("labelled"))


def risk_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interpolated temperature crossed with population density in 3 × 3 classes, counted per class.

    Temperature comes from the spline (smoothing 5) at each feature's
    centroid; density missing or negative counts as 0.  Both are min-max
    normalised and split into terciles; ``risk = pop_class + 3·temp_class``.
    """
    from atlasframe.plans.surfaces import sample_at_centroids

    temps = sample_at_centroids(spark, tables_dir).select("feature_id", "temp")
    rows = (preprocess.master(spark, tables_dir).select("feature_id", "pop_density")
            .join(temps, "feature_id", "left")
            .select("temp", scale.floor_missing(F.col("pop_density")).alias("density")).transform(written_once))
    t_lo, t_hi = scale.min_max(rows, "temp")
    d_lo, d_hi = scale.min_max(rows, "density")
    normed = rows.select("temp", "density", scale.normalized(F.col("temp"), t_lo, t_hi).alias("t_n"),
                         scale.normalized(F.col("density"), d_lo, d_hi).alias("d_n")).transform(written_once)
    temp_class = C.class_of(F.col("t_n"), C.breaks_quantiles(normed.filter(F.col("t_n").isNotNull()), "t_n", 3))
    pop_class = C.class_of(F.col("d_n"), C.breaks_quantiles(normed, "d_n", 3))
    classed = normed.select("temp", "density", (pop_class + 3 * temp_class).cast("int").alias("risk_class"))
    return (classed.filter(F.col("risk_class").isNotNull()).groupBy("risk_class")
            .agg(F.count(F.lit(1)).alias("n_countries"), F.avg("temp").alias("mean_temp"),
                 F.avg("density").alias("mean_density"))
            .select("risk_class", F.col("n_countries").cast("bigint"), "mean_temp", "mean_density"))


#: Rows listed per side of the area-versus-emissions ranking, and hottest stations labelled on the map.
RANKED_COUNTRIES = 5
HOTTEST_STATIONS = 5


def area_emissions_ranking(spark: SparkSession, tables_dir: str, k: int = RANKED_COUNTRIES) -> DataFrame:
    """The largest countries by area next to the largest per-capita emitters, showing how area biases a map.

    One row per side (``area`` over all master rows, ``co2_per_capita`` over
    rows with a value) and rank 1…k; ties by feature id.  Areas are compared
    to the square metre (six decimals of km²), so cells of one size tie.
    """
    master = preprocess.master_measures(spark, tables_dir).select(
        "feature_id", "country_name", "area_km2", "co2_per_capita", "pop_final").transform(written_once)
    cols = ["feature_id", "country_name", "area_km2", "co2_per_capita", "pop_final"]
    by_area = flows.ranked_top(master, k, [F.round("area_km2", 6).desc(), F.col("feature_id")])
    by_co2 = flows.ranked_top(master.filter(F.col("co2_per_capita").isNotNull()), k,
                              [F.col("co2_per_capita").desc(), F.col("feature_id")])
    return (by_area.select(F.lit("area").alias("side"), F.col("rank").cast("int"), *cols)
            .unionByName(by_co2.select(F.lit("co2_per_capita").alias("side"), F.col("rank").cast("int"), *cols)))


def hottest_stations(spark: SparkSession, tables_dir: str, k: int = HOTTEST_STATIONS) -> DataFrame:
    """The clean stations with the highest mean temperature, labelled on the station map; ties by id."""
    st = preprocess.stations(spark, tables_dir)
    top = flows.ranked_top(st, k, [F.col("mean_temp_c").desc(), F.col("station_id")])
    return top.select(F.col("rank").cast("int"), "station_id", "city", "country", "lat", "lon", "mean_temp_c")


# ---------------------------------------------------------------------------
# The same results stated as SQL (DuckDB dialect, raw tables registered as views by name).
# ---------------------------------------------------------------------------

TIME_SLICES_SQL = """
SELECT CAST(year AS VARCHAR) AS frame, iso_code, country, co2_per_capita FROM (
    SELECT DISTINCT * FROM emission_panel
    WHERE year IN (1990, 1995, 2000, 2005, 2010, 2015, 2020)
      AND iso_code IS NOT NULL AND iso_code <> '' AND NOT starts_with(iso_code, 'OWID')
      AND co2_per_capita IS NOT NULL)"""

COLUMN_COVERAGE_SQL = """
WITH long AS (
    UNPIVOT (SELECT count(*) AS total, count(co2) AS co2, count(co2_per_capita) AS co2_per_capita,
                    count(methane) AS methane, count(nitrous_oxide) AS nitrous_oxide, count(total_ghg) AS total_ghg,
                    count(population) AS population, count(gdp) AS gdp, count(energy_per_capita) AS energy_per_capita,
                    count(share_global_co2) AS share_global_co2, count(cumulative_co2) AS cumulative_co2
             FROM emission_panel)
    ON co2, co2_per_capita, methane, nitrous_oxide, total_ghg, population, gdp, energy_per_capita,
       share_global_co2, cumulative_co2
    INTO NAME column_name VALUE non_null
)
SELECT column_name, CAST(non_null AS BIGINT) AS non_null, CAST(total AS BIGINT) AS total,
       non_null / total AS share, non_null > 100 AS enough
FROM long"""

DESCRIBE_MEASURES_SQL = f"""WITH clean AS ({preprocess.CLEAN_STATIONS_SQL}),
long AS (
    SELECT 'mean_temp_c' AS column_name, mean_temp_c AS v FROM clean
    UNION ALL SELECT 'lat', lat FROM clean
    UNION ALL SELECT 'lon', lon FROM clean
)
SELECT column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY column_name"""

ANIMATION_FRAMES_SQL = f"""WITH slices AS ({TIME_SLICES_SQL}),
vmax AS (SELECT quantile_cont(co2_per_capita, 0.95) AS vmax FROM slices),
breaks AS (
    SELECT frame, list_distinct(quantile_cont(co2_per_capita, [0.2, 0.4, 0.6, 0.8, 1.0])) AS bs
    FROM slices GROUP BY frame
)
SELECT s.frame, s.iso_code, s.co2_per_capita,
       CASE WHEN vmax.vmax IS NULL OR vmax.vmax = 0 THEN 0.0
            ELSE least(greatest(s.co2_per_capita / vmax.vmax, 0.0), 1.0) END AS ramp,
       CAST(len(list_filter(b.bs, lambda x: x < s.co2_per_capita)) AS INTEGER) AS class_id
FROM slices s JOIN breaks b USING (frame), vmax"""

BURDEN_LAYER_SQL = f"""WITH master AS ({preprocess.MASTER_WORLD_TABLE_SQL}),
indexed AS (
    SELECT feature_id, iso_a3,
           100 * (1 - CASE WHEN gdp_per_capita > 50000 THEN 50000 ELSE gdp_per_capita END / 50000) AS burden_index
    FROM master
),
breaks AS (
    SELECT list_distinct(quantile_cont(burden_index, [0.2, 0.4, 0.6, 0.8, 1.0])) AS bs
    FROM indexed WHERE burden_index IS NOT NULL
),
classed AS (
    SELECT feature_id, iso_a3, burden_index,
           CASE WHEN burden_index IS NOT NULL
                THEN CAST(len(list_filter(bs, lambda x: x < burden_index)) AS INTEGER) END AS class_id
    FROM indexed, breaks
)
SELECT feature_id, iso_a3, burden_index, class_id,
       CASE WHEN class_id IS NULL THEN 'No data' ELSE 'Class ' || CAST(class_id + 1 AS VARCHAR) END AS label
FROM classed"""

_RX, _RY = preprocess.robinson_sql("lon", "lat")

STATION_LAYER_SQL = f"""WITH clean AS ({preprocess.CLEAN_STATIONS_SQL})
SELECT station_id, {_RX} AS x, {_RY} AS y, mean_temp_c,
       least(greatest((mean_temp_c + 15) / 50, 0.0), 1.0) AS ramp
FROM clean"""

METRIC_LAYER_SQL = f"""WITH master AS ({preprocess.master_sql(", total_ghg, energy_per_capita")})
""" + "\nUNION ALL\n".join(
    f"SELECT feature_id, iso_a3, country_name, '{m}' AS metric, {m} AS value, {m} IS NOT NULL AS has_data FROM master"
    for m in DASHBOARD_METRICS)

_PX, _PY = preprocess.robinson_sql("pt.x", "pt.y")

CIRCLE_CARTOGRAM_SQL = f"""WITH master AS ({preprocess.master_sql(", geometry")}),
kept AS (SELECT * FROM master WHERE co2_per_capita IS NOT NULL AND pop_final > 0),
{preprocess.vertices_cte("SELECT DISTINCT feature_id AS zone_id, geometry FROM kept")},
{preprocess.ring_terms_sql(_PX, _PY)},
signed AS (SELECT zone_id, sign(a2) * CASE WHEN ri = 1 THEN 1 ELSE -1 END AS s, a2, mx6, my6 FROM ring_terms),
totals AS (
    SELECT zone_id, sum(s * a2 / 2) AS a, sum(s * mx6 / 6) AS mx, sum(s * my6 / 6) AS my FROM signed GROUP BY zone_id
),
bounds AS (
    SELECT min(greatest(pop_final, 0)) AS lo, max(greatest(pop_final, 0)) AS hi,
           quantile_cont(co2_per_capita, 0.95) AS cap FROM kept
),
last AS (SELECT pop_final AS lp, feature_id AS lf FROM kept ORDER BY pop_final DESC, feature_id LIMIT 1 OFFSET 9),
labelled_cut AS (
    SELECT coalesce((SELECT lp FROM last), (SELECT min(pop_final) FROM kept)) AS lp,
           coalesce((SELECT lf FROM last), (SELECT max(feature_id) FROM kept)) AS lf
)
SELECT k.feature_id, k.iso_a3, CASE WHEN t.a <> 0 THEN t.mx / t.a END AS cx, CASE WHEN t.a <> 0 THEN t.my / t.a END AS cy,
       5 + (greatest(k.pop_final, 0) - lo) / (hi - lo + 1e-9) * (3000 - 5) AS size,
       CASE WHEN cap = 0 THEN 0.0 ELSE least(greatest(k.co2_per_capita / cap, 0.0), 1.0) END AS color,
       k.pop_final > lp OR (k.pop_final = lp AND k.feature_id <= lf) AS labelled
FROM kept k LEFT JOIN totals t ON t.zone_id = k.feature_id, bounds, labelled_cut"""

CHOROPLETH_LAYER_SQL = f"""WITH master AS ({preprocess.master_sql(", geometry")}),
breaks AS (
    SELECT list_distinct(quantile_cont(co2_per_capita, [0.2, 0.4, 0.6, 0.8, 1.0])) AS bs
    FROM master WHERE co2_per_capita IS NOT NULL
)
SELECT feature_id, iso_a3, co2_per_capita AS value,
       CASE WHEN co2_per_capita IS NOT NULL
            THEN CAST(len(list_filter(bs, lambda b: b < co2_per_capita)) AS INTEGER) END AS class_id,
       co2_per_capita IS NULL AS no_data,
       list_transform(geometry, lambda part: list_transform(part, lambda ring: list_transform(ring,
           lambda pt: {{'x': {_PX}, 'y': {_PY}}}))) AS geometry
FROM master, breaks"""

AREA_EMISSIONS_RANKING_SQL = f"""WITH master AS ({preprocess.MASTER_WORLD_TABLE_SQL}),
by_area AS (
    SELECT 'area' AS side, CAST(row_number() OVER (ORDER BY round(area_km2, 6) DESC, feature_id) AS INTEGER) AS rank, *
    FROM master
),
by_co2 AS (
    SELECT 'co2_per_capita' AS side,
           CAST(row_number() OVER (ORDER BY co2_per_capita DESC, feature_id) AS INTEGER) AS rank, *
    FROM master WHERE co2_per_capita IS NOT NULL
)
SELECT side, rank, feature_id, country_name, area_km2, co2_per_capita, pop_final FROM by_area WHERE rank <= 5
UNION ALL
SELECT side, rank, feature_id, country_name, area_km2, co2_per_capita, pop_final FROM by_co2 WHERE rank <= 5"""

HOTTEST_STATIONS_SQL = f"""WITH clean AS ({preprocess.CLEAN_STATIONS_SQL})
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY mean_temp_c DESC, station_id) AS INTEGER) AS rank,
           station_id, city, country, lat, lon, mean_temp_c
    FROM clean)
WHERE rank <= 5"""

CLASSIFY_BY_YEAR_SQL = """
WITH kept AS (
    SELECT DISTINCT * FROM emission_panel
    WHERE iso_code IS NOT NULL AND iso_code <> '' AND NOT starts_with(iso_code, 'OWID')
),
filled AS (
    SELECT year, iso_code AS iso_a3, country,
           CASE WHEN co2_per_capita IS NULL AND population <> 0 THEN co2 * 1e6 / population
                ELSE co2_per_capita END AS co2_per_capita
    FROM kept
),
breaks AS (
    SELECT year, list_sort(list_distinct(quantile_cont(co2_per_capita, [0.2, 0.4, 0.6, 0.8, 1.0]))) AS b
    FROM filled GROUP BY year
),
classed AS (
    SELECT f.*, b, CASE WHEN co2_per_capita IS NOT NULL
                        THEN len(list_filter(b, lambda x: x < co2_per_capita)) END AS c
    FROM filled f JOIN breaks USING (year)
)
SELECT year, iso_a3, country, co2_per_capita, CAST(c AS INTEGER) AS class_id, b[c + 1] AS upper_bound,
       CASE WHEN c IS NULL THEN 'No data' ELSE 'Class ' || (c + 1) END AS label
FROM classed"""
