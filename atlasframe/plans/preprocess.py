"""Cleaning and enrichment jobs: raw tables in, cleaned tables and the master table out.

The builders (``world_countries``, ``emissions``, ...) return lazy plans that
other jobs compose; the ``*_job`` functions also store their table under the
session's output folder, as a data team would run them on a schedule.
Every job takes the folder holding the raw tables as its first argument
after the session.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from atlasframe.operators import clean, enrich, flows
from atlasframe.plans.workspace import newest_version, output_dir, step_dir, store, stored_table
from atlasframe.session import written_once
from atlasframe.sources import raw_files
from atlasframe.sources.tables import read_table, table_exists, table_path, table_state

DEFAULT_YEAR = 2020

# ---------------------------------------------------------------------------
# Builders (lazy plans, nothing stored)
# ---------------------------------------------------------------------------


def world_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_world_countries(read_table(spark, tables_dir, "countries"))


def emissions(spark: SparkSession, tables_dir: str, year: int | None = DEFAULT_YEAR) -> DataFrame:
    return clean.emissions_snapshot(read_table(spark, tables_dir, "emission_panel"), year)


def population(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> tuple[DataFrame, str]:
    """Population per code for ``year`` and the name of the source used.

    Falls back to the emissions panel's population only when the population
    table or one of its needed columns is missing, never on other errors.
    """
    path = table_path(tables_dir, "population_panel")
    if table_exists(spark, path):
        try:
            panel = spark.read.parquet(path)
        except AnalysisException:
            panel = None
        snapshot = clean.population_snapshot(panel, year) if panel is not None else None
        if snapshot is not None:
            return snapshot, "population_panel"
    return clean.population_from_emissions(emissions(spark, tables_dir, year)), "emission_panel"


def airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_airports(read_table(spark, tables_dir, "airports"))


def routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_routes(read_table(spark, tables_dir, "air_routes"))


def airports_with_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean airports with departures, arrivals and total routes per code."""
    degrees = flows.node_degrees(routes(spark, tables_dir))
    cols = ["airport_id", "name", "city", "country", "iata", "lat", "lon"]
    return flows.attach_degrees(airports(spark, tables_dir).select(*cols), degrees).select(
        *cols, "departures", "arrivals", "total_routes")


def geocoded_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes with both endpoints found among clean airports, with their coordinates and countries."""
    lookup = flows.airport_lookup(airports(spark, tables_dir))
    return flows.geocode_edges(routes(spark, tables_dir), lookup)


def stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_stations(read_table(spark, tables_dir, "weather_stations")).select(
        "station_id", "city", "country", "lat", "lon", "mean_temp_c")


def master(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Master rows with geometry: one row per country feature and emissions match."""
    pop, _ = population(spark, tables_dir, year)
    enriched = enrich.enrich_regions(world_countries(spark, tables_dir), emissions(spark, tables_dir, year), pop)
    return enriched.select(*enrich.MASTER_COLUMNS, "geometry")


def master_measures(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                    geometry: bool = False) -> DataFrame:
    """Master rows with every joined emissions measure (not only the stored ones)."""
    pop, _ = population(spark, tables_dir, year)
    rows = enrich.enrich_regions(world_countries(spark, tables_dir), emissions(spark, tables_dir, year), pop)
    return rows if geometry else rows.drop("geometry")


# ---------------------------------------------------------------------------
# Jobs (store their table, return the result)
# ---------------------------------------------------------------------------


def clean_world_countries_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the cleaned country layer: one row per feature, patched ISO keys, no '-99' keys."""
    return store(spark, world_countries(spark, tables_dir), "world_countries", out_dir)


def emissions_year_snapshot_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                                out_dir: str | None = None) -> DataFrame:
    """Store the emissions rows of one year: aggregates dropped, keys renamed, per-capita values filled."""
    return store(spark, emissions(spark, tables_dir, year), f"emissions_{year}", out_dir)


def population_year_snapshot_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                                 out_dir: str | None = None) -> DataFrame:
    """Store the population snapshot and, next to it, which source it came from."""
    pop, source = population(spark, tables_dir, year)
    stored = store(spark, pop, f"population_{year}", out_dir)
    note = spark.createDataFrame([(f"population_{year}", source)], "table string, source string")
    store(spark, note, f"population_{year}_source", out_dir)
    return stored


def airports_with_degrees_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store clean airports with departures, arrivals and total routes per airport code."""
    return store(spark, airports_with_degrees(spark, tables_dir), "airports_clean", out_dir)


def geocoded_routes_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store clean routes, and the airport codes that repeat among clean airports.

    A repeated code would multiply routes in a plain join; the lookup keeps
    the airport with the smallest id, and the report says which codes needed it.
    """
    store(spark, flows.repeated_codes(airports(spark, tables_dir)), "airport_code_repeats", out_dir)
    return store(spark, geocoded_routes(spark, tables_dir), "routes_clean", out_dir)


def clean_stations_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the validated stations: complete values inside the coordinate ranges, copies once."""
    return store(spark, stations(spark, tables_dir), "temperature_stations", out_dir)


def master_world_table_job(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                           out_dir: str | None = None) -> DataFrame:
    """Store the master table with geometry and its join match counts; return it without geometry."""
    stored = store(spark, master(spark, tables_dir, year), "master_world", out_dir)
    store(spark, enrich.join_match_rate(stored), "master_world_match_rate", out_dir)
    return stored.select(*enrich.MASTER_COLUMNS)


def master_join_match_rate(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Share of master rows that found emissions and population figures, one row per join."""
    return enrich.join_match_rate(master(spark, tables_dir, year).drop("geometry"))


#: What can become of a raw row, in the order in which the rules apply.
OUTCOMES = {
    "countries": ("repeat", "no key", "kept"),
    "airports": ("no code", "bad coordinates", "kept"),
    "air_routes": ("no code", "unknown airport", "kept"),
    "weather_stations": ("repeat", "missing value", "out of range", "kept"),
}


def _repeats(table: DataFrame, key: str) -> DataFrame:
    """Mark all rows but the first of each key in ``repeat``; rows of a frequent key are not gathered."""
    rows = written_once(table.withColumn("_row", F.monotonically_increasing_id()))
    first = rows.groupBy(key).agg(F.min("_row").alias("_row")).select("_row", F.lit(False).alias("repeat"))
    return rows.join(first, "_row", "left").withColumn("repeat", F.coalesce("repeat", F.lit(True))).drop("_row")


def cleaning_outcomes(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The raw rows of each table with the ``outcome`` of cleaning them."""
    countries = _repeats(read_table(spark, tables_dir, "countries"), "feature_id")
    keyed = clean.patch_keys(countries.where("not repeat").select("feature_id", "iso_a3", "name"), "iso_a3", "name")
    keyed = keyed.select(F.col("feature_id").alias("_keyed")).withColumn("has_key", F.lit(True))
    countries = countries.join(keyed, F.col("feature_id").eqNullSafe(F.col("_keyed")), "left").withColumn(
        "outcome", F.when(F.col("repeat"), "repeat").when(F.col("has_key"), "kept").otherwise("no key"))

    parsed = [clean.parse_decimal(F.col(name)).isNotNull() for name in ("lat", "lon")]
    ports = read_table(spark, tables_dir, "airports").withColumn(
        "outcome", F.when(F.col("iata").isNull() | (F.col("iata") == ""), "no code")
        .when(parsed[0] & parsed[1], "kept").otherwise("bad coordinates"))

    codes = flows.sized_broadcast(flows.airport_lookup(airports(spark, tables_dir)).select("code"))
    flights = read_table(spark, tables_dir, "air_routes")
    for end in ("src", "dst"):
        known = codes.select(F.col("code").alias(f"_{end}"))
        flights = flights.join(known, F.col(f"{end}_iata") == F.col(f"_{end}"), "left")
    has_codes = clean.known_code(F.col("src_iata")) & clean.known_code(F.col("dst_iata"))
    flights = flights.withColumn("outcome", F.when(~has_codes, "no code").when(
        F.col("_src").isNotNull() & F.col("_dst").isNotNull(), "kept").otherwise("unknown airport"))

    measured = _repeats(read_table(spark, tables_dir, "weather_stations"), "station_id")
    complete = F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("mean_temp_c").isNotNull()
    in_range = F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0)
    measured = measured.withColumn("outcome", F.when(F.col("repeat"), "repeat").when(~complete, "missing value")
                                   .when(in_range, "kept").otherwise("out of range"))
    found = {"countries": countries, "airports": ports, "air_routes": flights, "weather_stations": measured}
    return {name: rows.select(*read_table(spark, tables_dir, name).columns, "outcome") for name, rows in found.items()}


def cleaning_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many raw rows of each table the cleaning keeps and drops, and why.

    The dropped rows are stored as ``dropped_rows``: table, outcome and the row as JSON.
    """
    outcomes = cleaning_outcomes(spark, tables_dir)
    dropped = [rows.where("outcome <> 'kept'").select(
        F.lit(name).alias("table_name"), "outcome",
        F.to_json(F.struct(*(c for c in rows.columns if c != "outcome")), {"ignoreNullFields": "false"}).alias("row"))
        for name, rows in outcomes.items()]
    store(spark, reduce(DataFrame.unionAll, dropped), "dropped_rows", out_dir)
    ledgers = []
    for name, rows in outcomes.items():
        counts = rows.agg(*(F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES[name]), F.count("*").alias("_all"))
        ledgers.append(counts.unpivot(["_all"], list(OUTCOMES[name]), "outcome", "n_rows").select(
            F.lit(name).alias("table_name"), "outcome", F.col("n_rows").cast("bigint"),
            F.try_divide("n_rows", "_all").alias("share")))
    return reduce(DataFrame.unionAll, ledgers)


def run_key(*parts: object) -> str:
    """Short stable folder name for a run over given inputs, so runs over other inputs never mix."""
    return hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:12]


#: Steps of a full preprocessing run in order: (stored table, builder).
def _steps(year: int):
    return [
        ("world_countries", lambda s, d: world_countries(s, d)),
        (f"emissions_{year}", lambda s, d: emissions(s, d, year)),
        (f"population_{year}", lambda s, d: population(s, d, year)[0]),
        ("airports_clean", airports_with_degrees),
        ("routes_clean", geocoded_routes),
        ("temperature_stations", stations),
        ("master_world", lambda s, d: master(s, d, year)),
    ]


#: Raw tables that a full run reads.
RUN_TABLES = ("countries", "emission_panel", "population_panel", "airports", "air_routes", "weather_stations")


def full_preprocessing_run(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                           out_dir: str | None = None, resume: bool = True) -> DataFrame:
    """Run every cleaning and enrichment step in order, storing each table.

    A run's tables lie in a folder named by the year and the state of the raw
    files, so changed files start a new run.  With ``resume``, a step that this
    run has completely written before is kept and a run stopped part-way goes on
    where it stopped; the master table is rebuilt whenever another step was.  It
    reads the stored tables, not the raw ones.  Returns one row per step with
    its folder, status and row count.
    """
    inputs = [table_state(spark, tables_dir, name) for name in RUN_TABLES]
    root = f"{out_dir or output_dir(spark) + '/preprocessing'}/{run_key(tables_dir, year, *inputs)}"
    report = []
    for name, build in _steps(year):
        path = newest_version(spark, name, root)
        changed = any(status == "written" for _, _, status, _ in report)
        if resume and path and not (name == "master_world" and changed):
            status = "kept"
        else:
            if name == "master_world":
                regions, em, pop = (stored_table(spark, step, root)
                                    for step in ("world_countries", f"emissions_{year}", f"population_{year}"))
                df = enrich.enrich_regions(regions, em, pop).select(*enrich.MASTER_COLUMNS, "geometry")
            else:
                df = build(spark, tables_dir)
            store(spark, df, name, root)
            path, status = newest_version(spark, name, root), "written"
        report.append((name, path, status, spark.read.parquet(path).count()))
    return spark.createDataFrame(report, "step string, path string, status string, rows bigint")


def master_from_raw_files(spark: SparkSession, files_dir: str, year: int = DEFAULT_YEAR,
                          out_dir: str | None = None) -> DataFrame:
    """Preprocess everything from the raw files: all cleaned tables and the master table, stored.

    ``files_dir`` holds the files named in :data:`atlasframe.sources.raw_files.READERS`.
    They are converted to Parquet once, because text formats can be neither pruned nor
    filtered at the scan.  Returns the master table without geometry.
    """
    tables_dir = step_dir(spark)
    for name in RUN_TABLES:
        raw_files.read_raw(spark, files_dir, name).write.parquet(table_path(tables_dir, name))
    steps = full_preprocessing_run(spark, tables_dir, year, out_dir)
    path = steps.where("step = 'master_world'").first()["path"]
    return spark.read.parquet(path).drop("geometry")


#: Columns the master table must carry for the analyses.
MASTER_REQUIRED = ("geometry", "iso_a3", "country_name", "co2_per_capita", "pop_final", "area_km2")
#: Fewest master rows accepted.
MASTER_MIN_ROWS = 150
#: Plausible range of a station's mean temperature, °C.
TEMP_RANGE = (-80.0, 60.0)


def quality_checks(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row per data-quality rule with its violation count; each table is scanned once."""
    m = master(spark, tables_dir, year)
    missing = sum(1 for c in MASTER_REQUIRED if c not in m.columns)
    master_rows = m.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("master_rows").alias("rule"), F.when(F.col("n") >= MASTER_MIN_ROWS, 0).otherwise(1).alias("violations"))

    def bad_coords(lat: str = "lat", lon: str = "lon"):
        return (F.col(lat).isNull() | ~F.col(lat).between(-90.0, 90.0)
                | F.col(lon).isNull() | ~F.col(lon).between(-180.0, 180.0))

    ap = airports_with_degrees(spark, tables_dir).agg(F.count_if(bad_coords()).alias("v")).select(
        F.lit("airport_coords").alias("rule"), F.col("v").alias("violations"))
    st = stations(spark, tables_dir).agg(
        F.count_if(bad_coords()).alias("coords"),
        F.count_if(~F.col("mean_temp_c").between(*TEMP_RANGE)).alias("temp"))
    st_rows = st.select(F.explode(F.array(
        F.struct(F.lit("station_coords").alias("rule"), F.col("coords").alias("violations")),
        F.struct(F.lit("station_temp").alias("rule"), F.col("temp").alias("violations")))).alias("r")).select("r.*")
    cols = spark.createDataFrame([("master_columns", missing)], "rule string, violations bigint")
    out = master_rows.unionByName(cols).unionByName(ap).unionByName(st_rows)
    return out.select("rule", F.col("violations").cast("bigint"), (F.col("violations") == 0).alias("passed"))


# ---------------------------------------------------------------------------
# The same results stated as SQL (DuckDB dialect, raw tables registered as views by name).
# Each statement states independently what the matching job returns; the
# tests compare the jobs with them.
# ---------------------------------------------------------------------------

#: Plain decimal text, as accepted for airport coordinates.
_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

#: Common table expressions shared by the airport and route statements.
CLEAN_AIRPORTS_CTE = rf"""
clean_airports AS (
    SELECT airport_id, name, city, country, iata,
           TRY_CAST(trim(lat, ' ') AS DOUBLE) AS lat, TRY_CAST(trim(lon, ' ') AS DOUBLE) AS lon
    FROM airports
    WHERE iata IS NOT NULL AND iata <> ''
      AND regexp_full_match(trim(lat, ' '), '{_DECIMAL_RE}')
      AND regexp_full_match(trim(lon, ' '), '{_DECIMAL_RE}')
),
counted_routes AS (
    SELECT * FROM air_routes
    WHERE src_iata IS NOT NULL AND dst_iata IS NOT NULL AND src_iata <> '\N' AND dst_iata <> '\N'
),
airport_lookup AS (
    SELECT iata, lat, lon, country FROM (
        SELECT *, row_number() OVER (PARTITION BY iata ORDER BY airport_id) AS pick FROM clean_airports)
    WHERE pick = 1
),
geocoded AS (
    SELECT r.*, s.lat AS src_lat, s.lon AS src_lon, s.country AS src_country,
           d.lat AS dst_lat, d.lon AS dst_lon, d.country AS dst_country
    FROM counted_routes r
    JOIN airport_lookup s ON s.iata = r.src_iata
    JOIN airport_lookup d ON d.iata = r.dst_iata
),
airport_degrees AS (
    SELECT a.airport_id, a.name, a.city, a.country, a.iata, a.lat, a.lon,
           CAST(coalesce(dep.n, 0) AS BIGINT) AS departures, CAST(coalesce(arr.n, 0) AS BIGINT) AS arrivals,
           CAST(coalesce(dep.n, 0) + coalesce(arr.n, 0) AS BIGINT) AS total_routes
    FROM clean_airports a
    LEFT JOIN (SELECT src_iata AS code, count(*) AS n FROM counted_routes GROUP BY src_iata) dep ON dep.code = a.iata
    LEFT JOIN (SELECT dst_iata AS code, count(*) AS n FROM counted_routes GROUP BY dst_iata) arr ON arr.code = a.iata
)"""

AIRPORTS_WITH_DEGREES_SQL = f"WITH {CLEAN_AIRPORTS_CTE}\nSELECT * FROM airport_degrees"

GEOCODED_ROUTES_SQL = f"""WITH {CLEAN_AIRPORTS_CTE}
SELECT airline, airline_id, src_iata, src_id, dst_iata, dst_id, codeshare, stops, equipment,
       src_lat, src_lon, src_country, dst_lat, dst_lon, dst_country
FROM geocoded"""

CLEAN_STATIONS_SQL = """
SELECT DISTINCT station_id, city, country, lat, lon, mean_temp_c FROM weather_stations
WHERE lat IS NOT NULL AND lon IS NOT NULL AND mean_temp_c IS NOT NULL
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"""

CLEAN_WORLD_COUNTRIES_SQL = """
WITH one AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feature_id) AS copy FROM countries) WHERE copy = 1
),
patched AS (
    SELECT feature_id, name AS country_name,
           CASE name WHEN 'France' THEN 'FRA' WHEN 'Norway' THEN 'NOR' WHEN 'Kosovo' THEN 'XKX'
                     WHEN 'Somaliland' THEN 'SOM' ELSE iso_a3 END AS iso_a3,
           iso_a2, continent, pop_est, gdp_md, subregion, geometry
    FROM one
)
SELECT * FROM patched WHERE iso_a3 IS NOT NULL AND iso_a3 <> '-99'"""

EMISSIONS_YEAR_SNAPSHOT_SQL = """
WITH kept AS (
    SELECT DISTINCT * FROM emission_panel
    WHERE year = 2020 AND iso_code IS NOT NULL AND iso_code <> '' AND NOT starts_with(iso_code, 'OWID')
)
SELECT iso_code AS iso_a3, country, year, co2 AS co2_total,
       CASE WHEN co2_per_capita IS NULL AND co2 IS NOT NULL AND population IS NOT NULL
            THEN CASE WHEN population = 0 THEN NULL ELSE co2 * 1e6 / population END
            ELSE co2_per_capita END AS co2_per_capita,
       methane, nitrous_oxide, total_ghg, population, gdp, energy_per_capita, share_global_co2, cumulative_co2
FROM kept"""

POPULATION_YEAR_SNAPSHOT_SQL = """
SELECT country_code AS iso_a3, CAST(value AS DOUBLE) AS population FROM population_panel
WHERE year = 2020 AND country_code IS NOT NULL AND value IS NOT NULL"""


def vertices_cte(source: str) -> str:
    """Vertices of ``source`` (a query giving ``zone_id, geometry``) with part, ring and vertex positions."""
    return f"""
zones AS ({source}),
parts AS (SELECT zone_id, generate_subscripts(geometry, 1) AS pi, unnest(geometry) AS part FROM zones),
rings AS (SELECT zone_id, pi, generate_subscripts(part, 1) AS ri, unnest(part) AS ring FROM parts),
vertices AS (SELECT zone_id, pi, ri, generate_subscripts(ring, 1) AS vi, unnest(ring) AS pt FROM rings)"""


ZONE_VERTICES_CTE = vertices_cte("SELECT DISTINCT zone_id, geometry FROM zone_features")


def ring_terms_sql(x: str, y: str) -> str:
    """Per ring: shoelace sum ``a2`` (twice the signed area) and first-moment sums ``mx6``, ``my6``.

    Rings close implicitly.  Coordinates are taken relative to the ring's
    first vertex before the cross products (exact zero for degenerate rings
    far from the origin) and the moments are shifted back afterwards.
    """
    return f"""
placed AS (SELECT zone_id, pi, ri, vi, {x} AS x, {y} AS y FROM vertices),
edges AS (
    SELECT zone_id, pi, ri, x0, y0, x - x0 AS rx, y - y0 AS ry, nx - x0 AS rnx, ny - y0 AS rny FROM (
        SELECT zone_id, pi, ri, x, y, first_value(x) OVER w AS x0, first_value(y) OVER w AS y0,
               coalesce(lead(x) OVER w, first_value(x) OVER w) AS nx,
               coalesce(lead(y) OVER w, first_value(y) OVER w) AS ny
        FROM placed
        WINDOW w AS (PARTITION BY zone_id, pi, ri ORDER BY vi
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
),
ring_sums AS (
    SELECT zone_id, pi, ri, any_value(x0) AS x0, any_value(y0) AS y0, sum(rx * rny - rnx * ry) AS a2,
           sum((rx + rnx) * (rx * rny - rnx * ry)) AS rmx6, sum((ry + rny) * (rx * rny - rnx * ry)) AS rmy6
    FROM edges GROUP BY zone_id, pi, ri
),
ring_terms AS (
    SELECT zone_id, pi, ri, a2, rmx6 + 3 * x0 * a2 AS mx6, rmy6 + 3 * y0 * a2 AS my6 FROM ring_sums
)"""


#: EPSG:6933 in SQL: x = a·k·λ, y = a·q(φ)/(2k), k = m(30°) on the WGS84 ellipsoid.
_E2 = "(0.0066943799901413165)"
_K30 = f"(cos(radians(30)) / sqrt(1 - {_E2} * sin(radians(30)) * sin(radians(30))))"
EASE_X_SQL = f"6378137.0 * {_K30} * radians(pt.x)"
EASE_Y_SQL = (f"6378137.0 * ((1 - {_E2}) * (sin(radians(pt.y)) / (1 - {_E2} * sin(radians(pt.y)) * sin(radians(pt.y)))"
           f" - ln((1 - sqrt({_E2}) * sin(radians(pt.y))) / (1 + sqrt({_E2}) * sin(radians(pt.y))))"
           f" / (2 * sqrt({_E2})))) / (2 * {_K30})")


def master_sql(extra: str = "") -> str:
    """The master table in SQL; ``extra`` appends further emissions columns (``", total_ghg"``)."""
    return f"""WITH world AS ({CLEAN_WORLD_COUNTRIES_SQL}),
em AS ({EMISSIONS_YEAR_SNAPSHOT_SQL}),
pop AS ({POPULATION_YEAR_SNAPSHOT_SQL}),
{vertices_cte("SELECT feature_id AS zone_id, geometry FROM world")},
{ring_terms_sql(EASE_X_SQL, EASE_Y_SQL)},
areas AS (
    SELECT zone_id, sum(abs(a2) / 2 * CASE WHEN ri = 1 THEN 1 ELSE -1 END) / 1e6 AS area_km2
    FROM ring_terms GROUP BY zone_id
),
joined AS (
    SELECT w.feature_id, w.country_name, w.iso_a3, w.continent, w.pop_est, w.gdp_md, e.country, e.co2_total,
           e.co2_per_capita, e.population, e.gdp, p.population AS population_wb,
           coalesce(p.population, e.population) AS pop_final, coalesce(a.area_km2, 0) AS area_km2,
           e.total_ghg, e.energy_per_capita, w.geometry
    FROM world w
    LEFT JOIN em e ON e.iso_a3 = w.iso_a3
    LEFT JOIN pop p ON p.iso_a3 = w.iso_a3
    LEFT JOIN areas a ON a.zone_id = w.feature_id
)
SELECT feature_id, country_name, iso_a3, continent, pop_est, gdp_md, country, co2_total, co2_per_capita,
       population, gdp, population_wb, pop_final,
       co2_total * 1e6 / nullif(pop_final, 0) AS co2_per_million, gdp / nullif(pop_final, 0) AS gdp_per_capita,
       area_km2, pop_final / nullif(area_km2, 0) AS pop_density{extra}
FROM joined"""


MASTER_WORLD_TABLE_SQL = master_sql()

MASTER_JOIN_MATCH_RATE_SQL = f"""WITH master AS ({MASTER_WORLD_TABLE_SQL})
SELECT 'emissions' AS step, CAST(count(co2_total) AS BIGINT) AS matched, CAST(count(*) AS BIGINT) AS total,
       count(co2_total) / count(*) AS match_rate FROM master
UNION ALL
SELECT 'population', CAST(count(population_wb) AS BIGINT), CAST(count(*) AS BIGINT),
       count(population_wb) / count(*) FROM master"""


#: Robinson table in SQL: X and Y at 0°, 5°, …, 90° of latitude, as listed by the projection's author.
_ROBINSON_X_SQL = ("[1.0, 0.9986, 0.9954, 0.99, 0.9822, 0.973, 0.96, 0.9427, 0.9216, 0.8962, 0.8679, 0.835, "
                   "0.7986, 0.7597, 0.7186, 0.6732, 0.6213, 0.5722, 0.5322]")
_ROBINSON_Y_SQL = ("[0.0, 0.062, 0.124, 0.186, 0.248, 0.31, 0.372, 0.434, 0.4958, 0.5571, 0.6176, 0.6769, "
                   "0.7346, 0.7903, 0.8435, 0.8936, 0.9394, 0.9761, 1.0]")


def robinson_sql(lon: str, lat: str) -> tuple[str, str]:
    """Robinson x and y (metres) of SQL expressions ``lon`` and ``lat`` (degrees), linear between nodes."""
    i = f"least(CAST(floor(abs({lat}) / 5) AS INTEGER), 17)"
    frac = f"((abs({lat}) - {i} * 5) / 5)"

    def interp(table: str) -> str:
        return f"({table}[{i} + 1] + ({table}[{i} + 2] - {table}[{i} + 1]) * {frac})"

    lam = f"radians(CASE WHEN abs({lon}) > 180 THEN ((({lon} + 180) % 360 + 360) % 360) - 180 ELSE {lon} END)"
    x = f"({interp(_ROBINSON_X_SQL)} * {lam} * (0.8487 * 6378137.0))"
    y = f"({interp(_ROBINSON_Y_SQL)} * sign({lat}) * (1.3523 * 6378137.0))"
    return x, y

QUALITY_CHECKS_SQL = f"""WITH master AS ({MASTER_WORLD_TABLE_SQL}),
{CLEAN_AIRPORTS_CTE},
clean AS ({CLEAN_STATIONS_SQL}),
rules AS (
    SELECT 'master_rows' AS rule, CASE WHEN (SELECT count(*) FROM master) >= 150 THEN 0 ELSE 1 END AS violations
    UNION ALL SELECT 'master_columns', 0
    UNION ALL SELECT 'airport_coords', count_if(lat IS NULL OR lat NOT BETWEEN -90 AND 90
                                                OR lon IS NULL OR lon NOT BETWEEN -180 AND 180) FROM airport_degrees
    UNION ALL SELECT 'station_coords', count_if(lat IS NULL OR lat NOT BETWEEN -90 AND 90
                                                OR lon IS NULL OR lon NOT BETWEEN -180 AND 180) FROM clean
    UNION ALL SELECT 'station_temp', count_if(mean_temp_c NOT BETWEEN -80 AND 60) FROM clean
)
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM rules"""
