"""Explicit schemas and readers for the raw input tables.

Every source is read with a declared schema, never an inferred one, so that
a malformed file fails at the scan instead of producing a silently different
type three stages later.  Reading Parquet with a schema also lets Catalyst
prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
#: parts -> rings -> vertices; the first ring of a part is its shell.
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()

COUNTRIES = _schema(
    ("feature_id", L), ("name", S), ("admin", S), ("name_long", S), ("iso_a3", S),
    ("adm0_a3", S), ("sov_a3", S), ("iso_a2", S), ("continent", S), ("region_un", S),
    ("pop_est", D), ("gdp_md", D), ("subregion", S), ("region_wb", S), ("geometry", GEOMETRY),
)
EMISSION_PANEL = _schema(
    ("iso_code", S), ("country", S), ("year", I), ("co2", D), ("co2_per_capita", D),
    ("methane", D), ("nitrous_oxide", D), ("total_ghg", D), ("population", D), ("gdp", D),
    ("energy_per_capita", D), ("share_global_co2", D), ("cumulative_co2", D),
)
POPULATION_PANEL = _schema(("country_code", S), ("country_name", S), ("year", I), ("value", D))
ZONE_FEATURES = _schema(
    ("zone_id", L), ("iso_a3", S), ("name", S), ("pop_est", D), ("gdp_md", D), ("geometry", GEOMETRY),
)
#: Airports as a positional airport file is read: coordinates stay raw text.
AIRPORTS = _schema(
    ("airport_id", L), ("name", S), ("city", S), ("country", S), ("iata", S), ("icao", S),
    ("lat", S), ("lon", S), ("altitude", L), ("timezone", D), ("dst", S), ("tz_db", S),
    ("type", S), ("source", S),
)
AIR_ROUTES = _schema(
    ("airline", S), ("airline_id", L), ("src_iata", S), ("src_id", L), ("dst_iata", S),
    ("dst_id", L), ("codeshare", S), ("stops", L), ("equipment", S),
)
WEATHER_STATIONS = _schema(
    ("station_id", S), ("city", S), ("country", S), ("lat", D), ("lon", D), ("mean_temp_c", D),
)

SCHEMAS: dict[str, T.StructType] = {
    "countries": COUNTRIES,
    "emission_panel": EMISSION_PANEL,
    "population_panel": POPULATION_PANEL,
    "zone_features": ZONE_FEATURES,
    "airports": AIRPORTS,
    "air_routes": AIR_ROUTES,
    "weather_stations": WEATHER_STATIONS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark resolves it against."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _listing(spark: SparkSession, path: str) -> list:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return list(fs.listStatus(hpath)) if fs.exists(hpath) else []


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The folders directly inside ``path``; none if it does not exist."""
    return [entry.getPath().toString() for entry in _listing(spark, path) if entry.isDirectory()]


def table_state(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Names, sizes and times of a raw table's files: changes when the table does."""
    files = _listing(spark, table_path(tables_dir, name))
    return ",".join(sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in files))
