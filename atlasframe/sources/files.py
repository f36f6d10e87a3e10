"""File sources and sinks: positional text files, GeoJSON and stored layers.

Readers always take an explicit schema.  Sinks write through the DataFrame
writer so that every task writes its own part files; nothing is gathered on
the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlasframe.sources.records import read_csv_records, read_json_members
from atlasframe.sources.tables import AIR_ROUTES, AIRPORTS, GEOMETRY

#: Column order of the headerless airport file (14 fields) and route file (9 fields).
AIRPORT_FIELDS = [f.name for f in AIRPORTS.fields]
ROUTE_FIELDS = [f.name for f in AIR_ROUTES.fields]

#: Text that stands for a missing value in the positional files.
POSITIONAL_NULL = "\\N"


def read_positional_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headerless, comma-separated file whose columns are known by position; many tasks share a large file."""
    return read_csv_records(spark, path, schema, header=False, null=POSITIONAL_NULL)


def read_airports_file(spark: SparkSession, path: str) -> DataFrame:
    """Airports as a positional file; coordinates are kept as raw text for later parsing."""
    return read_positional_csv(spark, path, AIRPORTS)


def read_routes_file(spark: SparkSession, path: str) -> DataFrame:
    return read_positional_csv(spark, path, AIR_ROUTES)


def _pairs_to_vertices(rings: Column) -> Column:
    return F.transform(rings, lambda ring: F.transform(
        ring, lambda v: F.struct(F.get(v, 0).alias("x"), F.get(v, 1).alias("y"))))


_POLYGON = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
_MULTIPOLYGON = T.ArrayType(_POLYGON)


def geojson_geometry(geom_type: Column, coordinates_json: Column) -> Column:
    """Polygon or MultiPolygon coordinates (JSON text) as the parts/rings/vertices layout."""
    polygon = F.array(_pairs_to_vertices(F.from_json(coordinates_json, _POLYGON)))
    multi = F.transform(F.from_json(coordinates_json, _MULTIPOLYGON), _pairs_to_vertices)
    return (F.when(geom_type == "Polygon", polygon)
            .when(geom_type == "MultiPolygon", multi)
            .cast(GEOMETRY))


def read_geojson(spark: SparkSession, path: str, properties: T.StructType,
                 line_delimited: bool = False, upper_case: bool = True) -> DataFrame:
    """One row per GeoJSON feature with its properties as columns and a ``geometry`` column.

    Many tasks share a large file, be it one FeatureCollection or one Feature per
    line (``line_delimited``).
    Property names are upper-cased unless ``upper_case`` is false.
    """
    geometry = T.StructType([T.StructField("type", T.StringType()),
                             T.StructField("coordinates", T.StringType())])
    feature = T.StructType([T.StructField("type", T.StringType()),
                            T.StructField("properties", properties),
                            T.StructField("geometry", geometry)])
    if line_delimited:
        features = spark.read.schema(feature).json(path)
    else:
        features = read_json_members(spark, path, feature).where(F.col("type") == "Feature")
    props = [F.col(f"properties.`{f.name}`").alias(f.name.upper() if upper_case else f.name)
             for f in properties.fields]
    return features.select(*props, geojson_geometry(F.col("geometry.type"),
                                                    F.col("geometry.coordinates")).alias("geometry"))


def feature_json(properties: list[str], geometry: str = "geometry") -> Column:
    """A GeoJSON Feature object as one JSON text; the geometry becomes a MultiPolygon."""
    coords = F.transform(F.col(geometry), lambda part: F.transform(
        part, lambda ring: F.transform(ring, lambda v: F.array(v["x"], v["y"]))))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[F.col(p) for p in properties]).alias("properties"),
        F.when(F.col(geometry).isNotNull(),
               F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates")))
        .alias("geometry"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})


def write_layer(df: DataFrame, path: str) -> DataFrame:
    """Store a table as Parquet, replacing an earlier version, and read it back.

    Reading the stored copy back cuts the lineage: later stages start from the
    files, and a lost executor only recomputes from them.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Write a small report table as CSV with a header row, in a single part file."""
    df.coalesce(1).write.mode("overwrite").option("header", "true").csv(path)
