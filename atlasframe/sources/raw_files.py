"""The raw inputs as they are published: GeoJSON, CSV with a header, and positional ``.dat`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlasframe.sources.files import POSITIONAL_NULL, geojson_geometry, read_positional_csv
from atlasframe.sources.records import read_csv_records, read_json_members
from atlasframe.sources.tables import SCHEMAS

_FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([T.StructField("type", T.StringType()),
                                            T.StructField("coordinates", T.StringType())]))])


def read_feature_collection(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """GeoJSON features as rows of ``schema``; properties are found by name, whatever its letter case.

    Properties that a feature lacks, or that do not parse as the declared type, are null.
    """
    features = (read_json_members(spark, path, _FEATURE).where(F.col("type") == "Feature")
                .select(F.transform_keys("properties", lambda key, _: F.lower(key)).alias("p"), "geometry"))
    columns = [geojson_geometry(F.col("geometry.type"), F.col("geometry.coordinates")).alias("geometry")
               if field.name == "geometry" else
               F.try_element_at("p", F.lit(field.name.lower())).try_cast(field.dataType).alias(field.name)
               for field in schema.fields]
    return features.select(*columns)


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV file with a header as rows of ``schema``; columns are found by name, so their order is free.

    Empty fields are null and quoted empty fields are empty text.  Values may hold line breaks.
    """
    named = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path).columns
    texts = T.StructType([T.StructField(name, T.StringType()) for name in named])
    raw = read_csv_records(spark, path, texts, header=True, null=POSITIONAL_NULL)
    return raw.select(*(F.col(f"`{field.name}`").try_cast(field.dataType).alias(field.name) for field in schema.fields))


#: File name and reader of each raw input.
READERS = {
    "countries": ("countries.geojson", read_feature_collection),
    "emission_panel": ("emission_panel.csv", read_headed_csv),
    "population_panel": ("population_panel.csv", read_headed_csv),
    "weather_stations": ("weather_stations.csv", read_headed_csv),
    "airports": ("airports.dat", read_positional_csv),
    "air_routes": ("air_routes.dat", read_positional_csv),
}


def read_raw(spark: SparkSession, files_dir: str, name: str) -> DataFrame:
    """One raw input, with the columns and types of the table of that name."""
    file, reader = READERS[name]
    return reader(spark, f"{files_dir.rstrip('/')}/{file}", SCHEMAS[name])
