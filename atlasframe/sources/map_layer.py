"""Stored polygon layers from which one map window is read without opening the other files.

Rows are stored along a space-filling curve, so that neighbours share files, and
a small index beside them holds the bounding box of each file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Binary digits of each coordinate that order the rows: cells of 360 / 2**16 degrees.
DIGITS = 16
BOX = ("min_x", "max_x", "min_y", "max_y")


def along_curve(x: Column, y: Column) -> Column:
    """Where a point in degrees lies on the Z-shaped curve, which deals the digits of both coordinates out in turn."""
    cells = [F.least(F.greatest(F.floor((value + 180) / 360 * (1 << DIGITS)), F.lit(0)), F.lit((1 << DIGITS) - 1)).cast("long") for value in (x, y)]
    digits = (F.shiftleft(F.shiftright(cell, digit).bitwiseAND(1), 2 * digit + place) for place, cell in enumerate(cells) for digit in range(DIGITS))
    return reduce(Column.bitwiseOR, digits)


def write_map_layer(layer: DataFrame, path: str, geometry: str = "geometry") -> None:
    """Store a layer at ``path`` with an index of its files; rows without vertices are on no map and are left out."""
    spark = layer.sparkSession
    vertices = F.flatten(F.flatten(geometry))
    x, y = vertices["x"], vertices["y"]
    sides = [side.alias(name) for side, name in zip((F.array_min(x), F.array_max(x), F.array_min(y), F.array_max(y)), BOX, strict=True)]
    boxed = layer.select(F.struct(*(F.col(f"`{name}`") for name in layer.columns)).alias("row"), *sides).where("min_x is not null and min_y is not null")
    place = along_curve((F.col("min_x") + F.col("max_x")) / 2, (F.col("min_y") + F.col("max_y")) / 2)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = boxed.withColumn("place", place).repartitionByRange(partitions, "place").sortWithinPartitions("place")
    ordered.drop("place").write.parquet(f"{path}/rows")
    extremes = [{"min": F.min, "max": F.max}[name[:3]](name).alias(name) for name in BOX]
    files = spark.read.parquet(f"{path}/rows").groupBy(F.col("_metadata.file_path").alias("file")).agg(*extremes)
    files.coalesce(1).write.parquet(f"{path}/index")


def _meets(west: float, south: float, east: float, north: float) -> Column:
    """Whether a bounding box shares a point with the window, which crosses the date line if ``west`` is above ``east``."""
    reaches_west, reaches_east = F.col("max_x") >= west, F.col("min_x") <= east
    across = reaches_west | reaches_east if west > east else reaches_west & reaches_east
    return across & (F.col("max_y") >= south) & (F.col("min_y") <= north)


def read_window(spark: SparkSession, path: str, west: float, south: float, east: float, north: float) -> DataFrame:
    """The rows whose bounding box meets the window, edges included, from the files that can hold any."""
    window = _meets(west, south, east, north)
    files = [row["file"] for row in spark.read.parquet(f"{path}/index").where(window).select("file").collect()]
    rows = spark.read.parquet(*files) if files else spark.read.parquet(f"{path}/rows").where("false")
    return rows.where(window).select("row.*")
