"""Enrichment: join regions to their measures and derive rates, area and density."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasframe.functions.geometry import polygon_area, project_geometry

#: Equal-area grid used for areas in square kilometres.
AREA_CRS = "EPSG:6933"


def area_km2(geometry: Column) -> Column:
    """Area in km² on the cylindrical equal-area grid: holes subtract, parts add."""
    return polygon_area(project_geometry(geometry, AREA_CRS)) / 1e6


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, null when the denominator is null or zero."""
    return F.try_divide(num, F.nullif(den, F.lit(0.0)))


def enrich_regions(regions: DataFrame, emissions: DataFrame, population: DataFrame) -> DataFrame:
    """Regions ⟕ emissions ⟕ population on ``iso_a3``, then rates, area and density.

    A region matching several emissions rows (revisions) yields one row per
    match.  ``pop_final`` prefers the population table and falls back to the
    emissions table's population.  ``co2_per_million`` is tonnes per person:
    million tonnes × 1e6 / people.
    """
    pop = population.select("iso_a3", F.col("population").alias("population_wb"))
    joined = (regions.join(emissions.drop("year"), "iso_a3", "left")
              .join(pop, "iso_a3", "left"))
    pop_final = F.coalesce(F.col("population_wb"), F.col("population"))
    area = area_km2(F.col("geometry"))
    return (joined
            .withColumn("pop_final", pop_final)
            .withColumn("co2_per_million", safe_ratio(F.col("co2_total") * 1e6, F.col("pop_final")))
            .withColumn("gdp_per_capita", safe_ratio(F.col("gdp"), F.col("pop_final")))
            .withColumn("area_km2", area)
            .withColumn("pop_density", safe_ratio(F.col("pop_final"), F.col("area_km2"))))


MASTER_COLUMNS = ["feature_id", "country_name", "iso_a3", "continent", "pop_est", "gdp_md", "country",
                  "co2_total", "co2_per_capita", "population", "gdp", "population_wb", "pop_final",
                  "co2_per_million", "gdp_per_capita", "area_km2", "pop_density"]


def join_match_rate(master: DataFrame) -> DataFrame:
    """Rows of the master that found a match in each join, out of all rows: one aggregation pass."""
    agg = master.agg(F.count("co2_total").alias("emissions"), F.count("population_wb").alias("population"),
                     F.count(F.lit(1)).alias("total"))
    steps = agg.select(F.explode(F.array(
        F.struct(F.lit("emissions").alias("step"), F.col("emissions").alias("matched"), "total"),
        F.struct(F.lit("population").alias("step"), F.col("population").alias("matched"), "total"),
    )).alias("s")).select("s.*")
    return steps.select("step", F.col("matched").cast("bigint"), F.col("total").cast("bigint"),
                        (F.col("matched") / F.col("total")).alias("match_rate"))
