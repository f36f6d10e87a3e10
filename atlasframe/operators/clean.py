"""Cleaning: consistent keys, lenient parsing and validation of the raw tables.

Each function is DataFrame in, DataFrame out, made of filters, projections
and casts that Catalyst pushes into the scans.  Deduplication of exact copies
is a keyed aggregation, so it shuffles once on the key and combines map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Country names whose ISO key is patched before keys of '-99' are dropped.
ISO_PATCHES = {"France": "FRA", "Norway": "NOR", "Kosovo": "XKX", "Somaliland": "SOM"}
#: Marker the boundary and statistics files use for a missing value.
MISSING_MARKER = "-99"
#: Prefix of the emissions panel's aggregate (non-country) codes.
AGGREGATE_PREFIX = "OWID"
#: Positional files write a missing value as this text.
POSITIONAL_NULL = "\\N"
#: Text accepted as a plain decimal coordinate once surrounding white space is trimmed.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

#: Candidate source columns per cleaned column of the country layer, first present wins.
COUNTRY_COLUMNS = {
    "country_name": ["name", "admin", "name_long"],
    "iso_a3": ["iso_a3", "adm0_a3", "sov_a3"],
    "iso_a2": ["iso_a2"],
    "continent": ["continent", "region_un"],
    "pop_est": ["pop_est"],
    "gdp_md": ["gdp_md", "gdp_md_est"],
    "subregion": ["subregion", "region_wb"],
    "geometry": ["geometry"],
}


def normalize_headers(df: DataFrame, style: str = "snake", keep: tuple[str, ...] = ("geometry",)) -> DataFrame:
    """Rename columns: ``upper`` upper-cases all but ``keep``; ``snake`` trims, lower-cases, spaces → ``_``."""
    if style == "upper":
        names = [c if c in keep else c.upper() for c in df.columns]
    elif style == "snake":
        names = [c.strip().lower().replace(" ", "_") for c in df.columns]
    else:
        raise ValueError(f"unknown header style {style!r}")
    return df.toDF(*names)


def resolve_columns(df: DataFrame, candidates: dict[str, list[str]], key: str | None = None) -> DataFrame:
    """Each target takes the first candidate column present in the schema (not a row-wise coalesce).

    Targets with no candidate present are left out, except ``key`` columns which must resolve.
    """
    present = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for target, options in candidates.items():
        source = next((present[o.lower()] for o in options if o.lower() in present), None)
        if source is None:
            if target == key:
                raise ValueError(f"no column for {target!r} among {options}")
            continue
        cols.append(F.col(f"`{source}`").alias(target))
    return df.select(*cols)


def patch_keys(df: DataFrame, key: str, name: str, patches: dict[str, str] = ISO_PATCHES,
               drop_value: str = MISSING_MARKER) -> DataFrame:
    """Override ``key`` for rows whose ``name`` is listed, then drop null and ``drop_value`` keys."""
    lookup = F.create_map(*[F.lit(v) for kv in patches.items() for v in kv])
    patched = F.coalesce(F.try_element_at(lookup, F.col(name)), F.col(key))
    return (df.withColumn(key, patched)
            .filter(F.col(key).isNotNull() & (F.col(key) != drop_value)))


def clean_world_countries(countries: DataFrame) -> DataFrame:
    """Country polygon layer with resolved names, patched ISO keys and no '-99' keys.

    One row per feature id (a feature listed twice counts once).  The name
    column decides the country name even where it is null; ``iso_a3`` need not
    be unique afterwards.
    """
    resolved = resolve_columns(countries.dropDuplicates(["feature_id"]),
                               {"feature_id": ["feature_id"], **COUNTRY_COLUMNS}, key="iso_a3")
    return patch_keys(resolved, "iso_a3", "country_name")


def real_country_codes(code: Column, prefix: str = AGGREGATE_PREFIX) -> Column:
    """Predicate: a non-null, non-empty code that is not an aggregate."""
    return code.isNotNull() & (code != "") & ~code.startswith(prefix)


def impute_ratio(value: Column, total: Column, denominator: Column, scale: float = 1e6) -> Column:
    """``value``, or ``total · scale / denominator`` when it is missing; null on a zero denominator."""
    return F.coalesce(value, F.try_divide(total * scale, F.nullif(denominator, F.lit(0.0))))


EMISSION_MEASURES = ["co2_per_capita", "methane", "nitrous_oxide", "total_ghg", "population", "gdp",
                     "energy_per_capita", "share_global_co2", "cumulative_co2"]


def emissions_snapshot(panel: DataFrame, year: int | None = 2020) -> DataFrame:
    """Country rows of one year, or of all years if it is None: aggregates dropped, keys renamed, per-capita values filled.

    Exact copies of a row count once; revisions of a key (same code and year,
    other values) are all kept.
    """
    rows = panel.filter(real_country_codes(F.col("iso_code")))
    rows = (rows if year is None else rows.filter(F.col("year") == year)).distinct()
    return rows.select(
        F.col("iso_code").alias("iso_a3"), "country", "year", F.col("co2").alias("co2_total"),
        impute_ratio(F.col("co2_per_capita"), F.col("co2"), F.col("population")).alias("co2_per_capita"),
        *EMISSION_MEASURES[1:],
    )


def population_snapshot(panel: DataFrame, year: int = 2020) -> DataFrame | None:
    """``(iso_a3, population)`` for one year from a population panel, or None if a column is missing.

    Headers are normalised first; the code column is ``country_code`` or else ``country.code``.
    """
    df = normalize_headers(panel, "snake")
    code = next((c for c in ("country_code", "country.code") if c in df.columns), None)
    if code is None or "year" not in df.columns or "value" not in df.columns:
        return None
    return (df.filter((F.col("year") == year) & F.col(f"`{code}`").isNotNull() & F.col("value").isNotNull())
            .select(F.col(f"`{code}`").alias("iso_a3"), F.col("value").cast("double").alias("population")))


def population_from_emissions(emissions: DataFrame) -> DataFrame:
    return emissions.filter(F.col("population").isNotNull()).select("iso_a3", "population")


def parse_decimal(text: Column) -> Column:
    """Text without surrounding white space of any kind parsed as a plain decimal number, else null ('12,5', 'n/a', '' give null)."""
    t = F.regexp_extract(text, r"^\s*(.*?)\s*$", 1)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def clean_airports(airports: DataFrame) -> DataFrame:
    """Airports with a non-empty IATA code and parsable coordinates (no range check)."""
    parsed = airports.withColumn("lat", parse_decimal(F.col("lat"))).withColumn("lon", parse_decimal(F.col("lon")))
    return parsed.filter(F.col("iata").isNotNull() & (F.col("iata") != "")
                         & F.col("lat").isNotNull() & F.col("lon").isNotNull())


def known_code(code: Column) -> Column:
    return code.isNotNull() & (code != POSITIONAL_NULL)


def clean_routes(routes: DataFrame) -> DataFrame:
    """Routes whose both endpoint codes are present; exact repeats stay separate rows."""
    return routes.filter(known_code(F.col("src_iata")) & known_code(F.col("dst_iata")))


def validate_points(df: DataFrame, lat: str = "lat", lon: str = "lon", value: str = "mean_temp_c") -> DataFrame:
    """Rows with lat, lon and value present and lat in [−90, 90], lon in [−180, 180], bounds inclusive."""
    return df.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull() & F.col(value).isNotNull()
                     & F.col(lat).between(-90.0, 90.0) & F.col(lon).between(-180.0, 180.0))


def clean_stations(stations: DataFrame) -> DataFrame:
    """Valid stations; exact copies of a station row count once."""
    return validate_points(stations).distinct()
