"""Cleaning operators on small made-up rows, including the awkward ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from atlasframe.operators import clean, enrich, flows, scale


def test_parse_decimal_accepts_only_plain_numbers(spark):
    texts = [" 12.5 ", "12,5", "n/a", "", None, "-0.25", "+3.", ".5", "1e5", "12.5.1", "\\N"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(clean.parse_decimal(F.col("t"))).collect()]
    assert got == [12.5, None, None, None, None, -0.25, 3.0, 0.5, None, None, None]


def test_patch_keys_then_drop_missing(spark):
    rows = [("France", "-99"), ("Norway", "-99"), ("Kosovo", None), ("Somaliland", "-99"), ("Atlantis", "-99"),
            ("france", "-99"), ("Peru", "PER"), ("Somalia", "SOM")]
    df = spark.createDataFrame(rows, "name string, iso string")
    got = sorted((r["name"], r["iso"]) for r in clean.patch_keys(df, "iso", "name").collect())
    assert got == [("France", "FRA"), ("Kosovo", "XKX"), ("Norway", "NOR"), ("Peru", "PER"),
                   ("Somalia", "SOM"), ("Somaliland", "SOM")]


def test_resolve_columns_takes_first_present_column(spark):
    df = spark.createDataFrame([(None, "Adminland", "AAA")], "NAME string, admin string, adm0_a3 string")
    out = clean.resolve_columns(df, {"country_name": ["name", "admin"], "iso_a3": ["iso_a3", "adm0_a3"]}, key="iso_a3")
    row = out.first()
    assert out.columns == ["country_name", "iso_a3"]
    assert row["country_name"] is None and row["iso_a3"] == "AAA"
    with pytest.raises(ValueError):
        clean.resolve_columns(df, {"iso_a3": ["iso_a3"]}, key="iso_a3")


def test_validate_points_bounds_are_inclusive(spark):
    rows = [(90.0, 180.0, 1.0), (-90.0, -180.0, 1.0), (999.99, 0.0, 1.0), (None, 0.0, 1.0), (0.0, 180.0001, 1.0),
            (0.0, 0.0, None)]
    df = spark.createDataFrame(rows, "lat double, lon double, mean_temp_c double")
    assert clean.validate_points(df).count() == 2


def test_impute_ratio_fills_only_missing_and_guards_zero(spark):
    rows = [(None, 2.0, 4e6), (7.0, 2.0, 4e6), (None, 2.0, 0.0), (None, None, 4e6)]
    df = spark.createDataFrame(rows, "v double, total double, pop double")
    got = [r[0] for r in df.select(clean.impute_ratio(F.col("v"), F.col("total"), F.col("pop"))).collect()]
    assert got == [0.5, 7.0, None, None]


def test_safe_ratio_and_floor_missing(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "a double, b double")
    assert [r[0] for r in df.select(enrich.safe_ratio(F.col("a"), F.col("b"))).collect()] == [None, None, 1.5]
    vals = spark.createDataFrame([(None,), (-99.0,), (5.0,)], "v double")
    assert [r[0] for r in vals.select(scale.floor_missing(F.col("v"))).collect()] == [0.0, 0.0, 5.0]


def test_degrees_count_repeats_and_unknown_ends(spark):
    routes = spark.createDataFrame([("A", "B"), ("A", "B"), ("B", "ZZZZZ"), ("A", "A")], "src_iata string, dst_iata string")
    got = {r["code"]: (r["departures"], r["arrivals"]) for r in flows.node_degrees(routes).collect()}
    assert got == {"A": (3, 1), "B": (1, 2), "ZZZZZ": (0, 1)}


def test_lookup_prefers_smallest_id_for_shared_code(spark):
    airports = spark.createDataFrame([(2, "X", 1.0, 1.0, "P"), (1, "X", 5.0, 5.0, "Q"), (3, "Y", 0.0, 0.0, "R")],
                                     "airport_id long, iata string, lat double, lon double, country string")
    got = {r["code"]: r["country"] for r in flows.airport_lookup(airports).collect()}
    assert got == {"X": "Q", "Y": "R"}
    assert [(r["iata"], r["n_airports"], r["kept_airport_id"]) for r in flows.repeated_codes(airports).collect()] == \
        [("X", 2, 1)]


def test_flow_width_known_answer(spark):
    df = spark.createDataFrame([(50.0,)], "v double")
    assert df.select(scale.flow_width(F.col("v"), 0.0, 100.0, 0.5, 6.0)).first()[0] == pytest.approx(3.25)
    assert df.select(scale.flow_width(F.col("v"), 50.0, 50.0, 0.5, 6.0)).first()[0] == pytest.approx(0.5)


def test_scale_symbols_known_answer(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 10.0), (3, 100.0), (4, 1000.0)], "id int, v double")
    got = [r["size"] for r in scale.scale_symbols(df, "v", 10, 1000, "area").orderBy("id").collect()]
    assert got == pytest.approx([10, 18.918919, 108.108108, 1000], abs=1e-5)


def test_coordinates_lose_white_space_of_any_kind(spark):
    rows = spark.createDataFrame([("\t12.5 \n",), (" -3",), ("12,5",), ("",)], "text string")
    assert [r[0] for r in rows.select(clean.parse_decimal(F.col("text"))).collect()] == [12.5, -3.0, None, None]
