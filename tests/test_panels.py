"""Jobs over every year of the panel, the cleaning ledger, and layers of any measure."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from atlasframe.operators import classify as C
from atlasframe.operators import network, spatial
from atlasframe.plans import autocorrelation, classification, flow_analysis, layers, preprocess
from atlasframe.plans.workspace import stored_table
from tests.compare import assert_same


def test_classes_by_year_match_sql(spark, tables, duck):
    assert_same(layers.classify_by_year(spark, tables), duck.execute(layers.CLASSIFY_BY_YEAR_SQL))


@pytest.mark.parametrize("scheme", C.SCHEMES)
def test_grouped_breaks_equal_those_of_each_group_alone(spark, scheme):
    rng = np.random.default_rng(3)
    rows = [(g, float(v)) for g in (1, 2) for v in rng.integers(0, 50 * g, 60)]
    df = spark.createDataFrame(rows, "g int, v double")
    grouped = {r["g"]: r["breaks"] for r in C.grouped_breaks(df, "v", ["g"], scheme, 4).collect()}
    for g in (1, 2):
        assert grouped[g] == pytest.approx(C.breaks_for(df.where(F.col("g") == g), "v", scheme, 4))


def test_yearly_moran_equals_one_year_alone(spark):
    borders = [(1, 2), (2, 3), (3, 4), (4, 1), (1, 3)]
    pairs = spark.createDataFrame([*borders, *((b, a) for a, b in borders)], "feature_id long, neighbor_id long")
    values = [(2000, 1, 1.0), (2000, 2, 4.0), (2000, 3, 2.0), (2000, 4, 7.0), (2001, 1, 5.0), (2001, 2, 3.0), (2001, 3, 9.0),
              (2002, 1, 0.1), (2002, 2, 0.1), (2002, 3, 0.1), (2003, 4, 2.0)]
    df = spark.createDataFrame(values, "year int, feature_id long, value double")
    got = {r["year"]: r for r in spatial.yearly_moran(df, pairs).collect()}
    for year in (2000,):
        one = df.where(F.col("year") == year).select("feature_id", F.col("value").alias("y"))
        here = one.select("feature_id")
        weights = spatial.row_standardize(pairs.join(here, "feature_id").join(
            here.withColumnRenamed("feature_id", "neighbor_id"), "neighbor_id").select("feature_id", "neighbor_id"), key="feature_id")
        want = spatial.global_moran(spatial.spatial_lag(one, weights, key="feature_id"), weights, key="feature_id").first()
        for name in ("n", "moran_i", "expected_i", "z_score", "p_value"):
            assert got[year][name] == pytest.approx(want[name]), (year, name)
    assert got[2002]["moran_i"] is None and got[2002]["p_value"] is None
    assert got[2003]["n"] == 1 and got[2003]["expected_i"] is None


def test_emissions_clustering_covers_all_years(spark, tables):
    rows = autocorrelation.emissions_clustering(spark, tables).collect()
    assert len(rows) == len({r["year"] for r in rows}) > 100
    assert all(r["p_value"] is None or r["p_value"] == pytest.approx(math.erfc(abs(r["z_score"]) / math.sqrt(2))) for r in rows)


def test_ledger_accounts_for_every_row(spark, tables):
    rows = preprocess.cleaning_ledger(spark, tables).collect()
    for name, outcomes in preprocess.OUTCOMES.items():
        mine = {r["outcome"]: r["n_rows"] for r in rows if r["table_name"] == name}
        assert set(mine) == set(outcomes)
        assert sum(mine.values()) == preprocess.read_table(spark, tables, name).count()
    kept = {r["table_name"]: r["n_rows"] for r in rows if r["outcome"] == "kept"}
    assert kept["air_routes"] == preprocess.geocoded_routes(spark, tables).count()
    assert kept["airports"] == preprocess.airports(spark, tables).count()
    assert kept["countries"] == preprocess.world_countries(spark, tables).count()
    assert stored_table(spark, "dropped_rows").count() == sum(r["n_rows"] for r in rows if r["outcome"] != "kept")


def test_betweenness_of_inverse_counts_ties_exactly(spark):
    pairs = spark.createDataFrame([("a", "b", 1), ("b", "c", 1), ("a", "c", 5), ("c", "d", 2)], "country_a string, country_b string, num_routes long")
    graph = network.flow_graph(pairs)
    value = {r["country"]: r["betweenness"] for r in network.betweenness(graph, "inverse", exact=True).collect()}
    assert value == pytest.approx({"a": 0, "b": 0, "c": 2 / 3, "d": 0})
    # a-b-c is 1/3 + 1/6 and a-c is 1/2: both paths count, whatever all counts are multiplied by
    for times in (1, 7, 49):
        tied = spark.createDataFrame([("a", "b", 3 * times), ("b", "c", 6 * times), ("a", "c", 2 * times)], pairs.schema)
        value = {r["country"]: r["betweenness"] for r in network.betweenness(network.flow_graph(tied), "inverse", exact=True).collect()}
        assert value == pytest.approx({"a": 0, "b": 0.5, "c": 0})


def test_both_readings_of_route_counts(spark, tables):
    got = flow_analysis.betweenness_inverse_weights(spark, tables, top_n=100)
    want = {r["country"]: r["betweenness"] for r in flow_analysis.betweenness(spark, tables).collect()}
    assert {r["country"]: r["by_count"] for r in got.collect()} == pytest.approx(want)


def test_measure_layers_agree_with_the_choropleth(spark, tables):
    every = layers.measure_choropleths(spark, tables)
    mine = sorted(map(repr, every.where("metric = 'co2_per_capita'").select("feature_id", "value", "class_id").collect()))
    one = layers.choropleth_layer(spark, tables).select("feature_id", "value", F.col("class_id").cast("int").alias("class_id"))
    assert mine == sorted(map(repr, one.collect()))
    assert every.count() == len(layers.DASHBOARD_METRICS) * one.count()
    with pytest.raises(ValueError):
        layers.measure_choropleths(spark, tables, measures=["no_such_measure"])


def test_geojson_comes_back_unchanged(spark, tables):
    rows = layers.geojson_round_trip(spark, tables)
    assert rows.where("not same").isEmpty() and rows.count() == preprocess.master(spark, tables).count()
    assert stored_table(spark, "geojson_missing").isEmpty()


def test_scheme_comparison_scores(spark, tables):
    values = np.array([r["v"] for r in classification.positive_values(spark, tables).collect()])
    rows = {r["scheme"]: r for r in classification.compare_classifications(spark, tables).collect()}
    assert set(rows) == set(classification.COMPARED_SCHEMES)
    for scheme, row in rows.items():
        breaks = C.breaks_for(classification.positive_values(spark, tables), "v", scheme, row["k"])
        cls = np.searchsorted(breaks, values, side="left")
        adcm = sum(np.abs(values[cls == k] - np.median(values[cls == k])).sum() for k in set(cls))
        assert row["adcm"] == pytest.approx(adcm, rel=1e-6)
        assert row["breaks"].split(", ") == [f"{b:.2f}" for b in breaks]


def test_nothing_stays_cached(spark, tables):
    spark.catalog.clearCache()
    for job in (classification.breaks_natural, classification.bivariate_classes, layers.burden_layer,
                autocorrelation.local_moran, flow_analysis.symbol_layer, flow_analysis.network_summary):
        job(spark, tables).collect()
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == 0
