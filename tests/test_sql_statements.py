"""Jobs against independent SQL statements of what they return, over the smallest tables and the odd copy."""

from __future__ import annotations

import pytest

from atlasframe.plans import (classification, flow_analysis, layers, preprocess,
                              )
from atlasframe.streaming import flows as streaming_flows
from tests.compare import assert_same

CASES = [
    ("airports_with_degrees", preprocess.airports_with_degrees, preprocess.AIRPORTS_WITH_DEGREES_SQL),
    ("geocoded_routes", preprocess.geocoded_routes, preprocess.GEOCODED_ROUTES_SQL),
    ("clean_stations", preprocess.stations, preprocess.CLEAN_STATIONS_SQL),
    ("master_world_table", lambda s, d: preprocess.master(s, d).drop("geometry"), preprocess.MASTER_WORLD_TABLE_SQL),
    ("master_join_match_rate", preprocess.master_join_match_rate, preprocess.MASTER_JOIN_MATCH_RATE_SQL),
    ("quality_checks", preprocess.quality_checks, preprocess.QUALITY_CHECKS_SQL),
    ("clean_world_countries", preprocess.world_countries, preprocess.CLEAN_WORLD_COUNTRIES_SQL),
    ("emissions_year_snapshot", preprocess.emissions, preprocess.EMISSIONS_YEAR_SNAPSHOT_SQL),
    ("population_year_snapshot", lambda s, d: preprocess.population(s, d)[0],
     preprocess.POPULATION_YEAR_SNAPSHOT_SQL),
    ("mean_center", flow_analysis.mean_center, flow_analysis.MEAN_CENTER_SQL),
    ("country_flows", flow_analysis.country_flows, flow_analysis.COUNTRY_FLOWS_SQL),
    ("node_pair_flows", flow_analysis.node_pair_flows, flow_analysis.NODE_PAIR_FLOWS_SQL),
    ("directed_country_traffic", flow_analysis.directed_country_traffic,
     flow_analysis.DIRECTED_COUNTRY_TRAFFIC_SQL),
    ("top_inflow_outflow", flow_analysis.top_inflow_outflow, flow_analysis.TOP_INFLOW_OUTFLOW_SQL),
    ("top_flows", flow_analysis.top_flows, flow_analysis.TOP_FLOWS_SQL),
    ("flow_width", flow_analysis.flow_width, flow_analysis.FLOW_WIDTH_SQL),
    ("top_airports", flow_analysis.top_airports, flow_analysis.TOP_AIRPORTS_SQL),
    ("scale_symbols", flow_analysis.scale_symbols, flow_analysis.SCALE_SYMBOLS_SQL),
    ("scale_by_max", flow_analysis.scale_by_max, flow_analysis.SCALE_BY_MAX_SQL),
    ("rollup_routes_to_countries", flow_analysis.rollup_routes_to_countries,
     flow_analysis.ROLLUP_ROUTES_TO_COUNTRIES_SQL),
    ("legend_sizes", flow_analysis.legend_sizes, flow_analysis.LEGEND_SIZES_SQL),
    ("symbol_layer", flow_analysis.symbol_layer, flow_analysis.SYMBOL_LAYER_SQL),
    ("urban_services_layer", flow_analysis.urban_services_layer, flow_analysis.URBAN_SERVICES_LAYER_SQL),
    ("flow_layer", flow_analysis.flow_layer, flow_analysis.FLOW_LAYER_SQL),
    ("airport_flow_layer", flow_analysis.airport_flow_layer, flow_analysis.AIRPORT_FLOW_LAYER_SQL),
    ("flow_graph", flow_analysis.flow_graph, flow_analysis.FLOW_GRAPH_SQL),
    ("weighted_degree", flow_analysis.weighted_degree, flow_analysis.WEIGHTED_DEGREE_SQL),
    ("eigenvector_centrality", flow_analysis.eigenvector_centrality, flow_analysis.EIGENVECTOR_CENTRALITY_SQL),
    ("betweenness", flow_analysis.betweenness, flow_analysis.BETWEENNESS_SQL),
    ("network_summary", flow_analysis.network_summary, flow_analysis.NETWORK_SUMMARY_SQL),
    ("streaming_country_flows", streaming_flows.streaming_country_flows, flow_analysis.STREAMING_COUNTRY_FLOWS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, tables, duck, name, job, sql):
    assert_same(job(spark, tables), duck.execute(sql))


CLASSIFICATION_CASES = [
    ("breaks_quantiles", classification.breaks_quantiles, classification.BREAKS_QUANTILES_SQL),
    ("breaks_equal_interval", classification.breaks_equal_interval, classification.BREAKS_EQUAL_INTERVAL_SQL),
    ("breaks_maximum", classification.breaks_maximum, classification.BREAKS_MAXIMUM_SQL),
    ("breaks_jenks_caspall", classification.breaks_jenks_caspall, classification.BREAKS_JENKS_CASPALL_SQL),
    ("breaks_fisher_jenks", classification.breaks_fisher_jenks, classification.BREAKS_FISHER_JENKS_SQL),
    ("classify_rows", classification.classify_rows, classification.CLASSIFY_ROWS_SQL),
    ("minmax_normalize", classification.minmax_normalize, classification.MINMAX_NORMALIZE_SQL),
    ("fill_missing", classification.fill_missing, classification.FILL_MISSING_SQL),
    ("bivariate_classes", classification.bivariate_classes, classification.BIVARIATE_CLASSES_SQL),
    ("capped_color_scale", classification.capped_color_scale, classification.CAPPED_COLOR_SCALE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CLASSIFICATION_CASES, ids=[c[0] for c in CLASSIFICATION_CASES])
def test_classification_matches_sql(spark, tables, duck, name, job, sql):
    assert_same(job(spark, tables), duck.execute(sql))


LAYER_CASES = [
    ("time_slices", layers.time_slices, layers.TIME_SLICES_SQL),
    ("column_coverage", layers.column_coverage, layers.COLUMN_COVERAGE_SQL),
    ("describe_measures", layers.describe_measures, layers.DESCRIBE_MEASURES_SQL),
    ("animation_frames", layers.animation_frames, layers.ANIMATION_FRAMES_SQL),
    ("burden_layer", layers.burden_layer, layers.BURDEN_LAYER_SQL),
    ("metric_layer", layers.metric_layer, layers.METRIC_LAYER_SQL),
    ("area_emissions_ranking", layers.area_emissions_ranking, layers.AREA_EMISSIONS_RANKING_SQL),
    ("hottest_stations", layers.hottest_stations, layers.HOTTEST_STATIONS_SQL),
    ("circle_cartogram", layers.circle_cartogram, layers.CIRCLE_CARTOGRAM_SQL),
    ("choropleth_layer", layers.choropleth_layer, layers.CHOROPLETH_LAYER_SQL),
]


@pytest.mark.parametrize("name,job,sql", LAYER_CASES, ids=[c[0] for c in LAYER_CASES])
def test_layer_matches_sql(spark, tables, duck, name, job, sql):
    assert_same(job(spark, tables), duck.execute(sql))
