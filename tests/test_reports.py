"""Jobs that combine other results: cluster labels, surfaces side by side, and the stored reports."""

from __future__ import annotations

import pytest

from atlasframe.operators import spatial
from atlasframe.plans import autocorrelation, flow_analysis
from atlasframe.plans.workspace import stored_table
from atlasframe.session import written_once


@pytest.fixture(scope="module")
def clusters(spark, tables):
    return {row["zone_id"]: row for row in autocorrelation.lisa_clusters(spark, tables).collect()}


def test_only_significant_zones_get_their_quadrant_as_label(spark, tables, clusters):
    local = {row["zone_id"]: row for row in autocorrelation.local_moran(spark, tables).collect()}
    assert clusters.keys() == local.keys()
    for zone, row in clusters.items():
        significant = row["p_sim"] is not None and row["p_sim"] < 0.05
        assert row["quadrant"] == local[zone]["quadrant"]
        assert row["cluster"] == (spatial.CLUSTER_LABELS[row["quadrant"]] if significant else spatial.NOT_SIGNIFICANT)
    assert len({row["cluster"] for row in clusters.values()}) > 1


def test_moran_report_stores_the_same_labels_and_statistic(spark, tables, clusters):
    report = autocorrelation.moran_report(spark, tables)
    assert {row["zone_id"]: row["cluster"] for row in report.collect()} == {zone: row["cluster"] for zone, row in clusters.items()}
    stored, job = stored_table(spark, "moran_global").first(), autocorrelation.global_moran(spark, tables).first()
    assert list(stored) == [pytest.approx(value) for value in job]


def test_flow_report_files_hold_every_row(spark, tables, tmp_path):
    report = {row["report"]: row["rows"] for row in flow_analysis.flow_network_report(spark, tables, str(tmp_path)).collect()}
    assert report["country_flows"] == flow_analysis.country_flows(spark, tables).count()
    assert report["top_inflow_outflow"] == flow_analysis.top_inflow_outflow(spark, tables).count()
    assert len(report) == 5


def test_the_moran_report_repairs_rings_once(spark, tables, monkeypatch):
    written = []
    monkeypatch.setattr(autocorrelation, "written_once", lambda df: written.append(df.columns) or written_once(df))
    report = autocorrelation.moran_report(spark, tables)
    assert sum("self_intersects" in columns and "geometry" in columns for columns in written) == 1
    assert report.count() == report.select("zone_id").distinct().count() > 0
