"""Layer jobs checked against direct computations of their definitions."""

from __future__ import annotations

import numpy as np
import pytest

from atlasframe.plans import layers, preprocess


def _terciles(values: np.ndarray) -> np.ndarray:
    """Classes 0–2 by the linear-interpolation terciles, equal breaks merged, right-closed."""
    breaks = np.unique(np.quantile(values, [1 / 3, 2 / 3, 1.0]))
    return np.searchsorted(breaks, values, side="left")


def test_geojson_export_round_trips_exactly(spark, tables):
    import json
    import tempfile

    lines = [json.loads(r["feature"]) for r in
             layers.geojson_export(spark, tables, out_dir=tempfile.mkdtemp(prefix="atlasframe-geojson-")).collect()]
    master = preprocess.master(spark, tables).select("feature_id", "iso_a3", "country_name", "co2_per_capita",
                                                     "geometry").collect()

    def key(props):
        return (props["feature_id"], props["iso_a3"], props["country_name"], props["co2_per_capita"])

    got = sorted((key(f["properties"]), json.dumps(f["geometry"]["coordinates"])) for f in lines)
    want = sorted((key(r.asDict()), json.dumps([[[[v["x"], v["y"]] for v in ring] for ring in part]
                                                for part in r["geometry"]])) for r in master)
    assert all(f["type"] == "Feature" and f["geometry"]["type"] == "MultiPolygon" for f in lines)
    assert got == want
