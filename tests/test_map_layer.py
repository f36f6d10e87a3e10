"""One map window read from a stored layer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from atlasframe.plans import geometry_jobs
from atlasframe.sources import map_layer
from atlasframe.sources.tables import read_table

WINDOWS = [(0.0, 20.0, 60.0, 60.0), (-180.0, -90.0, 180.0, 90.0), (170.0, -30.0, -160.0, 10.0), (10.0, 85.0, 11.0, 86.0)]


def test_a_window_holds_every_zone_whose_box_meets_it(spark, tables):
    zones = {row["zone_id"]: row for row in read_table(spark, tables, "zone_features").collect()}
    for west, south, east, north in WINDOWS:
        want = set()
        for zone, row in zones.items():
            places = [(v["x"], v["y"]) for part in row["geometry"] or () for ring in part or () for v in ring or ()]
            if places:
                (x0, x1), (y0, y1) = ((min(values), max(values)) for values in zip(*places))
                beside = (x1 >= west or x0 <= east) if west > east else (x1 >= west and x0 <= east)
                if beside and y1 >= south and y0 <= north:
                    want.add(zone)
        found = geometry_jobs.map_window(spark, tables, west, south, east, north)
        assert found.columns == read_table(spark, tables, "zone_features").columns
        rows = found.collect()
        assert {row["zone_id"] for row in rows} == want and len(rows) == len(want)
        assert all(row == zones[row["zone_id"]] for row in rows)


def test_a_small_window_opens_few_files(spark, tables, tmp_path):
    layer = read_table(spark, tables, "zone_features").dropDuplicates(["zone_id"])
    map_layer.write_map_layer(layer, f"{tmp_path}/layer")
    whole = map_layer.read_window(spark, f"{tmp_path}/layer", -180, -90, 180, 90)
    corner = map_layer.read_window(spark, f"{tmp_path}/layer", -170, -50, -160, -45)
    assert corner.count() > 0 and 2 * len(corner.inputFiles()) <= len(whole.inputFiles())


@pytest.mark.parametrize(("x", "y", "place"), [(-180.0, -180.0, 0), (180.0, 180.0, 2**32 - 1), (0.0, -180.0, 2**30), (-180.0, 0.0, 2**31)])
def test_the_curve_deals_out_the_digits_of_both_coordinates(spark, x, y, place):
    assert spark.range(1).select(map_layer.along_curve(F.lit(x), F.lit(y))).first()[0] == place
