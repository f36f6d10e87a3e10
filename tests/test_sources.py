"""Sources and sinks: positional files, GeoJSON round trips and stored layers."""

from __future__ import annotations

import json
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atlasframe.sources import files, records
from atlasframe.sources.tables import AIR_ROUTES

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="atlasframe-src-")


def test_positional_routes_read_null_marker(spark):
    path = os.path.join(scratch(), "routes.dat")
    # Made-up route lines in the positional layout, one with missing codes and ids.
    with open(path, "w") as fh:
        fh.write('AA,24,JFK,3797,LAX,3484,,0,"738 320"\n')
        fh.write("BB,\\N,\\N,\\N,ORD,3830,Y,0,E90\n")
    rows = files.read_routes_file(spark, path).orderBy("airline").collect()
    assert [f.name for f in AIR_ROUTES.fields] == list(rows[0].asDict())
    assert rows[0]["equipment"] == "738 320" and rows[0]["codeshare"] is None
    assert rows[1]["airline_id"] is None and rows[1]["src_iata"] is None and rows[1]["dst_iata"] == "ORD"


def test_geojson_round_trip(spark):
    shell = [{"x": 0.0, "y": 0.0}, {"x": 2.0, "y": 0.0}, {"x": 2.0, "y": 2.0}, {"x": 0.0, "y": 0.0}]
    hole = [{"x": 0.5, "y": 0.5}, {"x": 1.0, "y": 0.5}, {"x": 1.0, "y": 1.0}, {"x": 0.5, "y": 0.5}]
    island = [{"x": 5.0, "y": 5.0}, {"x": 6.0, "y": 5.0}, {"x": 6.0, "y": 6.0}, {"x": 5.0, "y": 5.0}]
    df = spark.createDataFrame([(1, "A", [[shell, hole], [island]]), (2, "B", None)],
                               f"feature_id long, name string, geometry {GEOM}")
    path = os.path.join(scratch(), "features")
    df.select(files.feature_json(["feature_id", "name"]).alias("f")).write.text(path)
    props = T.StructType([T.StructField("feature_id", T.LongType()), T.StructField("name", T.StringType())])
    back = files.read_geojson(spark, path, props, line_delimited=True, upper_case=False)
    got = {r["feature_id"]: r for r in back.collect()}
    assert got[1]["name"] == "A" and got[2]["geometry"] is None
    assert [[[(v["x"], v["y"]) for v in r] for r in p] for p in got[1]["geometry"]] == \
        [[[(v["x"], v["y"]) for v in r] for r in p] for p in [[shell, hole], [island]]]


def test_feature_collection_file(spark):
    path = os.path.join(scratch(), "world.geojson")
    # A made-up two-feature collection with a Polygon and a MultiPolygon.
    with open(path, "w") as fh:
        fh.write('{"type": "FeatureCollection", "features": ['
                 '{"type": "Feature", "properties": {"iso_a3": "AAA"}, "geometry": {"type": "Polygon", '
                 '"coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},'
                 '{"type": "Feature", "properties": {"iso_a3": "BBB"}, "geometry": {"type": "MultiPolygon", '
                 '"coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]], [[[3, 3], [4, 3], [4, 4], [3, 3]]]]}}]}')
    props = T.StructType([T.StructField("iso_a3", T.StringType())])
    rows = {r["ISO_A3"]: r for r in files.read_geojson(spark, path, props).collect()}
    assert len(rows["AAA"]["geometry"]) == 1 and len(rows["BBB"]["geometry"]) == 2
    assert rows["BBB"]["geometry"][1][0][2]["x"] == 4.0


@pytest.fixture
def small_ranges(spark):
    """Files are cut into ranges of some 100 bytes, far shorter than some of the records."""
    kept = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for name, value in kept.items():
        spark.conf.set(name, value)


def test_one_csv_file_with_line_breaks_is_read_by_many_tasks(spark, small_ranges):
    draw = random.Random(4)
    # Made-up values with everything that the format has to quote.
    pieces = ["a", "b c", "\n", "\r\n", '"', ",", "é", "\n\n", "x" * 40, "{", "}"]
    rows = [(str(i), "".join(draw.choices(pieces, k=draw.randint(1, 9))), draw.choice([None, "z"])) for i in range(150)]
    rows[70] = ("70", 'long "one"\n' * 60, "")
    path = os.path.join(scratch(), "values.csv")
    with open(path, "w", newline="") as fh:
        fh.write('id,"two\nlines",last\r\n')
        for i, value, last in rows:
            quoted = value.replace('"', '""')
            fh.write(f'{i},"{quoted}",{"" if last is None else last or chr(34) * 2}\n')
    schema = T.StructType([T.StructField(name, T.StringType()) for name in ("id", "value", "last")])
    assert spark.read.text(path).rdd.getNumPartitions() > 20
    found = records.read_csv_records(spark, path, schema, header=True, null="\\N")
    assert sorted(map(tuple, found.collect()), key=lambda row: int(row[0])) == rows


def test_lines_with_paired_quotes_are_records_as_they_are(spark, small_ranges, monkeypatch):
    schema = T.StructType([T.StructField(name, T.StringType()) for name in ("id", "value")])
    folder = scratch()
    # Made-up values: only the second file holds line breaks.
    for file, values in (("plain.dat", ["a", 'b, "c"', "", "é\r"] * 20), ("broken.dat", ["a\nb", "c", '"\r\n"'] * 20)):
        with open(os.path.join(folder, file), "w", newline="") as fh:
            for i, value in enumerate(values):
                fh.write(f'{file[0]}{i},"{value.replace(chr(34), chr(34) * 2)}"\r\n')
        found = records.read_csv_records(spark, folder, schema, header=False, null="\\N").where(F.col("id").startswith(file[0]))
        assert sorted(map(tuple, found.collect()), key=lambda row: int(row[0][1:])) == [(f"{file[0]}{i}", value) for i, value in enumerate(values)]
        if file == "plain.dat":
            with monkeypatch.context() as patched:
                patched.setattr(records, "read_records", None)  # puts records together from several lines
                assert records.read_csv_records(spark, folder, schema, header=False, null="\\N").count() == len(values)


@pytest.mark.parametrize("indent", [None, 2])
def test_one_feature_collection_is_read_by_many_tasks(spark, small_ranges, indent):
    # Made-up features whose names hold braces and quotes.
    names = ["plain", "br{ace", "}}", 'qu"ote', "back\\", '{"type": "Feature"}', "é" * 90] * 8
    features = [{"type": "Feature", "properties": {"name": name, "n": i}, "geometry": {"type": "Polygon", "coordinates": [[[i, 0], [i, 1], [0, 1]]]}}
                for i, name in enumerate(names)]
    path = os.path.join(scratch(), "world.geojson")
    with open(path, "w") as fh:
        json.dump({"type": "FeatureCollection", "name": "a } world", "crs": {"type": "name", "properties": {"name": "x"}}, "features": features},
                  fh, indent=indent, ensure_ascii=False)
    props = T.StructType([T.StructField("name", T.StringType()), T.StructField("n", T.LongType())])
    found = {row["N"]: row for row in files.read_geojson(spark, path, props).collect()}
    assert [found[i]["NAME"] for i in range(len(names))] == names
    assert all(row["geometry"][0][0][0]["x"] == n for n, row in found.items())


def test_write_layer_replaces_and_reads_back(spark):
    path = os.path.join(scratch(), "layer")
    files.write_layer(spark.range(5), path)
    back = files.write_layer(spark.range(3).withColumn("sq", F.col("id") * F.col("id")), path)
    assert back.count() == 3 and back.columns == ["id", "sq"]


def test_report_csv_has_header(spark):
    path = os.path.join(scratch(), "report")
    files.write_report_csv(spark.createDataFrame([("a", 1)], "k string, v int"), path)
    part = [f for f in os.listdir(path) if f.startswith("part-")][0]
    with open(os.path.join(path, part)) as fh:
        assert fh.readline().strip() == "k,v"
