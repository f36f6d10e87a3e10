"""Country-pair counts over a stream of route files survive a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from atlasframe.plans import flow_analysis
from atlasframe.streaming import flows as streaming_flows


def counts(df):
    return {(r["country_a"], r["country_b"]): r["num_routes"] for r in df.collect()}


def test_restart_neither_loses_nor_double_counts(spark, tables):
    scratch = tempfile.mkdtemp(prefix="atlasframe-stream-")
    landing, out, checkpoint = (os.path.join(scratch, n) for n in ("landing", "out", "checkpoint"))
    routes = spark.read.parquet(os.path.join(tables, "air_routes.parquet"))
    first, second = routes.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(os.path.join(landing, "batch=1"))
    q = streaming_flows.start_country_flows(spark, landing + "/*", tables, out, checkpoint)
    q.awaitTermination()
    partial = counts(spark.read.parquet(out))
    second.write.parquet(os.path.join(landing, "batch=2"))
    q = streaming_flows.start_country_flows(spark, landing + "/*", tables, out, checkpoint)
    q.awaitTermination()
    whole = counts(spark.read.parquet(out))
    expected = counts(flow_analysis.country_flows(spark, tables).select("country_a", "country_b", "num_routes"))
    assert whole == expected
    assert sum(partial.values()) < sum(whole.values())


def test_a_second_output_folder_gets_full_counts(spark, tables):
    folders = [tempfile.mkdtemp(prefix="atlasframe-stream-") for _ in range(2)]
    first, second = (counts(streaming_flows.streaming_country_flows(spark, tables, folder)) for folder in folders)
    assert first == second and first


def test_full_preprocessing_resumes(spark, tables):
    from atlasframe.plans import preprocess

    out = tempfile.mkdtemp(prefix="atlasframe-pre-")
    first = {r["step"]: (r["status"], r["rows"]) for r in preprocess.full_preprocessing_run(spark, tables, out_dir=out).collect()}
    again = {r["step"]: (r["status"], r["rows"]) for r in preprocess.full_preprocessing_run(spark, tables, out_dir=out).collect()}
    assert all(s == "written" for s, _ in first.values())
    assert all(s == "kept" for s, _ in again.values())
    assert {k: n for k, (_, n) in first.items()} == {k: n for k, (_, n) in again.items()}
    report = preprocess.full_preprocessing_run(spark, tables, out_dir=out).collect()
    master = spark.read.parquet(report[-1]["path"])
    assert master.filter(F.col("geometry").isNull()).count() == 0


def test_changed_raw_tables_start_a_new_run(spark, tables):
    import shutil

    import pyarrow.parquet as pq

    from atlasframe.plans import preprocess

    raw, out = (tempfile.mkdtemp(prefix="atlasframe-pre-") for _ in range(2))
    for name in preprocess.RUN_TABLES:
        shutil.copyfile(os.path.join(tables, f"{name}.parquet"), os.path.join(raw, f"{name}.parquet"))
    before = preprocess.full_preprocessing_run(spark, raw, out_dir=out).collect()
    countries = pq.read_table(os.path.join(tables, "countries.parquet"))
    pq.write_table(countries.slice(0, countries.num_rows // 2), os.path.join(raw, "countries.parquet"))
    after = preprocess.full_preprocessing_run(spark, raw, out_dir=out).collect()
    assert {r["status"] for r in after} == {"written"}
    assert after[-1]["rows"] < before[-1]["rows"]
