"""Shared fixtures: one local Spark session and DuckDB views over the raw tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders is
read from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from atlasframe.session import local_session

RAW_TABLES = ("countries", "emission_panel", "population_panel", "zone_features", "airports", "air_routes",
              "weather_stations")


def data_dir(scale: str = "sf0.001") -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="atlasframe-tests-")
    session = local_session(cores=8, shuffle_partitions=8, app="atlasframe-tests", driver_memory="8g")
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("atlasframe.output.dir", f"{scratch}/tables")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def tables(request) -> str:
    """The smallest tables, and a copy of them with extra nulls, repeated rows and repeated keys."""
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.fixture(scope="session")
def duck(tables):
    import duckdb

    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    yield con
    con.close()
