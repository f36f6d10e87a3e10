"""Where jobs store their tables.

Stored tables go under ``atlasframe.output.dir`` when the session sets it,
else under a folder inside the session's checkpoint directory, which on a
cluster is shared storage every executor can reach.  Only a local session
without a checkpoint directory gets a fresh private folder of its own.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from atlasframe.session import checkpoint_dir
from atlasframe.sources.files import write_layer
from atlasframe.sources.tables import subfolders, table_exists

OUTPUT_CONF = "atlasframe.output.dir"


def output_dir(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/tables"


def store(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of the table ``name`` and return the stored copy.

    Earlier versions stay, so frames that still read them keep working;
    :func:`stored_table` reads the newest complete one.
    """
    path = new_version(spark, name, out_dir)
    return write_layer(df, path)


def new_version(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A folder for the next version of a stored table; names sort by time."""
    return f"{out_dir or output_dir(spark)}/{name}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def newest_version(spark: SparkSession, name: str, out_dir: str | None = None, finished: str = "_SUCCESS") -> str | None:
    """Folder of the newest completely written version of a stored table, if there is one; it then holds ``finished``."""
    folders = subfolders(spark, f"{out_dir or output_dir(spark)}/{name}")
    return next((folder for folder in sorted(folders, reverse=True) if table_exists(spark, f"{folder}/{finished}")), None)


def stored_table(spark: SparkSession, name: str, out_dir: str | None = None) -> DataFrame:
    """Read the newest version of a stored table."""
    path = newest_version(spark, name, out_dir)
    if path is None:
        raise ValueError(f"no stored table {name!r}")
    return spark.read.parquet(path)


def step_dir(spark: SparkSession) -> str:
    """A new folder for one call's intermediate tables, which results that are read later still need."""
    return f"{output_dir(spark)}/steps/{uuid.uuid4().hex}"

