"""Intermediate tables on the cluster's shared storage.

A table that several later steps read is written once under the session's
checkpoint folder, so a lost executor rereads files instead of repeating the
work, and steps that read it twice see the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from atlasframe.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of its own and return the table read back."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
