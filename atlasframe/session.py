"""A local SparkSession configured the way the jobs expect."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "atlasframe",
                  driver_memory: str = "16g") -> SparkSession:
    """Local session with AQE on, UTC time, Arrow transfers and no web UI."""
    return (SparkSession.builder.master(f"local[{cores}]").appName(app)
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.sql.execution.arrow.pyspark.enabled", "true")
            .config("spark.driver.memory", driver_memory)
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .getOrCreate())


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir`` when not yet set.

    On a cluster this must be storage every executor can reach, so a missing
    setting is an error there; only a local session gets a private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="atlasframe-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
    return sc.getCheckpointDir()


def written_once(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint folder and return the table read back.

    For intermediate results that several steps read: nothing stays in the
    executors' memory afterwards, and a lost executor rereads files.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
