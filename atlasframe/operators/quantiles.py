"""Exact order statistics without gathering a column into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  Here the distinct values and their counts are range
partitioned instead: each task ranks its own slice, a table with one row per
partition (and group) turns local ranks into global ones, and the values at
the wanted ranks are picked out by a filter.  Work and memory stay spread
over the cluster however many rows a group holds, and a value repeated
millions of times is a single row with its count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atlasframe.session import checkpoint_dir


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def value_counts(df: DataFrame, value: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values ``v`` with their multiplicity ``c`` (per group)."""
    v = F.col(value) if isinstance(value, str) else value
    return (df.select(*by, v.cast("double").alias("v")).filter(F.col("v").isNotNull())
            .groupBy(*by, "v").agg(F.count(F.lit(1)).alias("c")))


def ranked_values(df: DataFrame, value: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Distinct values with their global rank interval: ``(by…, v, c, start, end, n)``.

    Ranks are 0-based positions in the sorted multiset: the value occupies
    ``start ≤ r < end`` and its group holds ``n`` values.
    """
    keys = list(by)
    counts = value_counts(df, value, keys)
    # Range partitioning samples the data to choose its bounds, so two
    # evaluations may cut differently; the partition ids are therefore
    # written once to the checkpoint folder and every branch reads that copy.
    checkpoint_dir(df.sparkSession)
    ranged = (counts.repartitionByRange(_partitions(df), *keys, "v")
              .withColumn("pid", F.spark_partition_id()).checkpoint())
    local = ranged.withColumn("cum", F.sum("c").over(Window.partitionBy("pid", *keys).orderBy("v")))
    per_part = ranged.groupBy("pid", *keys).agg(F.sum("c").alias("pc"))
    order = Window.partitionBy(*keys).orderBy("pid")
    offsets = (per_part
               .withColumn("off", F.coalesce(F.sum("pc").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                                             F.lit(0)))
               .withColumn("n", F.sum("pc").over(Window.partitionBy(*keys)))
               .drop("pc"))
    ranked = local.join(offsets, ["pid", *keys])
    return ranked.select(*keys, "v", "c", (F.col("off") + F.col("cum") - F.col("c")).alias("start"),
                         (F.col("off") + F.col("cum")).alias("end"), "n")


def exact_percentiles(df: DataFrame, value: str | Column, fractions: Sequence[float],
                      by: Sequence[str] = (), ranked: DataFrame | None = None) -> DataFrame:
    """Linear-interpolation percentiles ``(by…, i, fraction, value)``, i indexing ``fractions``.

    Position ``(n − 1)·f`` in the sorted values, interpolated between its floor
    and ceiling ranks, as Spark's ``percentile`` and DuckDB's ``quantile_cont``.
    """
    keys = list(by)
    rv = ranked if ranked is not None else ranked_values(df, value, keys)
    targets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(f)).alias("f")) for i, f in enumerate(fractions)])
    with_pos = rv.withColumn("t", F.explode(F.transform(targets, lambda t: F.struct(
        t["i"].alias("i"), t["f"].alias("f"), ((F.col("n") - 1) * t["f"]).alias("pos")))))
    lo = F.floor(F.col("t.pos")).cast("bigint")
    hi = F.ceil(F.col("t.pos")).cast("bigint")

    def covers(r: Column) -> Column:
        return (r >= F.col("start")) & (r < F.col("end"))

    hits = with_pos.filter(covers(lo) | covers(hi)).select(
        *keys, F.col("t.i").alias("i"), F.col("t.f").alias("fraction"), F.col("t.pos").alias("pos"),
        lo.alias("lo"), F.when(covers(lo), F.col("v")).alias("v_lo"), F.when(covers(hi), F.col("v")).alias("v_hi"))
    agg = hits.groupBy(*keys, "i", "fraction", "pos", "lo").agg(F.max("v_lo").alias("v_lo"),
                                                               F.max("v_hi").alias("v_hi"))
    frac = F.col("pos") - F.col("lo")
    value_col = F.when(frac == 0, F.col("v_lo")).otherwise(
        F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * frac)
    return agg.select(*keys, F.col("i").cast("int"), "fraction", value_col.alias("value"))


def percentile_list(df: DataFrame, value: str | Column, fractions: Sequence[float]) -> list[float | None]:
    """Ungrouped percentiles as a Python list in the order of ``fractions`` (a fixed-size summary)."""
    rows = exact_percentiles(df, value, fractions).collect()
    out: list[float | None] = [None] * len(fractions)
    for r in rows:
        out[r["i"]] = r["value"]
    return out


def key_positions(df: DataFrame, key: str) -> DataFrame:
    """``(key, pos)``: each distinct key's 0-based position in ascending key order.

    The keys are range partitioned (partition ids stored once, as in
    :func:`ranked_values`), numbered inside each partition, and shifted by
    the sizes of the partitions before them: a table of one row per partition.
    """
    checkpoint_dir(df.sparkSession)
    ranged = (df.select(key).distinct().repartitionByRange(_partitions(df), key)
              .withColumn("pid", F.spark_partition_id()).checkpoint())
    local = ranged.withColumn("r", F.row_number().over(Window.partitionBy("pid").orderBy(key)) - 1)
    sizes = ranged.groupBy("pid").agg(F.count(F.lit(1)).alias("pc"))
    offsets = sizes.withColumn("off", F.coalesce(F.sum("pc").over(
        Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).select("pid", "off")
    return local.join(F.broadcast(offsets), "pid").select(key, (F.col("off") + F.col("r")).cast("long").alias("pos"))
