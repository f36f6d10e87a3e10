"""Spatial autocorrelation: queen contiguity, row-standardised weights, Moran's I and LISA.

Contiguity is an equi-join on exact vertex coordinates, so it is a shuffle on
``(x, y)`` with no all-pairs comparison of polygons.  Weights, lags and the
Moran sums are joins and aggregations over the weights table.  The
permutation test sorts the simulated lags once for all zones that share them;
one seeded table of draws serves every zone, and only the centred values at drawn positions (a
number bounded by the permutations and the largest neighbour count, not by
the number of zones) are fetched and shipped to the tasks, so results do not
depend on how rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from atlasframe.operators.quantiles import key_positions
from atlasframe.session import written_once

#: Permutations of the conditional randomisation test.
PERMUTATIONS = 999
#: Seed of the permutation draws.
SEED = 42
#: Drawn positions (permutations × largest neighbour count) that the permutation test ships to the tasks at a time.
MAX_DRAWN_POSITIONS = 10_000_000
#: Cluster labels by scatter quadrant 1–4 (high-high, low-high, low-low, high-low).
CLUSTER_LABELS = {1: "High-High", 2: "Low-High", 3: "Low-Low", 4: "High-Low"}
NOT_SIGNIFICANT = "Not significant"
#: Relative tolerance under which a simulated local I counts as equal to the observed one.
TIE_TOLERANCE = 1e-9


def vertices(df: DataFrame, key: str, geometry: str = "geometry") -> DataFrame:
    """Distinct ``(key, x, y)`` over every vertex of every ring of every part."""
    flat = F.flatten(F.flatten(F.col(geometry)))
    return (df.select(key, F.explode(flat).alias("v"))
            .select(key, F.col("v.x").alias("x"), F.col("v.y").alias("y"))
            .distinct())


def queen_neighbors(df: DataFrame, key: str = "zone_id", geometry: str = "geometry",
                    neighbor: str = "neighbor_id") -> DataFrame:
    """Ordered pairs of distinct features sharing at least one vertex exactly.

    Each feature's vertices are made distinct first; the self-join on
    ``(x, y)`` then only meets the few features that meet at each point.
    """
    v = vertices(df.filter(F.col(geometry).isNotNull()), key, geometry)
    other = v.select(F.col(key).alias(neighbor), "x", "y")
    return (v.join(other, ["x", "y"]).filter(F.col(key) != F.col(neighbor))
            .select(key, neighbor).distinct())


def row_standardize(pairs: DataFrame, key: str = "zone_id", neighbor: str = "neighbor_id") -> DataFrame:
    """``weight = 1 / number of neighbours``: one aggregation, joined back on the zone."""
    degree = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
    return pairs.join(degree, key).select(key, neighbor, (1.0 / F.col("_k")).alias("weight"))


def centred(values: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, z)`` with ``z = y − mean(y)``; the mean is one aggregate joined to every row."""
    mean = values.agg(F.avg(value).alias("_mean"))
    return values.crossJoin(F.broadcast(mean)).select(key, (F.col(value) - F.col("_mean")).alias("z"))


def spatial_lag(values: DataFrame, weights: DataFrame, key: str = "zone_id", value: str = "y",
                neighbor: str = "neighbor_id") -> DataFrame:
    """``(key, z, lag, slope, is_island)``: the Moran scatter data.

    ``lag`` is the weighted sum of the neighbours' ``z`` (0 for islands);
    ``slope`` is the least-squares slope of lag on z over all zones.
    """
    z = centred(values, key, value)
    zn = z.select(F.col(key).alias(neighbor), F.col("z").alias("_zn"))
    lag = (weights.join(zn, neighbor).groupBy(key)
           .agg(F.sum(F.col("weight") * F.col("_zn")).alias("lag")))
    rows = (z.join(lag, key, "left")
            .select(key, "z", F.coalesce(F.col("lag"), F.lit(0.0)).alias("lag"),
                    F.col("lag").isNull().alias("is_island")))
    slope = rows.agg(F.regr_slope("lag", "z").alias("slope"))
    return rows.crossJoin(F.broadcast(slope)).select(key, "z", "lag", "slope", "is_island")


@F.pandas_udf(DoubleType())
def erfc(x: pd.Series) -> pd.Series:
    """Complementary error function, for result tables of a few rows."""
    return x.map(math.erfc, na_action="ignore").astype(float)


def global_moran(lagged: DataFrame, weights: DataFrame, key: str = "zone_id",
                 neighbor: str = "neighbor_id") -> DataFrame:
    """One row: n, I, E[I], Var[I] under normality, z-score, two-sided p-value and significance."""
    sums = lagged.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("z") * F.col("lag")).alias("zl"),
                      F.sum(F.col("z") * F.col("z")).alias("zz"))
    s0 = weights.agg(F.sum("weight").alias("s0"))
    transposed = weights.select(F.col(key).alias(neighbor), F.col(neighbor).alias(key), F.col("weight").alias("wt"))
    s1 = (weights.join(transposed, [key, neighbor], "full_outer")
          .agg((F.sum((F.coalesce(F.col("weight"), F.lit(0.0)) + F.coalesce(F.col("wt"), F.lit(0.0))) ** 2) / 2)
               .alias("s1")))
    row_sums = weights.groupBy(F.col(key).alias("node")).agg(F.sum("weight").alias("r"))
    col_sums = weights.groupBy(F.col(neighbor).alias("node")).agg(F.sum("weight").alias("c"))
    s2 = (row_sums.join(col_sums, "node", "full_outer")
          .agg(F.sum((F.coalesce(F.col("r"), F.lit(0.0)) + F.coalesce(F.col("c"), F.lit(0.0))) ** 2).alias("s2")))
    stats = sums.crossJoin(s0).crossJoin(s1).crossJoin(s2)
    n = F.col("n").cast("double")
    moran_i = n / F.col("s0") * F.col("zl") / F.col("zz")
    expected = -1.0 / (n - 1)
    variance = ((n * n * F.col("s1") - n * F.col("s2") + 3 * F.col("s0") * F.col("s0"))
                / ((n * n - 1) * F.col("s0") * F.col("s0")) - expected * expected)
    out = stats.select(F.col("n").cast("bigint").alias("n"), moran_i.alias("moran_i"),
                       expected.alias("expected_i"), variance.alias("variance"))
    out = out.withColumn("z_score", F.try_divide(F.col("moran_i") - F.col("expected_i"), F.sqrt("variance")))
    out = out.withColumn("p_value", erfc(F.abs(F.col("z_score")) / math.sqrt(2.0)))
    return out.withColumn("significant", F.col("p_value") < 0.05)


def yearly_moran(values: DataFrame, borders: DataFrame, year: str = "year", key: str = "feature_id",
                 neighbor: str = "neighbor_id") -> DataFrame:
    """Global Moran's I with its normal-approximation test, for each year on its own.

    ``values`` has ``year``, ``key`` and ``value``; ``borders`` lists neighbours in
    both directions.  Weights are row-standardised among the features that have a
    value in the year.  As contiguity is mutual, the weight sums need only each
    feature's number of neighbours.  What a zero divisor leaves undefined is null.
    """
    mean = F.broadcast(values.groupBy(year).agg(F.avg("value").alias("mean")))
    z = values.join(mean, year).select(year, key, (F.col("value") - F.col("mean")).alias("z"))
    other = z.select(year, F.col(key).alias(neighbor), F.col("z").alias("z_j"))
    pairs = z.join(borders, key).join(other, [year, neighbor])
    degree = written_once(pairs.groupBy(year, key).agg(F.count("*").alias("k")))
    weighted = (pairs.join(degree, [year, key])
                .join(degree.select(year, F.col(key).alias(neighbor), F.col("k").alias("k_j")), [year, neighbor]))
    nodes = weighted.groupBy(year, key).agg(
        F.first("z").alias("z"), F.avg("z_j").alias("lag"), F.sum(1 / F.col("k_j")).alias("column"),
        (F.sum((1 / F.col("k") + 1 / F.col("k_j")) ** 2) / 2).alias("s1"))
    sums = nodes.groupBy(year).agg(F.count("*").cast("double").alias("s0"), F.sum(F.col("z") * F.col("lag")).alias("zl"),
                                   F.sum("s1").alias("s1"), F.sum((1 + F.col("column")) ** 2).alias("s2"))
    spread = F.when(F.min("z") < F.max("z"), F.sum(F.col("z") * F.col("z"))).otherwise(F.lit(0.0))  # equal values: no rounding rest
    rows = z.groupBy(year).agg(F.count("*").alias("n"), spread.alias("zz")).join(sums, year, "left")
    n, s0 = F.col("n").cast("double"), F.col("s0")
    rows = rows.withColumn("moran_i", F.try_divide(n * F.col("zl"), s0 * F.col("zz")))
    rows = rows.withColumn("expected_i", F.try_divide(F.lit(-1.0), n - 1))
    variance = (F.try_divide(n * n * F.col("s1") - n * F.col("s2") + 3 * s0 * s0, (n * n - 1) * s0 * s0)
                - F.col("expected_i") * F.col("expected_i"))
    rows = rows.withColumn("variance", variance)
    score = F.when(F.col("variance") >= 1e-12, (F.col("moran_i") - F.col("expected_i")) / F.sqrt("variance"))
    rows = rows.withColumn("z_score", score).withColumn("p_value", erfc(F.abs("z_score") / math.sqrt(2.0)))
    return rows.select(year, "n", "moran_i", "expected_i", "z_score", "p_value", (F.col("p_value") < 0.05).alias("significant"))


def quadrant(z: Column, lag: Column) -> Column:
    """1 high-high, 2 low-high, 3 low-low, 4 high-low; 'high' means strictly above 0."""
    return (F.when((z > 0) & (lag > 0), 1).when((z <= 0) & (lag > 0), 2)
            .when((z <= 0) & (lag <= 0), 3).otherwise(4)).cast("int")


def local_moran(lagged: DataFrame, key: str = "zone_id") -> DataFrame:
    """``(key, local_i, quadrant, is_island)`` with ``Iᵢ = (n − 1)·zᵢ·lagᵢ / Σz²``."""
    sums = lagged.agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("z") * F.col("z")).alias("_zz"))
    li = (F.col("_n") - 1) * F.col("z") * F.col("lag") / F.col("_zz")
    return (lagged.crossJoin(F.broadcast(sums))
            .select(key, li.alias("local_i"), quadrant(F.col("z"), F.col("lag")).alias("quadrant"), "is_island"))


def local_moran_pvalues(lagged: DataFrame, weights: DataFrame, key: str = "zone_id",
                        permutations: int = PERMUTATIONS, seed: int = SEED,
                        max_drawn: int = MAX_DRAWN_POSITIONS) -> DataFrame:
    """``(key, p_sim)``: pseudo p-values from conditional permutations; null for islands.

    For zone i with k neighbours each permutation draws k of the other n − 1
    centred values without replacement and recomputes Iᵢ with row-standard
    weights; ``p_sim = (min(L, P − L) + 1) / (P + 1)``, L the draws with a
    simulated I at least the observed one.

    As in the usual conditional randomisation, one table of draws (P rows of
    ``max k`` distinct positions among n − 1, from a generator seeded by
    ``seed``) serves every zone: zone i takes the first k positions of each
    row and skips its own position in key order.  Only the centred values at
    drawn positions are needed, at most 2·P·max k of them whatever the number
    of zones; they are fetched by a join and shipped to the tasks, for at most
    ``max_drawn`` draws at a time.  Results do not depend on partitioning.
    """
    spark = lagged.sparkSession
    degree = weights.groupBy(key).agg(F.count(F.lit(1)).alias("k"))
    positions = key_positions(lagged, key)
    zones = (lagged.join(degree, key, "left").join(positions, key)
             .select(key, "pos", "z", "lag", F.coalesce("k", F.lit(0)).alias("k"))).transform(written_once)
    summary = zones.agg(F.count(F.lit(1)).alias("m"), F.sum(F.col("z") * F.col("z")).alias("zz"),
                        F.max("k").alias("max_k")).first()
    m, zz = int(summary["m"]), float(summary["zz"] or 0.0)
    width = min(int(summary["max_k"] or 0), max(m - 1, 0))
    rng = np.random.default_rng(seed)
    counted = []
    rows_at_once = max(1, max_drawn // max(width, 1))
    for first in range(0, permutations, rows_at_once):
        draws = [rng.choice(m - 1, size=width, replace=False) if width else np.zeros(0, np.int64)
                 for _ in range(min(rows_at_once, permutations - first))]
        counted.append(_larger_draws(zones, np.stack(draws), m, zz, key))
    counts = counted[0] if len(counted) == 1 else reduce(DataFrame.unionByName, counted).groupBy(key).agg(F.sum("larger").alias("larger"))
    larger = F.col("larger")
    return counts.select(key, ((F.least(larger, permutations - larger) + 1) / (permutations + 1)).alias("p_sim"))


def _larger_draws(zones: DataFrame, table: np.ndarray, m: int, zz: float, key: str) -> DataFrame:
    """In how many rows of ``table`` each zone's simulated statistic is at least the observed one; null for islands."""
    spark = zones.sparkSession
    needed = np.unique(np.concatenate([table.ravel(), table.ravel() + 1]))
    needed = needed[needed < m]
    wanted = spark.createDataFrame([(int(p),) for p in needed], "pos long")
    fetched = zones.join(F.broadcast(wanted), "pos").select("pos", "z").orderBy("pos").toPandas()
    at, z_at = fetched["pos"].to_numpy(np.int64), fetched["z"].to_numpy(float)
    # a zone skips its own position: from there on, a draw stands for the position after it
    shipped = spark.sparkContext.broadcast((table, z_at[np.searchsorted(at, table)], z_at[np.searchsorted(at, table + 1)], zz, m))

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draws, before, after, total, count = shipped.value
        places, means = {}, (None, None)
        for pdf in batches:
            out = np.full(len(pdf), np.nan)
            own = pdf["pos"].to_numpy(np.int64)
            z_i = pdf["z"].to_numpy(float)
            lag_i = pdf["lag"].to_numpy(float)
            ks = np.minimum(pdf["k"].to_numpy(np.int64), draws.shape[1])
            for k in np.unique(ks):
                if k == 0 or total == 0:
                    continue
                if k not in places:
                    places[k] = np.unique(draws[:, :k])
                rows = np.flatnonzero(ks == k)
                scale = (count - 1) * z_i[rows] / total
                observed = scale * lag_i[rows]
                # A draw equal to the observed value up to rounding counts as at least as large, so
                # ties do not flip with the summation order of the lag.
                floor = observed - TIE_TOLERANCE * np.maximum(1.0, np.abs(observed))
                least = np.divide(floor, scale, out=np.zeros(len(rows)), where=scale != 0)
                # Zones with as many neighbours and no drawn position between them have the same simulated lags.
                gap = np.searchsorted(places[k], own[rows])
                order = np.argsort(gap, kind="stable")
                for same in np.split(order, np.flatnonzero(np.diff(gap[order])) + 1):
                    if means[0] != (k, gap[same[0]]):
                        lags = np.where(draws[:, :k] >= own[rows[same[0]]], after[:, :k], before[:, :k]).mean(axis=1)
                        means = (k, gap[same[0]]), np.sort(lags)
                    above = len(draws) - np.searchsorted(means[1], least[same], side="left")
                    below = np.searchsorted(means[1], least[same], side="right")
                    out[rows[same]] = np.where(scale[same] > 0, above, np.where(scale[same] < 0, below, len(draws)))
            yield pd.DataFrame({key: pdf[key].to_numpy(np.int64), "larger": out})

    spread = zones.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "pos").sortWithinPartitions("k", "pos")
    result = spread.mapInPandas(kernel, f"{key} bigint, larger double")
    return result.select(key, F.when(~F.isnan("larger"), F.col("larger")).alias("larger"))


def cluster_label(quadrant_col: Column, p_sim: Column, alpha: float = 0.05) -> Column:
    labels = F.create_map(*[F.lit(v) for kv in CLUSTER_LABELS.items() for v in kv])
    return F.when(p_sim.isNotNull() & (p_sim < alpha), F.element_at(labels, quadrant_col)).otherwise(
        F.lit(NOT_SIGNIFICANT))
