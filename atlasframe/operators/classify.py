"""Choropleth classification: class breaks under several schemes, and class assignment.

Every scheme follows one pattern: reduce the values to a small summary in a
distributed job, bring back at most a few numbers per class (a fixed-size
summary), and apply the breaks to every row as a literal expression, so the
assignment is a plain projection with no join.  Breaks are upper bounds and
classes are right-closed: a value equal to a break joins the lower class.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atlasframe.operators import fisher_jenks
from atlasframe.operators.quantiles import exact_percentiles, ranked_values, value_counts
from atlasframe.session import written_once

SCHEMES = ("quantiles", "equal_interval", "natural_breaks", "maximum_breaks", "jenks_caspall", "fisher_jenks")

#: Rows that a bucket of sorted values spans at least, and buckets at most, when class boundaries are moved.
LEAST_BUCKET = 1024
MOST_BUCKETS = 8192


def class_of(value: Column, breaks: Sequence[float]) -> Column:
    """Number of breaks strictly below ``value``; null stays null."""
    arr = F.array(*[F.lit(float(b)) for b in breaks])
    return F.when(value.isNotNull(), F.size(F.filter(arr, lambda b: b < value)))


def class_of_array(value: Column, breaks: Column) -> Column:
    """As :func:`class_of` with the breaks in an array column (e.g. joined per group)."""
    return F.when(value.isNotNull(), F.size(F.filter(breaks, lambda b: b < value)))


def _merge(breaks: Sequence[float]) -> list[float]:
    out: list[float] = []
    for b in breaks:
        if not out or b != out[-1]:
            out.append(float(b))
    return out


# ---------------------------------------------------------------------------
# Schemes: each returns a Python list of upper bounds
# ---------------------------------------------------------------------------


def breaks_quantiles(df: DataFrame, value: str, k: int = 5) -> list[float]:
    """Equal-count breaks: the percentile at i/k, i = 1…k; equal candidates merge."""
    rows = exact_percentiles(df, value, [i / k for i in range(1, k + 1)]).orderBy("i").collect()
    return _merge([r["value"] for r in rows])


def breaks_equal_interval(df: DataFrame, value: str, k: int = 5) -> list[float]:
    """Equal-width breaks ``min + i·(max − min)/k``, the last one exactly the maximum."""
    row = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    if row["lo"] is None:
        return []
    lo, hi = float(row["lo"]), float(row["hi"])
    return [lo + i * (hi - lo) / k for i in range(1, k)] + [hi]


def breaks_maximum(df: DataFrame, value: str, k: int = 5) -> list[float]:
    """Midpoints of the k − 1 widest gaps between consecutive distinct values, then the maximum.

    The successor of each distinct value is the value whose rank interval
    starts where its own ends: an equi-join, not a global window.
    """
    rv = ranked_values(df, value).select("v", "start", "end")
    nxt = rv.select(F.col("start").alias("end"), F.col("v").alias("next_v"))
    gaps = rv.join(nxt, "end").select("v", "next_v", (F.col("next_v") - F.col("v")).alias("gap"))
    top = gaps.orderBy(F.col("gap").desc(), F.col("v")).limit(max(k - 1, 0)).collect()
    hi = df.agg(F.max(value)).first()[0]
    if hi is None:
        return []
    mids = sorted((r["v"] + r["next_v"]) / 2 for r in top)
    return mids + [float(hi)]


class SortedValues:
    """Distinct values in order, known by buckets; a bucket's values are read when a boundary falls into it.

    Ranks are positions in the sorted rows, repeats counted.  The caller's side
    holds one summary per bucket and the few buckets read so far, whatever the
    number of rows.
    """

    def __init__(self, highest: np.ndarray, ends: np.ndarray, totals: np.ndarray,
                 read: Callable[[int], tuple[np.ndarray, np.ndarray]]):
        self.highest, self.ends, self.sums = highest, ends, np.concatenate([[0.0], np.cumsum(totals)])
        self.read, self.held = read, {}

    @classmethod
    def of_array(cls, v: np.ndarray, c: np.ndarray) -> SortedValues:
        return cls(v[-1:], np.array([c.sum()], np.int64), np.array([(v * c).sum()]), lambda _: (v, c))

    @classmethod
    def of_column(cls, df: DataFrame, value: str) -> SortedValues | None:
        """A column's values, or None if it has none."""
        ranked = written_once(ranked_values(df, value).select("v", "c", "start", "end", "n"))
        n = ranked.agg(F.max("n")).first()[0]
        if n is None:
            return None
        width = max(LEAST_BUCKET, -(-n // MOST_BUCKETS))
        bucket = F.floor(F.col("start") / width)
        rows = (ranked.groupBy(bucket.alias("b")).agg(F.max("v").alias("v"), F.max("end").alias("end"),
                                                      F.sum(F.col("v") * F.col("c")).alias("total")).orderBy("b").collect())

        def read(i: int) -> tuple[np.ndarray, np.ndarray]:
            part = ranked.where(bucket == rows[i]["b"]).select("v", "c").toPandas().sort_values("v")
            return part["v"].to_numpy(float), part["c"].to_numpy(np.int64)

        return cls(np.array([r["v"] for r in rows]), np.array([r["end"] for r in rows]), np.array([r["total"] for r in rows]), read)

    def _bucket(self, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Values of a bucket with the rank and the sum of all values before each, and after the last."""
        if i not in self.held:
            v, c = self.read(i)
            first = self.ends[i - 1] if i else 0
            self.held[i] = (v, first + np.concatenate([[0], np.cumsum(c)]), self.sums[i] + np.concatenate([[0.0], np.cumsum(v * c)]))
        return self.held[i]

    def first(self, holds: Callable[[np.ndarray], np.ndarray]) -> tuple[int, float]:
        """Rank of the first value for which ``holds`` is true, as it is for all later ones, and the sum before it."""
        met = holds(self.highest)
        if not met.any():
            return int(self.ends[-1]), float(self.sums[-1])
        v, ranks, sums = self._bucket(int(met.argmax()))
        i = int(holds(v).argmax())
        return int(ranks[i]), float(sums[i])

    def at(self, rank: int) -> float:
        v, ranks, _ = self._bucket(int(np.searchsorted(self.ends, rank, side="right")))
        return float(v[np.searchsorted(ranks, rank, side="right") - 1])


def _mean(values: SortedValues, start: tuple[int, float], end: tuple[int, float]) -> float:
    return (end[1] - start[1]) / (end[0] - start[0])


def _median(values: SortedValues, start: tuple[int, float], end: tuple[int, float]) -> float:
    n = end[0] - start[0]
    return (values.at(start[0] + (n - 1) // 2) + values.at(start[0] + n // 2)) / 2


def settle(values: SortedValues, start: Sequence[float],
           centre: Callable[[SortedValues, tuple[int, float], tuple[int, float]], float]) -> list[float]:
    """Move every value to the class with the nearest centre until no class changes its size.

    On sorted values only the boundaries between classes move.  Ties go to the
    lower class, and empty classes disappear.
    """
    cuts = [values.first(lambda v, b=b: v > b) for b in start[:-1]]
    seen: set[tuple[int, ...]] = set()
    while True:
        edges = [(0, 0.0), *cuts, (int(values.ends[-1]), float(values.sums[-1]))]
        classes = [(a, b) for a, b in pairwise(edges) if b[0] > a[0]]
        sizes = tuple(b[0] for _, b in classes)
        if sizes in seen:
            return [values.at(b[0] - 1) for _, b in classes]
        seen.add(sizes)
        centres = [centre(values, a, b) for a, b in classes]
        cuts = [values.first(lambda v, lo=lo, hi=hi: np.abs(v - hi) < np.abs(v - lo)) for lo, hi in pairwise(centres)]


def _settled_breaks(df: DataFrame, value: str, k: int, start: Sequence[float] | None, centre: Callable) -> list[float]:
    start = breaks_quantiles(df, value, k) if start is None else list(start)
    values = SortedValues.of_column(df, value) if start else None
    return settle(values, start, centre) if values else []


def breaks_natural(df: DataFrame, value: str, k: int = 5, start: Sequence[float] | None = None) -> list[float]:
    """One-dimensional k-means from the quantile classes: each value ends up nearest its own class mean."""
    return _settled_breaks(df, value, k, start, _mean)


def breaks_jenks_caspall(df: DataFrame, value: str, k: int = 5, start: Sequence[float] | None = None) -> list[float]:
    """Jenks–Caspall: from the quantile classes, move values to the nearest class median until stable."""
    return _settled_breaks(df, value, k, start, _median)


def breaks_fisher_jenks(df: DataFrame, value: str, k: int = 5, task_values: int = fisher_jenks.TASK_VALUES) -> list[float]:
    """Exact least-squares (Fisher–Jenks) breaks; equal values are never split.

    Up to ``task_values`` distinct values are solved in one task, and more by
    many, with the same result.
    """
    counts = written_once(value_counts(df, value))
    m = counts.count()
    if m == 0:
        return []
    if m > task_values:
        return fisher_jenks.distributed_breaks(counts, k, task_values)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("v")
        v, c = pdf["v"].to_numpy(float), pdf["c"].to_numpy(float)
        return pd.DataFrame({"b": v[fisher_jenks.split(v, c, k)]})

    rows = counts.groupBy(F.lit(0).alias("g")).applyInPandas(lambda pdf: solve(pdf), "b double").collect()
    return sorted(r["b"] for r in rows)


def breaks_for(df: DataFrame, value: str, scheme: str, k: int = 5) -> list[float]:
    """Breaks of ``value`` under a named scheme; an unknown name is an error."""
    fn = {"quantiles": breaks_quantiles, "equal_interval": breaks_equal_interval,
          "natural_breaks": breaks_natural, "maximum_breaks": breaks_maximum,
          "jenks_caspall": breaks_jenks_caspall, "fisher_jenks": breaks_fisher_jenks}.get(scheme)
    if fn is None:
        raise ValueError(f"unknown classification scheme {scheme!r}; known: {SCHEMES}")
    return fn(df, value, k)


# ---------------------------------------------------------------------------
# Applying breaks
# ---------------------------------------------------------------------------


def class_table(df: DataFrame, value: str, breaks: Sequence[float]) -> DataFrame:
    """``(class_id, upper_bound, count)`` for right-closed classes; empty classes count 0."""
    spark = df.sparkSession
    bounds = spark.createDataFrame([(i, float(b)) for i, b in enumerate(breaks)], "class_id int, upper_bound double")
    counts = (df.select(class_of(F.col(value), breaks).alias("class_id")).filter(F.col("class_id").isNotNull())
              .groupBy("class_id").agg(F.count(F.lit(1)).alias("count")))
    return (bounds.join(counts, "class_id", "left")
            .select("class_id", "upper_bound", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def label_of(class_id: Column, no_data: str = "No data") -> Column:
    return F.when(class_id.isNull(), F.lit(no_data)).otherwise(F.concat(F.lit("Class "), (class_id + 1).cast("string")))


def classify(df: DataFrame, value: str, scheme: str, k: int = 5, out: str = "class_id") -> DataFrame:
    """Add the class of ``value`` under ``scheme``; nulls get a null class."""
    breaks = breaks_for(df.filter(F.col(value).isNotNull()), value, scheme, k)
    return df.withColumn(out, class_of(F.col(value), breaks))


def _breaks_np(v: np.ndarray, c: np.ndarray, scheme: str, k: int) -> list[float]:
    """Breaks of one small group's sorted distinct values ``v`` with counts ``c``."""
    if scheme == "equal_interval":
        return [*(float(v[0] + i * (v[-1] - v[0]) / k) for i in range(1, k)), float(v[-1])]
    if scheme == "maximum_breaks":
        gaps = np.diff(v)
        widest = np.argsort(-gaps, kind="stable")[:max(k - 1, 0)]
        return [*sorted(float(v[i] + v[i + 1]) / 2 for i in widest), float(v[-1])]
    if scheme == "fisher_jenks":
        return [float(v[i]) for i in fisher_jenks.split(v, c, k)]
    start = _merge(np.quantile(np.repeat(v, c.astype(int)), [i / k for i in range(1, k + 1)]).tolist())
    return settle(SortedValues.of_array(v, c), start, {"natural_breaks": _mean, "jenks_caspall": _median}[scheme])


def grouped_breaks(df: DataFrame, value: str, by: Sequence[str], scheme: str = "quantiles", k: int = 5) -> DataFrame:
    """One row per group with its own ``breaks``, an array.

    Quantiles are distributed order statistics, so groups may have any size.  The
    other schemes solve each group's distinct values in one task: meant for many
    groups of some hundred values, such as the countries of a year.
    """
    if scheme not in SCHEMES:
        raise ValueError(f"unknown classification scheme {scheme!r}; known: {SCHEMES}")
    keys = list(by)
    if scheme == "quantiles":
        p = exact_percentiles(df, value, [i / k for i in range(1, k + 1)], keys)
        return p.groupBy(*keys).agg(F.array_distinct(F.transform(
            F.array_sort(F.collect_list(F.struct("i", "value"))), lambda s: s["value"])).alias("breaks"))
    counts = value_counts(df, value, keys)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("v")
        found = _breaks_np(pdf["v"].to_numpy(float), pdf["c"].to_numpy(float), scheme, k)
        return pdf[keys].head(1).assign(breaks=[found])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema.fields)
    return counts.groupBy(*keys).applyInPandas(lambda pdf: solve(pdf), f"{types}, breaks array<double>")


def grouped_classes(df: DataFrame, value: str, by: Sequence[str], scheme: str = "quantiles", k: int = 5,
                    out: str = "class_id") -> DataFrame:
    """Add classes computed within each group (e.g. per year), and ``upper_bound``, the break that closes the class."""
    breaks = F.broadcast(grouped_breaks(df, value, by, scheme, k).withColumnRenamed("breaks", "_breaks"))
    return (df.join(breaks, list(by), "left").withColumn(out, class_of_array(F.col(value), F.col("_breaks")))
            .withColumn("upper_bound", F.get("_breaks", F.col(out))).drop("_breaks"))


# ---------------------------------------------------------------------------
# Fit scores
# ---------------------------------------------------------------------------


def class_fits(df: DataFrame, value: str, breaks: dict[str, Sequence[float]]) -> dict[str, dict[str, float]]:
    """ADCM, within-class and total squared deviations of several break lists in one pass.

    Each value is listed once per scheme with its class there; the class
    medians of all schemes come from one distributed order statistic keyed by
    (scheme, class), and the sums from one aggregation, so the cost does not
    grow with a job per scheme.
    """
    names = list(breaks)
    v = F.col(value).cast("double")
    listed = (df.select(v.alias("v")).filter(F.col("v").isNotNull())
              .select("v", F.posexplode(F.array(*[class_of(F.col("v"), breaks[n]) for n in names]))
                      .alias("scheme", "k")))
    med = exact_percentiles(listed, "v", [0.5], by=["scheme", "k"]).select("scheme", "k", F.col("value").alias("med"))
    stats = listed.groupBy("scheme", "k").agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"))
    per_class = (listed.join(F.broadcast(med), ["scheme", "k"]).join(F.broadcast(stats), ["scheme", "k"])  # a row per class
                 .groupBy("scheme", "k", "n", "mean")
                 .agg(F.sum(F.abs(F.col("v") - F.col("med"))).alias("adcm"),
                      F.sum((F.col("v") - F.col("mean")) ** 2).alias("sse")))
    # Total squared deviation from the overall mean, from the class sums: Σ sse_c + n_c (mean_c − mean)².
    overall = F.sum(F.col("n") * F.col("mean")).over(Window.partitionBy("scheme")) / \
        F.sum("n").over(Window.partitionBy("scheme"))
    rows = (per_class.withColumn("between", F.col("n") * (F.col("mean") - overall) ** 2)
            .groupBy("scheme").agg(F.sum("adcm").alias("adcm"), F.sum("sse").alias("sse"),
                                   (F.sum("sse") + F.sum("between")).alias("sst"))
            .collect())
    got = {names[r["scheme"]]: {"adcm": r["adcm"] or 0.0, "sse": r["sse"] or 0.0, "sst": r["sst"] or 0.0}
           for r in rows}
    return {n: got.get(n, {"adcm": 0.0, "sse": 0.0, "sst": 0.0}) for n in names}
