"""Optimal least-squares classes of sorted values, for any number of distinct ones.

The best split into k classes follows from the best splits of every tail of the
values into k - 1.  The later a tail starts, the later its best next class
starts, so the tails are solved by halves: the middle one first, which bounds
the search for those before and after it.  While a half is too large for one
task, its middle tail is a job over all candidates; smaller halves are
solved whole, each in a task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from atlasframe.session import checkpoint_dir, written_once

#: Starts and candidates that one task searches at most.
TASK_VALUES = 1_000_000
#: Totals that differ by less than this share of all squares count as equal, so that rounding cannot break ties.
ROUNDING = 1e-12


def _error(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Squared error of the values between two places, each given by the sums (number, values, squares) before it."""
    number, total, squares = end - start
    return np.maximum(squares - total * total / number, 0.0)


def best_next(starts: np.ndarray, first: int, nexts: np.ndarray, first_next: int, best: np.ndarray, tol: float) -> tuple[np.ndarray, np.ndarray]:
    """For tails from ``first`` on, the least error and the earliest start of the next class that gives it.

    ``starts`` and ``nexts`` hold the sums before consecutive places in their columns, and ``best`` the error of
    what follows each of ``nexts``.  One pass solves the middle tails of all halves of the same depth.
    """
    least, chosen = np.empty(starts.shape[1]), np.empty(starts.shape[1], np.int64)
    lo, hi = np.array([first]), np.array([first + starts.shape[1] - 1])
    low, high = np.array([first_next]), np.array([first_next + nexts.shape[1] - 1])
    while len(lo):
        mid = (lo + hi) // 2
        begin = np.maximum(mid + 1, low)
        number = high - begin + 1
        at = np.concatenate([[0], np.cumsum(number)[:-1]])
        owner = np.repeat(np.arange(len(mid)), number)
        candidate = begin[owner] + np.arange(number.sum()) - at[owner]
        total = _error(starts[:, mid[owner] - first], nexts[:, candidate - first_next]) + best[candidate - first_next]
        equal = total <= np.minimum.reduceat(total, at)[owner] + tol
        pick = np.minimum.reduceat(np.where(equal, np.arange(len(total)), len(total)), at)
        least[mid - first], chosen[mid - first] = total[pick], candidate[pick]
        found, left, right = candidate[pick], mid > lo, mid < hi
        lo, hi, low, high = (np.concatenate(halves) for halves in (
            (lo[left], mid[right] + 1), (mid[left] - 1, hi[right]), (low[left], found[right]), (found[left], high[right])))
    return least, chosen


def split(values: np.ndarray, counts: np.ndarray, k: int) -> list[int]:
    """Last position of each of ``k`` classes of sorted distinct ``values``, all in memory.

    Among equally good splits it is the one with the smallest breaks in lexicographic order.
    """
    m = len(values)
    k = min(k, m)
    x = values - values.mean()
    sums = np.zeros((3, m + 1))
    np.cumsum([counts, counts * x, counts * x * x], axis=1, out=sums[:, 1:])
    tol = ROUNDING * max(float(sums[2, m]), 1.0)
    best = _error(sums[:, :m], sums[:, m:])
    following = []
    for j in range(2, k + 1):  # tails of at least j values
        best, chosen = best_next(sums[:, :m - j + 1], 0, sums[:, 1:m - j + 2], 1, best[1:m - j + 2], tol)
        following.append(chosen)
    ends, start = [], 0
    for chosen in reversed(following):
        start = int(chosen[start])
        ends.append(start - 1)
    return [*ends, m - 1]


class Halves(NamedTuple):
    """Ranges of tails that are still unsolved, and the places where their next class may start; ends included."""

    lo: np.ndarray
    hi: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def of(self, chosen: np.ndarray) -> Halves:
        return Halves(*(part[chosen] for part in self))


PLACE = "i long, w double, s double, q double, best double, next long"


def _places(counts: DataFrame) -> tuple[DataFrame, int, np.ndarray]:
    """Every distinct value ``v`` at its place ``i`` with the sums before it (``w, s, q``), the number of places, and all sums."""
    centre = counts.agg(F.sum(F.col("v") * F.col("c")) / F.sum("c")).first()[0]
    checkpoint_dir(counts.sparkSession)
    partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = written_once(counts.repartitionByRange(partitions, "v").withColumn("part", F.spark_partition_id()))
    x = F.col("v") - F.lit(centre)
    terms = {"i": F.lit(1), "w": F.col("c").cast("double"), "s": F.col("c") * x, "q": F.col("c") * x * x}

    def before(name: str, term: Column, window: Window) -> Column:
        return F.coalesce(F.sum(term).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(name)

    parts = cut.groupBy("part").agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    totals = parts.agg(*(F.sum(name).alias(name) for name in terms)).first()
    offsets = parts.select("part", *(before(f"{name}0", F.col(name), Window.orderBy("part")) for name in terms))  # a row for each partition
    inside = cut.select("part", "v", *(before(name, term, Window.partitionBy("part").orderBy("v")) for name, term in terms.items()))
    placed = inside.join(F.broadcast(offsets), "part").select("v", *((F.col(name) + F.col(f"{name}0")).alias(name) for name in terms))
    return written_once(placed.withColumn("i", F.col("i").cast("long"))), totals["i"], np.array([[totals[name]] for name in "wsq"])


def _sums(frame: pd.DataFrame) -> np.ndarray:
    return frame[["w", "s", "q"]].to_numpy().T


def _solve_middles(layer: DataFrame, places: DataFrame, halves: Halves, tol: float) -> pd.DataFrame:
    """The middle tail of every range, each searched by all tasks: rows of ``PLACE``, one for a range."""
    mid = (halves.lo + halves.hi) // 2
    tails = places.where(F.col("i").isin(mid.tolist())).select("i", "w", "s", "q").toPandas().sort_values("i")
    starts = _sums(tails)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at, sums, best = frame["i"].to_numpy(), _sums(frame), frame["best"].to_numpy()
            for half in np.flatnonzero((halves.low <= at.max(initial=-1)) & (halves.high >= at.min(initial=1 << 62))):
                able = np.flatnonzero((at >= max(halves.low[half], mid[half] + 1)) & (at <= halves.high[half]))
                if len(able):
                    total = _error(starts[:, half:half + 1], sums[:, able]) + best[able]
                    equal = total <= total.min() + tol
                    yield pd.DataFrame({"half": [half], "total": [total.min()], "next": [at[able][equal].min()]})

    found = layer.mapInPandas(search, "half int, total double, next long").groupBy("half").agg(
        F.min("total").alias("best"), F.collect_list(F.struct("total", "next")).alias("found"))
    equal = F.filter("found", lambda one: one["total"] <= F.col("best") + tol)
    chosen = found.select("half", "best", F.array_min(F.transform(equal, lambda one: one["next"])).alias("next")).toPandas()
    return tails.reset_index(drop=True).join(chosen.set_index("half"))


def _solve_halves(layer: DataFrame, places: DataFrame, halves: Halves, tol: float) -> DataFrame:
    """All tails of ranges that fit into a task each: rows of ``PLACE``."""
    halves = halves.of(np.argsort(halves.lo))

    def deal(frames: Iterator[pd.DataFrame], tail: bool) -> Iterator[pd.DataFrame]:
        begins, ends = (halves.lo, halves.hi) if tail else (halves.low, halves.high)  # both rise from range to range
        for frame in frames:
            at = frame["i"].to_numpy()
            first, last = np.searchsorted(ends, at), np.searchsorted(begins, at, side="right")
            number = np.maximum(last - first, 0)
            rows = np.repeat(np.arange(len(at)), number)
            half = first[rows] + np.arange(len(rows)) - np.repeat(np.cumsum(number) - number, number)
            yield frame.iloc[rows].assign(half=half, tail=tail)

    def solve(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("i")
        tails, nexts = frame[frame["tail"]], frame[~frame["tail"]]
        best, chosen = best_next(_sums(tails), int(tails["i"].iloc[0]), _sums(nexts), int(nexts["i"].iloc[0]), nexts["best"].to_numpy(), tol)
        return tails[["i", "w", "s", "q"]].assign(best=best, next=chosen)

    dealt = "i long, w double, s double, q double, best double, half long, tail boolean"
    tails = places.select("i", "w", "s", "q", F.lit(0.0).alias("best")).mapInPandas(lambda frames: deal(frames, True), dealt)
    nexts = layer.select("i", "w", "s", "q", "best").mapInPandas(lambda frames: deal(frames, False), dealt)
    return tails.unionByName(nexts).groupBy("half").applyInPandas(solve, PLACE)


def distributed_breaks(counts: DataFrame, k: int, task_values: int = TASK_VALUES) -> Sequence[float]:
    """Upper bounds of the best ``k`` classes of distinct values ``v`` with counts ``c``; the same as ``split`` gives."""
    spark = counts.sparkSession
    places, m, total = _places(counts)
    k = min(k, m)
    tol = ROUNDING * max(float(total[2, 0]), 1.0)
    w, s, q = (F.lit(float(value)) - F.col(name) for name, value in zip("wsq", total[:, 0], strict=True))
    layers = [places.select("i", "w", "s", "q", F.greatest(q - s * s / w, F.lit(0.0)).alias("best"), F.lit(m).cast("long").alias("next"))]
    for j in range(2, k):
        halves = Halves(*(np.array([edge]) for edge in (0, m - j, 1, m - j + 1)))
        middles = []
        while True:
            large = (halves.hi - halves.lo) + (halves.high - halves.low) > task_values
            if not large.any():
                break
            now, rest = halves.of(np.flatnonzero(large)), halves.of(np.flatnonzero(~large))
            now = now.of(np.argsort(now.lo))
            solved = _solve_middles(layers[-1], places, now, tol)
            middles.append(solved)
            mid, found = solved["i"].to_numpy(), solved["next"].to_numpy()
            left, right = mid > now.lo, mid < now.hi
            halves = Halves(*(np.concatenate(parts) for parts in (
                (rest.lo, now.lo[left], mid[right] + 1), (rest.hi, mid[left] - 1, now.hi[right]),
                (rest.low, now.low[left], found[right]), (rest.high, found[left], now.high[right]))))
        layer = _solve_halves(layers[-1], places, halves, tol)
        if middles:
            layer = layer.unionByName(spark.createDataFrame(pd.concat(middles)[["i", "w", "s", "q", "best", "next"]], PLACE))
        layers.append(written_once(layer))
    starts = []
    if k > 1:
        whole = _solve_middles(layers[-1], places, Halves(*(np.array([edge]) for edge in (0, 0, 1, m - k + 1))), tol)
        starts.append(int(whole["next"].iloc[0]))
        for layer in reversed(layers[1:]):
            starts.append(layer.where(F.col("i") == starts[-1]).first()["next"])
    ends = [start - 1 for start in starts] + [m - 1]
    return [row["v"] for row in places.where(F.col("i").isin(ends)).select("v").orderBy("v").collect()]
