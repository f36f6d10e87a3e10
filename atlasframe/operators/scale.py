"""Symbol and line scaling: normalisation, proportional symbols, flow widths, colour ramps.

Each operator needs one or two whole-column statistics (min, max, a
percentile).  They are computed by one distributed aggregation, brought back
as a handful of numbers, and applied to every row as literals, so the
scaling itself is a narrow projection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlasframe.operators.quantiles import percentile_list

#: Added to the range so that a constant column does not divide by zero.
RANGE_EPSILON = 1e-9


def min_max(df: DataFrame, value: str | Column) -> tuple[float | None, float | None]:
    v = F.col(value) if isinstance(value, str) else value
    row = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    return row["lo"], row["hi"]


def normalized(value: Column, lo: float | None, hi: float | None) -> Column:
    """``(v − min) / (max − min + 1e-9)``; null stays null."""
    if lo is None:
        return F.lit(None).cast("double")
    return (value - float(lo)) / (float(hi) - float(lo) + RANGE_EPSILON)


def minmax_normalize(df: DataFrame, value: str, out: str = "t") -> DataFrame:
    lo, hi = min_max(df, value)
    return df.withColumn(out, normalized(F.col(value), lo, hi))


def floor_missing(value: Column, floor: float = 0.0) -> Column:
    """Null → ``floor``, then floored at ``floor``."""
    return F.greatest(F.coalesce(value, F.lit(floor)), F.lit(floor))


def size_from_t(t: Column, lo: float, hi: float, method: str = "area") -> Column:
    """Symbol size from a 0–1 position: linear in area, or linear in the square root otherwise."""
    if method == "area":
        return t * (hi - lo) + lo
    r = t * (math.sqrt(hi) - math.sqrt(lo)) + math.sqrt(lo)
    return r * r


def scale_symbols(df: DataFrame, value: str, lo: float = 10, hi: float = 2000, method: str = "area",
                  out: str = "size") -> DataFrame:
    """Proportional symbol size: missing and negative values floored at 0, min–max scaled into [lo, hi]."""
    filled = floor_missing(F.col(value))
    vmin, vmax = min_max(df, filled)
    return df.withColumn(out, size_from_t(normalized(filled, vmin, vmax), lo, hi, method))


def flow_width(value: Column, vmin: float, vmax: float, min_lw: float = 0.3, max_lw: float = 6.0) -> Column:
    """Linear line width, not clamped; ``min_lw`` when the range is empty."""
    if vmin is None or vmax is None or vmax == vmin:
        return F.lit(float(min_lw))
    return (value - float(vmin)) / (float(vmax) - float(vmin)) * (max_lw - min_lw) + min_lw


def scale_by_max(df: DataFrame, value: str, a: float = 3, b: float = 25, out: str = "radius") -> DataFrame:
    """``a + b·v / max``; ``a`` when the maximum is 0."""
    vmax = df.agg(F.max(value)).first()[0]
    if not vmax:
        return df.withColumn(out, F.lit(float(a)))
    return df.withColumn(out, F.col(value) / float(vmax) * b + a)


def clamp01(x: Column) -> Column:
    return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))


def capped_ramp(df: DataFrame, value: str, fraction: float = 0.95, out: str = "ramp") -> DataFrame:
    """``v / cap`` clamped to [0, 1], cap the exact percentile of ``value``; cap 0 maps to 0."""
    cap = percentile_list(df, value, [fraction])[0]
    v = F.col(value)
    if cap is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    if cap == 0:
        return df.withColumn(out, F.when(v.isNotNull(), F.lit(0.0)))
    return df.withColumn(out, F.when(v.isNotNull(), clamp01(v / float(cap))))


def fixed_ramp(value: Column, lo: float, hi: float) -> Column:
    """Position on a colour ramp over a fixed range, clamped to [0, 1]."""
    return F.when(value.isNotNull(), clamp01((value - lo) / (hi - lo)))


def legend_sizes(spark, values: Sequence[float], vmin: float, vmax: float, lo: float, hi: float) -> DataFrame:
    """Sizes of chosen legend values under a layer's own bounds, not clamped."""
    rows = spark.createDataFrame([(float(v),) for v in values], "value double")
    t = (F.col("value") - float(vmin)) / (float(vmax) - float(vmin) + RANGE_EPSILON)
    return rows.withColumn("size", size_from_t(t, lo, hi))
