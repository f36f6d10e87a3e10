"""Order-insensitive comparison of a Spark result with rows from another engine."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row


def canonical(v, digits: int):
    """Plain Python value: floats to ``digits`` significant digits (below 1e-6 as 0), NaN as None, structs as tuples."""
    if v is None:
        return None
    if isinstance(v, Row):
        v = v.asDict(recursive=True)
    if isinstance(v, dict):
        return tuple(sorted((k, canonical(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if abs(v) < 1e-6:
            return 0.0
        return float(f"{v:.{digits}g}") + 0.0
    return v


def spark_rows(df: DataFrame, digits: int) -> list[tuple]:
    return sorted((tuple(canonical(x, digits) for x in r) for r in df.collect()), key=repr)


def assert_same(result: DataFrame, expected, digits: int = 9) -> None:
    """Same column names and the same multiset of rows; ``expected`` is a DuckDB relation result."""
    names = [d[0] for d in expected.description]
    assert result.columns == names, (result.columns, names)
    want = sorted((tuple(canonical(x, digits) for x in r) for r in expected.fetchall()), key=repr)
    got = spark_rows(result, digits)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(x, y) for x, y in zip(got, want) if x != y]
    assert not diff, diff[:3]
