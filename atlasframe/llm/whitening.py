"""Whitening of embeddings: projection on the directions of largest variance, each scaled to variance one.

The directions are the leading eigenvectors of the covariance matrix, found by
Chebyshev-filtered subspace iteration.  The matrix itself is never built: a pass
over the vectors multiplies it with a narrow block of directions, every task
adding up its own share.  A polynomial of such products damps all variances
below those wanted, and the block is then made orthogonal again and turned to
the best directions inside it, until their error bound is small enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlasframe.llm.storage import stored

#: Products with the covariance matrix between two corrections of the block.
DEGREE = 8
#: Columns of the block for each direction wanted; the more, the fewer passes.
BREADTH = 4
#: Largest error of a direction, as an angle.
ANGLE = 1e-11
#: Residuals below this share of the largest variance are rounding.
ROUNDING = 1e-13


class Whitening(NamedTuple):
    """What the fit found, over ``rows`` vectors with the per-dimension ``sums``.

    ``directions`` has one column per component, ``variances`` falls, ``total`` is
    the variance of all dimensions together, and ``identity_error`` the largest
    difference between the whitened vectors' covariance and the identity.
    """

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.rows) @ self.directions / np.sqrt(self.variances)


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is neither null nor empty and has only finite numbers, of the commonest length.

    Of two lengths that are equally common, the longer one counts.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    whole = vectors.where(vector.isNotNull() & (F.size(vector) > 0) & finite)
    lengths = whole.groupBy(F.size(vector).alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size(vector) == common["length"]) if common else whole


def _packed(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The vectors as raw bytes, many to a row, for passes that read them again and again."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary())], ["block"])

    return vectors.select(F.col(vector_col).cast("array<double>")).mapInArrow(pack, "block binary")


def _added_up(blocks: DataFrame, width: int, share: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``share`` over all blocks of vectors, flattened; its size must not depend on the block."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for block in batch.column(0):
                total = total + share(np.frombuffer(block.as_py()).reshape(-1, width)).ravel()
        if np.size(total) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["place", "part"])

    sums = blocks.mapInArrow(add, "place int, part double").groupBy("place").agg(F.sum("part").alias("part")).collect()
    return np.array([row["part"] for row in sorted(sums)])


def fit(vectors: DataFrame, vector_col: str = "embedding", components: int = 8) -> Whitening | None:
    """Fit to all rows of ``vectors``, which must have passed ``usable``; None if there are none.

    Directions in which the vectors do not differ are left out, so there may be
    fewer than ``components``.  Sums of whole numbers are exact up to 2**53.
    """
    first = vectors.select(F.size(vector_col).alias("width")).first()
    if first is None:
        return None
    width = first["width"]
    blocks = stored(_packed(vectors, vector_col))
    *sums, rows = _added_up(blocks, width, lambda x: np.append(x.sum(axis=0), len(x)))
    sums, rows = np.array(sums), int(rows)
    mean = sums / rows
    *spread, _ = _added_up(blocks, width, lambda x: np.append(((x - mean) ** 2).sum(axis=0), 0.0)) / rows

    def times_covariance(directions: np.ndarray) -> np.ndarray:
        product = _added_up(blocks, width, lambda x: (x - mean).T @ ((x - mean) @ directions))
        return product.reshape(directions.shape) / rows

    directions, variances = leading_eigenvectors(times_covariance, width, min(components, width))
    varied = variances > 1e-12 * sum(spread)
    found = Whitening(rows, sums, directions[:, varied], variances[varied], float(sum(spread)), 0.0)
    if not varied.any():
        return found
    count = int(varied.sum())
    *measured, _ = _added_up(blocks, width, lambda x: np.append(found.apply(x).T @ found.apply(x), 0.0)) / rows
    return found._replace(identity_error=float(np.abs(np.reshape(measured, (count, count)) - np.eye(count)).max()))


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvectors, as columns, of the ``count`` largest eigenvalues of a positive semidefinite matrix, and these.

    ``multiply`` gives the matrix times a block of columns.  A direction is
    certain once its residual, over the distance to the next eigenvalue, is
    within ``ANGLE``, or no more than rounding.
    """
    block = np.linalg.qr(np.random.default_rng(1).standard_normal((width, min(width, BREADTH * count))))[0]
    while True:
        product = multiply(block)
        inside = block.T @ product
        values, turn = np.linalg.eigh((inside + inside.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residuals = np.linalg.norm(product - block * values, axis=0)[:count]
        gaps = np.abs(values[:, None] - values[None, :count])
        gaps[np.arange(count), np.arange(count)] = np.inf
        if np.all(residuals <= np.maximum(ANGLE * gaps.min(axis=0), ROUNDING * values[0])):
            return block[:, :count], values[:count]
        block = np.linalg.qr(_filtered(multiply, block, product, values))[0]


def _filtered(multiply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, product: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A Chebyshev polynomial of the matrix times ``block``: small for eigenvalues below the block's, steep above.

    ``product`` is the matrix times ``block``.  The recurrence is scaled to stay near one at the largest eigenvalue.
    """
    half = max(values[-1], 1e-4 * values[0]) / 2
    first = scale = half / (values[0] - half)
    before, now = block, (product - half * block) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * (multiply(now) - half * now) * (following / half) - scale * following * before
        scale = following
    return now


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "embedding", out: str = "whitened") -> DataFrame:
    """``vectors`` with a column ``out``: the whitened vector, one number per component.

    The rows must have passed ``usable``.
    """
    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        return pd.Series(list(model.apply(np.stack(column.to_numpy()).astype(np.float64)))) if len(column) else column

    return vectors.withColumn(out, project(F.col(vector_col)))
