"""Read sorted rows group by group inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[list[np.ndarray]]:
    """The columns of each run of rows that agree in the first ``keys`` columns, which hold numbers without nulls."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if held is not None:
            columns = [np.concatenate(parts) for parts in zip(held, columns, strict=True)]
        if not len(columns[0]):
            continue
        changed = np.any([column[1:] != column[:-1] for column in columns[:keys]], axis=0)
        starts = [0, *(np.flatnonzero(changed) + 1).tolist()]
        for start, end in pairwise(starts):
            yield [column[start:end] for column in columns]
        held = [column[starts[-1]:] for column in columns]
    if held is not None:
        yield held
