"""Helpers for the Arrow batches that ``mapInArrow`` tasks work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from lotwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the rows into batches of exactly ``batch_size``. The last batch may be smaller, but never empty."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while batch.num_rows:
            buffer.append(batch.slice(0, batch_size - buffered_rows))
            buffered_rows += buffer[-1].num_rows
            batch = batch.slice(buffer[-1].num_rows)
            if buffered_rows == batch_size:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def to_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
