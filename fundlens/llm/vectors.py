"""Vector columns as numpy matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlens.llm.blocks import byte_view


def all_finite(vector: str) -> Column:
    """True where the array is neither NULL nor empty and every component is a finite number."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, number), F.lit(False))


def by_length(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix of doubles) for each length among the vectors of a block."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    yield from _matrices(values, offsets - offsets[0] if len(offsets) else offsets)


def unpacked(column: pa.Array | pa.ChunkedArray, kind: str = "<f8") -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """As :func:`by_length`, from vectors packed as bytes."""
    data, offsets = byte_view(column)
    yield from _matrices(data.view(kind), offsets // np.dtype(kind).itemsize)


def _matrices(values: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = np.diff(offsets)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        yield rows, values[offsets[rows][:, None] + np.arange(length)]


def packed(matrix: np.ndarray) -> pa.Array:
    """One binary value per row."""
    width = matrix.shape[1] * matrix.itemsize
    offsets = pa.py_buffer(np.arange(len(matrix) + 1, dtype=np.int64) * width)
    data = pa.py_buffer(np.ascontiguousarray(matrix).tobytes())
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), [None, offsets, data]).cast(pa.binary())
