"""Embedding vectors as whole numbers, so that inner products and distances are exact on every machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: components beyond this, once they are whole numbers, would not fit 64-bit sums of squares
LIMIT = 1 << 27


def whole_rows(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """floor(scale * x) of all components in order, how many each row has, and which rows are usable.

    A row is usable if neither it nor one of its components is null, and all are finite and below ``LIMIT``.
    """
    size = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    x = np.floor(scale * column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
    bad = ~(np.abs(x) <= LIMIT)
    usable = column.is_valid().to_numpy(zero_copy_only=False)
    if bad.any():
        usable = usable.copy()
        usable[np.repeat(np.arange(len(size)), size)[bad]] = False
    return np.where(bad, 0, x).astype(np.int64), size, usable


def whole_vectors(vectors: DataFrame, column: str, keys: list[str], dims: int, scale: int) -> DataFrame:
    """``keys`` and ``vector`` (``dims`` little-endian 32-bit numbers) of the rows with that many components, all usable."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, size, usable = whole_rows(batch.column(len(keys)), scale)
            kept = usable & (size == dims)
            rows = x[np.repeat(kept, size)].astype("<i4").reshape(-1, dims)
            rest = batch.filter(pa.array(kept))
            yield pa.RecordBatch.from_arrays([*rest.columns[: len(keys)], packed(rows)], [*keys, "vector"])

    kinds = ", ".join(f"`{k}` {vectors.schema[k].dataType.simpleString()}" for k in keys)
    return vectors.select(*keys, F.col(column).cast("array<double>")).mapInArrow(run, f"{kinds}, vector binary")


def packed(rows: np.ndarray) -> pa.Array:
    """A binary value for each row of the matrix."""
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer((np.arange(len(rows) + 1) * width).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(rows))])


def unpacked(column: pa.Array, dims: int) -> np.ndarray:
    """The matrix whose rows are the values of ``column``."""
    return np.frombuffer(b"".join(x.as_buffer() for x in column), "<i4").reshape(-1, dims)
