"""Small helpers of the text operators: stored intermediate tables, size-checked joins and batched texts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.session import checkpoint_dir

#: Rows of a few plain columns that may be broadcast (some 50 MB in memory).
BROADCAST_ROWS = 1_000_000


def folder(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint directory that all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to the shared folder and read from there, which also cuts the lineage."""
    path = folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint if it holds at most ``BROADCAST_ROWS`` rows, else as it is.

    For narrow tables that are already stored; beyond the bound Spark shuffles both sides.
    """
    rows = df.count() if rows is None else rows
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def text_slices(column: pa.Array, most: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``most`` bytes: first row, end row, their UTF-8 bytes, and where each text starts.

    A null text counts as an empty one.  A text longer than ``most`` comes alone and whole.
    """
    for row in range(0, len(column), 512):  # only a few texts are copied at a time
        part = column.slice(row, 512).fill_null("").cast(pa.binary()).cast(pa.large_binary())
        at = np.frombuffer(part.buffers()[1], np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(part.buffers()[2] or b"", np.uint8)
        i = 0
        while i < len(part):
            j = max(i + 1, int(np.searchsorted(at, at[i] + most, "right")) - 1)
            yield row + i, row + j, data[at[i] : at[j]], at[i : j + 1] - at[i]
            i = j
    pa.default_memory_pool().release_unused()  # else each Python worker keeps the most that it ever held
