"""Vectors as integers on a grid, for operators that add them up exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def complete_vectors(vectors: DataFrame, id_column: str, vector_column: str, *others: str) -> DataFrame:
    """``vec_id, vector`` and the ``others``, without vectors that are null or hold null or non-finite entries."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda entry: entry.isNotNull() & (F.abs(entry) < float("inf")))  # NaN sorts last
    return vectors.where(finite).select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"), *others)


def longest(vectors: DataFrame) -> int:
    """Entries of the longest vector; 0 for an empty table."""
    return vectors.agg(F.max(F.size("vector"))).first()[0] or 0


def on_grid(column: pa.Array, width: int, steps: int, limit: int) -> np.ndarray:
    """``floor(steps * entry)`` of vectors without nulls, as a matrix of 64-bit integers.

    Shorter vectors are filled up with zeros. Numbers beyond ``limit`` on either side become the limit.
    """
    sizes = np.diff(column.offsets.to_numpy())
    grid = np.zeros((len(column), width), np.int64)
    within = np.arange(width) < sizes[:, None]
    grid[within] = np.clip(np.floor(steps * column.flatten().to_numpy()), -limit, limit)
    return grid


def list_column(rows: np.ndarray) -> pa.ListArray:
    """A matrix as an Arrow column with one list per row."""
    count, width = rows.shape
    return pa.ListArray.from_arrays(np.arange(0, count * width + 1, width, dtype=np.int32) if width else np.zeros(count + 1, np.int32),
                                    pa.array(rows.ravel()))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of lists of equal length as a matrix."""
    return column.flatten().to_numpy().reshape(-1, width)
