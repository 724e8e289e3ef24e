"""Vectors of a table as matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Arrow lists of equal length as rows of a double matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def sampled(rows: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` rows spread over a table; all rows of a smaller one."""
    total = rows.count()
    return rows if total <= size else rows.sample(0.9 * size / total, seed=0).limit(size)


def sample_matrix(rows: DataFrame, vector: str, size: int) -> np.ndarray:
    """Up to ``size`` vectors as a matrix."""
    taken = sampled(rows.select(vector), size).toArrow()
    return matrix(taken.column(0).combine_chunks())
