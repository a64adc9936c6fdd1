"""Embedding columns as exact whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, vector_col: str) -> tuple[DataFrame, int]:
    """``rows`` whose vector is neither NULL nor empty, holds finite numbers only
    and is as long as most, and that length (0 without any)."""
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(vector.isNotNull() & finite & (F.size(vector) > 0))
    usual = usable.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = usual["length"] if usual else 0
    return usable.where(F.size(vector) == length), length


def doubles(vector_col: str) -> Column:
    return F.col(vector_col).cast("array<double>")


def whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, one row per vector. The numbers are
    small enough for inner products in doubles to be exact; larger ones raise."""
    data = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * scale).reshape(len(vectors), -1)
    if 4 * data.shape[1] * np.abs(data).max(initial=0.0) ** 2 >= 2**53:
        raise ValueError("vector components are too large for exact scores; scale them down first")
    return data
