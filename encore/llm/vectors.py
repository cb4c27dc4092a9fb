"""Embedding tables as rows of finite numbers, and as numpy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """True for a vector that has entries, all of them finite; never NULL."""
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~broken, F.lit(False))


def whole_numbers(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """`id` and `x`, the entries times ``scale`` rounded down, of every usable vector."""
    entry = F.transform(F.col(vector_column), lambda c: F.floor(c.cast("double") * F.lit(float(scale))))
    return vectors.where(is_usable(F.col(vector_column))).select(F.col(id_column).alias("id"), entry.alias("x"))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The lists of a batch as rows of a matrix. All must have ``width`` entries."""
    lengths = column.value_lengths().to_numpy()
    if (lengths != width).any():
        raise ValueError(f"a vector has {lengths[lengths != width][0]} entries and another {width}")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def lists(rows: np.ndarray) -> pa.ListArray:
    """Rows of a matrix as lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.ascontiguousarray(rows).reshape(-1)))
