"""Vectors of a table as whole numbers, and Arrow columns of them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _finite(entry: Column) -> Column:
    value = entry.cast("double")
    return entry.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int, shift: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """``id``, ``x`` and ``kept``: each entry c of a vector becomes floor(scale * c) + shift.

    Rows whose vector is null or holds a null, infinite or undefined entry are
    left out.  ``kept`` is a struct of the columns named in ``keep``.
    """
    x = F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale) + shift)
    usable = F.coalesce(F.forall(vector_col, _finite), F.lit(False))
    kept = F.struct(*keep) if keep else F.lit(None).cast("struct<none:int>")
    return rows.where(usable).select(F.col(id_col).alias("id"), x.alias("x"), kept.alias("kept"))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A column of lists with ``width`` numbers each as a matrix with a row for each list."""
    numbers = column.flatten().to_numpy(zero_copy_only=False)
    if len(numbers) != width * len(column) or (len(column) and set(np.diff(column.offsets.to_numpy())) != {width}):
        raise ValueError(f"all vectors must have {width} entries")
    return numbers.reshape(-1, width)


def lists(rows: np.ndarray) -> pa.ListArray:
    """A matrix as an Arrow column of lists."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.reshape(-1)))
