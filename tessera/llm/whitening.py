"""Whitening: vectors projected on their main directions and scaled to unit variance.

The covariance matrix is never formed, because squaring loses half of the
digits.  Each task reduces its centred vectors to a small triangle by QR, and
triangles are stacked and reduced again until one is left.  Reflections turn
that into two diagonals, the dqds steps give its singular values, and twisted
factorisations give a direction for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.vectors import lists, matrix, whole_vectors
from tessera.session import materialize

# Vectors that are reduced or projected at a time.
ROWS = 4096

# Triangles that one task stacks and reduces.
STACKED = 64

EPS = np.finfo(float).eps


def bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of Q'AP for a square matrix A, and P."""
    a, n = a.copy(), len(a)
    p = np.eye(n)

    def reflection(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for k in range(n):
        v = reflection(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < n:
            v = reflection(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            p[:, k + 1:] -= 2 * np.outer(p[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), p


def _dqds(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One differential qd step with a shift, or None if the shift exceeds the least value."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift if new_q[i] else q[i + 1] - shift
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling."""
    found, blocks = [], [(diagonal ** 2, upper ** 2, 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        tries = 0
        while len(q) > 1:
            # A negligible entry of the upper diagonal cuts the matrix in two.
            small = np.flatnonzero(e <= EPS ** 2 * (shifted + np.minimum(q[:-1], q[1:])))
            if len(small):
                at = small[-1] + 1
                blocks.append((q[:at], e[:at - 1], shifted))
                q, e, tries = q[at:], e[at:], 0
                continue
            most = (q + np.append(e, 0)).min()
            shift = q[-1] - np.sqrt(q[-1] * e[-1])
            if not 0 < shift < most:
                shift = most / 2
            after = _dqds(q, e, shift)
            while after is None:
                tries += 1
                shift = 0.0 if shift < EPS * shifted or tries % 6 == 0 else shift / 2
                after = _dqds(q, e, shift)
            (q, e), shifted = after, shifted + shift
        found.append(shifted + q[0])
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of B'B - value from the top and from the bottom, and the remainder where they meet, by place."""
    n, d = len(diagonal), diagonal ** 2
    # Stands in for a pivot of zero.
    least = EPS ** 2 * d.max()
    step = upper / diagonal[:-1]
    down, up, rest = np.zeros(n - 1), np.zeros(n - 1), np.zeros(n)
    s = -value
    for i in range(n - 1):
        rest[i] = s
        down[i] = d[i] * step[i] / ((s + d[i]) or least)
        s = down[i] * step[i] * s - value
    rest[n - 1] = s
    p = d[-1] - value
    rest[n - 1] += p + value
    for i in range(n - 2, -1, -1):
        p = p or least
        ratio = d[i] / ((d[i] * step[i] ** 2 + p) or least)
        up[i] = step[i] * ratio
        p = p * ratio - value
        rest[i] += p + value
    return down, up, rest


def right_vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of B'B for its eigenvalues ``values``, as columns.

    Each solves the system from the place where the two factorisations leave
    least; for equal values, further places give the other directions.
    """
    floor = EPS * np.abs(diagonal).max()
    diagonal = np.where(np.abs(diagonal) < floor, floor, diagonal)
    found = []
    for value in values:
        down, up, rest = _twisted(diagonal, upper, value)
        for place in np.argsort(np.abs(rest), kind="stable"):
            z = np.zeros(len(diagonal))
            z[place] = 1
            for i in range(place - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(place, len(z) - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                for other in found:
                    z -= (other @ z) * other
            left = np.linalg.norm(z)
            if left > 0.1:
                found.append(z / left)
                break
    return np.stack(found, axis=1)


@dataclass
class Whitening:
    """What :func:`whitening` found: directions as columns, their variances and the variance of all dimensions."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float


def _centred(rows: pa.RecordBatch, count: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean, times ``count``, in whole numbers."""
    return matrix(rows.column("x"), len(sums)) * count - sums


def _triangle(vectors: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """The triangle R with R'R = C'C for the centred vectors C."""
    width = len(sums)

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                r = np.linalg.qr(np.vstack([r, _centred(batch.slice(start, ROWS), count, sums) / count]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([lists(r.reshape(1, -1))], ["r"])

    def stacked(group: pd.DataFrame) -> pd.DataFrame:
        r = np.linalg.qr(np.vstack([np.reshape(x, (-1, width)) for x in group["r"]]), mode="r")
        return pd.DataFrame({"r": [r.reshape(-1)]})

    level = materialize(vectors.select("x").mapInArrow(reduced, "r array<double>"), "triangles")
    while (left := level.count()) > 1:
        groups = -(-left // STACKED)
        level = materialize(level.groupBy((F.monotonically_increasing_id() % groups).alias("group"))
                            .applyInPandas(stacked, "r array<double>"), "triangles")
    r = np.reshape(level.first()["r"], (-1, width))
    return np.vstack([r, np.zeros((width - len(r), width))])


def whitening(vectors: DataFrame, components: int) -> Whitening | None:
    """The main directions of stored whole vectors ``x``, with the largest variances first.

    Directions without variance are left out; None if there are no vectors.
    """
    first = vectors.select("x").first()
    if first is None:
        return None
    width = len(first["x"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, np.zeros(width, np.int64)
        for batch in batches:
            count, sums = count + len(batch), sums + matrix(batch.column("x"), width).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([count]), lists(sums.reshape(1, -1))], ["count", "sums"])

    totals = vectors.select("x").mapInArrow(summed, "count long, sums array<long>").agg(
        F.sum("count").alias("count"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums")).first()
    count, sums = totals["count"], np.array(totals["sums"], np.int64)
    r = _triangle(vectors, count, sums)
    diagonal, upper, turned = bidiagonal(r)
    values = squared_singular_values(diagonal, upper)
    values = values[:components]
    values = values[values > (width * EPS) ** 2 * max(values.max(), 1)]
    directions = turned @ right_vectors(diagonal, upper, values) if len(values) else np.zeros((width, 0))
    return Whitening(count, sums, directions, values / count, float((r ** 2).sum()) / count)


def _square_sums(rows: np.ndarray) -> list[Decimal]:
    """Exact sums of squares of the rows of a matrix of 64-bit whole numbers."""
    high, low = rows >> 31, rows & ((1 << 31) - 1)
    sums = ((x * y).astype(object).sum(axis=1) for x, y in ((high, high), (high, low), (low, low)))
    return [Decimal((int(a) << 62) + (int(b) << 32) + int(c)) for a, b, c in zip(*sums)]


def whiten(rows: DataFrame, id_col: str, vector_col: str, components: int = 8, scale: int = 1024, shift: int = 0) -> tuple[DataFrame, Whitening | None]:
    """Whitened vectors and the directions they refer to.

    A vector's entries become x = floor(``scale`` * c) + ``shift``.  The table
    has ``id``, ``whitened`` (one number for each direction) and ``deviation``
    (the exact sum of (n*x - S)^2 over the dimensions, for n vectors with sums S).
    Rows whose vector is null or has entries that are not finite are left out.
    Vectors that are all equal have no directions.  Vectors of different
    lengths raise an error.
    """
    vectors = materialize(whole_vectors(rows, id_col, vector_col, scale, shift).select("id", "x"), "whole-vectors")
    found = whitening(vectors, components)
    schema = T.StructType([vectors.schema["id"], T.StructField("whitened", T.ArrayType(T.DoubleType())),
                           T.StructField("deviation", T.DecimalType(38, 0))])
    if found is None:
        return rows.sparkSession.createDataFrame([], schema), None
    scaled = found.directions / np.sqrt(found.variances)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                centred = _centred(part, found.count, found.sums)
                yield pa.RecordBatch.from_arrays([part.column("id"), lists(centred / found.count @ scaled),
                                                  pa.array(_square_sums(centred), pa.decimal128(38, 0))], schema.names)

    return vectors.mapInArrow(projected, schema), found
