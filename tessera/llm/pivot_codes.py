"""Vector codes: each part of a vector is replaced by the number of a similar codebook entry.

The codebooks come from repeated assignment and averaging.  Finding the nearest
entry of a part uses fixed pivots (LAESA): the distances from every part to the
pivots are computed once and stored.  In each round the distances from pivots to
entries are few, and by the triangle inequality their differences bound the
distance of a part and an entry from below.  Entries with low bounds are
compared first, in whole numbers, and most others are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.vectors import lists, matrix, whole_vectors
from tessera.session import materialize

# Pivots for each part.
PIVOTS = 6

# Entries with the lowest bounds, compared before the others are ruled out.
FIRST = 8

# Vectors that are compared at a time.
ROWS = 1024

# Largest size of an entry, so that squared distances stay exact.
LARGEST = 1 << 22


@dataclass
class Codebooks:
    """``entries[part, number]`` are whole numbers; ``pivots[part]`` stay fixed through all rounds."""

    entries: np.ndarray
    pivots: np.ndarray

    def __post_init__(self) -> None:
        self.parts, self.size, self.width = self.entries.shape
        # Distances from pivots to entries, by part.
        self.apart = np.stack([distances(e, p) for e, p in zip(self.entries, self.pivots)])

    def nearest(self, part: int, x: np.ndarray, away: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry for each row of ``x``; the lower number on a tie.

        ``away`` holds the distances from the rows to the pivots.
        """
        entries, apart = self.entries[part], self.apart[part]
        bound = np.abs(away[:, :1] - apart[:, 0])
        for pivot in range(1, apart.shape[1]):
            np.maximum(bound, np.abs(away[:, pivot:pivot + 1] - apart[:, pivot]), out=bound)
        first = min(FIRST, self.size)
        lowest = np.argpartition(bound, first - 1, axis=1)[:, :first]
        # A squared distance and the entry's number in one whole number: the least one decides, ties included.
        squares = ((x[:, None, :] - entries[lowest]) ** 2).sum(axis=2)
        best = (squares * self.size + lowest).min(axis=1)
        np.put_along_axis(bound, lowest, np.inf, axis=1)
        slack = 1e-9 * (1 + max(away.max(), apart.max()))
        row, number = np.nonzero(bound <= np.sqrt(best // self.size)[:, None] + slack)
        if len(row):
            squares = ((x[row] - entries[number]) ** 2).sum(axis=1) * self.size + number
            starts = np.flatnonzero(np.diff(row, prepend=-1))
            best[row[starts]] = np.minimum(best[row[starts]], np.minimum.reduceat(squares, starts))
        return best % self.size, best // self.size


def distances(x: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances between all rows of two matrices of whole numbers."""
    return np.sqrt(((x[:, None, :] - others[None, :, :]) ** 2).sum(axis=2).astype(float))


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the points, each as far as possible from those taken before."""
    taken = [0]
    away = distances(points, points[:1])[:, 0]
    for _ in range(1, count):
        taken.append(int(away.argmax()))
        away = np.minimum(away, distances(points, points[taken[-1:]])[:, 0])
    return points[taken]


def _assigned(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the batches with their parts, entry numbers and squared distances."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            rows = batch.slice(start, ROWS)
            x = matrix(rows.column("x"), books.parts * books.width).reshape(-1, books.parts, books.width)
            away = matrix(rows.column("away"), books.parts * books.pivots.shape[1]).reshape(len(x), books.parts, -1)
            found = [books.nearest(part, x[:, part], away[:, part]) for part in range(books.parts)]
            yield rows, x, np.stack([number for number, _ in found], axis=1), np.stack([square for _, square in found], axis=1)


def _with_pivot_distances(vectors: DataFrame, books: Codebooks) -> DataFrame:
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = batch.slice(start, ROWS)
                x = matrix(rows.column("x"), books.parts * books.width)
                if np.abs(x).max() > LARGEST:
                    raise ValueError(f"vector entries must lie within {LARGEST} after scaling")
                x = x.reshape(-1, books.parts, books.width)
                away = np.concatenate([distances(x[:, part], books.pivots[part]) for part in range(books.parts)], axis=1)
                yield pa.RecordBatch.from_arrays([*rows.columns, lists(away)], [*rows.schema.names, "away"])

    return vectors.mapInArrow(measured, T.StructType([*vectors.schema.fields, T.StructField("away", T.ArrayType(T.DoubleType()))]))


def _averaged(measured: DataFrame, books: Codebooks) -> np.ndarray:
    """The entries after one round: the rounded-down mean of the parts assigned to each."""
    slots = books.parts * books.size

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(slots, np.int64), np.zeros((slots, books.width), np.int64)
        for _, x, numbers, _ in _assigned(batches, books):
            slot = (numbers + np.arange(books.parts) * books.size).reshape(-1)
            order = np.argsort(slot, kind="stable")
            starts = np.flatnonzero(np.diff(slot[order], prepend=-1))
            counts += np.bincount(slot, minlength=slots)
            sums[slot[order][starts]] += np.add.reduceat(x.reshape(-1, books.width)[order], starts)
        used = np.flatnonzero(counts)
        if len(used):
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), lists(sums[used])], ["slot", "parts", "sums"])

    totals = (measured.select("x", "away").mapInArrow(summed, "slot long, parts long, sums array<long>")
              .groupBy("slot").agg(F.sum("parts").alias("parts"), F.array(*[F.sum(F.col("sums")[i]) for i in range(books.width)]).alias("sums")))
    entries = books.entries.reshape(slots, books.width).copy()
    for row in totals.collect():
        entries[row["slot"]] = np.array(row["sums"]) // row["parts"]
    return entries.reshape(books.entries.shape)


def vector_codes(rows: DataFrame, id_col: str, vector_col: str, parts: int = 4, size: int = 256, rounds: int = 4,
                 scale: int = 1024, keep: tuple[str, ...] = ()) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors and the codebooks they refer to.

    A vector's entries become floor(``scale`` * c), and the vector is cut into
    ``parts`` equal parts.  Each part's codebook starts with that part of the
    ``size`` vectors with the smallest ids and is averaged ``rounds`` times.
    The table has ``id``, ``kept`` (the columns named in ``keep``), ``numbers``
    (the entry of each part) and ``error`` (squared distances, summed over the
    parts).  Rows whose vector is null or has entries that are not finite are
    left out.  Fewer vectors than ``size`` give smaller codebooks, and an
    empty table gives empty ones.  Vectors of different lengths, or lengths
    that ``parts`` doesn't divide, raise an error.
    """
    vectors = whole_vectors(rows, id_col, vector_col, scale, keep=keep)
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "x").select("x").limit(size).collect()
    schema = T.StructType([vectors.schema["id"], vectors.schema["kept"], T.StructField("numbers", T.ArrayType(T.LongType())),
                           T.StructField("error", T.LongType())])
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    lengths = {len(row["x"]) for row in first}
    if len(lengths) > 1 or min(lengths) % parts or not min(lengths):
        raise ValueError(f"vectors must have one length that {parts} divides, not {sorted(lengths)}")
    entries = np.array([row["x"] for row in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    pivots = np.stack([spread_out(e, min(PIVOTS, len(first))) for e in entries])
    measured = materialize(_with_pivot_distances(vectors, Codebooks(entries, pivots)), "pivot-distances")
    for _ in range(rounds):
        entries = _averaged(measured, Codebooks(entries, pivots))
    books = Codebooks(entries, pivots)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, numbers, squares in _assigned(batches, books):
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("kept"), lists(numbers), pa.array(squares.sum(axis=1))], schema.names)

    return measured.mapInArrow(coded, schema), entries
