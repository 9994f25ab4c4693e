"""Whitening and vector codes against plain matrix work; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.llm import whitening
from tessera.llm.pivot_codes import vector_codes
from tessera.llm.whitening import bidiagonal, right_vectors, squared_singular_values, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, id string, x int, kept string"


def table(spark, vectors, labels=None):
    """Rows with columns whose names the operators use themselves."""
    return spark.createDataFrame([(n, v, labels[n] if labels else None, "i", 1, "k") for n, v in enumerate(vectors)], SCHEMA)


def some_vectors(count: int, width: int, seed: int) -> list:
    rng = np.random.default_rng(seed)
    made = (rng.normal(size=(count, width)) * np.linspace(1, 3, width)).astype(np.float32).tolist()
    # Odd rows: nulls, entries that are not finite, and copies.
    made[3], made[5][1], made[8][0], made[9][2] = None, None, float("nan"), float("-inf")
    made[20:60] = [made[10]] * 40
    return made


def usable(vectors: list) -> dict[int, np.ndarray]:
    return {n: np.floor(np.array(v, float) * 1024).astype(np.int64) for n, v in enumerate(vectors)
            if v is not None and all(c is not None and np.isfinite(c) for c in v)}


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(1).normal(size=(40, 40)),
    np.diag([3.0, 3, 3, 2, 2, 1, 0, 0]),
    np.diag([3.0, 3, 3, 2, 2, 1, 0, 0]) @ np.linalg.qr(np.random.default_rng(2).normal(size=(8, 8)))[0],
    np.kron(np.eye(3), np.random.default_rng(3).normal(size=(3, 3))),
    np.ones((5, 5)), np.zeros((3, 3)), np.array([[2.0]]),
], ids=["random", "equal values", "equal values turned", "equal blocks", "one direction", "zero", "single"])
def test_singular_values_and_directions(matrix):
    diagonal, upper, turned = bidiagonal(matrix)
    squares = squared_singular_values(diagonal, upper)
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert np.allclose(np.sqrt(squares), expected, rtol=1e-13, atol=1e-14 * max(expected[0], 1))
    squares = squares[squares > 1e-20]
    if len(squares):
        found = turned @ right_vectors(diagonal, upper, squares)
        assert np.abs(found.T @ found - np.eye(len(squares))).max() < 1e-13
        assert np.abs(matrix.T @ (matrix @ found) - found * squares).max() < 1e-13 * squares[0]


@pytest.mark.parametrize("stacked", [2, 64])
def test_whitened_vectors(spark, monkeypatch, stacked):
    monkeypatch.setattr(whitening, "STACKED", stacked)
    vectors = some_vectors(300, 6, 4)
    rows, found = whiten(table(spark, vectors).repartition(7), "vec_id", "embedding", 4, 1024, 100_000)
    kept = usable(vectors)
    x = np.stack(list(kept.values())) + 100_000
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    assert np.allclose(found.variances, variances[::-1][:4], rtol=1e-12)
    assert np.isclose(found.total, variances.sum(), rtol=1e-12)
    got = {r.id: r for r in rows.collect()}
    assert set(got) == set(kept)
    deviation = ((x * len(x) - x.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(got[n].deviation) for n in kept] == deviation.tolist()
    projected = np.array([got[n].whitened for n in kept])
    expected = centred @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert np.abs(np.abs(projected) - np.abs(expected)).max() < 1e-10
    assert np.abs(np.cov(projected.T, bias=True) - np.eye(4)).max() < 1e-12


def test_whitening_without_variance(spark):
    none, found = whiten(table(spark, [None, [float("nan")]]), "vec_id", "embedding")
    assert found is None and none.count() == 0
    equal, found = whiten(table(spark, [[1.0, 2.0]] * 3), "vec_id", "embedding")
    assert [(r.id, r.whitened, r.deviation) for r in equal.orderBy("id").collect()] == [(n, [], 0) for n in range(3)]


def test_deviations_beyond_a_long_are_exact():
    rows = np.array([[1 << 40, -(1 << 40) - 3], [5, -7]])
    assert [int(s) for s in whitening._square_sums(rows)] == [(1 << 80) + ((1 << 40) + 3) ** 2, 74]


@pytest.mark.parametrize("size", [16, 500])
def test_codes_equal_comparing_all_entries(spark, size):
    vectors = some_vectors(400, 12, 6)
    rows, entries = vector_codes(table(spark, vectors).repartition(5), "vec_id", "embedding", parts=4, size=size, rounds=3, keep=("label", "id"))
    kept = usable(vectors)
    x = np.stack(list(kept.values())).reshape(len(kept), 4, 3)
    books = x[:size].transpose(1, 0, 2).copy()

    def squares(part):
        return ((x[:, part, None] - books[part]) ** 2).sum(axis=2)

    for _ in range(3):
        for part in range(4):
            numbers = squares(part).argmin(axis=1)
            for n in set(numbers.tolist()):
                books[part, n] = x[numbers == n, part].sum(axis=0) // (numbers == n).sum()
    assert (entries == books).all()
    found = {r.id: (r.numbers, r.error, r.kept.id) for r in rows.collect()}
    every = [squares(part) for part in range(4)]
    assert found == {n: ([int(s[i].argmin()) for s in every], int(sum(s[i].min() for s in every)), "i") for i, n in enumerate(kept)}


def test_codes_without_usable_vectors_and_of_uneven_length(spark):
    rows, entries = vector_codes(table(spark, [None]), "vec_id", "embedding")
    assert rows.count() == 0 and entries.size == 0
    with pytest.raises(ValueError, match="one length"):
        vector_codes(table(spark, [[1.0] * 4, [1.0] * 8]), "vec_id", "embedding")
