"""Whitening against a plain eigendecomposition, and the small-matrix solver against the library one."""

from __future__ import annotations

import numpy as np
import pytest

from logpulse.llm import jobs
from logpulse.llm.bidiagonal import bidiagonalise, leading_directions, squared_singular_values
from logpulse.llm.whitening import fit_whitening, whiten
from tests.support import data_folder

SCHEMA = "vec_id long, embedding array<float>, row string, whitened string"
DRAW = np.random.default_rng(2)
ORTHOGONAL = np.linalg.qr(DRAW.normal(size=(30, 30)))[0]


@pytest.mark.parametrize("matrix", [
    DRAW.normal(size=(40, 40)),
    np.zeros((3, 3)),
    np.array([[2.0]]),
    np.diag([3.0, 3, 3, 1, 0]),
    np.outer(np.arange(5.0), np.arange(5.0)),
    np.vstack([DRAW.normal(size=(3, 10)), np.zeros((7, 10))]),
    ORTHOGONAL @ np.diag([5.0] * 4 + [5 * (1 + 1e-14)] * 3 + [1.0] * 23) @ ORTHOGONAL.T,
])
def test_directions_of_a_matrix(matrix):
    squares, v = leading_directions(matrix, 4)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert v.shape[1] == min(4, np.linalg.matrix_rank(matrix))
    np.testing.assert_allclose(squares, want, atol=1e-13 * max(want.max(), 1))
    np.testing.assert_allclose(v.T @ v, np.eye(v.shape[1]), atol=1e-13)
    np.testing.assert_allclose(matrix.T @ matrix @ v, v * squares[: v.shape[1]], atol=1e-12 * max(want.max(), 1))


def test_small_singular_values_keep_their_digits():
    diagonal, above = np.array([1.0, 1e-5, 1e-10, 1e-15]), np.array([1e-3, 1e-8, 1e-13])
    squares = squared_singular_values(diagonal, above)
    assert np.prod(squares) == pytest.approx(np.prod(diagonal**2), rel=1e-13)
    assert squares[-1] == pytest.approx(1e-30, rel=1e-4)
    a, b, v = bidiagonalise(np.diag(diagonal) + np.diag(above, 1))
    np.testing.assert_allclose(np.abs(a), diagonal)


def check(rows, vectors: dict[int, list[float]]) -> None:
    x = {i: np.floor(256 * np.asarray(v, float)).astype(np.int64) for i, v in vectors.items()}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    away = fit - sums / n
    values, directions = np.linalg.eigh(away.T @ away / n)
    assert {(r.vec_id, r.component) for r in rows} == {(i, c) for i in x for c in range(1, 5)} and len(rows) == 4 * len(x)
    signs = {}
    for r in rows:
        value, direction = values[-r.component], directions[:, -r.component]
        assert r.n == n and r.deviation == sum(int(d) ** 2 for d in n * x[r.vec_id] - sums)
        assert r.explained == pytest.approx(value / values.sum(), rel=1e-9) and r.identity_error < 1e-9
        want = (x[r.vec_id] - sums / n) @ direction / np.sqrt(value)
        if abs(want) > 1e-6:
            signs.setdefault(r.component, set()).add(np.sign(want * r.whitened))
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-8)
    assert all(len(s) == 1 for s in signs.values())


def test_job_matches_an_eigendecomposition(spark):
    folder = data_folder("sf0.01")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    check(jobs.whitened_embeddings(spark, folder).collect(), dict(zip(table["vec_id"], table["embedding"])))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 0.1]), (2, [0.5, 0.1]), (3, [0.25, 0.9]), (4, None), (5, []), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, [1.0, 2.0, 3.0]), (None, [-0.5, 0.3])]
    table = spark.createDataFrame([(i, v, "r", "w") for i, v in rows], SCHEMA)
    model = fit_whitening(table)
    assert model.n == 3 and model.directions.shape == (2, 2)
    got = whiten(table, model).collect()
    assert sorted(r.row.vec_id or 0 for r in got) == [0, 1, 2, 3] and all(len(r.whitened) == 2 for r in got)
    assert fit_whitening(table.where("vec_id > 3 and vec_id < 9")) is None
    alone = fit_whitening(table.where("vec_id < 3"))
    assert alone.n == 1 and [r.whitened for r in whiten(table.where("vec_id < 3"), alone).collect()] == [[], []]
    large = spark.createDataFrame([(1, [1e8, 0.0], "", ""), (2, [-1e8, 1.0], "", "")], SCHEMA)
    assert [r.deviation for r in whiten(large, fit_whitening(large)).collect()] == [None, None]
