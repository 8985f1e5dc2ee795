"""Whitening and its eigenpairs against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from tripwright.llm import eigen, whitening


def symmetric(values, seed=1):
    turned, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    return turned @ np.diag(values) @ turned.T


@pytest.mark.parametrize(
    "matrix",
    [
        symmetric(np.linspace(1, 9, 40)),
        symmetric([5, 5, 5 + 1e-12, 4, 1e-9, 0, 0, 0]),
        symmetric([1e9, 1, 1e-9]),
        np.diag([3.0, 3, 2, 2, 2, 1]),
        np.ones((8, 8)),
        np.zeros((4, 4)),
        np.array([[2.0, 1], [1, 2]]),
        np.array([[2.0]]),
    ],
)
def test_eigenpairs_hold_to_double_precision(matrix):
    values, vectors = eigen.leading_eigenpairs(matrix, 5)
    size = max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:5], rtol=0, atol=1e-13 * size)
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13


ODD_VECTORS = [None, [], [1.0], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 0.0, 1.0], [1e300, 0.0, 1.0]]


def vectors_of(spark, rows):
    table = [(i if i % 5 else None, v, "x") for i, v in enumerate(rows)]
    return spark.createDataFrame(table, "vec_id long, embedding array<double>, whitened string").repartition(3)


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(2)
    usable = (rng.standard_normal((200, 3)) @ [[3, 1, 0], [0, 2, 1], [0, 0, 0.5]]).round(3)
    usable[7] = usable[8]
    table = vectors_of(spark, ODD_VECTORS + usable.tolist())
    numbers = whitening.FixedPoint(steps=1000, zero=5_000_000)
    model = whitening.fit_whitening(table, 2, numbers=numbers)
    rows = whitening.whiten(table, model).collect()

    whole = np.floor(1000 * usable).astype(np.int64) + 5_000_000
    apart = (len(whole) * whole - whole.sum(axis=0)) / len(whole)
    values, axes = np.linalg.eigh(apart.T @ apart / len(whole))
    expected = apart @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    expected *= np.sign((axes[:, :0:-1] * model.components).sum(axis=0))
    assert model.count == len(rows) == len(usable)
    found = np.array([r.whitened for r in rows])
    assert np.allclose(found[np.lexsort(found.T)], expected[np.lexsort(expected.T)], atol=1e-9)
    assert sorted(r.deviation for r in rows) == sorted(np.square(len(whole) * whole - whole.sum(axis=0)).sum(axis=1).tolist())
    assert np.allclose(model.explained, values[:0:-1] / values.sum())
    assert whitening.identity_error(table, model) < 1e-12


def test_tables_without_variance_have_no_components(spark):
    assert whitening.fit_whitening(vectors_of(spark, ODD_VECTORS[:2])) is None
    assert whitening.fit_whitening(vectors_of(spark, [])) is None
    same = vectors_of(spark, [[0.5, 2.0]] * 4)
    model = whitening.fit_whitening(same)
    assert model.count == 4 and whitening.identity_error(same, model) == 0
    assert [r.whitened for r in whitening.whiten(same, model).collect()] == [[]] * 4
