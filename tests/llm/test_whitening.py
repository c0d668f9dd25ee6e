"""Whitening against a dense eigendecomposition. All vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from starmart.llm import whitening


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, i) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, row int").repartition(3)


def fitted(spark, vectors, components=16):
    rows = whitening.usable(frame(spark, vectors), "embedding")
    model = whitening.fit(rows, components)
    return model, {r.row.vec_id: r for r in whitening.whitened(rows, model).collect()}


def dense(vectors):
    x = np.unique(np.floor(64 * np.asarray(vectors, np.float32).astype(float)) + 1_000_000, axis=0)
    centred = x - x.mean(axis=0)
    values, found = np.linalg.eigh(centred.T @ centred / len(x))
    return x, values[::-1], found.T[::-1]


@pytest.mark.parametrize("n_dims, components", [(24, 16), (5, 16), (30, 3)])
def test_equals_a_dense_decomposition(spark, n_dims, components):
    rng = np.random.default_rng(n_dims)
    vectors = (rng.normal(size=(300, n_dims)) * np.geomspace(8, 0.5, n_dims)) @ np.linalg.qr(rng.normal(size=(n_dims, n_dims)))[0]
    vectors = [*vectors.tolist(), *vectors[:40].tolist(), None, [None] * n_dims, [float("nan")] * n_dims, [float("inf")] * n_dims, [1.0]]
    model, rows = fitted(spark, vectors, components)
    x, values, axes = dense(vectors[:300])
    size = min(components, n_dims)
    assert model.n == len(x) == 300 and sorted(rows) == list(range(340))
    np.testing.assert_allclose(model.deviations ** 2, values[:size], rtol=1e-11)
    np.testing.assert_allclose(model.explained, values[:size] / values.sum(), rtol=1e-11)
    np.testing.assert_allclose(np.abs((model.components * axes[:size]).sum(axis=1)), 1, atol=1e-11)
    assert model.identity_error < 1e-9
    own = np.floor(64 * np.float32(vectors[7]).astype(float)).astype(int) + 1_000_000
    np.testing.assert_allclose(np.abs(rows[7].whitened), np.abs(axes[:size] @ (own - x.mean(axis=0))) / np.sqrt(values[:size]), atol=1e-9)
    assert rows[7].deviation == sum((300 * int(a) - int(b)) ** 2 for a, b in zip(own, x.sum(axis=0)))
    assert rows[300].whitened == rows[0].whitened


def test_equal_variances_are_all_found(spark):
    # Along each axis the same two points, so that all directions have one variance.
    vectors = [[s * (i == j) for j in range(6)] for i in range(6) for s in (3.0, -3.0)]
    model, rows = fitted(spark, vectors)
    np.testing.assert_allclose(model.deviations ** 2, [(192 ** 2) / 6] * 6)
    assert model.identity_error < 1e-12 and len(rows) == 12


def test_dimensions_without_variance_give_no_component(spark):
    rng = np.random.default_rng(1)
    plane = rng.integers(-3, 4, size=(50, 2)) @ np.array([[1, 0, 2, 0, 1], [0, 1, 0, 0, 3]])
    model, _ = fitted(spark, plane.astype(float).tolist())
    assert len(model.deviations) == 2 and model.identity_error < 1e-12
    np.testing.assert_allclose(model.explained.sum(), 1)


def test_equal_large_and_no_vectors(spark):
    model, rows = fitted(spark, [[1.5, 2.0]] * 3)
    assert model.n == 1 and [(r.whitened, r.deviation) for r in rows.values()] == [([], 0)] * 3
    model, rows = fitted(spark, [[1e11, 0.0], [-1e11, 0.0], [1e13, 0.0]])
    assert len(rows) == 2 and rows[0].deviation is None, "beyond 64 bits"
    np.testing.assert_allclose(np.abs([r.whitened[0] for r in rows.values()]), 1)
    for none in ([], [None], [[]]):
        model, rows = fitted(spark, none)
        assert len(model.deviations) == 0 and all(r.whitened == [] for r in rows.values())
