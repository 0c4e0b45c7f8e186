"""Whitening against a full eigendecomposition, on vectors made up for the tests."""

import numpy as np
import pytest

from factloom.llm.whitening import eigenvalue_intervals, eigenvalues_above, fit_whitening, identity_error, leading_components, tridiagonal, usable_vectors, whiten


def symmetric(values, seed=1):
    turned = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return turned @ np.diag(values) @ turned.T


SPECTRA = {
    "spread": np.geomspace(1e-6, 100, 40),
    "flat": np.linspace(1, 1.01, 64),
    "repeated": np.repeat([5.0, 3.0, 1.0], 12),
    "few": np.array([0.0] * 20 + [2.0, 7.0, 7.0 + 1e-9]),
    "one": np.array([3.0]),
    "bulk": 60 + 10 * np.cos(np.linspace(0.1, 3, 64)),
    "equal": np.ones(48),
}


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("wanted", [1, 16, 40])
def test_components_equal_full_decomposition(spark, name, wanted):
    matrix = symmetric(SPECTRA[name])
    matrix = (matrix + matrix.T) / 2
    expected = np.sort(SPECTRA[name])[::-1][:wanted]
    expected = expected[expected > 1e-12]
    values, vectors = leading_components(spark, matrix, wanted)
    np.testing.assert_allclose(values, expected, rtol=1e-9, atol=1e-14 * expected.max())
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(expected)), atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors.T, vectors.T * values, atol=1e-10 * expected.max())


def test_inertia_counts_every_eigenvalue():
    values = np.random.default_rng(2).normal(size=50)
    matrix = symmetric(values)
    for point in np.linspace(-3, 3, 41):
        assert eigenvalues_above(*tridiagonal(matrix), point) == (values > point).sum()
    assert sum(held for *_, held in eigenvalue_intervals(matrix, 20)) == 20


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) + 1e6
    data[100:300] = data[100]
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]
    rows = [(n, v.tolist(), "x") for n, v in enumerate(data)] + [(1000 + n, v, "x") for n, v in enumerate(odd)]
    table = usable_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>, whitened string"), "vector")
    model, distinct = fit_whitening(table, 5)
    once = np.unique(data, axis=0)
    assert model.n == len(once) == 201
    values = np.sort(np.linalg.eigvalsh(np.cov(once.T, bias=True)))[::-1]
    np.testing.assert_allclose(model.variances, values[:5], rtol=1e-7)
    np.testing.assert_allclose(model.total_variance, values.sum(), rtol=1e-7)
    assert identity_error(distinct, model) < 1e-6
    found = whiten(table, model).toPandas().sort_values("vec_id")
    assert found["vec_id"].tolist() == list(range(400))
    expected = (data - once.mean(axis=0)) @ model.components.T / np.sqrt(model.variances)
    np.testing.assert_allclose(np.stack(found["whitened"]), expected, atol=1e-6)


def test_tables_without_variance(spark):
    schema = "vec_id long, vector array<double>"
    empty, _ = fit_whitening(usable_vectors(spark.createDataFrame([(1, None)], schema), "vector"))
    assert empty is None
    model, distinct = fit_whitening(usable_vectors(spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], schema), "vector"))
    assert model.n == 1 and len(model.variances) == 0 and identity_error(distinct, model) == 0.0
