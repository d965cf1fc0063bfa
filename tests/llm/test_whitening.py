import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ionlake.llm.whitening import Spectrum, rank_one_update, secular_roots, whiten


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 7), st.integers(1, 30), st.sampled_from([1, 3, 30]), st.integers(0, 10**6))
def test_spectrum_equals_the_covariance(dims, n, block, seed):
    rng = np.random.default_rng(seed)
    rows = rng.integers(-3, 4, (n, dims)) * rng.choice([0, 1, 1000], dims)
    rows[:, -1] = rows[:, 0]  # two eigenvalues of 0 or equal ones
    total, half = Spectrum(dims), Spectrum(dims)
    for k in range(0, n, block):
        (half if k % 2 else total).add_block(rows[k : k + block])
    if half.n:
        total.add_spectrum(half.n, half.sums, half.mean, half.values, half.vectors)
    centred = rows - rows.mean(axis=0)
    scatter = centred.T @ centred
    assert total.n == n and total.sums.tolist() == rows.sum(axis=0).tolist()
    np.testing.assert_allclose(total.vectors * total.values @ total.vectors.T, scatter, atol=1e-11 * (1 + np.abs(scatter).max()))
    np.testing.assert_allclose(total.vectors.T @ total.vectors, np.eye(dims), atol=1e-12)


def test_roots_lie_between_the_poles_and_solve_the_equation():
    poles, weights = np.array([0.0, 1.0, 1.0 + 1e-9, 5.0]), np.array([1.0, 1e-12, 2.0, 0.5])
    roots, far = secular_roots(poles, weights)
    assert (roots[:-1] <= poles[1:]).all() and (roots >= poles).all()
    size = np.abs(weights / far).sum(axis=1)
    assert (np.abs(1 + (weights / far).sum(axis=1)) <= 1e-13 * (1 + size)).all()


def test_an_update_without_effect():
    values, vectors = rank_one_update(np.zeros(3), np.eye(3), np.zeros(3))
    assert values.tolist() == [0, 0, 0] and vectors.tolist() == np.eye(3).tolist()


SCHEMA = "vec_id long, embedding array<float>, component string"


def test_rows_equal_a_direct_computation(spark):
    rng = np.random.default_rng(5)
    points = (rng.normal(size=(600, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    points[100:300] = points[0]  # a third of all rows is the same vector
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [None] + [0.0] * 5, [inf] * 6, [nan] + [1.0] * 5, [1.0, 2.0]]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)] + [(1000 + i, p, None) for i, p in enumerate(odd)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(40)).toPandas()
    x = np.floor(points.astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    expected = (x - fit.mean(axis=0)) @ vectors / np.sqrt(values)
    assert len(found) == 4 * len(x) and set(found["n"]) == {len(fit)} and found["identity_error"].max() < 1e-9
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    np.testing.assert_allclose(wide * np.sign((wide * expected).sum(axis=0)), expected, atol=1e-9)
    exact = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert found[found["component"] == 2].sort_values("vec_id")["deviation"].tolist() == exact.tolist()
    shares = found.groupby("component")["explained"].first()
    np.testing.assert_allclose(shares, values / np.cov(fit.T, bias=True).trace(), rtol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [1.0, 2.0], None)] * 3])
def test_tables_without_components(spark, rows):
    found = whiten(spark.createDataFrame(rows, SCHEMA))
    assert found.collect() == [] and found.columns[:2] == ["vec_id", "component"]


def test_a_deviation_beyond_long_is_null(spark):
    rows = [(1, [1e15, 0.0], ""), (2, [0.0, 1.0], "")]
    assert {r["deviation"] for r in whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {None}
