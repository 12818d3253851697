"""Whitening against floating-point linear algebra on small tables."""

import math

import numpy as np
import pytest

from tripwright.llm.characteristic import characteristic_polynomial, largest_roots, roots_above
from tripwright.llm.whitening import exact_sums, whiten


def test_polynomial_and_roots_are_exact(spark):
    # Eigenvalues 0, 3 and 3.
    matrix = [[2, -1, -1], [-1, 2, -1], [-1, -1, 2]]
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [0, 9, -6, 1]
    assert [roots_above(polynomial, x) for x in (-1, 0, 2, 3)] == [3, 2, 2, 0]
    assert [round(float(r), 12) for r in largest_roots(polynomial, 8)] == [3, 3]


def test_sums_stay_exact_beyond_floats():
    grid = np.array([[2.0**40, 3.0], [2.0**40 - 1, -5.0]])
    sums, products = exact_sums(grid)
    assert sums.tolist() == [2**41 - 1, -2]
    assert products.tolist() == [[2**80 + (2**40 - 1)**2, 3 * 2**40 - 5 * (2**40 - 1)]] + [[products[0][1], 34]]


def _expected(vectors, components):
    x = np.floor(1024 * np.array(vectors, np.float64)) + 100000
    n, s = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    exact = x.astype(np.int64).astype(object)
    deviation = ((exact * n - exact.sum(axis=0)) ** 2).sum(axis=1)
    return deviation, (x - s / n) @ axes / np.sqrt(values), values / np.trace(np.cov(x.T, bias=True))


def test_whitened_rows_equal_linear_algebra(spark):
    rng = np.random.default_rng(2)
    good = (rng.normal(size=(300, 12)) * np.arange(1, 13) / 40).astype(np.float32)
    good[200:] = good[0]  # a third of the rows are one vector
    bad = [None, [], [None] + [0.1] * 11, [math.nan] + [0.1] * 11, [math.inf] + [0.1] * 11, [0.5, 0.5]]
    rows = [(i, v.tolist(), "x", 7) for i, v in enumerate(good)] + [(1000 + i, v, "x", 7) for i, v in enumerate(bad)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string, n int").repartition(5)
    got = whiten(frame, components=5).collect()
    deviation, whitened, explained = _expected(good, 5)
    assert len(got) == 300 * 5 and {r.n for r in got} == {300}
    have = np.zeros((300, 5))
    for r in got:
        have[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == deviation[r.vec_id]
        assert r.explained == pytest.approx(explained[r.component - 1], rel=1e-9)
        assert r.identity_error < 1e-9
    signs = np.sign((have * whitened).sum(axis=0))
    assert np.abs(have * signs - whitened).max() < 1e-9


def test_equal_variances_give_components_at_right_angles(spark):
    rows = [(2 * i + s, [float(j == i) * (1 - 2 * s) for j in range(3)]) for i in range(3) for s in range(2)]
    got = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == 18 and got[0].identity_error < 1e-12


@pytest.mark.parametrize("rows", [[], [(1, [0.5, 0.5])], [(1, [0.5, 0.5]), (2, [0.5, 0.5])], [(1, None)]])
def test_without_variance_there_is_no_component(spark, rows):
    assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).count() == 0


def test_flat_directions_have_no_component(spark):
    rows = [(i, [float(i), 1.0, 2.0 * i]) for i in range(10)]
    assert {r.component for r in whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()} == {1}
