"""Whitening against exact sums in plain Python and a decomposition of the same vectors by numpy."""

import math

import numpy as np
import pytest

from eventarc.llm.whitening import cross_products, whiten

SCHEMA = "vec_id long, embedding array<double>, component string"


@pytest.mark.parametrize("least,most", [(-5, 5), (0, 1), (3, 4), (-2**40, 2**40)])
def test_cross_products_are_exact(least, most):
    rows = np.random.default_rng(1).integers(least, most, (130, 7))
    assert (cross_products(rows) == rows.astype(object).T @ rows.astype(object)).all()


def test_equals_a_plain_decomposition(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.2]).tolist()
    odd = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6]
    rows = [(n, vector, "x") for n, vector in enumerate(vectors + [vectors[0]] * 200 + odd + [[0.5, 0.25]])]
    fits = [(n, [math.floor(256 * c) for c in vector] + [0] * (6 - len(vector))) for n, vector, _ in rows if vector is not None and all(c is not None and math.isfinite(c) for c in vector)]
    different = np.array(sorted({tuple(x) for _, x in fits}))
    n, sums = len(different), different.sum(axis=0)
    variances, components = np.linalg.eigh(np.cov(different.T, bias=True))
    found = {(row.vec_id, row.component): row for row in whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 4 * len(fits) == 4 * 501
    for own in range(1, 5):
        expected = (np.array([x for _, x in fits]) - sums / n) @ components[:, -own] / variances[-own]**0.5
        values = np.array([found[vec_id, own].whitened for vec_id, _ in fits])
        assert min(np.abs(values - expected).max(), np.abs(values + expected).max()) < 1e-8
    for vec_id, x in fits:
        row = found[vec_id, 1]
        assert row.n == n and row.deviation == sum((n * a - int(b))**2 for a, b in zip(x, sums)) and row.identity_error < 1e-9
        assert row.explained == pytest.approx(variances[-1] / variances.sum())


def test_vectors_without_variance(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == whiten(spark.createDataFrame([(1, None, ""), (2, [], "")], SCHEMA)).count() == 0
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (1, [1.0, 2.0], "")], SCHEMA)).collect()
    assert sorted((row.vec_id, row.component, row.n, row.deviation, row.whitened, row.identity_error) for row in same) == [(1, 1, 1, 0, None, 0)] * 2 + [(1, 2, 1, 0, None, 0)] * 2
    line = whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [2.0, 4.0], "")], SCHEMA)).where("component = 2").collect()
    assert [row.whitened for row in line] == [None, None]
