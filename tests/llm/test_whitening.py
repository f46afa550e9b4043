"""Whitening against a dense eigensolver."""

from __future__ import annotations

import numpy as np
import pytest

from starledger.llm.whitening import count_above, deviation, fit_whitening, identity_error, leading_axes, whiten


def _covariances():
    random = np.random.default_rng(3)
    for size in (1, 2, 5, 20, 64):
        rows = random.standard_normal((300, size)) * random.uniform(0.1, 3, size)
        yield np.cov(rows.T, bias=True).reshape(size, size)
        yield np.cov(np.eye(size)[random.integers(0, size, 400)].T, bias=True).reshape(size, size)  # singular, nearly tied
        yield np.eye(size) * 3.0
        yield np.diag(np.repeat([5.0, 2.0, 0.0], size)[: 2 * size])


def test_leading_axes_match_a_dense_solver():
    for matrix in _covariances():
        values, axes = leading_axes(matrix, 8)
        scale, want = np.trace(matrix), np.linalg.eigvalsh(matrix)[::-1]
        assert len(values) == min(8, (want > 1e-12 * scale).sum())
        assert np.allclose(values, want[: len(values)], rtol=0, atol=1e-12 * scale)
        assert np.allclose(axes @ axes.T, np.eye(len(values)), atol=1e-12)
        assert np.allclose(matrix @ axes.T, axes.T * values, atol=1e-11 * scale)


def test_counts_of_indefinite_matrices():
    random = np.random.default_rng(4)
    for size in range(1, 30):
        matrix = random.integers(-2, 3, (size, size)).astype(float)
        matrix = np.triu(matrix) + np.triu(matrix, 1).T
        assert count_above(matrix, 0.1234) == (np.linalg.eigvalsh(matrix) > 0.1234).sum()


def test_vectors_far_from_zero(spark):
    random = np.random.default_rng(5)
    rows = random.integers(-300, 300, (200, 12)) * np.arange(1, 13) + 10**8
    rows[150:] = rows[:50]  # repeated rows count
    odd = [(None, None), (900, None), (901, [1, None]), (902, [7]), (903, [])]
    table = [(i, r) for i, r in enumerate(rows.tolist())] + odd
    vectors = spark.createDataFrame(table, "vec_id long, vector array<long>").selectExpr("*", "'x' as size", "'y' as total").repartition(7)
    fitted = fit_whitening(vectors)
    assert (fitted.vectors, fitted.sums) == (200, tuple(rows.sum(axis=0).tolist()))
    found = whiten(vectors, fitted).withColumn("deviation", deviation(fitted))
    got = {r.vec_id: r for r in found.collect()}
    assert sorted(got) == list(range(200)) and {(r["size"], r.total) for r in got.values()} == {("x", "y")}
    centred = rows - rows.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 200)
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :8]
    assert np.allclose(np.abs([got[i].whitened for i in range(200)]), np.abs(want), atol=1e-9)
    exact = ((200 * rows.astype(object) - rows.sum(axis=0)) ** 2).sum(axis=1)
    assert [got[i].deviation for i in range(200)] == exact.tolist()
    assert identity_error(found, 8) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [5, 5])], [(1, [2**40, 1]), (2, [2**40, 1])]])
def test_vectors_without_spread_have_no_axes(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    fitted = fit_whitening(vectors)
    found = whiten(vectors, fitted)
    assert len(fitted.variances) == 0 and identity_error(found, 0) == 0
    assert [r.whitened for r in found.collect()] == [[] for _, v in rows if v]
