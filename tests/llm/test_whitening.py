"""Whitened vectors against a library's eigenvectors, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidelake.llm.whitening import leading_components, whiten


def matrices():
    random = np.random.default_rng(1)
    for d in (1, 2, 3, 8, 64):
        turn = np.linalg.qr(random.standard_normal((d, d)))[0]
        yield (turn * np.arange(1, d + 1)) @ turn.T
        yield (turn * np.where(np.arange(d) < 4, 3.0, 1.0)) @ turn.T
        yield (turn * np.logspace(0, -12, d)) @ turn.T
        yield np.diag(random.random(d))
        yield np.eye(d) * 5 + 1


@pytest.mark.parametrize("matrix", list(matrices()))
def test_components_are_eigenvectors(matrix):
    values, vectors = leading_components(matrix, 8)
    size = np.abs(matrix).sum()
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1][:8]).max() < 1e-13 * size
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_whitened_vectors(spark):
    random = np.random.default_rng(2)
    points = random.standard_normal((400, 5)) * [3, 2, 1, 0.5, 0] + 4
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(7, points[7].tolist()), (None, points[8].tolist())]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0]), (902, [math.nan] * 5), (903, [math.inf] * 5), (904, []), (905, [1.0])]
    vectors = spark.createDataFrame([(*row, 1) for row in rows + odd], "vec_id long, embedding array<double>, n int").repartition(3)
    found = whiten(vectors, scale=64, offset=1000).collect()
    x = np.floor(np.array([vector for _, vector in rows]) * 64).astype(int) + 1000
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == n and {row.n for row in found} == {n} and len(found[0].whitened) == 4
    assert np.allclose(found[0].explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    assert 0 <= found[0].identity_error < 1e-9
    by_key = {row.vec_id: row for row in found}
    for key in (0, 7, 399):
        assert by_key[key].deviation == int(((n * x[key] - sums) ** 2).sum())
        expected = (x[key] - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(by_key[key].whitened), np.abs(expected), atol=1e-9)


def test_vectors_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, schema)).count() == 0


def test_wide_sums_are_exact(spark):
    values = [1e9, -1e9, 3.5]
    found = whiten(spark.createDataFrame([(i, [v]) for i, v in enumerate(values)], "vec_id long, embedding array<double>")).collect()
    x = [math.floor(v * 1024) + 100_000 for v in values]
    assert {row.vec_id: int(row.deviation) for row in found} == {i: (3 * v - sum(x)) ** 2 for i, v in enumerate(x)}
