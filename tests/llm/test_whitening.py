"""Whitening against a direct eigendecomposition of all vectors."""

import numpy as np
import pytest

from opsledger.llm import whitening
from opsledger.llm.whitening import Spectrum


@pytest.mark.parametrize("vectors", [
    np.random.default_rng(1).normal(size=(200, 12)) * np.arange(1, 13) + 1e6,
    np.random.default_rng(2).normal(size=(80, 3)) @ np.ones((3, 9)),
    np.repeat(np.eye(5), 7, axis=0), np.ones((6, 4)), np.arange(9.0)[:, None]])
def test_updates_and_merges_keep_the_spectrum(vectors):
    parts = []
    for rows in np.array_split(vectors, 3):
        parts.append(Spectrum.of_nothing(vectors.shape[1]))
        for row in rows:
            parts[-1].add(row)
    for other in parts[1:]:
        parts[0].combine(other)
    away = vectors - vectors.mean(axis=0)
    scatter, found = away.T @ away, parts[0]
    size = max(1.0, np.abs(scatter).max())
    assert found.n == len(vectors)
    assert np.allclose(found.axes @ np.diag(found.values) @ found.axes.T / size, scatter / size, atol=1e-8)
    assert np.allclose(found.axes.T @ found.axes, np.eye(vectors.shape[1]), atol=1e-10)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>, n string, component string")


def test_whitened_vectors_equal_a_direct_computation(spark):
    x = (np.random.default_rng(3).normal(size=(300, 8)) * np.arange(2, 10) * 5).astype(int) + 1_000_000
    x = np.vstack([x, np.repeat(x[:1], 60, axis=0)])
    rows = [(i, v.tolist(), "x", "y") for i, v in enumerate(x)]
    odd = [(900, None, "x", "y"), (901, [1, None], "x", "y")]
    found = whitening.whitened_vectors(_frame(spark, rows + odd).repartition(40), 5).collect()
    away = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(away.T @ away / len(x))
    want = away @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.zeros((len(x), 5))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
    assert len(found) == 5 * len(x)
    assert np.allclose(got, want * np.sign((got * want).sum(axis=0)), atol=1e-8)
    assert all(r.deviation == sum((len(x) * int(c) - int(s)) ** 2 for c, s in zip(x[r.vec_id], x.sum(axis=0)))
               for r in found[:50])
    assert found[0].identity_error < 1e-9
    shares = {r.component: r.explained for r in found}
    assert np.allclose([shares[i + 1] for i in range(5)], values[::-1][:5] / values.sum())


def test_vectors_without_variance_or_rows(spark):
    same = whitening.whitened_vectors(_frame(spark, [(1, [4, 5], "x", "y"), (1, [4, 5], "x", "y"), (2, [4, 5], "x", "y")]))
    assert sorted((r.vec_id, r.component, r.deviation, r.whitened) for r in same.collect()) == [
        (1, 1, 0, None), (1, 1, 0, None), (1, 2, 0, None), (1, 2, 0, None), (2, 1, 0, None), (2, 2, 0, None)]
    line = whitening.whitened_vectors(_frame(spark, [(1, [0], "x", "y"), (2, [2, 0], "x", "y")])).collect()
    assert sorted((r.vec_id, r.component, r.whitened) for r in line if r.component == 1) == [(1, 1, -1.0), (2, 1, 1.0)]
    assert whitening.whitened_vectors(_frame(spark, [(1, None, "x", "y")])).count() == 0
