"""Whitening against a direct eigendecomposition, with exact sums."""

from __future__ import annotations

import numpy as np
import pytest

from tabwright.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)], SCHEMA)


def checked(spark, vectors, rows, most=8):
    """Compare the result for ``vectors`` with what their rows numbered ``rows`` must give."""
    x = [[int(np.floor(1024 * float(np.float32(c)))) + 100_000 for c in vectors[i]] for i in rows]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    values, axes = np.linalg.eigh(np.cov(np.array(x).T, ddof=0).reshape(len(sums), -1))
    values, axes = values[::-1], axes[:, ::-1]
    count = min(most, int((values > 1e-9 * values.sum()).sum()))
    got = sorted(whitening.whitened(table(spark, vectors), most).collect())
    assert [(r["vec_id"], r["component"]) for r in got] == [(i, k + 1) for i in rows for k in range(count)]
    white = np.array([r["whitened"] for r in got]).reshape(n, count)
    want = (np.array(x) - np.array(sums) / n) @ axes[:, :count] / np.sqrt(values[:count])
    assert np.abs(np.abs(np.einsum("ij,ij->j", white, want)) / n - 1).max() < 1e-9
    assert [r["deviation"] for r in got] == [sum((n * a - s) ** 2 for a, s in zip(v, sums)) for v in x for _ in range(count)]
    for r in got:
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9 and r["n"] == n


def test_whitened_values_and_exact_deviations(spark):
    random = np.random.default_rng(4)
    vectors = (random.normal(size=(300, 12)) @ random.normal(size=(12, 12))).tolist()
    checked(spark, vectors, range(300))


def test_odd_vectors_take_no_part(spark):
    vectors = np.random.default_rng(5).normal(size=(40, 3)).tolist()
    vectors[3], vectors[5], vectors[7], vectors[9], vectors[11] = None, [1, None, 2], [1, float("nan"), 2], [1, float("inf"), 2], [1, 2]
    vectors[13] = [0, 0, 0]
    vectors[20] = vectors[21] = vectors[22]
    checked(spark, vectors, [i for i in range(40) if i not in (3, 5, 7, 9, 11)])


def test_components_without_variance_are_left_out(spark):
    vectors = [[a, 2 * a, 5.0] for a in (1.0, 2.0, 4.0, 4.0)]
    checked(spark, vectors, range(4))
    assert whitening.whitened(table(spark, [[1.0, 2.0]] * 3)).count() == 0


def test_no_vectors(spark):
    assert whitening.whitened(table(spark, [])).count() == 0
    assert whitening.whitened(table(spark, [None])).columns == whitening.whitened(table(spark, [[1, 2], [2, 1]])).columns


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 1], [1, 1, 1, 1, 1], [0, 0, 0, 0, 0], [1e9, 1, 1 + 1e-12, 1e-9, 0], [7]])
def test_components_of_known_spectra(values):
    turn = np.linalg.qr(np.random.default_rng(6).normal(size=(len(values),) * 2))[0]
    matrix = turn @ np.diag(np.array(values, float)) @ turn.T
    found, axes = whitening.components(matrix)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-14 * max(map(abs, values)) * 10)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-13)
    assert np.abs(matrix @ axes - axes * found).max() <= 1e-13 * max(1, *values)
