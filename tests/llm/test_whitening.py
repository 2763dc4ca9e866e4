"""Whitened coordinates against a dense eigendecomposition, on vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brigade.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component int, x string"  # the last two clash with names used inside


def whitened(spark, vectors, components=32):
    rows = [(k, v, 0, "clash") for k, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, SCHEMA)
    return whitening.whiten(frame.select("vec_id", whitening.fixed_point(F.col("embedding")).alias("x")), components).collect()


def test_coordinates_match_a_dense_decomposition(spark):
    random = np.random.default_rng(3)
    data = (random.standard_normal((400, 12)) * np.linspace(3, 1, 12) + 5).astype(np.float32)
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12, [1.0] * 5, [3e30] * 12]
    found = whitened(spark, [*odd, *data.tolist(), data[0].tolist()], 5)  # the last vector is a copy

    x = np.floor(64 * np.vstack([data, data[:1]]).astype(float)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert sorted((r["vec_id"], r["component"]) for r in found) == [(k + len(odd), c) for k in range(n) for c in range(1, 6)]
    got = np.zeros((n, 5))
    for r in found:
        got[r["vec_id"] - len(odd), r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["deviation"] == int(((n * x[r["vec_id"] - len(odd)] - total) ** 2).sum())
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-9)
    want = centred @ axes[:, :-6:-1] / np.sqrt(values[:-6:-1])
    assert np.minimum(np.abs(got - want).max(0), np.abs(got + want).max(0)).max() < 1e-8


def test_vectors_without_variance_have_no_coordinates(spark):
    assert whitened(spark, []) == []
    assert whitened(spark, [[1.0, 2.0]]) == []
    assert whitened(spark, [[1.0, 2.0]] * 3) == []
    assert {r["component"] for r in whitened(spark, [[1.0, 2.0, 0.0], [1.0, 5.0, 0.0], [1.0, 9.0, 0.0]])} == {1}


@pytest.mark.parametrize("dims", [90, 250])
def test_solver_finds_the_largest_pairs_of_a_larger_matrix(dims):
    data = np.random.default_rng(dims).standard_normal((3 * dims, dims))
    matrix = data.T @ data / len(data)
    values, axes = whitening.largest_eigenpairs(lambda u: matrix @ u, dims, 10)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[: -11 : -1], rel=1e-12)
    assert np.linalg.norm(matrix @ axes - axes * values, axis=0).max() < 1e-12 * values[0]
    assert np.abs(axes.T @ axes - np.eye(10)).max() < 1e-13


def test_solver_with_repeated_and_zero_eigenvalues():
    matrix = np.diag([5.0] * 4 + [1.0] * 3 + [0.0] * 20)
    values, _ = whitening.largest_eigenpairs(lambda u: matrix @ u, 27, 10)
    assert values == pytest.approx([5] * 4 + [1] * 3 + [0] * 3, abs=1e-12)
