"""Whitening against numpy's eigenvectors, and its solver on awkward matrices."""

from __future__ import annotations

import numpy as np
import pytest

from freightlens.llm import whitening as module
from freightlens.llm.queries import whitened_vectors
from freightlens.llm.whitening import bidiagonal, directions, squared_singular_values, whitened


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(1).standard_normal((40, 40)),
    np.diag(10.0 ** -np.arange(12)) @ np.random.default_rng(2).standard_normal((12, 12)),
    np.eye(9), np.zeros((5, 5)), np.diag([3.0, 0, 3, 0, 1]), np.ones((7, 7)), np.array([[2.0]]),
    np.diag(np.full(21, 1.0), 0) + np.diag(np.full(20, 1e-9), 1),
    np.diag([1e-7, 1, 1, 1, 1e7]) + np.diag([1.0, 1e-8, 1, 1], 1),
])
def test_solver_gives_singular_values_and_orthogonal_directions(matrix):
    diagonal, above, v = bidiagonal(matrix)
    squares = squared_singular_values(diagonal, above)
    real = np.linalg.svd(matrix, compute_uv=False)
    assert np.allclose(np.sqrt(squares), real, rtol=1e-12, atol=1e-13 * max(real[0], 1))
    kept = squares[squares > 1e-20 * max(squares[0], 1e-300)]
    axes = v @ directions(diagonal, above, kept) if len(kept) else np.zeros((len(v), 0))
    assert np.allclose(axes.T @ axes, np.eye(len(kept)), atol=1e-11)
    assert np.allclose(np.linalg.norm(matrix @ axes, axis=0), np.sqrt(kept), rtol=1e-9, atol=1e-12 * max(real[0], 1))


def test_small_values_keep_their_digits():
    diagonal, above = 10.0 ** -np.arange(0, 30, 3), np.full(9, 1e-40)
    assert np.allclose(squared_singular_values(diagonal, above), diagonal**2, rtol=1e-13, atol=0)


def test_columns_equal_their_definition(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(module, "STACK", 2)  # several levels of triangles
    random = np.random.default_rng(3)
    rows = random.standard_normal((900, 20)) @ random.standard_normal((20, 20)) / 3
    rows[300:500] = rows[300]
    odd = [(5000, None), (5001, []), (5002, [None] + [1.0] * 19), (5003, [float("nan")] * 20), (5004, [float("inf")] * 20)]
    data = [(i, [float(x) for x in r]) for i, r in enumerate(rows)]
    data.append(data[7])
    spark.createDataFrame(data + odd, "vec_id long, embedding array<float>").repartition(12).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitened_vectors(spark, str(tmp_path))
    assert found.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"),
                            ("whitened", "double"), ("explained", "double"), ("identity_error", "double")]
    found = found.toPandas()
    x = np.floor(64 * rows.astype(np.float32).astype(np.float64)).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 901 * 16 and set(found["n"]) == {n} == {701} and found["identity_error"].max() < 1e-10
    found = found.drop_duplicates(["vec_id", "component"]).sort_values(["vec_id", "component"])
    own = found["whitened"].to_numpy().reshape(900, 16)
    want = (x - total / n) @ vectors[:, :16] / np.sqrt(values[:16])
    assert np.allclose(own * np.sign((own * want).sum(axis=0)), want, atol=1e-7)
    assert np.allclose(found["explained"].to_numpy()[:16], values[:16] / values.sum(), rtol=1e-9)
    assert list(found["deviation"][found["component"] == 1]) == list(np.square(n * x - total).sum(axis=1))


def test_few_equal_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0])], "vec_id long, embedding array<double>")
    assert whitened(vectors).count() == 0 and whitened(vectors.limit(0)).count() == 0
    two = spark.createDataFrame([(1, [1.0, 2.0]), (1, [2.0, 2.0])], "vec_id long, embedding array<double>")
    assert sorted(round(r["whitened"], 9) for r in whitened(two).collect()) == [-1.0, 1.0]
