"""Eigenpairs and whitened vectors against numpy's own solver."""

import math

import numpy as np
import pytest

from booksmith.llm import jobs, whitening
from booksmith.llm.eigen import leading_eigenpairs


def matrix(eigenvalues, seed=1):
    turned, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2))
    made = turned @ np.diag(eigenvalues) @ turned.T
    return (made + made.T) / 2


@pytest.mark.parametrize("eigenvalues", [
    [3.0], [5.0, 2.0], list(range(40, 0, -1)), [9.0, 9.0, 9.0, 1.0, 0.5], [7.0, 7.0 - 1e-9, 3.0, 2.0, 1.0, 0.0], [4.0, 0.0, 0.0, 0.0, 0.0], [0.0] * 5,
])
def test_eigenpairs(eigenvalues):
    given = matrix(eigenvalues)
    for symmetric in (given, np.diag(eigenvalues)):
        values, vectors = leading_eigenpairs(symmetric, 4)
        assert np.allclose(values, sorted(eigenvalues)[::-1][:4], atol=1e-12)
        assert np.allclose(symmetric @ vectors, vectors * values, atol=1e-12)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "mine") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, levels string")


def test_whitened_vectors(spark, tmp_path):
    random = np.random.default_rng(4)
    good = (random.normal(size=(300, 6)) * [9, 7, 5, 3, 2, 1]).astype(np.float32).tolist()
    bad = [None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [], [1.0, 2.0]]
    table(spark, good + good[:1] * 200 + bad).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = jobs.whiten_embeddings(spark, str(tmp_path)).toPandas()
    levels = np.floor(np.array(good, dtype=np.float64) * 256)
    sums, count = levels.sum(axis=0), len(good)
    centred = levels - sums / count
    variances, vectors = np.linalg.eigh(centred.T @ centred / count)
    expected = (centred @ vectors / np.sqrt(variances))[:, ::-1][:, :4]
    found = rows.sort_values(["vec_id", "component"])["whitened"].to_numpy().reshape(-1, 4)
    assert len(found) == 500 and set(rows["n"]) == {count}
    signs = np.sign((found[:300] * expected).sum(axis=0))
    assert np.allclose(found[:300] * signs, expected, atol=1e-9)
    assert np.allclose(found[300:] * signs, expected[0], atol=1e-9)
    assert np.allclose(rows.groupby("component")["explained"].first(), variances[::-1][:4] / variances.sum())
    assert rows["identity_error"].nunique() == 1 and rows["identity_error"][0] < 1e-9
    exact = ((count * levels - sums) ** 2).sum(axis=1)
    assert rows.groupby("vec_id")["deviation"].first()[:300].tolist() == [int(x) for x in exact]


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]] * 5])
def test_too_little_to_whiten_gives_no_rows(spark, tmp_path, vectors):
    table(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.whiten_embeddings(spark, str(tmp_path)).collect() == []


def test_flat_directions_give_no_component(spark):
    vectors = table(spark, [[float(i), 2.0 * i, 1.0] for i in range(20)])
    model = whitening.fit(vectors, "embedding", components=3)
    assert len(model.variances) == 1
    assert np.allclose(np.abs(model.components[:, 0]), np.array([1, 2, 0]) / np.sqrt(5))
