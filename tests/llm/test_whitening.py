"""Whitening against a plain eigendecomposition and exact integers; all vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from marginlens.llm import queries, whitening


@pytest.mark.parametrize("size", [1, 2, 3, 17, 60])
def test_components_match_a_full_decomposition(size):
    random = np.random.default_rng(size)
    rows = random.normal(size=(200, size)) * np.linspace(1, 3, size)
    matrix = rows.T @ rows / 200
    values, vectors = whitening.leading_components(matrix, 20)
    want, axes = np.linalg.eigh(matrix)
    np.testing.assert_allclose(values, want[::-1][:20], rtol=1e-12)
    np.testing.assert_allclose(np.abs(np.sum(vectors.T * axes[:, ::-1][:, :20], axis=0)), 1, atol=1e-10)


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 2, 0, 0], [1, 1, 1, 1, 1, 1, 1], [0, 0, 0, 0, 0, 0, 0]])
def test_equal_eigenvalues_get_vectors_at_right_angles(values):
    axes = np.linalg.qr(np.random.default_rng(3).normal(size=(7, 7)))[0]
    matrix = axes @ np.diag(values).astype(float) @ axes.T
    found, vectors = whitening.leading_components(matrix, 7)
    np.testing.assert_allclose(found, values, atol=1e-12)
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(7), atol=1e-10)
    np.testing.assert_allclose(matrix @ vectors.T, vectors.T * found, atol=1e-10)


def test_query_matches_plain_numpy(spark, tmp_path):
    random = np.random.default_rng(0)
    full = (random.normal(size=(300, 40)) @ random.normal(size=(40, 40)) / 6).astype("f4")
    rows = [(i, v.tolist(), 0) for i, v in enumerate(full)] + [(7, full[7].tolist(), 1)]  # a repeated vector
    odd = [(900, None, 0), (901, [None] * 40, 0), (902, [math.nan] * 40, 0), (903, [math.inf] + [0.0] * 39, 0), (904, [], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, size int").repartition(4)
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    x = np.floor(64 * np.array([r[1] for r in rows], dtype="f4").astype(float)).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    want = centred @ axes / np.sqrt(values)
    assert len(found) == n * 32 and set(found["n"]) == {n} and found["identity_error"].nunique() == 1
    assert found["identity_error"].max() < 1e-9
    for component, part in found.groupby("component"):
        by_id = part.groupby("vec_id")["whitened"].first()
        got = by_id[[r[0] for r in rows]].to_numpy()
        sign = np.sign(got @ want[:, component - 1])
        np.testing.assert_allclose(got * sign, want[:, component - 1], atol=1e-8)
        np.testing.assert_allclose(part["explained"], values[component - 1] / np.trace(covariance), rtol=1e-10)
    exact = {r[0]: int(sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, total))) for r, v in zip(rows, x)}
    assert dict(zip(found["vec_id"], found["deviation"])) == exact


def test_odd_inputs_have_a_defined_result(spark):
    def run(rows):
        frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
        return whitening.whiten(frame, whitening.fit(frame, 3)).collect()

    assert run([]) == [] and run([(1, None)]) == []
    # equal vectors have no variance, so no component is left
    assert [(r["deviation"], r["whitened"]) for r in run([(1, [4, 5]), (2, [4, 5])])] == [(0, []), (0, [])]
    # vectors of two lengths are whitened apart; a missing id is kept
    found = run([(1, [0, 0]), (2, [2, 0]), (3, [5]), (None, [7])])
    assert sorted((r["size"], r["deviation"], abs(round(r["whitened"][0], 9))) for r in found) == [(1, 4, 1), (1, 4, 1), (2, 4, 1), (2, 4, 1)]
    # a distance beyond 64 bits is null, the rest stays
    assert {r["deviation"] for r in run([(1, [0]), (2, [2**33])])} == {None}
