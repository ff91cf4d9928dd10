"""Whitened vectors against a direct eigendecomposition. All vectors are made up for these tests."""

import numpy as np
import pytest

from loadcast.llm import whitening

ODD = [(100, None), (101, []), (102, [float("nan")] * 6), (103, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (104, [float("inf")] * 6), (105, [1.0, 2.0])]


def test_whitening_equals_a_direct_solution(spark):
    vectors = np.random.default_rng(4).standard_normal((60, 6)) * [5, 3, 2, 1, 0.5, 0.25]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, vectors[0].tolist()), (1, vectors[1].tolist())] + ODD
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, component int").repartition(4)
    found = whitening.whiten(table, components=4).collect()
    steps = np.floor(64 * vectors).astype("i8") + 1_000_000
    n, sums = len(steps), steps.sum(axis=0)
    centred = steps - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * 62 and {r.n for r in found} == {n} and {r.identity_error < 1e-9 for r in found} == {True}
    expected = centred @ axes[:, ::-1] / np.sqrt(values[::-1])
    for component in range(4):
        mine = {r.vec_id: r for r in found if r.component == component + 1 and r.vec_id is not None}
        got = np.array([mine[i].whitened for i in range(n)])
        assert np.allclose(got * np.sign(got[0] * expected[0, component]), expected[:, component], atol=1e-9)
        assert mine[0].explained == pytest.approx(values[::-1][component] / values.sum())
    assert {r.vec_id: r.deviation for r in found if r.vec_id is not None} == {i: int(((n * x - sums) ** 2).sum()) for i, x in enumerate(steps)}


@pytest.mark.parametrize("values", [[9, 4, 1, 0.5], [3, 3, 3, 1], [1, 1 + 1e-9, 1 - 1e-9, 1e-6], [2, 2 + 1e-5, 1, 1], [0, 0, 0, 0], [5, 0, 0, 0]])
def test_refined_vectors_solve_clustered_problems(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((4, 4)))[0]
    matrix = (turn * values) @ turn.T
    found, vectors = whitening.refined_eigenvectors((matrix + matrix.T) / 2)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-13) and np.allclose(matrix @ vectors, vectors * found, atol=1e-13)


def test_large_problems_reach_double_precision():
    sample = np.random.default_rng(2).standard_normal((900, 200)) * np.linspace(1, 40, 200)
    matrix = sample.T @ sample / 900
    found, vectors = whitening.refined_eigenvectors(matrix)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-11 * found[0]
    assert np.abs(vectors.T @ vectors - np.eye(200)).max() < 1e-13


def test_tables_without_variation_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<float>")
    assert [(r.n, r.deviation, r.whitened, r.identity_error) for r in whitening.whiten(same).collect()] == [(1, 0, None, None)] * 6
    assert whitening.whiten(same.limit(0)).count() == 0 and whitening.whiten(same.selectExpr("vec_id", "cast(null AS array<float>) AS embedding")).count() == 0
