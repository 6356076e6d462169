"""Vector search and whitening against plain versions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from relcat.llm import vector_search, whitening

SCHEMA = "vec_id long, embedding array<float>, score string, x int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "own", 1) for i, v in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in rng.normal(size=(400, 6)) * [3, 2, 1, 1, 1, 1]]
    vectors += [vectors[0]] * 60 + [[0.0] * 6] * 5 + [[1.0, 2.0], [], None, [1.0, None, 2.0, 3.0, 4.0, 5.0],
                                                     [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    return list(enumerate(vectors))


def whole(rows):
    return {i: np.pad(np.floor(256 * np.float32(v).astype(float)).astype(int), (0, 6 - len(v))) for i, v in rows
            if v is not None and None not in v and np.isfinite(v).all()}


@pytest.mark.parametrize("ring,block", [(4096, 8192), (20, 16)])
def test_search_equals_brute_force(spark, rows, monkeypatch, ring, block):
    monkeypatch.setattr(vector_search, "RING", ring)
    monkeypatch.setattr(vector_search, "BLOCK", block)
    vectors = whole(rows)
    expected = [(i, rank, j, -score) for i, x in vectors.items() if i % 20 == 0
                for rank, (score, j) in enumerate(sorted((-int(x @ y), j) for j, y in vectors.items() if j != i)[:5], 1)]
    got = vector_search.nearest(table(spark, rows), F.col("vec_id") % 20 == 0)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_search_in_small_tables(spark):
    assert vector_search.nearest(table(spark, []), F.lit(True)).count() == 0
    assert vector_search.nearest(table(spark, [(1, [1.0]), (2, None)]), F.lit(True)).count() == 0
    got = vector_search.nearest(table(spark, [(1, [1.0]), (2, [-1.0]), (3, [1.0]), (None, [9.0])]), F.lit(True))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 3, 65536), (1, 2, 2, -65536), (2, 1, 1, -65536), (2, 2, 3, -65536),
                                                 (3, 1, 1, 65536), (3, 2, 2, -65536)]


def test_huge_entries(spark):
    got = vector_search.nearest(table(spark, [(1, [3e38, 1.0]), (2, [3e38, 1.0]), (3, [-3e38, 1.0])]), F.lit(True)).collect()
    assert {(r.query_id, r["rank"], r.vec_id): r.score for r in got}[1, 1, 2] == 2**63 - 1


def test_whitening_equals_a_library_solution(spark, rows):
    vectors = whole(rows)
    fit = np.unique(list(vectors.values()), axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = whitening.whiten(table(spark, rows)).collect()
    assert len(got) == 4 * len(vectors)
    signs = {}
    for r in got:
        x, e, axis = vectors[r.vec_id], values[-r.component], axes[:, -r.component]
        expected = (x - total / n) @ axis / e**0.5
        if abs(expected) > 1e-6:
            assert signs.setdefault(r.component, np.sign(expected * r.whitened)) * r.whitened == pytest.approx(expected, abs=1e-9)
        assert (r.n, r.deviation) == (n, ((n * x - total)**2).sum())
        assert r.explained == pytest.approx(e / values.sum()) and r.identity_error < 1e-9


def test_whitening_without_variance(spark):
    for some in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])]):
        assert whitening.whiten(table(spark, some)).count() == 0
    line = whitening.whiten(table(spark, [(1, [0.0, 0.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0])])).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9), r.explained) for r in line) == [(1, 1, 1, 1), (2, 1, 1, 1), (2, 1, 1, 1)]


@pytest.mark.parametrize("matrix", [np.diag([5.0, 5, 5, 1, 0]), np.ones((4, 4)), np.eye(3), np.array([[2.0]]),
                                    np.diag(np.ones(29), 1) + np.diag(np.ones(29), -1)])
def test_eigenvectors_of_close_values(matrix):
    values, axes = whitening.leading_eigenvectors(matrix, min(4, len(matrix)))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:len(values)], atol=1e-12)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12) and np.allclose(matrix @ axes, axes * values, atol=1e-11)
