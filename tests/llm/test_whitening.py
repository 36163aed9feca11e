"""Whitened embeddings equal a direct eigenvalue decomposition."""

import math

import numpy as np
import pytest

from docframe.llm.whitening import orthogonal_columns, pivoted_cholesky, whiten


def direct(rows):
    x = {i: [math.floor(256 * float(np.float32(c))) for c in v] for i, v in rows
         if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    fit = np.array(sorted(set(map(tuple, x.values()))), dtype=object)
    n, sums = len(fit), fit.sum(0)
    centred = (fit * n - sums).astype(float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    return n, {i: (sum((n * c - s) ** 2 for c, s in zip(v, sums)), np.array([n * c - s for c, s in zip(v, sums)], float) / n) for i, v in x.items()}, \
        values[::-1], vectors[:, ::-1]


def check(frame, rows, k=4):
    n, expected, values, vectors = direct(rows)
    found = {r["vec_id"]: r for r in whiten(frame, k).collect()}
    assert found.keys() == expected.keys()
    signs = None
    for i, (deviation, centred) in expected.items():
        row = found[i]
        assert row["n"] == n and row["deviation"] == deviation and row["identity_error"] < 1e-9
        assert row["explained"] == pytest.approx(values[:k] / values.sum(), rel=1e-9)
        projected = centred @ vectors[:, :k] / np.sqrt(values[:k])
        signs = np.sign(projected * row["whitened"]) if signs is None else signs
        assert np.allclose(signs * row["whitened"], projected, atol=1e-6)


def test_embeddings_equal_direct_decomposition(spark, odd_dir):
    frame = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    check(frame, [(r["vec_id"], r["embedding"]) for r in frame.collect()])


def test_odd_vectors(spark):
    """Far from the origin, with copies, flat and dependent dimensions, and unusable rows."""
    random = np.random.default_rng(1)
    base = random.normal(size=(300, 6)) * [5, 3, 2, 1.5, 1, 0.5] + 20_000
    base[:, 4], base[:, 5] = 7, base[:, 0]
    rows = [(i, v.tolist()) for i, v in enumerate(base)] + [(1000 + i, base[0].tolist()) for i in range(200)]
    bad = [(2000, None), (2001, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2002, [float("nan")] * 6), (2003, [float("inf")] * 6), (2004, [-float("inf")] * 6)]
    frame = spark.createDataFrame([(*r, 0) for r in rows + bad], "vec_id long, embedding array<float>, x int")
    check(frame, rows + bad)
    narrow = spark.createDataFrame([(3000, [1.0, 2.0], 0), (3001, [], 0)], frame.schema)
    assert whiten(frame.union(narrow)).count() == len(rows)


def test_without_variance(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert [r["whitened"] for r in whiten(one).collect()] == [[], []]
    assert whiten(one.limit(0)).count() == 0


def test_factor_and_rotations():
    random = np.random.default_rng(2)
    for width, rank in ((1, 1), (7, 7), (40, 12), (65, 65)):
        data = random.normal(size=(width, rank)) * np.logspace(0, -5, rank)
        factor = pivoted_cholesky(data @ data.T)
        assert np.allclose(factor @ factor.T, data @ data.T, atol=1e-13)
        columns = orthogonal_columns(factor)
        norms = np.linalg.norm(columns, axis=0)
        assert np.allclose(norms[:rank], np.linalg.svd(data, compute_uv=False)[:len(norms)], rtol=1e-3)
        assert np.allclose(columns.T @ columns / np.outer(norms, norms), np.eye(len(norms)), atol=1e-13)
