"""Whitened vectors against exact fractions and a plain eigendecomposition, on made-up vectors with odd ones among them."""

from __future__ import annotations

import math

import numpy as np
import pytest

from brokerlake.llm import queries, whitening


def test_cross_products_from_shared_bits():
    rng = np.random.default_rng(2)
    for high in (1, 2, 1000, 1 << 20, 1 << 45):
        rows = rng.integers(0, high, (200, 5))
        exact = rows.astype(object)
        assert (whitening.cross_products(rows) == exact.T @ exact).all()


def test_values_equal_exact_statistics(spark, tmp_path):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(900, 12)) @ rng.normal(size=(12, 12)) * 0.1 + 0.7).astype(np.float32)
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(vectors)]
    rows += [(5, rows[5][1]), (None, rows[6][1])]  # a repeated and an absent key keep their rows
    odd = [(2000, None), (2001, []), (2002, [math.nan] * 12), (2003, [None] + [0.5] * 11), (2004, [math.inf] * 12), (2005, [0.1] * 7)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(5)
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_vectors(spark, str(tmp_path)).collect()
    x = np.array([[math.floor(1024 * c) + 100000 for c in v] for _, v in rows], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    deviations = {(key, int(((n * row - sums) ** 2).sum())) for (key, _), row in zip(rows, x)}
    assert {(r.vec_id, r.deviation) for r in got} == deviations
    centred = (x * n - sums).astype(float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    found = {(r.vec_id, r.component): r for r in got}
    for component in range(1, 9):
        expected = centred @ axes[:, -component] / math.sqrt(values[-component])
        actual = np.array([found[key, component].whitened for key, _ in rows])
        assert np.allclose(actual, expected, atol=1e-8) or np.allclose(actual, -expected, atol=1e-8)
        assert found[0, component].explained == pytest.approx(values[-component] / values.sum(), rel=1e-9)
    whitened = np.array([[found[key, c].whitened for c in range(1, 9)] for key, _ in rows])
    assert np.abs(whitened.T @ whitened / n - np.eye(8)).max() < 1e-9 and got[0].identity_error < 1e-9


def test_tables_without_spread(spark):
    schema = "vec_id long, embedding array<float>, n string"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    equal = spark.createDataFrame([(i, [1.0, 2.0], "x") for i in range(20)], schema)
    assert whitening.whiten(equal).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i], "x") for i in range(20)], schema)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
