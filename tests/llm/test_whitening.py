"""Whitened components against plain NumPy, on vectors made up for the tests."""

import random

import numpy as np
import pytest

from scour.llm.whitening import plane_products, whiten

VECTORS = "vec_id long, embedding array<double>, component string, x int"


def test_plane_products_add_up_to_exact_products():
    rows = np.random.default_rng(3).integers(0, 1 << 11, size=(333, 5), dtype=np.uint64)
    products = plane_products(rows, 11)
    total = sum(p.astype(object) << s for s, p in enumerate(products))
    assert (total == rows.astype(object).T @ rows.astype(object)).all()


def _whiten(spark, rows):
    return whiten(spark.createDataFrame([(i, v, "clash", None) for i, v in rows], VECTORS)).collect()


def test_components_equal_numpy(spark):
    draw = random.Random(5)
    mix = np.random.default_rng(5).standard_normal((6, 6))
    rows = [(i, (np.array([draw.gauss(0, 1) for _ in range(6)]) @ mix).tolist()) for i in range(200)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] + [0.0] * 5), (904, [1.0]), (905, [])]
    got = _whiten(spark, [*rows, *odd, rows[7], (None, rows[8][1]), *[(1000 + i, rows[9][1]) for i in range(50)]])
    x = np.floor(256 * np.array([v for _, v in rows])).astype(np.int64)
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * 252 and {r["vec_id"] for r in got} == {None, *range(200), *range(1000, 1050)}
    own = {(r["vec_id"], r["component"]): r for r in got}
    for k in range(1, 5):
        want = (x - sums / n) @ axes[:, -k] / np.sqrt(values[-k])
        found = np.array([own[i, k]["whitened"] for i in range(200)])
        assert min(abs(found - want).max(), abs(found + want).max()) < 1e-9
        assert own[0, k]["explained"] == pytest.approx(values[-k] / values.sum()) and own[0, k]["identity_error"] < 1e-9
    assert all(own[i, 1]["deviation"] == ((n * x[i] - sums) ** 2).sum() and own[i, 1]["n"] == n for i in range(200))


def test_huge_entries_and_missing_variance(spark):
    huge = _whiten(spark, [(1, [1e30, 0.0]), (2, [-1e30, 1.0]), (3, [0.0, 5.0])])
    assert {r["component"] for r in huge} == {1} and all(r["deviation"] is None for r in huge if r["vec_id"] < 3)
    assert _whiten(spark, [(1, [0.5, 0.5]), (2, [0.5, 0.5])]) == []
    assert _whiten(spark, [(1, None)]) == [] == _whiten(spark, [])
    line = _whiten(spark, [(i, [float(i), 2.0 * i]) for i in range(10)])
    assert {r["component"] for r in line} == {1} and line[0]["explained"] == pytest.approx(1)
