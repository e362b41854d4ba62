"""Logistic regression on awkward data, and multiple correspondence analysis against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from baldosa.operators import decompose as P
from baldosa.operators import linear as M


def test_separable_classes_have_no_estimate(spark):
    rows = [(float(x), int(x > 4)) for x in range(10)]
    assert not M.fit_logistic(spark.createDataFrame(rows, "x double, y int"), "y", ["x"])["settled"]
    # One tie at the border: no direction gains on every row by itself, but none loses either.
    rows += [(4.5, 0), (4.5, 1)]
    assert not M.fit_logistic(spark.createDataFrame(rows, "x double, y int"), "y", ["x"])["settled"]


def test_large_measures_settle(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=20_000) * 3e4 + 1e5
    y = random.random(20_000) < 1 / (1 + np.exp(-(x - 1e5) / 1e4))
    fit = M.fit_logistic(spark.createDataFrame(list(zip(x.tolist(), y.astype(int).tolist())), "x double, y int"), "y", ["x"])
    assert fit["settled"]
    design, z = np.column_stack([np.ones(len(x)), (x - 1e5) / 1e4]), np.zeros(2)
    for _ in range(30):
        mu = 1 / (1 + np.exp(-design @ z))
        z = z + np.linalg.solve((design * (mu * (1 - mu))[:, None]).T @ design, design.T @ (y - mu))
    assert fit["beta"] == pytest.approx([z[0] - z[1] * 10, z[1] / 1e4], rel=1e-6)


def test_rows_lie_where_the_indicator_matrix_puts_them(spark):
    random = np.random.default_rng(4)
    data = [(i, *map(str, random.integers(0, (2, 3, 4)))) for i in range(80)]
    frame = spark.createDataFrame(data + [(99, None, "1", "1")], "id int, a string, b string, c string")
    found = P.category_scores(frame, "id", ["a", "b", "c"], P.multiple_correspondence(frame, ["a", "b", "c"])).collect()
    levels = sorted({(j, r[1 + j]) for r in data for j in range(3)})
    z = np.array([[float(r[1 + j] == v) for j, v in levels] for r in data]) / (3 * len(data))
    r, c = z.sum(axis=1), z.sum(axis=0)
    u, s, _ = np.linalg.svd((z - np.outer(r, c)) / np.sqrt(np.outer(r, c)), full_matrices=False)
    rows = (u * s / np.sqrt(r)[:, None])[:, : len(levels) - 3]
    got = {row["id"]: row for row in found}
    assert sorted(got) == list(range(80))
    for i in range(80):
        assert abs(got[i]["dim1"]) == pytest.approx(abs(rows[i, 0]), abs=1e-9)
        assert abs(got[i]["dim2"]) == pytest.approx(abs(rows[i, 1]), abs=1e-9)
        assert got[i]["cos2"] == pytest.approx((rows[i, :2] ** 2).sum() / (rows[i] ** 2).sum(), abs=1e-9)
