"""The smallest ellipsoid against a plain search over random subsets."""

from __future__ import annotations

import numpy as np

from baldosa.operators.robust import distance_column, smallest_ellipsoid

COLS = ["a", "b", "c"]


def _frame(spark, x):
    return spark.createDataFrame([tuple(map(float, v)) for v in x], "a double, b double, c double").repartition(4)


def _log_volume(x, centre, spread, held):
    apart = x - centre
    squares = np.sort(np.einsum("ni,ij,nj->n", apart, np.linalg.inv(spread), apart))
    return np.linalg.slogdet(spread)[1] / 2 + np.log(squares[held - 1]) * x.shape[1] / 2


def test_ellipsoid_is_as_small_as_the_best_of_many_subsets(spark):
    random = np.random.default_rng(1)
    good = random.normal(size=(700, 3)) @ np.array([[1, 0.5, 0], [0, 2, 0.3], [0, 0, 0.5]]) + [5, -2, 100]
    # Nearly a third of the rows are planted far away, close together.
    x = np.concatenate([good, random.normal(size=(300, 3)) * 0.5 + [60, 40, 500]])
    centre, turn, reach = smallest_ellipsoid(_frame(spark, x), COLS, 3.0)
    held = (len(x) + 3 + 1) // 2
    squares = (((x - centre) @ turn.T) ** 2).sum(axis=1)
    assert np.isclose(np.sort(squares)[held - 1], reach)
    inliers = squares <= 3 * reach
    assert inliers[:700].mean() > 0.9 and not inliers[700:].any()
    subsets = [x[random.choice(len(x), 4, replace=False)] for _ in range(3000)]
    best = min(_log_volume(x, s.mean(axis=0), np.cov(s.T), held) for s in subsets)
    assert _log_volume(x, x[inliers].mean(axis=0), np.cov(x[inliers].T), held) <= best
    column = _frame(spark, x).select("a", "b", "c", distance_column(COLS, centre, turn).alias("square")).collect()
    assert np.allclose([r["square"] for r in column], [(((np.array(r[:3]) - centre) @ turn.T) ** 2).sum() for r in column])


def test_rows_without_a_volume(spark):
    flat = np.column_stack([np.arange(40), np.arange(40) % 7, np.zeros(40)])
    assert smallest_ellipsoid(_frame(spark, flat), COLS, 3.0) is None
    assert smallest_ellipsoid(_frame(spark, flat).limit(0), COLS, 3.0) is None
    assert smallest_ellipsoid(_frame(spark, flat[:3]), COLS, 3.0) is None
