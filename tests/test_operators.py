"""Operators on small hand-made tables, including odd rows (nulls, ties, one-row groups)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from baldosa.operators import clean as C
from baldosa.operators import describe as D
from baldosa.operators import evaluate as V
from baldosa.operators import linear as M


def test_profile_of_a_known_sample(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 2, 3, 3, 10)], "x double")
    r = D.profile(df, ["x"]).first()
    assert (r["q1"], r["median"], r["q3"], r["mode"]) == (2.0, 2.5, 3.0, 2.0)
    assert r["mad"] == pytest.approx(0.7413)
    assert r["skewness"] == pytest.approx(1.577413, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(3.845314, abs=1e-6)


def test_profile_of_odd_columns(spark):
    df = spark.createDataFrame([(None, 5.0), (None, 5.0)], "empty double, constant double")
    rows = {r["variable"]: r for r in D.profile(df, ["empty", "constant"]).collect()}
    assert rows["empty"]["n"] == 0 and rows["empty"]["mean"] is None
    assert rows["constant"]["sd"] == 0.0 and rows["constant"]["skewness"] is None


def test_equal_width_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in (0, 1, 2, 3)] + [(None,)], "x double")
    got = [r["bin"] for r in D.bin_equal_width(df, "x", 3).orderBy(F.col("x").asc_nulls_last()).collect()]
    assert got == [1, 1, 2, 3, None]


def test_enforce_order_and_peer_fill(spark):
    df = spark.createDataFrame([(1, 80.0, 50.0), (2, None, 50.0)], "id int, covered double, total double")
    got = {r["id"]: (r["covered"], r["total"]) for r in C.enforce_order(df, "covered", "total").collect()}
    assert got == {1: (50.0, 80.0), 2: (None, 50.0)}


def test_room_rules(spark):
    df = spark.createDataFrame([(1, None, None, None), (2, None, None, 2), (3, 1, None, 2)], "id int, rooms int, bedrooms int, bathrooms int")
    got = {r["id"]: (r["rooms"], r["bedrooms"], r["bathrooms"]) for r in C.impute_room_counts(df).collect()}
    assert got == {1: (1, 1, 1), 2: (3, 2, 2), 3: (1, None, 2)}


def test_exclude_keeps_unknown(spark):
    df = spark.createDataFrame([(1, 100.0, 0.0), (2, 1e6, 10.0), (3, 10.0, 10.0), (4, None, 10.0)], "id int, p double, a double")
    ratio = F.try_divide(F.col("p"), F.when(F.col("a") != 0, F.col("a")))
    assert sorted(r["id"] for r in C.exclude_where(df, ratio > 15000).collect()) == [1, 3, 4]


def test_group_fill_then_overall_median(spark):
    df = spark.createDataFrame([(1, "a", 1.0), (2, "a", None), (3, "b", None), (4, None, None), (5, "c", 9.0)], "id int, g string, x double")
    got = {r["id"]: r["x"] for r in C.impute_by_group(df, ["x"], "g").collect()}
    assert got == {1: 1.0, 2: 1.0, 3: 1.0, 4: 1.0, 5: 9.0}


def test_first_per_key_follows_source_order(spark):
    df = spark.createDataFrame([("x", "f2", 0, "late"), ("x", "f1", 5, "early"), ("y", "f1", 1, "only")], "k string, _file string, _row long, v string")
    got = {r["k"]: r["v"] for r in C.first_per_key(df, ["k"], ["_file", "_row"]).collect()}
    assert got == {"x": "early", "y": "only"}


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "p double, y int")
    r = V.roc_auc(df, "y", "p").first()
    assert (r["positives"], r["negatives"], r["auc"]) == (2, 2, 0.875)


def test_roc_curve_points(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "p double, y int")
    pts = {r["threshold"]: (r["fpr"], r["tpr"]) for r in V.roc_curve(df, "y", "p").collect()}
    assert pts == {0.1: (1.0, 1.0), 0.4: (0.5, 1.0), 0.8: (0.0, 0.5), None: (0.0, 0.0)}


def test_threshold_sweep_boundaries_are_exact(spark):
    df = spark.createDataFrame([(0.29, 1), (0.3, 0), (0.95, 1)], "p double, y int")
    rows = {round(r["threshold"], 2): r for r in V.threshold_sweep(df, "y", "p").collect()}
    assert rows[0.29]["recall"] == 1.0 and rows[0.3]["recall"] == 0.5
    assert rows[0.95]["precision"] == 1.0 and rows[0.95]["recall"] == 0.5


def test_break_even_interpolates():
    t, p, r = V.break_even([(0.1, 0.5, 0.9), (0.2, 0.7, 0.6)])
    assert t == pytest.approx(0.1 + 0.1 * 0.4 / 0.5)
    assert p == pytest.approx(r)


def test_confusion_statistics_zero_denominators():
    stats = V.confusion_stats_row({"tp": 0, "fp": 0, "tn": 5, "fn": 0, "n": 5})
    assert stats["ppv"] is None and stats["sensitivity"] is None and stats["mcnemar_p"] is None
    assert V.metrics_from_counts({"tp": 0, "fp": 2, "tn": 1, "fn": 3, "n": 6})["f1"] == 0.0


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x1, x2 = rng.normal(size=60), rng.normal(size=60)
    y = 1.5 + 2.0 * x1 - 0.5 * x2 + rng.normal(scale=0.3, size=60)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(x1, x2, y)], "x1 double, x2 double, y double")
    fit = M.fit_ols(df, "y", ["x1", "x2"])
    X = np.column_stack([np.ones(60), x1, x2])
    beta, rss, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert fit.beta == pytest.approx(beta, rel=1e-9)
    assert fit.rss == pytest.approx(float(rss[0]), rel=1e-9)
    assert fit.xtx_inv == pytest.approx(np.linalg.inv(X.T @ X), rel=1e-7, abs=1e-12)
    lev = df.select(fit.leverage().alias("h")).agg(F.sum("h")).first()[0]
    assert lev == pytest.approx(3.0)


def test_logistic_matches_newton_in_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=200)
    y = (rng.random(200) < 1 / (1 + np.exp(-(0.3 + 1.2 * x)))).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(x, y)], "x double, y int")
    fit = M.fit_logistic(df, "y", ["x"])
    X = np.column_stack([np.ones(200), x])
    beta = np.zeros(2)
    for _ in range(50):
        mu = 1 / (1 + np.exp(-X @ beta))
        beta = beta + np.linalg.solve(X.T @ (X * (mu * (1 - mu))[:, None]), X.T @ (y - mu))
    assert fit["beta"] == pytest.approx(beta, rel=1e-8)


def test_contingency_includes_zero_cells(spark):
    df = spark.createDataFrame([("x", "p"), ("x", "q"), ("y", "p"), (None, "q")], "a string, b string")
    cells = {(r["a"], r["b"]): r["n"] for r in D.contingency(df, "a", "b").collect()}
    assert cells == {("x", "p"): 1, ("x", "q"): 1, ("y", "p"): 1, ("y", "q"): 0}


def test_one_hot_and_numeric_selection(spark):
    df = spark.createDataFrame([(1, "b", True, "x"), (2, None, False, "y"), (3, "z", None, "z")], "id int, g string, flag boolean, t string")
    out = C.one_hot(df, "g", ["a", "b"], prefix="g_")
    assert {r["id"]: (r["g_0"], r["g_1"]) for r in out.collect()} == {1: (0.0, 1.0), 2: (0.0, 0.0), 3: (0.0, 0.0)}
    assert C.one_hot(df, "g", ["a", "b"], prefix="g_", drop_first=True).columns[-1] == "g_0"
    assert C.select_numeric(df).columns == ["id", "flag"]
