"""Test statistics, discriminants, regressions and outputs against the same figures from NumPy."""

from __future__ import annotations

import csv
import glob
import math
import statistics
import tempfile

import numpy as np
import pytest

from baldosa.operators import clean as C
from baldosa.operators import evaluate as V
from baldosa.operators import linear as M


def _tail(density, start: float) -> float:
    """The area under ``density`` from ``start`` on: Simpson's rule after x = start + u / (1 - u)."""
    u = np.linspace(0, 1, 200_001)[:-1]
    y = np.append(density(start + u / (1 - u)) / (1 - u) ** 2, 0.0)
    return float((y[0] + y[-1] + 4 * y[1:-1:2].sum() + 2 * y[2:-1:2].sum()) / (3 * 200_000))


def _chi2_tail(x: float, df: int) -> float:
    return _tail(lambda t: np.exp((df / 2 - 1) * np.log(t) - t / 2 - df / 2 * math.log(2) - math.lgamma(df / 2)), x)


def _f_tail(x: float, a: int, b: int) -> float:
    scale = math.lgamma((a + b) / 2) - math.lgamma(a / 2) - math.lgamma(b / 2) + a / 2 * math.log(a / b)
    return _tail(lambda t: np.exp(scale + (a / 2 - 1) * np.log(t) - (a + b) / 2 * np.log1p(a * t / b)), x)


def _normal_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _mid_ranks(values: np.ndarray) -> np.ndarray:
    return np.array([(values < v).sum() + ((values == v).sum() + 1) / 2 for v in values])


@pytest.fixture(scope="module")
def groups() -> dict[int, np.ndarray]:
    """Three groups with ties, of differing size, mean and spread."""
    random = np.random.default_rng(11)
    return {g: np.round(random.normal(10 + g / 2, 1 + g / 3, 60 + 9 * g), 1) for g in (1, 2, 3)}


@pytest.fixture(scope="module")
def rows(spark, groups):
    known = [(g, float(x)) for g, xs in groups.items() for x in xs]
    return spark.createDataFrame([*known, (1, None), (None, 5.0)], "g int, x double")


def _anova(parts: list[np.ndarray]) -> tuple[float, float, float, int, int]:
    everything = np.concatenate(parts)
    between = sum(len(p) * (p.mean() - everything.mean()) ** 2 for p in parts)
    within = sum(((p - p.mean()) ** 2).sum() for p in parts)
    a, b = len(parts) - 1, len(everything) - len(parts)
    return between, within, between / a / (within / b), a, b


@pytest.fixture(scope="module")
def classes() -> dict[str, np.ndarray]:
    """Two measures in three classes with covariances of their own."""
    random = np.random.default_rng(4)
    mix = {"a": [[1, 0], [0, 1]], "b": [[1, 0.8], [0, 0.6]], "c": [[2, -0.5], [0, 1]]}
    return {c: random.normal(size=(40 + 15 * i, 2)) @ np.array(m) + i for i, (c, m) in enumerate(mix.items())}


@pytest.fixture(scope="module")
def measured(spark, classes):
    return spark.createDataFrame([(c, *map(float, x)) for c, xs in classes.items() for x in xs], "c string, u double, v double")


@pytest.mark.parametrize("quadratic", [False, True])
def test_discriminants_follow_normal_densities(measured, classes, quadratic):
    model = M.class_moments(measured, "c", ["u", "v"])
    predicted, posterior = (M.qda_scores if quadratic else M.lda_scores)(model, ["u", "v"])
    got = measured.select("u", "v", predicted.alias("class"), posterior.alias("p")).collect()
    total = sum(map(len, classes.values()))
    own = {c: np.cov(x.T) for c, x in classes.items()}
    pooled = sum((len(x) - 1) * own[c] for c, x in classes.items()) / (total - len(classes))
    for r in got:
        weights = {}
        for c, x in classes.items():
            spread, off = own[c] if quadratic else pooled, np.array([r["u"], r["v"]]) - x.mean(0)
            weights[c] = len(x) / total * math.exp(-off @ np.linalg.solve(spread, off) / 2) / math.sqrt(np.linalg.det(spread))
        best = max(weights, key=weights.get)
        assert (r["class"], r["p"]) == (best, pytest.approx(weights[best] / sum(weights.values())))


def test_regression_summary_and_intervals(spark):
    random = np.random.default_rng(8)
    x = random.normal(size=(80, 2))
    y = 3 + x @ [1.5, -0.7] + random.normal(size=80)
    fit = M.fit_ols(spark.createDataFrame([(float(b), *map(float, a)) for a, b in zip(x, y)], "y double, u double, v double"), "y", ["u", "v"])
    design = np.column_stack([np.ones(80), x])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    rss, tss = ((y - design @ beta) ** 2).sum(), ((y - y.mean()) ** 2).sum()
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rss / 77)
    likelihood = sum(math.log(statistics.NormalDist(0, math.sqrt(rss / 80)).pdf(e)) for e in y - design @ beta)
    f = (tss - rss) / 2 / (rss / 77)
    model, n, r2, adjusted, sigma, got_f, f_p, got_likelihood, aic, bic, deviance = M.glance_row(fit, "m")
    assert (model, n, r2, adjusted) == ("m", 80, pytest.approx(1 - rss / tss), pytest.approx(1 - rss / 77 / (tss / 79)))
    assert (sigma, got_f, deviance) == (pytest.approx(math.sqrt(rss / 77)), pytest.approx(f), pytest.approx(rss))
    assert f_p == pytest.approx(_f_tail(f, 2, 77), rel=1e-4, abs=1e-14)
    assert (got_likelihood, aic, bic) == tuple(map(pytest.approx, (likelihood, 8 - 2 * likelihood, 4 * math.log(80) - 2 * likelihood)))
    for (_, _, estimate, error, t, p, low, high), b, e in zip(M.coefficient_rows(fit, "m"), beta, errors):
        assert (estimate, error, t) == (pytest.approx(b), pytest.approx(e), pytest.approx(b / e))
        assert p == pytest.approx(_f_tail((b / e) ** 2, 1, 77), rel=1e-4, abs=1e-14)
        assert _f_tail(((high - b) / e) ** 2, 1, 77) == pytest.approx(0.05, rel=1e-5)
        assert b - low == pytest.approx(high - b)


def test_regression_metrics_skip_unknown_pairs(spark):
    pairs = [(1.0, 2.0), (2.0, 1.5), (4.0, 5.0), (7.0, 6.0), (None, 1.0), (3.0, None)]
    got = V.regression_metrics(spark.createDataFrame(pairs, "y double, p double"), "y", "p").first()
    y, p = np.array(pairs[:4], float).T
    want = [4, math.sqrt(((y - p) ** 2).mean()), np.abs(y - p).mean(), np.corrcoef(y, p)[0, 1] ** 2]
    assert list(got) == pytest.approx(want)


def test_confusion_statistics(spark):
    tp, fp, fn, tn = 30, 10, 5, 55
    cells = [(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn
    got = V.confusion_stats(spark.createDataFrame(cells, "y int, p int"), "y", "p").first()
    chance = (35 * 40 + 65 * 60) / 100**2
    want = {
        "accuracy": 0.85, "nir": 0.65, "kappa": (0.85 - chance) / (1 - chance), "sensitivity": 30 / 35, "specificity": 55 / 65,
        "ppv": 0.75, "npv": 55 / 60, "prevalence": 0.35, "detection_rate": 0.3, "detection_prevalence": 0.4,
        "balanced_accuracy": (30 / 35 + 55 / 65) / 2,
        "acc_p": sum(math.comb(100, k) * 0.65**k * 0.35 ** (100 - k) for k in range(85, 101)),
        "mcnemar_p": _chi2_tail((fp - fn) ** 2 / (fp + fn), 1),
    }
    assert {k: got[k] for k in want} == pytest.approx(want, rel=1e-5)
    at_least = lambda p: sum(math.comb(100, k) * p**k * (1 - p) ** (100 - k) for k in range(85, 101))
    at_most = lambda p: sum(math.comb(100, k) * p**k * (1 - p) ** (100 - k) for k in range(86))
    assert (at_least(got["acc_low"]), at_most(got["acc_high"])) == (pytest.approx(0.025, rel=1e-4), pytest.approx(0.025, rel=1e-4))


def test_first_donor_is_copied_with_its_nulls(spark):
    entries = [("a", "f", 0, "old", 1), ("a-2", "f", 2, "late", 2), ("a-2", "f", 1, None, 3), ("b", "f", 3, "own", 4)]
    got = C.copy_from_donor(spark.createDataFrame(entries, "k string, _file string, _row long, t string, n int"), "k", ["t", "n"])
    assert sorted((r["k"], r["_row"], r["t"], r["n"]) for r in got.collect()) == [
        ("a", 0, None, 3), ("a-2", 1, None, 3), ("a-2", 2, "late", 2), ("b", 3, "own", 4)
    ]
