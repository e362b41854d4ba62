"""Distribution functions against published values and closed forms."""

from __future__ import annotations

import math
import time

import numpy as np
import pytest

from baldosa.functions import distributions as D
from baldosa.operators.linear import LinearFit, coefficient_rows


def test_t_distribution():
    assert D.t_two_sided_p(2.0, 10) == pytest.approx(0.07338803, abs=1e-7)
    assert D.t_ppf(0.975, 10) == pytest.approx(2.228139, abs=1e-6)
    assert D.t_ppf(0.975, 121) == pytest.approx(1.979764, abs=1e-6)


def test_chi_square_and_f():
    assert D.chi2_sf(3.841459, 1) == pytest.approx(0.05, abs=1e-7)
    assert D.chi2_sf(18.307038, 10) == pytest.approx(0.05, abs=1e-7)
    assert D.f_sf(4.964603, 1, 10) == pytest.approx(0.05, abs=1e-7)
    # chi-square with 2 degrees of freedom has the closed form exp(-x / 2)
    assert D.chi2_sf(3.3, 2) == pytest.approx(math.exp(-1.65), rel=1e-12)


def test_binomial():
    low, high = D.clopper_pearson(5, 10)
    assert (low, high) == (pytest.approx(0.187086, abs=1e-6), pytest.approx(0.812914, abs=1e-6))
    assert D.binom_sf_ge(3, 3, 0.5) == pytest.approx(0.125)
    assert D.binom_sf_ge(0, 5, 0.3) == 1.0


def test_wilcoxon_exact():
    # Three values below three others: the most extreme of 20 orderings, doubled.
    assert D.wilcoxon_exact_p(0, 3, 3) == pytest.approx(0.1)
    mass = D.wilcoxon_exact_cdf(0, 4, 5)
    assert sum(mass) == pytest.approx(1.0)
    assert len(mass) == 21


def test_shapiro_wilk_published_example():
    w, p = D.shapiro_wilk(np.arange(1, 11))
    assert w == pytest.approx(0.97016, abs=1e-4)
    assert p == pytest.approx(0.8924, abs=1e-3)


def test_shapiro_wilk_undefined_cases():
    assert D.shapiro_wilk([1.0, 2.0]) == (None, None)
    assert D.shapiro_wilk([3.0, 3.0, 3.0, 3.0]) == (None, None)


@pytest.mark.parametrize("a, b", [(0.5, 0.5), (2.5, 7.0), (60.0, 0.5), (5e3, 4e3), (0.5, 2e5)])
def test_incomplete_beta_is_the_area_under_its_density(a, b):
    # The substitution x = sin(t)^2 leaves no pole for a, b >= 1/2.
    t = (np.arange(2_000_000) + 0.5) * (math.pi / 2 / 2_000_000)
    log_density = math.log(2) + (2 * a - 1) * np.log(np.sin(t)) + (2 * b - 1) * np.log(np.cos(t))
    density = np.exp(log_density + math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b))
    area = np.cumsum(density) * (math.pi / 2 / 2_000_000)
    for q in (0.001, 0.2, 0.5, 0.9, 0.9999):
        at = min(int(np.searchsorted(area, q)), len(t) - 2)
        x = math.sin(t[at] + math.pi / 4 / 2_000_000) ** 2
        assert D.betainc(a, b, x) == pytest.approx(area[at], rel=1e-6)


def test_gamma_tail_of_whole_numbers_is_a_sum():
    # Q(n, x) = e^-x (1 + x + ... + x^(n - 1) / (n - 1)!)
    for n in (1, 4, 30, 300):
        for x in (0.1, n - 0.5, n + 1.5, 3.0 * n):
            want = math.fsum(math.exp(-x + k * math.log(x) - math.lgamma(k + 1)) for k in range(n))
            assert D.gammainc_upper(n, x) == pytest.approx(want, rel=1e-10)
    assert D.chi2_sf(1e6 + 3000, 1e6) == pytest.approx(0.0169887, rel=5e-3)


def test_tails_with_millions_of_degrees_of_freedom_take_few_steps(monkeypatch):
    steps = []
    monkeypatch.setattr(D, "range", lambda *a: steps.append(len(range(*a))) or range(*a), raising=False)
    # Student's quantile is z + (z^3 + z) / (4 df) + O(df^-2).
    z = D.norm_ppf(0.975)
    for df in (1e4, 1e6, 2e7):
        assert D.t_ppf(0.975, df) == pytest.approx(z + (z**3 + z) / (4 * df), abs=1e-7)
    assert D.f_sf(3.0, 2, 2e7) == pytest.approx(math.exp(-3.0), rel=1e-6)
    assert sum(steps) < 2_000_000


@pytest.mark.parametrize("q", [0.9, 0.995])
def test_bands_of_a_fit_on_twenty_million_rows_use_the_normal_quantile(q):
    start = time.process_time()
    assert D.t_ppf(q, 2e7) == pytest.approx(D.norm_ppf(q), abs=1e-6)
    assert time.process_time() - start < 5


def test_coefficients_of_twenty_million_rows_come_at_once():
    fit = LinearFit(["(Intercept)", "x"], ["x"], np.array([1.0, 2.0]), np.eye(2) / 2e7, 20_000_000, 2e7, 4e7)
    start = time.process_time()
    (_, _, estimate, error, t, p, low, high) = coefficient_rows(fit, "m")[1]
    assert time.process_time() - start < 5
    assert (t, p) == (pytest.approx(estimate / error), 0.0)
    assert high - low == pytest.approx(2 * D.norm_ppf(0.975) * error, rel=1e-6)
