"""Distribution functions for test statistics, without SciPy.

These run on aggregated values only (a test statistic, a handful of
eigenvalues), never on table rows. The incomplete beta and gamma functions
come from continued fractions and a series of positive terms, which reach
double precision for the arguments tests produce in a time that hardly grows
with the degrees of freedom.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_NORMAL = NormalDist()
_EPS = 1e-15


def norm_cdf(x: float) -> float:
    """Standard normal CDF."""
    return _NORMAL.cdf(x)


def norm_sf(x: float) -> float:
    """Standard normal upper tail, accurate far in the tail."""
    return 0.5 * math.erfc(x / math.sqrt(2.0))


def norm_ppf(p: float) -> float:
    """Standard normal quantile."""
    return _NORMAL.inv_cdf(p)


# Wichura's rational approximations of the normal quantile (AS 241): numerator and
# denominator, highest power first, for the centre, the tails and the far tails.
_CENTRE = (
    [2.509080928730122673e3, 3.343057558358812811e4, 6.726577092700870085e4, 4.592195393154987146e4,
     1.373169376550946112e4, 1.971590950306551443e3, 1.331416678917843775e2, 3.387132872796366608e0],
    [5.226495278852854561e3, 2.872908573572194267e4, 3.930789580009271061e4, 2.121379430158659587e4,
     5.394196021424751108e3, 6.871870074920579083e2, 4.231333070160091125e1, 1.0],
)
_TAIL = (
    [7.7454501427834140764e-4, 2.27238449892691845833e-2, 2.41780725177450611770e-1, 1.27045825245236838258e0,
     3.64784832476320460504e0, 5.76949722146069140550e0, 4.63033784615654529590e0, 1.42343711074968357734e0],
    [1.05075007164441684324e-9, 5.47593808499534494600e-4, 1.51986665636164571966e-2, 1.48103976427480074590e-1,
     6.89767334985100004550e-1, 1.67638483018380384940e0, 2.05319162663775882187e0, 1.0],
)
_FAR_TAIL = (
    [2.01033439929228813265e-7, 2.71155556874348757815e-5, 1.24266094738807843860e-3, 2.65321895265761230930e-2,
     2.96560571828504891230e-1, 1.78482653991729133580e0, 5.46378491116411436990e0, 6.65790464350110377720e0],
    [2.04426310338993978564e-15, 1.42151175831644588870e-7, 1.84631831751005468180e-5, 7.86869131145613259100e-4,
     1.48753612908506148525e-2, 1.36929880922735805310e-1, 5.99832206555887937690e-1, 1.0],
)


def norm_ppf_array(p: np.ndarray) -> np.ndarray:
    """Inverse normal CDF of an array; NaN outside (0, 1)."""
    p = np.asarray(p, dtype=float)
    p = np.where((p > 0) & (p < 1), p, np.nan)
    q = p - 0.5
    depth = np.sqrt(-np.log(np.minimum(p, 1 - p)))

    def ratio(table, r):
        return np.polyval(table[0], r) / np.polyval(table[1], r)

    tail = np.copysign(np.where(depth <= 5, ratio(_TAIL, depth - 1.6), ratio(_FAR_TAIL, depth - 5)), q)
    return np.where(np.abs(q) <= 0.425, q * ratio(_CENTRE, 0.180625 - q * q), tail)


def _beta_fraction(a: float, b: float, x: float) -> float:
    """1 / (1 + d1 / (1 + d2 / (1 + ...))), the continued fraction of the incomplete beta function (DLMF 8.17.22).

    It is worked out from the inside, twice as deep each time until the value
    stands still: about as deep as the square root of the larger parameter.
    """
    depth, before, value = 16, 0.0, 1.0
    while abs(value - before) > 4 * _EPS * value and depth < 1 << 22:
        before, value = value, 1.0
        for m in range(depth, -1, -1):
            odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
            value = 1.0 + odd / value
            if m:
                value = 1.0 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / value
        depth *= 2
    return 1.0 / value


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta function I_x(a, b).

    The lower tail is x^a (1 - x)^b / (a B(a, b)) times a continued fraction;
    beyond the mean it is 1 minus the other tail.
    """
    if x <= 0.0 or x >= 1.0:
        return float(x >= 1.0)
    if x > a / (a + b):
        return 1.0 - _beta_tail(b, a, 1.0 - x, x)
    return _beta_tail(a, b, x, 1.0 - x)


def _beta_tail(a: float, b: float, x: float, rest: float) -> float:
    front = math.lgamma(a + b) - math.lgamma(a + 1.0) - math.lgamma(b) + a * math.log(x) + b * math.log(rest)
    return math.exp(front) * _beta_fraction(a, b, x)


def gammainc_upper(a: float, x: float) -> float:
    """Regularised upper incomplete gamma function Q(a, x).

    Up to the mean, 1 minus the lower tail's power series. Beyond it, the
    fraction x + (1 - a) / (1 + 1 / (x + (2 - a) / (1 + 2 / (x + ...)))) divides
    x^a e^-x; it is worked out from the inside, twice as deep each time until
    the value stands still.
    """
    if x <= 0.0:
        return 1.0
    front = a * math.log(x) - x - math.lgamma(a)
    if x <= a + 1.0:
        term = total = 1.0 / a
        step = a
        while term > total * _EPS:
            step += 1.0
            term *= x / step
            total += term
        return max(0.0, 1.0 - math.exp(front) * total)
    depth, before, value = 16, 0.0, x
    while abs(value - before) > 4 * _EPS * value and depth < 1 << 22:
        before, value = value, x
        for k in range(depth, 0, -1):
            value = x + (k - a) / (1.0 + k / value)
        depth *= 2
    return math.exp(front) / value


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    """Student's t CDF."""
    tail = 0.5 * betainc(df / 2.0, 0.5, df / (df + t * t))
    return 1.0 - tail if t > 0 else tail


def t_ppf(q: float, df: float) -> float:
    """Quantile of Student's t, by bisection on the CDF."""
    if df is None or df <= 0:
        return None
    if q == 0.5:
        return 0.0
    lo, hi = -1.0, 1.0
    while t_cdf(lo, df) > q:
        lo *= 2.0
    while t_cdf(hi, df) < q:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-14 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def f_sf(f: float, d1: float, d2: float) -> float:
    """Upper tail of the F distribution."""
    if f is None or d1 is None or d2 is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def chi2_sf(x: float, k: float) -> float:
    """Upper tail of the chi-square distribution with ``k`` degrees of freedom."""
    if x is None or k is None or k <= 0 or math.isnan(x):
        return None
    return gammainc_upper(k / 2.0, x / 2.0)


def beta_ppf(q: float, a: float, b: float) -> float:
    """Quantile of the Beta(a, b) distribution, by bisection."""
    lo, hi = 0.0, 1.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if betainc(a, b, mid) < q:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-15:
            break
    return 0.5 * (lo + hi)


def clopper_pearson(x: int, n: int, level: float = 0.95) -> tuple[float, float]:
    """Exact binomial interval for ``x`` successes in ``n`` trials."""
    if n <= 0:
        return None, None
    alpha = 1.0 - level
    low = 0.0 if x == 0 else beta_ppf(alpha / 2.0, x, n - x + 1)
    high = 1.0 if x == n else beta_ppf(1.0 - alpha / 2.0, x + 1, n - x)
    return low, high


def binom_sf_ge(x: int, n: int, p: float) -> float:
    """P(X >= x) for X ~ Binomial(n, p)."""
    if x <= 0:
        return 1.0
    if x > n:
        return 0.0
    return betainc(x, n - x + 1, p)


def wilcoxon_exact_cdf(w: float, n_a: int, n_b: int) -> list[float]:
    """Counts of the rank-sum statistic W = R_a - n_a(n_a+1)/2 for samples without ties.

    Returns the probability mass of W = 0 .. n_a n_b.
    """
    top = n_a * n_b
    # ways[j][u]: subsets of size j of the first i items with statistic u
    ways = np.zeros((n_a + 1, top + 1))
    ways[0][0] = 1.0
    for i in range(1, n_a + n_b + 1):
        for j in range(min(i, n_a), 0, -1):
            shift = i - j
            if shift > n_b:
                continue
            ways[j][shift:] += ways[j - 1][: top + 1 - shift]
    mass = ways[n_a] / ways[n_a].sum()
    return mass.tolist()


def wilcoxon_exact_p(w: float, n_a: int, n_b: int) -> float:
    """Two-sided exact p of the rank-sum statistic, doubling the smaller tail."""
    mass = wilcoxon_exact_cdf(w, n_a, n_b)
    w = int(round(w))
    lower = sum(mass[: w + 1])
    upper = sum(mass[w:])
    if w > n_a * n_b / 2.0:
        p = upper
    else:
        p = lower
    return min(1.0, 2.0 * p)


def shapiro_weights(n: int, squares: float) -> tuple[list[float], float]:
    """Royston's (1995) weights for more than three ordered values.

    ``squares`` is the sum of the squared normal scores of all ``n`` ranks.
    Returns the weights of the largest and, above five values, the second
    largest value (the smallest ones mirror them), and the number that the
    normal scores of all others are divided by.
    """
    u = 1.0 / math.sqrt(n)
    # Polynomial corrections of the two outermost weights, by rising power of u.
    corrections = [
        [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056],
        [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633],
    ][: 2 if n > 5 else 1]
    scores = [norm_ppf((n - i - 0.375) / (n + 0.25)) for i in range(len(corrections))]
    outer = [m / math.sqrt(squares) + sum(c * u**power for power, c in enumerate(poly)) for m, poly in zip(scores, corrections)]
    phi = (squares - 2 * sum(m * m for m in scores)) / (1 - 2 * sum(a * a for a in outer))
    return outer, math.sqrt(phi)


def shapiro_wilk(x: np.ndarray) -> tuple[float, float]:
    """Royston's (1995) approximation of the Shapiro-Wilk W and its p-value.

    Defined for 3 <= n <= 5000 and non-constant data; returns (None, None)
    otherwise.
    """
    x = np.sort(np.asarray(x, dtype=float))
    n = len(x)
    if n < 3 or n > 5000 or x[-1] - x[0] <= 0:
        return None, None
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    else:
        a = norm_ppf_array((np.arange(1, n + 1) - 0.375) / (n + 0.25))
        outer, scale = shapiro_weights(n, float(np.sum(a * a)))
        a = a / scale
        for i, weight in enumerate(outer):
            a[i], a[-1 - i] = -weight, weight
    centred = x - x.mean()
    w = float(np.dot(a, x) ** 2 / np.dot(centred, centred))
    w = min(w, 1.0)
    if n == 3:
        p = max(0.0, 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75))))
        return w, p
    if n <= 11:
        gamma = -2.273 + 0.459 * n
        mu = 0.5440 - 0.39978 * n + 0.025054 * n**2 - 0.0006714 * n**3
        sigma = math.exp(1.3822 - 0.77857 * n + 0.062767 * n**2 - 0.0020322 * n**3)
        if 1.0 - w <= 0 or gamma - math.log(1.0 - w) <= 0:
            return w, 1.0 if w >= 1.0 else 0.0
        y = -math.log(gamma - math.log(1.0 - w))
    else:
        ln_n = math.log(n)
        mu = -1.5861 - 0.31082 * ln_n - 0.083751 * ln_n**2 + 0.0038915 * ln_n**3
        sigma = math.exp(-0.4803 - 0.082676 * ln_n + 0.0030302 * ln_n**2)
        if w >= 1.0:
            return w, 1.0
        y = math.log(1.0 - w)
    return w, norm_sf((y - mu) / sigma)
