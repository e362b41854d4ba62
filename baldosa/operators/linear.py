"""Linear, discriminant and logistic models fitted from aggregates.

Every fit reduces the rows to a p x p moment matrix (p = number of terms)
with one Spark aggregation; the driver solves the small system; predictions,
residuals and leverages go back to the rows as column expressions with the
fitted numbers as literals. Logistic regression repeats the aggregation once
per Newton step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baldosa.functions import distributions as dist

INTERCEPT = "(Intercept)"


@dataclass
class LinearFit:
    terms: list[str]
    xs: list[str]
    beta: np.ndarray
    xtx_inv: np.ndarray
    n: int
    rss: float
    tss: float

    @property
    def p(self) -> int:
        return len(self.terms)

    @property
    def sigma2(self) -> float:
        return self.rss / (self.n - self.p) if self.n > self.p else float("nan")

    def design(self) -> list[Column]:
        return [F.lit(1.0)] + [F.col(x).cast("double") for x in self.xs]

    def fitted(self) -> Column:
        return sum(F.lit(float(b)) * x for b, x in zip(self.beta, self.design()))

    def leverage(self) -> Column:
        """x (X'X)^-1 x' as a column expression."""
        d = self.design()
        terms = []
        for i in range(self.p):
            for j in range(self.p):
                terms.append(F.lit(float(self.xtx_inv[i, j])) * d[i] * d[j])
        return sum(terms)


def fit_ols(df: DataFrame, y: str, xs: Sequence[str]) -> LinearFit:
    """Least squares with intercept on rows where y and every x are known.

    Pass 1: count, means and sample covariances (numerically stable merges);
    slopes solve the centred system. Pass 2: the residual sum of squares.
    """
    rows = df.dropna(subset=[y, *xs])
    cols = list(xs) + [y]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_samp(a, b).alias(f"c_{a}__{b}"))
    r = rows.agg(*aggs).first()
    n = int(r["n"])
    k = len(xs)

    def cov(a, b):
        v = r[f"c_{a}__{b}"] if f"c_{a}__{b}" in r.asDict() else r[f"c_{b}__{a}"]
        return float(v) if v is not None else float("nan")

    sxx = np.array([[cov(a, b) for b in xs] for a in xs]) * (n - 1)
    sxy = np.array([cov(a, y) for a in xs]) * (n - 1)
    means = np.array([r[f"m_{c}"] for c in xs], dtype=float)
    sxx_inv = np.linalg.pinv(sxx) if k else np.zeros((0, 0))
    slopes = sxx_inv @ sxy if k else np.zeros(0)
    intercept = float(r[f"m_{y}"]) - float(slopes @ means) if k else float(r[f"m_{y}"])
    beta = np.concatenate([[intercept], slopes])
    xtx_inv = np.zeros((k + 1, k + 1))
    xtx_inv[0, 0] = 1.0 / n + (means @ sxx_inv @ means if k else 0.0)
    if k:
        xtx_inv[0, 1:] = xtx_inv[1:, 0] = -(sxx_inv @ means)
        xtx_inv[1:, 1:] = sxx_inv
    fit = LinearFit([INTERCEPT, *xs], list(xs), beta, xtx_inv, n, 0.0, cov(y, y) * (n - 1))
    resid = F.col(y) - fit.fitted()
    fit.rss = float(rows.agg(F.sum(resid * resid)).first()[0] or 0.0)
    return fit


def coefficient_rows(fit: LinearFit, model: str, level: float = 0.95) -> list[tuple]:
    """(model, term, estimate, std_error, t, p_value, ci_low, ci_high) per term, intercept first."""
    df_ = fit.n - fit.p
    q = dist.t_ppf(0.5 + level / 2, df_) if df_ > 0 else None
    out = []
    for j, term in enumerate(fit.terms):
        est = float(fit.beta[j])
        se = math.sqrt(fit.sigma2 * fit.xtx_inv[j, j]) if df_ > 0 and fit.xtx_inv[j, j] >= 0 else None
        t = est / se if se else None
        p = dist.t_two_sided_p(t, df_) if t is not None else None
        lo = est - q * se if se is not None else None
        hi = est + q * se if se is not None else None
        out.append((model, term, est, se, t, p, lo, hi))
    return out


def glance_row(fit: LinearFit, model: str) -> tuple:
    """(model, n, r2, adj_r2, sigma, f, f_p_value, loglik, aic, bic, deviance)."""
    n, p, rss, tss = fit.n, fit.p, fit.rss, fit.tss
    r2 = 1 - rss / tss if tss > 0 else None
    adj = 1 - (1 - r2) * (n - 1) / (n - p) if r2 is not None and n > p else None
    sigma = math.sqrt(rss / (n - p)) if n > p else None
    f = ((tss - rss) / (p - 1)) / (rss / (n - p)) if p > 1 and n > p and rss > 0 else None
    fp = dist.f_sf(f, p - 1, n - p) if f is not None else None
    loglik = -n / 2 * (math.log(2 * math.pi * rss / n) + 1) if rss > 0 else None
    aic = n * math.log(2 * math.pi * rss / n) + n + 2 * (p + 1) if rss > 0 else None
    bic = -2 * loglik + math.log(n) * (p + 1) if loglik is not None else None
    return (model, n, r2, adj, sigma, f, fp, loglik, aic, bic, rss)


def vif_values(df: DataFrame, xs: Sequence[str]) -> list[tuple]:
    """1 / (1 - R_j^2), R_j^2 from the correlations with the other predictors; null where they determine a predictor."""
    rows = df.dropna(subset=list(xs))
    aggs = [F.corr(a, b).alias(f"{i}_{j}") for i, a in enumerate(xs) for j, b in enumerate(xs) if i < j]
    r = rows.agg(*aggs).first()
    p = len(xs)
    corr = np.eye(p)
    for i in range(p):
        for j in range(i + 1, p):
            corr[i, j] = corr[j, i] = r[f"{i}_{j}"]
    out = []
    for j, x in enumerate(xs):
        others = [i for i in range(p) if i != j]
        shared = corr[j, others]
        r2 = float(shared @ np.linalg.pinv(corr[np.ix_(others, others)], hermitian=True) @ shared)
        out.append((x, None if r2 >= 1 - 1e-10 else 1 / (1 - r2)))
    return out


# ---------------------------------------------------------------- discriminants


@dataclass
class ClassModel:
    classes: list
    priors: np.ndarray
    means: np.ndarray
    covs: list


def class_moments(df: DataFrame, label: str, xs: Sequence[str]) -> ClassModel:
    """Per class: count, mean vector and sample covariance (one grouped aggregation)."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.avg(x).alias(f"_m_{x}") for x in xs]
    for i, a in enumerate(xs):
        for b in xs[i:]:
            aggs.append(F.covar_samp(a, b).alias(f"_c_{a}__{b}"))
    rows = sorted(df.groupBy(label).agg(*aggs).collect(), key=lambda r: r[label])
    p = len(xs)
    classes, counts, means, covs = [], [], [], []
    for r in rows:
        classes.append(r[label])
        counts.append(r["_n"])
        means.append([r[f"_m_{x}"] for x in xs])
        c = np.zeros((p, p))
        for i, a in enumerate(xs):
            for j, b in enumerate(xs[i:], start=i):
                v = r[f"_c_{a}__{b}"]
                c[i, j] = c[j, i] = np.nan if v is None else v
        covs.append(c)
    counts = np.array(counts, dtype=float)
    return ClassModel(classes, counts / counts.sum(), np.array(means, dtype=float), [(n, c) for n, c in zip(counts, covs)])


def _posterior_columns(scores: list[Column | None], classes: list) -> tuple[Column, Column]:
    """Arg max of scores (ties to the smaller class) and its softmax probability."""
    valid = [(c, s) for c, s in zip(classes, scores) if s is not None]
    top = F.greatest(*[s for _, s in valid]) if len(valid) > 1 else valid[0][1]
    denom = sum(F.exp(s - top) for _, s in valid)
    predicted = F.lit(None).cast("string")
    for c, s in sorted(valid, key=lambda cs: str(cs[0]), reverse=True):
        predicted = F.when(s == top, F.lit(c)).otherwise(predicted)
    return predicted, F.lit(1.0) / denom


def lda_scores(model: ClassModel, xs: Sequence[str]) -> tuple[Column, Column]:
    """Linear discriminant: x' S^-1 mu_g - mu_g' S^-1 mu_g / 2 + ln prior_g, pooled S (N - k)."""
    total = sum(n for n, _ in model.covs)
    k = len(model.classes)
    pooled = sum((n - 1) * c for n, c in model.covs) / (total - k)
    inv = np.linalg.inv(pooled)
    scores = []
    for g in range(k):
        w = inv @ model.means[g]
        const = -0.5 * model.means[g] @ inv @ model.means[g] + math.log(model.priors[g])
        scores.append(F.lit(float(const)) + sum(F.lit(float(w[i])) * F.col(x) for i, x in enumerate(xs)))
    return _posterior_columns(scores, model.classes)


def qda_scores(model: ClassModel, xs: Sequence[str]) -> tuple[Column, Column]:
    """Quadratic discriminant with one covariance per class; singular classes get no score."""
    scores = []
    for g in range(len(model.classes)):
        n, c = model.covs[g]
        if n < 2 or not np.all(np.isfinite(c)):
            scores.append(None)
            continue
        sign, logdet = np.linalg.slogdet(c)
        if sign <= 0:
            scores.append(None)
            continue
        inv = np.linalg.inv(c)
        d = [F.col(x) - F.lit(float(model.means[g][i])) for i, x in enumerate(xs)]
        quad = sum(F.lit(float(inv[i, j])) * d[i] * d[j] for i in range(len(xs)) for j in range(len(xs)))
        scores.append(F.lit(float(-0.5 * logdet + math.log(model.priors[g]))) - 0.5 * quad)
    return _posterior_columns(scores, model.classes)


# ---------------------------------------------------------------- logistic


def fit_logistic(df: DataFrame, y: str, xs: Sequence[str], tol: float = 1e-8) -> dict:
    """Unpenalised logistic regression by Newton's method on distributed aggregates.

    Each step aggregates the likelihood, the gradient X'(y - mu) and the
    information X'WX (p x p) over all rows in one job. A step that lowers the
    likelihood is halved. The fit has settled when the gradient norm is below
    ``tol``, or when only rounding keeps it above. Where a direction separates
    the classes there is no maximum: ``settled`` is false and the coefficients
    are NaN. Returns coefficients, their covariance, deviances and AIC.
    """
    rows = df.dropna(subset=[y, *xs]).select(F.col(y).cast("double").alias("_y"), *[F.col(x).cast("double") for x in xs])
    p = len(xs) + 1
    design = [F.lit(1.0)] + [F.col(x) for x in xs]
    sign = 2 * F.col("_y") - 1

    def along(direction: np.ndarray) -> Column:
        return sum(F.lit(float(b)) * d for b, d in zip(direction, design))

    def judged(beta: np.ndarray, step: np.ndarray) -> tuple:
        """Log-likelihood, gradient and information at ``beta``, and the least and largest signed change by ``step``."""
        eta, moved = along(beta), sign * along(step)
        mu = 1.0 / (1.0 + F.exp(-eta))
        w = mu * (1 - mu)
        aggs = [-F.sum(F.log1p(F.exp(-F.abs(eta))) + F.greatest(-sign * eta, F.lit(0.0))), F.min(moved), F.max(moved)]
        aggs += [F.sum((F.col("_y") - mu) * d) for d in design]
        aggs += [F.sum(w * design[i] * design[j]) for i in range(p) for j in range(i, p)]
        r = np.array(rows.agg(*[x.alias(f"a{i}") for i, x in enumerate(aggs)]).first(), float)
        info = np.zeros((p, p))
        info[np.triu_indices(p)] = r[3 + p :]
        return r[0], r[3 : 3 + p], info + np.triu(info, 1).T, r[1], r[2]

    beta, step = np.zeros(p), np.zeros(p)
    likelihood, grad, info, _, _ = judged(beta, step)
    settled = True
    while np.isfinite(likelihood) and np.linalg.norm(grad) >= tol:
        step = np.linalg.lstsq(info, grad, rcond=None)[0]
        gain = float(grad @ step)
        new = judged(beta + step, step)
        while not new[0] >= likelihood - 1e-9 * (1 + abs(likelihood)):
            step = step / 2
            new = judged(beta + step, step)
        if new[3] >= -1e-9 * new[4] and new[4] > 0:
            settled = False  # every row gains along this direction, however far one goes
            break
        stuck = gain < 1e-16 and np.linalg.norm(new[1]) >= np.linalg.norm(grad) / 2
        beta, (likelihood, grad, info, _, _) = beta + step, new
        if stuck:
            break
    s = rows.agg(F.avg("_y").alias("ybar"), F.count(F.lit(1)).alias("n")).first()
    ybar, n = s["ybar"], s["n"]
    null_ll = n * (ybar * math.log(ybar) + (1 - ybar) * math.log(1 - ybar)) if 0 < ybar < 1 else 0.0
    deviance = -2 * float(likelihood) if settled else 0.0
    return {
        "terms": [INTERCEPT, *xs],
        "settled": settled,
        "beta": beta if settled else np.full(p, np.nan),
        "cov": np.linalg.pinv(info) if settled else np.full((p, p), np.nan),
        "deviance": deviance,
        "null_deviance": -2 * null_ll,
        "aic": deviance + 2 * p,
        "n": n,
    }
