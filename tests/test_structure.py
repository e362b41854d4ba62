"""Clustering and decomposition against brute-force versions on small point sets."""

from __future__ import annotations

import numpy as np
import pytest
from baldosa.operators import decompose as P


def _points(spark, n=120, seed=5):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0], [3, 3, 0], [0, 3, 3]])
    pts = np.vstack([c + rng.normal(scale=0.4, size=(n // 3, 3)) for c in centres])
    pts = np.vstack([pts, pts[:4]])  # repeated points: distance 0
    rows = [(i, *map(float, p)) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "id long, a double, b double, c double"), pts


def _settled(x, centres):
    """Lloyd's algorithm, step by step."""
    while True:
        label = ((x[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
        means = np.array([x[label == j].mean(axis=0) for j in range(len(centres))])
        if np.allclose(means, centres, rtol=1e-11, atol=1e-12):
            return means, ((x - means[label]) ** 2).sum()
        centres = means


def _even_points(spark, n=3000):
    x = np.random.default_rng(3).random((n, 2))
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id long, a double, b double")
    return df, x, [x[:5].copy(), x[5:9].copy()]


def test_pca_and_correspondence_against_numpy(spark):
    df, pts = _points(spark)
    corr = P.correlation_of(df, ["a", "b", "c"])
    assert corr == pytest.approx(np.corrcoef(pts.T), rel=1e-9)
    vals, vecs = P.signed_eigen(corr)
    assert vals == pytest.approx(sorted(np.linalg.eigvalsh(np.corrcoef(pts.T)), reverse=True))
    assert all(vecs[np.argmax(np.abs(vecs[:, j])), j] > 0 for j in range(3))
    cells = spark.createDataFrame([("x", "p", 10), ("x", "q", 5), ("y", "p", 2), ("y", "q", 8), ("z", "p", 4), ("z", "q", 4)], "r string, c string, n long")
    rows = P.correspondence(cells, "r", "c")
    n = np.array([[10, 5], [2, 8], [4, 4]], dtype=float)
    e = n.sum(1, keepdims=True) * n.sum(0, keepdims=True) / n.sum()
    chi2 = ((n - e) ** 2 / e).sum()
    assert rows[0][5] == pytest.approx(chi2 / n.sum())


def _naive_average_linkage(pts):
    """Textbook average linkage over single points (for comparison)."""
    clusters = {i: [i] for i in range(len(pts))}
    d = np.linalg.norm(pts[:, None] - pts[None, :], axis=2)
    heights = []
    while len(clusters) > 1:
        keys = list(clusters)
        best = None
        for x in range(len(keys)):
            for y in range(x + 1, len(keys)):
                a, b = clusters[keys[x]], clusters[keys[y]]
                v = d[np.ix_(a, b)].mean()
                if best is None or v < best[0]:
                    best = (v, keys[x], keys[y])
        v, a, b = best
        clusters[a] = clusters[a] + clusters.pop(b)
        heights.append(v)
    return heights
