"""Principal components and correspondence analysis.

The matrices decomposed here have one row and column per variable or per
category level; Spark builds them with aggregations over all rows and the
driver decomposes the small result. Scores go back to rows as column
expressions with the loadings as literals.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correlation_of(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Pearson correlation matrix of ``cols`` (rows with nulls should be removed first)."""
    aggs = [F.corr(a, b).alias(f"{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j]
    row = df.agg(*aggs).first() if aggs else None
    p = len(cols)
    out = np.eye(p)
    for i in range(p):
        for j in range(i + 1, p):
            v = row[f"{i}_{j}"]
            out[i, j] = out[j, i] = np.nan if v is None else v
    return out


def signed_eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors, each with its largest |loading| positive."""
    vals, vecs = np.linalg.eigh((matrix + matrix.T) / 2.0)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        big = np.argmax(np.abs(vecs[:, j]))
        if vecs[big, j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs


def pca_scores(df: DataFrame, cols: Sequence[str], vecs: np.ndarray, k: int, prefix: str = "pc") -> list:
    """Column expressions ``x . v_j`` for the first k components."""
    return [
        sum(F.col(c) * F.lit(float(vecs[i, j])) for i, c in enumerate(cols)).alias(f"{prefix}{j + 1}") for j in range(k)
    ]


def explained_variance_rows(vals: np.ndarray) -> list[tuple]:
    """(component, eigenvalue, share, cumulative share, Kaiser rule) per component."""
    total = float(np.sum(vals))
    rows, cum = [], 0.0
    for j, v in enumerate(vals):
        cum += v
        rows.append((j + 1, float(v), float(v / total), float(cum / total), bool(v > 1)))
    return rows


def correspondence(cells: DataFrame, row: str, col: str, count: str = "n") -> list[tuple]:
    """Simple correspondence analysis of a two-way table given as cells.

    Returns rows ``(kind, level, dimension, coordinate, contribution, inertia, share)``.
    The table has one cell per pair of levels; it is collected as a matrix.
    """
    data = cells.select(row, col, count).collect()
    rlev = sorted({r[0] for r in data})
    clev = sorted({r[1] for r in data})
    n = np.zeros((len(rlev), len(clev)))
    ri, ci = {v: i for i, v in enumerate(rlev)}, {v: i for i, v in enumerate(clev)}
    for a, b, v in data:
        n[ri[a], ci[b]] = v
    total = n.sum()
    if total == 0 or min(n.shape) < 2:
        return []
    p = n / total
    r, c = p.sum(axis=1), p.sum(axis=0)
    keep_r, keep_c = r > 0, c > 0
    p, r, c = p[keep_r][:, keep_c], r[keep_r], c[keep_c]
    rlev = [v for v, k in zip(rlev, keep_r) if k]
    clev = [v for v, k in zip(clev, keep_c) if k]
    s = (p - np.outer(r, c)) / np.sqrt(np.outer(r, c))
    u, sv, vt = np.linalg.svd(s, full_matrices=False)
    dims = min(len(rlev), len(clev)) - 1
    inertia_total = float(np.sum(sv[:dims] ** 2))
    out = []
    for d in range(dims):
        ud, vd = u[:, d], vt[d, :]
        rc = ud / np.sqrt(r) * sv[d]
        cc = vd / np.sqrt(c) * sv[d]
        big = np.argmax(np.abs(cc))
        if cc[big] < 0:
            rc, cc = -rc, -cc
        inertia = float(sv[d] ** 2)
        share = inertia / inertia_total if inertia_total > 0 else None
        for lv, m, x in zip(rlev, r, rc):
            out.append(("row", str(lv), d + 1, float(x), float(m * x * x / inertia) if inertia > 0 else None, inertia, share))
        for lv, m, x in zip(clev, c, cc):
            out.append(("column", str(lv), d + 1, float(x), float(m * x * x / inertia) if inertia > 0 else None, inertia, share))
    return out


def burt_cells(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The Burt table of categorical columns as cells ``(a, b, n)``.

    Each complete row emits the pairs of its own categories (Q x Q for Q
    columns, a constant per row), counted by a grouped aggregation.
    """
    complete = df.dropna(subset=list(cols))
    tokens = F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in cols])
    pairs = complete.select(tokens.alias("t")).select(F.explode("t").alias("a"), F.col("t")).select("a", F.explode("t").alias("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def multiple_correspondence(df: DataFrame, cols: Sequence[str]) -> list[tuple]:
    """Category coordinates of a multiple correspondence analysis, as the
    correspondence analysis of the Burt table (rows ``(category, dimension,
    coordinate, contribution, inertia, share)``)."""
    rows = correspondence(burt_cells(df, cols), "a", "b")
    # Only J - Q dimensions carry inertia; the rest are numerical zeros.
    top = max((r[5] for r in rows), default=0.0)
    return [
        (level, dim, coord, contrib, inertia, share)
        for kind, level, dim, coord, contrib, inertia, share in rows
        if kind == "row" and inertia > 1e-10 * top
    ]


def category_scores(df: DataFrame, key: str, cols: Sequence[str], categories: list[tuple], k: int = 2) -> DataFrame:
    """Coordinates of every complete row on the first ``k`` axes of a multiple correspondence analysis.

    ``categories`` are the rows of ``multiple_correspondence``. A row lies at the
    mean of its categories' standard coordinates; ``cos2`` is the share of its
    squared distance to the centre that the ``k`` axes show.
    """
    dims = max((c[1] for c in categories), default=0)
    table: dict[str, list] = {}
    for level, dim, coordinate, _, inertia, _ in categories:
        # The table of all pairs has the squares of the rows' own inertias.
        table.setdefault(level, [0.0] * dims)[dim - 1] = coordinate / inertia**0.5
    lookup = df.sparkSession.createDataFrame(list(table.items()), "_level string, _at array<double>")
    tokens = F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in cols])
    placed = df.dropna(subset=list(cols)).select(key, F.explode(tokens).alias("_level")).join(F.broadcast(lookup), "_level")
    means = placed.groupBy(key).agg(*[F.avg(F.col("_at")[j]).alias(f"_{j}") for j in range(dims)])
    square = sum((F.col(f"_{j}") ** 2 for j in range(dims)), F.lit(0.0))
    shown = sum((F.col(f"_{j}") ** 2 for j in range(min(k, dims))), F.lit(0.0))
    axes = [(F.col(f"_{j}") if j < dims else F.lit(0.0)).alias(f"dim{j + 1}") for j in range(k)]
    return means.select(key, *axes, F.try_divide(shown, square).alias("cos2"))
