"""The smallest ellipsoid that holds half the rows, and the spread of the rows near it.

Ellipsoids through small random subsets of the rows are the candidates. All
are judged on all rows at once: each task counts, per candidate, how many rows
lie within steps of squared distance, and the summed counts say how far the
ellipsoid must grow to hold half. The best ones are then refitted to the rows
they hold until they stop shrinking.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baldosa.operators.order_stats import value_positions
from baldosa.operators.space import drawn_rows

CANDIDATES = 3000
REFINED = 12
STEPS = 8  # per doubling of the squared distance
LOWEST, DOUBLINGS = -60, 160
AT_ONCE = 1 << 22
SHRINKS = 1e-3  # refitting goes on while the volume falls by a thousandth


class Ellipsoids:
    """Centres with the matrices that turn a row's offset into one whose square is the squared distance."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray):
        scale = np.sqrt(np.einsum("kii->ki", spread))
        with np.errstate(divide="ignore", invalid="ignore"):
            shape = spread / scale[:, :, None] / scale[:, None, :]
        firm = np.isfinite(shape).all(axis=(1, 2))
        firm[firm] = np.linalg.eigvalsh(shape[firm])[:, 0] > 1e-10
        self.centre, self.spread = centre[firm], spread[firm]
        self.turn = np.linalg.inv(np.linalg.cholesky(self.spread)) if firm.any() else self.spread
        self.log_volume = np.log(np.einsum("kii->ki", np.linalg.cholesky(self.spread))).sum(axis=1) if firm.any() else np.zeros(0)

    def __len__(self) -> int:
        return len(self.centre)

    def squares(self, x: np.ndarray) -> np.ndarray:
        """Squared distance of every row to every centre."""
        turned = (x - self.centre.mean(axis=0)) @ self.turn.reshape(-1, x.shape[1]).T
        turned -= np.einsum("kij,kj->ki", self.turn, self.centre - self.centre.mean(axis=0)).ravel()
        turned = turned.reshape(len(x), len(self), -1)
        return np.einsum("nki,nki->nk", turned, turned)


def _blocks(batches: Iterator[pa.RecordBatch], ellipsoids: Ellipsoids) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        if batch.num_rows and len(ellipsoids):
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            step = max(1, AT_ONCE // (len(ellipsoids) * x.shape[1]))
            for a in range(0, len(x), step):
                yield x[a : a + step], ellipsoids.squares(x[a : a + step])


def _reach(rows: DataFrame, ellipsoids: Ellipsoids, held: int) -> np.ndarray:
    """The squared distance at which each ellipsoid holds ``held`` rows, to within an eighth of a doubling."""
    cells = STEPS * DOUBLINGS

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(ellipsoids) * cells, np.int64)
        for _, squares in _blocks(batches, ellipsoids):
            with np.errstate(divide="ignore"):
                step = np.clip((np.log2(squares) - LOWEST) * STEPS, 0, cells - 1).astype(np.int64)
            counts += np.bincount((step + np.arange(len(ellipsoids)) * cells).ravel(), minlength=len(counts))
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(full // cells), pa.array(full % cells), pa.array(counts[full])], ["k", "step", "n"])

    sums = rows.mapInArrow(counted, "k long, step long, n long").groupBy("k", "step").agg(F.sum("n").alias("n"))
    # At most a few hundred steps for each candidate, whatever the number of rows.
    so_far = sums.withColumn("so_far", F.sum("n").over(Window.partitionBy("k").orderBy("step")))
    far = dict(so_far.where(F.col("so_far") >= held).groupBy("k").agg(F.min("step")).collect())
    return 2.0 ** (LOWEST + (np.array([far.get(k, np.nan) for k in range(len(ellipsoids))], float) + 1) / STEPS)


def _moments(rows: DataFrame, ellipsoids: Ellipsoids, reach: np.ndarray) -> Ellipsoids:
    """Mean and covariance of the rows within each ellipsoid's reach."""
    width = ellipsoids.centre.shape[1]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(ellipsoids), 1 + width + width * width))
        for x, squares in _blocks(batches, ellipsoids):
            for k in range(len(ellipsoids)):
                near = x[squares[:, k] <= reach[k]] - ellipsoids.centre[k]
                total[k] += np.concatenate([[len(near)], near.sum(axis=0), (near.T @ near).ravel()])
        numbers = [pa.array(np.arange(len(ellipsoids))), *(pa.array(c) for c in total.T)]
        yield pa.RecordBatch.from_arrays(numbers, ["k", *names])

    names = [f"s{i}" for i in range(1 + width + width * width)]
    sums = rows.mapInArrow(summed, "k long, " + ", ".join(f"{n} double" for n in names)).groupBy("k").agg(*[F.sum(n) for n in names])
    found = np.array(sorted(sums.collect()), float)[:, 1:]
    n, mean = found[:, 0], found[:, 1 : 1 + width] / found[:, :1]
    square = found[:, 1 + width :].reshape(-1, width, width)
    spread = (square - n[:, None, None] * mean[:, :, None] * mean[:, None, :]) / np.maximum(n - 1, 1)[:, None, None]
    return Ellipsoids(ellipsoids.centre + mean, spread)


def distance_column(cols: Sequence[str], centre: np.ndarray, turn: np.ndarray):
    """The squared distance of a row to a centre, as a column expression."""
    offsets = [F.col(c) - F.lit(float(m)) for c, m in zip(cols, centre)]
    return sum(sum(o * F.lit(float(t)) for o, t in zip(offsets, row) if t) ** 2 for row in turn)


def smallest_ellipsoid(rows: DataFrame, cols: Sequence[str], cut: float, seed: int = 42) -> tuple[np.ndarray, np.ndarray, float] | None:
    """Centre, turn matrix and reach of the smallest ellipsoid found that holds ``(n + p + 1) // 2`` of the rows.

    The reach is the exact squared distance of the farthest row held. Of the
    refitted candidates the one is taken whose inliers (rows within ``cut``
    times the reach) have the tightest ellipsoid themselves. None when the
    rows leave no ellipsoid with a volume.
    """
    cols = list(cols)
    plain = rows.select(*[F.col(c).cast("double").alias(c) for c in cols])
    total, width = plain.count(), len(cols)
    held = (total + width + 1) // 2
    sample = np.array(drawn_rows(plain, cols, CANDIDATES * (width + 1), total, seed), float).reshape(-1, width)
    if len(sample) <= width:
        return None
    random = np.random.default_rng(seed)
    chosen = sample[random.random((CANDIDATES, len(sample))).argpartition(width, axis=1)[:, : width + 1]] if len(sample) < 5000 else (
        sample[random.integers(0, len(sample), (CANDIDATES, width + 1))]
    )
    centre = chosen.mean(axis=1)
    apart = chosen - centre[:, None]
    found = Ellipsoids(centre, np.einsum("kni,knj->kij", apart, apart) / width)
    if not len(found):
        return None
    reach = _reach(plain, found, held)
    volume = found.log_volume + np.log(reach) * width / 2
    best = np.argsort(volume, kind="stable")[:REFINED]
    found, reach, volume = Ellipsoids(found.centre[best], found.spread[best]), reach[best], volume[best]
    while True:
        closer = _moments(plain, found, reach)
        if len(closer) < len(found):
            return None  # half of the rows lie in a plane
        new_reach = _reach(plain, closer, held)
        shrunk = closer.log_volume + np.log(new_reach) * width / 2
        better = shrunk < volume - SHRINKS
        if not better.any():
            break
        pick = np.where(better[:, None], closer.centre, found.centre), np.where(better[:, None, None], closer.spread, found.spread)
        found, reach, volume = Ellipsoids(*pick), np.where(better, new_reach, reach), np.where(better, shrunk, volume)
    inliers = _moments(plain, found, reach * cut)
    if len(inliers) < len(found):
        return None
    final = inliers.log_volume + np.log(_reach(plain, inliers, held)) * width / 2
    k = int(final.argmin())
    squares = plain.select(distance_column(cols, found.centre[k], found.turn[k]).alias("square"))
    positions = value_positions(squares, "square")
    reach = positions.where((F.col("below") < held) & (F.col("below") + F.col("n_value") >= held)).first()["square"]
    return found.centre[k], found.turn[k], float(reach)
