"""Exact ranks and quantiles without sending a whole group through one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a window ordered over a whole group sorts it in one
task. Either breaks when one group (a popular neighbourhood, a bestseller)
holds a large share of the rows. The operators here avoid both:

1. rows are first counted per distinct ``(group, value)``, so ties collapse
   map-side;
2. each group's value range is cut into equal-width buckets, and buckets that
   still hold too many distinct values are cut again, until every bucket is
   small. Bucket ids come from a formula, so retries reproduce them;
3. bucket totals (a small table) give each bucket's offset inside its group,
   and a window inside each bucket gives the offset of each value.

The result holds, for every distinct value, the number of rows of its group
below it. Mid-ranks, exact quantiles and order statistics follow by joins and
ordinary aggregations.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baldosa.session import materialize

ALL = "_all"


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (null groups are real groups)."""
    renamed = right.select(
        *[F.col(k).alias(f"_rk_{i}") for i, k in enumerate(keys)],
        *[F.col(c) for c in right.columns if c not in keys],
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_rk_{i}")) for i, k in enumerate(keys)]
    if not cond:
        cond = F.lit(True)
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_rk_{i}" for i in range(len(keys))])


def _group_keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn(ALL, F.lit(0)), [ALL]


def value_positions(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    max_bucket: int = 100_000,
    fanout: int = 1024,
    sums: Mapping[str, Column] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """One row per distinct non-null ``(by, value)``.

    Columns: the ``by`` columns, ``value``, ``n_value`` (rows holding the
    value), ``below`` (rows of the group with a smaller value) and ``n``
    (non-null rows of the group). With ``weight``, each input row counts as
    that many rows (a table of value counts). Each named column expression in ``sums`` is
    also summed per value (``<name>``), below the value (``below_<name>``) and
    per group (``total_<name>``).

    When every group has at most ``max_bucket`` distinct values, a window per
    group orders them directly. Otherwise buckets have two levels: ``fanout`` equal-width buckets over the group's
    range, and, inside a bucket holding more than ``max_bucket`` distinct
    values, ``fanout`` equal-width buckets over that bucket's own range. The
    second level isolates outliers (a placeholder price far above the rest
    only widens the first level), so a group is sorted in up to a million
    independent pieces. The distinct counts are checkpointed and their widest
    group measured (two small jobs); the rest is lazy.
    """
    src, keys = _group_keys(df, by)
    x = F.col(value).cast("double")
    extra = dict(sums or {})
    counts = (
        src.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(
            (F.sum(weight).cast("long") if weight else F.count(F.lit(1))).alias("n_value"),
            *[F.sum(e).alias(k) for k, e in extra.items()],
        )
    )
    # The passes below read the distinct counts several times; store them once.
    counts = materialize(counts)
    widest = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_d")).agg(F.max("_d")).first()[0] or 0
    if widest <= max_bucket:
        # Every group is small enough to be ordered in one task.
        in_group = Window.partitionBy(*keys)
        before = in_group.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
        out = counts.select(
            *keys,
            value,
            "n_value",
            F.coalesce(F.sum("n_value").over(before), F.lit(0)).cast("long").alias("below"),
            F.sum("n_value").over(in_group).cast("long").alias("n"),
            *extra.keys(),
            *[F.coalesce(F.sum(k).over(before), F.lit(0)).alias(f"below_{k}") for k in extra],
            *[F.sum(k).over(in_group).alias(f"total_{k}") for k in extra],
        )
        return out.drop(ALL) if not by else out

    def cut(lo, hi):
        b = F.floor((x - lo) / (hi - lo) * fanout).cast("long")
        return F.when(hi > lo, F.least(F.greatest(b, F.lit(0)), F.lit(fanout - 1))).otherwise(F.lit(0).cast("long"))

    ranges = counts.groupBy(*keys).agg(F.min(x).alias("_lo0"), F.max(x).alias("_hi0"))
    lvl0 = join_null_safe(counts, ranges, keys, "inner")
    lvl0 = lvl0.withColumn("_b0", cut(F.col("_lo0"), F.col("_hi0"))).drop("_lo0", "_hi0")
    sub = lvl0.groupBy(*keys, "_b0").agg(F.min(x).alias("_lo1"), F.max(x).alias("_hi1"), F.count(F.lit(1)).alias("_d1"))
    lvl1 = join_null_safe(lvl0, sub, keys + ["_b0"], "inner")
    b1 = F.when(F.col("_d1") > max_bucket, cut(F.col("_lo1"), F.col("_hi1"))).otherwise(F.lit(0).cast("long"))
    cur = lvl1.withColumn("_path", F.col("_b0") * fanout + b1).drop("_b0", "_lo1", "_hi1", "_d1")

    measures = ["n_value", *extra.keys()]
    buckets = cur.groupBy(*keys, "_path").agg(*[F.sum(m).alias(f"_bc_{m}") for m in measures])
    in_group = Window.partitionBy(*keys)
    earlier = in_group.orderBy("_path").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *keys,
        "_path",
        *[F.coalesce(F.sum(f"_bc_{m}").over(earlier), F.lit(0)).alias(f"_off_{m}") for m in measures],
        *[F.sum(f"_bc_{m}").over(in_group).alias(f"_tot_{m}") for m in measures],
    )
    cur = join_null_safe(cur, buckets, keys + ["_path"], "inner")
    in_bucket = Window.partitionBy(*keys, "_path").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    out = cur.select(
        *keys,
        value,
        "n_value",
        (F.col("_off_n_value") + F.coalesce(F.sum("n_value").over(in_bucket), F.lit(0))).cast("long").alias("below"),
        F.col("_tot_n_value").cast("long").alias("n"),
        *extra.keys(),
        *[(F.col(f"_off_{k}") + F.coalesce(F.sum(k).over(in_bucket), F.lit(0))).alias(f"below_{k}") for k in extra],
        *[F.col(f"_tot_{k}").alias(f"total_{k}") for k in extra],
    )
    return out.drop(ALL) if not by else out


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
    positions: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Quantiles by linear interpolation between order statistics.

    For ``n`` values the quantile ``p`` sits at 1-based position
    ``h = (n - 1) p + 1``; the result is ``x[floor h] + (h - floor h) (x[ceil h] - x[floor h])``,
    the definition of R's type 7, numpy's default and Spark's ``percentile``.
    One row per group with ``n`` and one column per name in ``probs``.
    """
    pos = positions if positions is not None else value_positions(df, value, by, weight=weight)
    keys = list(by)
    n = F.col("n")
    aggs = [F.max("n").alias("n")]
    for name, p in probs.items():
        h = (n - 1) * F.lit(float(p)) + 1
        for tag, k in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            hit = (F.col("below") < k) & (k <= F.col("below") + F.col("n_value"))
            aggs.append(F.max(F.when(hit, F.col(value).cast("double"))).alias(f"_{name}_{tag}"))
    grouped = pos.groupBy(*keys).agg(*aggs) if keys else pos.agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col("n")]
    for name, p in probs.items():
        h = (n - 1) * F.lit(float(p)) + 1
        frac = h - F.floor(h)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        cols.append(F.when(lo == hi, lo).otherwise(lo + frac * (hi - lo)).alias(name))
    return grouped.select(*cols)


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "median") -> DataFrame:
    """Exact median per group (mean of the two middle values on an even count)."""
    return exact_quantiles(df, value, {name: 0.5}, by)


def exact_medians(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), suffix: str = "", weight: str | None = None) -> DataFrame:
    """Exact medians of several columns in one pass: one row per group, one column per input column.

    The columns are stacked into ``(variable, value)`` so a single ordering
    serves all of them.
    """
    ids = [*by, *([weight] if weight else [])]
    long = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(ids, list(cols), "_var", "_val")
    med = exact_quantiles(long, "_val", {"_m": 0.5}, [*by, "_var"], weight=weight)
    keys = list(by)
    wide = med.groupBy(*keys).pivot("_var", list(cols)).agg(F.first("_m"))
    return wide.select(*keys, *[F.col(c).alias(f"{c}{suffix}") for c in cols])


def mid_ranks(df: DataFrame, value: str, by: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Every row with a non-null value gets its mid-rank within its group.

    ``rank = rows below + (ties + 1) / 2``; ranks sum to ``n (n + 1) / 2``.
    """
    pos = value_positions(df, value, by)
    ranks = pos.select(
        *by, value, (F.col("below") + (F.col("n_value") + 1) / 2.0).alias(rank_col), "n_value"
    )
    return join_null_safe(df.where(F.col(value).isNotNull()), ranks, list(by) + [value], "inner")


def expand_counts(df: DataFrame, count_col: str, index_col: str, start: Column | None = None, chunk: int = 1 << 20) -> DataFrame:
    """Repeat each row ``count`` times with ``index`` = start + 1 .. start + count.

    Large counts are cut into chunks first and the chunks are spread over
    partitions, so one huge count does not land in a single task.
    """
    base = start if start is not None else F.lit(0)
    c = F.col(count_col)
    d = df.where(c > 0).withColumn("_base", base.cast("long"))
    chunks = d.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((c - 1) / chunk).cast("long"))))
    chunks = chunks.repartition(F.col("_k"), *[F.col(k) for k in df.columns if k != count_col][:1])
    lo = F.col("_k") * chunk + 1
    hi = F.least(c.cast("long"), (F.col("_k") + 1) * chunk)
    out = chunks.withColumn("_i", F.explode(F.sequence(lo.cast("long"), hi.cast("long"))))
    return out.withColumn(index_col, F.col("_i") + F.col("_base")).drop("_k", "_base", "_i")


def hash_positions(
    df: DataFrame,
    seed: int,
    key_cols: Sequence[str],
    by: Sequence[str] = (),
    rows_per_bucket: int = 100_000,
) -> DataFrame:
    """A reproducible random order: each row gets ``_pos`` (0-based) and ``_n`` per group.

    The order is by ``xxhash64(seed, keys)`` then by the keys, so it does not
    depend on partitioning. Hashes are uniform, so cutting the hash range
    into equal buckets balances the work; a bucket table (small) gives each
    bucket's offset and a window inside each bucket numbers its rows.
    """
    src, keys = _group_keys(df, by)
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key_cols])
    total = src.count()
    bits = max(0, min(30, math.ceil(math.log2(max(1, total) / rows_per_bucket)))) if total else 0
    bucket = F.shiftright(F.col("_h"), 64 - bits) if bits else F.lit(0).cast("long")
    hashed = src.withColumn("_h", h).withColumn("_b", bucket)
    sizes = hashed.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_bc"))
    in_group = Window.partitionBy(*keys)
    sizes = sizes.select(
        *keys,
        "_b",
        F.coalesce(F.sum("_bc").over(in_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_off"
        ),
        F.sum("_bc").over(in_group).alias("_n"),
    )
    placed = join_null_safe(hashed, sizes, keys + ["_b"], "inner")
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_h", *key_cols)
    out = placed.withColumn("_pos", (F.col("_off") + F.row_number().over(in_bucket) - 1).cast("long"))
    out = out.withColumn("_n", F.col("_n").cast("long")).drop("_h", "_b", "_off")
    return out.drop(ALL) if not by else out
