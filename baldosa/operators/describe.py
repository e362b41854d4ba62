"""Descriptive aggregations: profiles, grouped summaries, frequency tables,
contingency tables, correlations, histograms and box-plot numbers.

All of them reduce rows with partial (map-side) aggregation; exact quantiles
come from :mod:`baldosa.operators.order_stats`, which splits large groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baldosa.functions.columns import equal_width_bin
from baldosa.operators.order_stats import (
    exact_median,
    exact_quantiles,
    expand_counts,
    join_null_safe,
    value_positions,
)


def unpivot_values(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), name: str = "variable", value: str = "value") -> DataFrame:
    """Long table ``(by..., variable, value)`` with every value as double; nulls kept."""
    src = df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols])
    return src.unpivot(list(by), list(cols), name, value)


def count_where(df: DataFrame, by: Sequence[str] = (), **measures) -> DataFrame:
    """Named counts per group: each measure is a Column aggregate such as
    ``F.count('*')``, ``F.count_if(cond)`` or ``F.count_distinct(c)``."""
    grouped = df.groupBy(*by) if by else df
    return grouped.agg(*[m.alias(k) for k, m in measures.items()])


def profile(df: DataFrame, cols: Sequence[str], mad_constant: float = 1.4826) -> DataFrame:
    """Fifteen statistics per column over its non-null values.

    n, min, max, mean, median, mode (most frequent, smallest on ties),
    variance and sd (n - 1), cv = sd / mean, q1, q3, iqr, mad =
    1.4826 * median |x - median|, skewness m3 / m2^1.5 and kurtosis m4 / m2^2
    (population moments, not excess). Undefined statistics are null.
    """
    long = unpivot_values(df, cols).where(F.col("value").isNotNull())
    moments = long.groupBy("variable").agg(
        F.count("value").alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.var_samp("value").alias("variance"),
        F.stddev_samp("value").alias("sd"),
        F.var_pop("value").alias("_m2"),
        F.skewness("value").alias("_skew"),
        F.kurtosis("value").alias("_kurt"),
    )
    pos = value_positions(long, "value", ["variable"])
    quart = exact_quantiles(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["variable"], positions=pos).drop("n")
    mode = pos.groupBy("variable").agg(
        F.min_by("value", F.struct((-F.col("n_value")).alias("c"), F.col("value").alias("v"))).alias("mode")
    )
    dev = long.join(quart.select("variable", F.col("median").alias("_med")), "variable").select(
        "variable", F.abs(F.col("value") - F.col("_med")).alias("dev")
    )
    mad = exact_median(dev, "dev", ["variable"], name="_mad").select("variable", (F.col("_mad") * mad_constant).alias("mad"))
    out = moments.join(quart, "variable", "left").join(mode, "variable", "left").join(mad, "variable", "left")
    spread = F.col("_m2") > 0
    full = out.select(
        "variable",
        F.col("n").cast("long").alias("n"),
        "min",
        "max",
        "mean",
        "median",
        "mode",
        "variance",
        "sd",
        F.when(F.col("mean") != 0, F.col("sd") / F.col("mean")).alias("cv"),
        "q1",
        "q3",
        (F.col("q3") - F.col("q1")).alias("iqr"),
        "mad",
        F.when(spread, F.col("_skew")).alias("skewness"),
        F.when(spread, F.col("_kurt") + 3.0).alias("kurtosis"),
    )
    # Keep one row per requested column even when all its values are null.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "variable string")
    return names.join(full, "variable", "left").fillna({"n": 0})


def grouped_summary(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Count, min, max, mean, variance and sd (n - 1) per group and variable."""
    long = unpivot_values(df, cols, by)
    return long.groupBy(*by, "variable").agg(
        F.count("value").cast("long").alias("n"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.var_samp("value").alias("variance"),
        F.stddev_samp("value").alias("sd"),
    )


def flag_frequencies(df: DataFrame, cols: Sequence[str], name: str = "word") -> DataFrame:
    """Count of ones and percentage of non-null rows per 0/1 flag; nulls are ignored."""
    aggs = []
    for c in cols:
        aggs += [F.count_if(F.col(c) == 1).alias(f"{c}__ones"), F.count(c).alias(f"{c}__known")]
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias(name), F.col(f"{c}__ones").alias("ones"), F.col(f"{c}__known").alias("known"))
        for c in cols
    ]
    long = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return long.select(
        name,
        F.col("ones").cast("long").alias("ones"),
        F.when(F.col("known") > 0, 100.0 * F.col("ones") / F.col("known")).alias("share"),
    )


def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """Count, percentage and rank per non-null level; rank 1 is the most frequent, ties by level text."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    # One row per level: the ordering window runs over the (small) level table.
    w_all = Window.partitionBy()
    return counts.select(
        column,
        F.col("n").cast("long").alias("n"),
        (100.0 * F.col("n") / F.sum("n").over(w_all)).alias("share"),
        F.row_number().over(Window.orderBy(F.desc("n"), F.col(column))).cast("int").alias("rank"),
    )


def top_k_with_other(df: DataFrame, column: str, k: int, other_label: str = "Otros") -> DataFrame:
    """The k most frequent levels with their shares, plus one remainder row."""
    freq = frequency_table(df, column)
    top = freq.where(F.col("rank") <= k).select(column, "n", "share")
    rest = freq.agg(
        F.lit(other_label).alias(column),
        F.coalesce(F.sum(F.when(F.col("rank") > k, F.col("n"))), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum(F.when(F.col("rank") > k, F.col("share"))), F.lit(0.0)).alias("share"),
    )
    return top.unionByName(rest)


def top_categories(df: DataFrame, column: str, n: int, count_name: str = "rows") -> DataFrame:
    """The ``n`` most frequent non-null levels, ties by level text; rank 1..n.

    Level counts are a partial aggregation; the cut is a distributed top-n
    (``orderBy`` + ``limit``), so only n rows are ever ranked together.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).cast("long").alias(count_name))
    top = counts.orderBy(F.desc(count_name), F.col(column)).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc(count_name), F.col(column))).cast("int"))


def contingency(df: DataFrame, a: str, b: str) -> DataFrame:
    """Two-way counts over the levels present, zero cells included, with margins and shares.

    The cell grid is the product of the two level lists, whose size depends on
    the number of categories, not on the row count.
    """
    base = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    counts = base.groupBy(a, b).agg(F.count(F.lit(1)).alias("n"))
    rows = counts.groupBy(a).agg(F.sum("n").alias("row_total"))
    cols_ = counts.groupBy(b).agg(F.sum("n").alias("col_total"))
    grid = rows.crossJoin(F.broadcast(cols_))
    cells = grid.join(counts, [a, b], "left").fillna({"n": 0})
    total = F.sum("n").over(Window.partitionBy())
    return cells.select(
        a,
        b,
        F.col("n").cast("long").alias("n"),
        F.col("row_total").cast("long").alias("row_total"),
        F.col("col_total").cast("long").alias("col_total"),
        total.cast("long").alias("total"),
        (F.col("n") / total).alias("cell_share"),
        (F.col("n") / F.col("row_total")).alias("row_share"),
        (F.col("n") / F.col("col_total")).alias("col_share"),
    )


def expand_contingency(cells: DataFrame, keys: Sequence[str], count_col: str = "n", index_col: str = "copy") -> DataFrame:
    """One row per counted case: ``(keys..., copy)`` with copy = 1..n."""
    out = expand_counts(cells.select(*keys, count_col), count_col, index_col)
    return out.select(*keys, F.col(index_col).cast("int").alias(index_col))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlations on complete cases, one row per ordered pair."""
    complete = df.dropna(subset=list(cols))
    aggs = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            aggs.append(F.corr(F.col(x).cast("double"), F.col(y).cast("double")).alias(f"{x}__{y}"))
    wide = complete.agg(*aggs)
    rows = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            a_, b_ = (x, y) if i <= j else (y, x)
            rows.append(F.struct(F.lit(x).alias("variable"), F.lit(y).alias("other"), F.col(f"{a_}__{b_}").alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("c")).select("c.*")


def histogram(df: DataFrame, column: str, bins: int | None = None) -> DataFrame:
    """Right-closed equal-width bin counts, Sturges' bin count by default; empty bins included.

    The range and count are one global aggregate brought back as literals;
    the bin counts are a partial aggregation over the rows.
    """
    vals = df.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("x"))
    lo, hi, cnt = global_row(vals, F.min("x"), F.max("x"), F.count("x"))
    spark = df.sparkSession
    if not cnt:
        return spark.createDataFrame([], "bin int, lower double, upper double, n bigint")
    k = int(bins) if bins is not None else sturges_bins(cnt)
    binned = equal_width_bin("x", F.lit(lo), F.lit(hi), k)
    counts = vals.groupBy(binned.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    width = (hi - lo) / k
    grid = spark.range(1, k + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
        F.when(F.col("bin") == k, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def global_row(df: DataFrame, *aggs):
    """Values of a few global aggregates (one small row) for use as literals."""
    return tuple(df.agg(*aggs).first())


def bin_equal_width(df: DataFrame, column: str, k: int, out: str = "bin") -> DataFrame:
    """k right-closed equal-width bins over the non-null range; the minimum falls in bin 1."""
    lo, hi = global_row(df, F.min(column).cast("double"), F.max(column).cast("double"))
    if lo is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    return df.withColumn(out, equal_width_bin(column, F.lit(lo), F.lit(hi), k))


def box_stats(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group (null groups included)."""
    vals = df.where(F.col(column).isNotNull())
    q = exact_quantiles(vals, column, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by)
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1"))
    if by:
        joined = join_null_safe(vals.select(*by, column), q, list(by), "inner")
    else:
        joined = vals.select(column).join(F.broadcast(q), how="inner")
    x = F.col(column)
    low_fence = F.col("q1") - 1.5 * F.col("_iqr")
    high_fence = F.col("q3") + 1.5 * F.col("_iqr")
    grouped = joined.groupBy(*by, "n", "q1", "median", "q3")
    return grouped.agg(
        F.min(F.when(x >= low_fence, x)).alias("lower_whisker"),
        F.max(F.when(x <= high_fence, x)).alias("upper_whisker"),
        F.count_if((x < low_fence) | (x > high_fence)).cast("long").alias("outliers"),
    ).select(*by, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def density_grid(df: DataFrame, x: str, y: str, x_range: tuple, y_range: tuple, bins: int = 25, names=("x_bin", "y_bin")) -> DataFrame:
    """Cell counts of points inside a box on a ``bins`` by ``bins`` grid.

    Bins are 0-based and left-closed; the upper edge belongs to the last bin.
    """
    (x0, x1), (y0, y1) = x_range, y_range
    inside = df.where(F.col(x).between(x0, x1) & F.col(y).between(y0, y1))

    def cell(c, lo, hi):
        raw = F.floor((F.col(c) - F.lit(lo)) / F.lit((hi - lo) / bins)).cast("int")
        return F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))

    return inside.groupBy(cell(x, x0, x1).alias(names[0]), cell(y, y0, y1).alias(names[1])).agg(
        F.count(F.lit(1)).cast("long").alias("n")
    )


def sturges_bins(n: int) -> int:
    """Sturges' bin count ceil(log2 n + 1)."""
    return int(math.ceil(math.log2(n) + 1)) if n > 0 else 0
