"""Cleaning and imputation operators.

Each function takes a DataFrame and returns a DataFrame, so steps chain with
``df.transform``. Statistics used for filling (medians, means, ratios) are
computed by Spark aggregations and joined back; nothing passes through the
driver except single numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baldosa.functions.columns import col, null_if_in, parse_number, recode
from baldosa.operators.order_stats import exact_median, exact_medians, exact_quantiles, join_null_safe
from baldosa.session import materialize


def dedupe_rows(df: DataFrame, key: str = "id", copies_col: str | None = None) -> DataFrame:
    """Collapse rows equal in every column except ``key``; keep the lowest key.

    Grouping treats nulls in the same column as equal. The aggregation is
    partial (map-side), so a content repeated very many times costs one
    row per partition before the shuffle.
    """
    content = [c for c in df.columns if c != key]
    aggs = [F.min(key).alias(key)]
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    out = df.groupBy(*content).agg(*aggs)
    return out.select(key, *content, *([copies_col] if copies_col else []))


def repeated_content_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Keys of rows whose content (all columns but ``key``) also occurs with a smaller key."""
    content = [c for c in df.columns if c != key]
    first = df.groupBy(*content).agg(F.min(key).alias("_first"))
    joined = join_null_safe(df, first, content, "inner")
    return joined.where(F.col(key) != F.col("_first")).select(key)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """The first row of each key in ``order_by`` order.

    Uses ``min_by`` over a struct, a bounded partial aggregation, rather than a
    window that would sort each key's rows in one task.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    order = F.struct(*[F.col(c) for c in order_by])
    firsts = df.groupBy(*keys).agg(F.min_by(packed, order).alias("_first"))
    return firsts.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others])


def swap_columns(df: DataFrame, a: str, b: str) -> DataFrame:
    """Exchange two mislabelled columns."""
    return df.withColumns({a: F.col(b), b: F.col(a)})


def enforce_order(df: DataFrame, low: str, high: str) -> DataFrame:
    """Exchange ``low`` and ``high`` where both are known and low > high."""
    flip = F.coalesce(F.col(low) > F.col(high), F.lit(False))
    return df.withColumns(
        {low: F.when(flip, F.col(high)).otherwise(F.col(low)), high: F.when(flip, F.col(low)).otherwise(F.col(high))}
    )


def patch_cells(df: DataFrame, key: str, patches: Iterable[tuple]) -> DataFrame:
    """Overwrite single cells named by ``(key value, column, new value)``.

    Later patches of the same cell win. The patch list is a parameter and
    small; it becomes a map literal per column.
    """
    by_column: dict[str, dict] = {}
    for k, column, value in patches:
        by_column.setdefault(column, {})[k] = value
    out = df
    for column, cells in by_column.items():
        dtype = dict(df.dtypes)[column]
        pairs = []
        for k, v in cells.items():
            pairs += [F.lit(k), F.lit(v).cast(dtype)]
        table = F.create_map(*pairs)
        hit = F.map_contains_key(table, F.col(key))
        out = out.withColumn(column, F.when(F.coalesce(hit, F.lit(False)), F.element_at(table, F.col(key))).otherwise(F.col(column)))
    return out


def copy_from_donor(
    df: DataFrame,
    key: str,
    cols: Sequence[str],
    donor_suffix: str = "-2",
    order_by: Sequence[str] = ("_file", "_row"),
) -> DataFrame:
    """Entries whose ``key + donor_suffix`` entry exists take ``cols`` from the first such donor.

    Donor values are copied even when null; entries without a donor and the
    donors themselves pass unchanged.
    """
    donors = df.where(F.col(key).endswith(donor_suffix)).select(
        F.expr(f"substring({key}, 1, length({key}) - {len(donor_suffix)})").alias("_target"),
        *cols,
        *order_by,
    )
    first = first_per_key(donors, ["_target"], list(order_by)).select(
        "_target", *[F.col(c).alias(f"_d_{c}") for c in cols]
    )
    joined = df.join(first, F.col(key) == F.col("_target"), "left")
    has = F.col("_target").isNotNull()
    return joined.withColumns({c: F.when(has, F.col(f"_d_{c}")).otherwise(F.col(c)) for c in cols}).drop(
        "_target", *[f"_d_{c}" for c in cols]
    )


def null_sentinels(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Placeholder values become null."""
    return df.withColumn(column, null_if_in(column, values))


def coerce_numeric(df: DataFrame, column: str, out: str | None = None, strict: bool = False) -> DataFrame:
    """Text to double; text that is not a decimal number becomes null (or fails if strict)."""
    parsed = parse_number(column)
    if strict:
        parsed = F.when(F.col(column).isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("not a number: "), F.col(column)))
        )
    return df.withColumn(out or column, parsed)


def recode_column(df: DataFrame, column: str, mapping: Mapping[str, str], out: str | None = None) -> DataFrame:
    """Canonicalise categories with one exact mapping; unmapped values pass through."""
    return df.withColumn(out or column, recode(column, mapping))


def impute_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls with literals."""
    return df.fillna(dict(values))


def _attach_stats(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    if by:
        return join_null_safe(df, stats, list(by), "left")
    # A one-row statistics table: broadcast it to every partition.
    return df.join(F.broadcast(stats), how="left")


def impute_statistic(df: DataFrame, cols: Sequence[str], stat: str = "mean", by: Sequence[str] = ()) -> DataFrame:
    """Fill nulls with the column mean or exact median, over the whole input or per group."""
    out = df
    for c in cols:
        if stat == "mean":
            stats = (df.groupBy(*by) if by else df).agg(F.avg(c).alias(f"_fill_{c}"))
        elif stat == "median":
            stats = exact_median(df, c, by, name=f"_fill_{c}").drop("n")
        else:
            raise ValueError(f"unknown statistic {stat}")
        out = _attach_stats(out, stats, by).withColumn(c, F.coalesce(F.col(c), F.col(f"_fill_{c}"))).drop(f"_fill_{c}")
    return out


def impute_by_group(df: DataFrame, cols: Sequence[str], by: str) -> DataFrame:
    """Fill with the group median, then with the median of the column as filled so far.

    Rows with a null group key form no group and fall to the second step.
    All columns share one ordering pass per step.
    """
    keyed = df.where(F.col(by).isNotNull())
    group_med = exact_medians(keyed, cols, [by], suffix="_gm")
    out = df.join(group_med, on=by, how="left")
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"{c}_gm")) for c in cols}).drop(*[f"{c}_gm" for c in cols])
    out = materialize(out)
    overall = exact_medians(out, cols, suffix="_om")
    out = _attach_stats(out, overall, ())
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"{c}_om")) for c in cols}).drop(*[f"{c}_om" for c in cols])


def impute_from_peer(df: DataFrame, a: str, b: str) -> DataFrame:
    """Each column fills the other from the input values."""
    return df.withColumns({a: F.coalesce(F.col(a), F.col(b)), b: F.coalesce(F.col(b), F.col(a))})


def impute_by_ratio(df: DataFrame, target: str, base: str) -> DataFrame:
    """Null ``target`` with known ``base`` becomes ``base`` times the median target/base ratio.

    The median is taken over rows where both are known and non-zero.
    """
    usable = df.where(
        F.col(target).isNotNull() & F.col(base).isNotNull() & (F.col(target) != 0) & (F.col(base) != 0)
    ).select((F.col(target) / F.col(base)).alias("_ratio"))
    ratio = exact_median(usable, "_ratio").first()["median"]
    return df.withColumn(target, F.coalesce(F.col(target), F.col(base) * F.lit(ratio).cast("double")))


def impute_room_counts(df: DataFrame, rooms: str = "rooms", bedrooms: str = "bedrooms", bathrooms: str = "bathrooms") -> DataFrame:
    """Ordered fills of rooms, bedrooms and bathrooms; each rule sees earlier results.

    1. null bathrooms -> 1
    2. null bedrooms -> rooms - 1 when rooms > 1
    3. null rooms -> bedrooms + 1 when bedrooms is known
    4. rooms still null and bathrooms = 1 -> rooms 1, and bedrooms 1 if null
    5. rooms still null and bathrooms > 1 -> bathrooms + 1
    6. null bedrooms -> 1 when rooms = 1 and bathrooms = 1; rooms - 1 when both exceed 1
    """
    r, b, t = F.col(rooms), F.col(bedrooms), F.col(bathrooms)
    out = df.withColumn(bathrooms, F.coalesce(t, F.lit(1)))
    out = out.withColumn(bedrooms, F.when(b.isNull() & (r > 1), r - 1).otherwise(b))
    out = out.withColumn(rooms, F.when(r.isNull() & b.isNotNull(), b + 1).otherwise(r))
    rule4 = r.isNull() & (t == 1)
    out = out.withColumns({bedrooms: F.when(rule4 & b.isNull(), F.lit(1)).otherwise(b), rooms: F.when(rule4, F.lit(1)).otherwise(r)})
    out = out.withColumn(rooms, F.when(r.isNull() & (t > 1), t + 1).otherwise(r))
    out = out.withColumn(
        bedrooms,
        F.when(b.isNull() & (r == 1) & (t == 1), F.lit(1)).when(b.isNull() & (r > 1) & (t > 1), r - 1).otherwise(b),
    )
    return out.withColumns({rooms: F.col(rooms).cast("int"), bedrooms: F.col(bedrooms).cast("int"), bathrooms: F.col(bathrooms).cast("int")})


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Complete cases on ``cols``; NaN counts as missing."""
    cond = F.lit(True)
    for c in cols:
        x = F.col(c)
        missing = x.isNull()
        if dict(df.dtypes)[c] in ("double", "float"):
            missing = missing | F.isnan(x)
        cond = cond & ~missing
    return df.where(cond)


def filter_range(df: DataFrame, column: str, lo=None, hi=None, closed: str = "both") -> DataFrame:
    """Rows with ``lo <= column <= hi`` (bounds optional); nulls are dropped."""
    x = F.col(column)
    cond = x.isNotNull()
    if lo is not None:
        cond = cond & ((x >= lo) if closed in ("both", "left") else (x > lo))
    if hi is not None:
        cond = cond & ((x <= hi) if closed in ("both", "right") else (x < hi))
    return df.where(cond)


def exclude_where(df: DataFrame, predicate) -> DataFrame:
    """Drop rows where ``predicate`` is true; rows where it is unknown stay."""
    return df.where(~F.coalesce(col(predicate), F.lit(False)))


def filter_segment(df: DataFrame, equals: Mapping[str, object] | None = None, within: Mapping[str, Sequence] | None = None) -> DataFrame:
    """AND of exact equalities and IN-lists; a null in a tested column drops the row.

    Plain comparisons (a null result drops the row in a filter) so that the
    predicates reach the Parquet scan.
    """
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, vs in (within or {}).items():
        cond = cond & F.col(c).isin(*vs)
    return df.where(cond)


def pick_rows(df: DataFrame, key: str, keys: DataFrame, keep: bool = False) -> DataFrame:
    """Rows whose key is (``keep=True``) or is not (``keep=False``) in the ``keys`` table."""
    ids = keys.select(F.col(keys.columns[0]).alias(key)).distinct()
    return df.join(ids, on=key, how="left_semi" if keep else "left_anti")


def profile_quantiles(df: DataFrame, column: str, probs: Mapping[str, float], by: Sequence[str] = ()) -> DataFrame:
    """Convenience re-export of exact quantiles for cleaning thresholds."""
    return exact_quantiles(df, column, probs, by)


def position_in_source(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], name: str = "_dup") -> DataFrame:
    """Number rows within equal ``partition_by`` values in source order (1 = first)."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))


NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "boolean")


def select_numeric(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Numeric and boolean columns (plus ``keep``), chosen from the schema."""
    cols = [c for c, t in df.dtypes if c in keep or t in NUMERIC_TYPES or t.startswith("decimal")]
    return df.select(*cols)


def one_hot(df: DataFrame, column: str, levels: Sequence, prefix: str | None = None, drop_first: bool = False) -> DataFrame:
    """0/1 indicator columns over the given sorted levels; a null or unlisted value gives all zeros.

    The level list is fitted once (for example on training rows) and applied
    to every frame, so train and test get the same columns.
    """
    prefix = prefix if prefix is not None else f"{column}_"
    kept = list(levels)[1:] if drop_first else list(levels)
    return df.withColumns({f"{prefix}{i}": F.coalesce(F.col(column) == F.lit(v), F.lit(False)).cast("double") for i, v in enumerate(kept)})
