"""Exact ranks and quantiles against numpy, on both the direct and the bucketed path."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from baldosa.operators import order_stats as O


def _frame(spark, seed=1, n=400):
    rng = np.random.default_rng(seed)
    groups = rng.choice(["a", "b", "c", None], size=n, p=[0.6, 0.2, 0.15, 0.05])
    values = np.round(rng.exponential(10, size=n), 1)  # rounding makes ties
    values[rng.random(n) < 0.1] = np.nan  # some nulls
    values[:5] = 1e9  # a placeholder far above the rest
    pdf = pd.DataFrame({"g": groups, "x": values})
    pdf["x"] = pdf["x"].astype(object).where(pdf["x"].notna(), None)
    return spark.createDataFrame(pdf, "g string, x double"), pdf


def _numpy_quantile(vals, p):
    return float(np.quantile(np.array(vals, dtype=float), p)) if len(vals) else None


@pytest.mark.parametrize("max_bucket", [100_000, 3])
def test_quantiles_match_numpy(spark, max_bucket):
    df, pdf = _frame(spark)
    pos = O.value_positions(df, "x", ["g"], max_bucket=max_bucket, fanout=4)
    got = {r["g"]: r for r in O.exact_quantiles(df, "x", {"q1": 0.25, "m": 0.5, "q9": 0.9}, ["g"], positions=pos).collect()}
    for g, part in pdf.groupby(pdf["g"].fillna("__null__")):
        vals = [v for v in part["x"] if v is not None]
        key = None if g == "__null__" else g
        row = got[key]
        assert row["n"] == len(vals)
        for name, p in (("q1", 0.25), ("m", 0.5), ("q9", 0.9)):
            assert row[name] == pytest.approx(_numpy_quantile(vals, p), rel=1e-12)


@pytest.mark.parametrize("max_bucket", [100_000, 2])
def test_mid_ranks_match_pandas(spark, max_bucket):
    df, pdf = _frame(spark, seed=2)
    keyed = df.withColumn("k", F.monotonically_increasing_id())
    pos = O.value_positions(keyed, "x", max_bucket=max_bucket, fanout=4)
    ranks = pos.select("x", (F.col("below") + (F.col("n_value") + 1) / 2.0).alias("r")).collect()
    want = pdf["x"].dropna().astype(float).rank(method="average")
    by_value = dict(zip(pdf["x"].dropna().astype(float), want))
    assert len(ranks) == pdf["x"].dropna().nunique()
    for r in ranks:
        assert r["r"] == pytest.approx(by_value[r["x"]])


def test_weighted_positions_equal_expanded_rows(spark):
    counts = spark.createDataFrame([("a", 1.0, 3), ("a", 2.0, 1), ("a", 5.0, 2), ("b", 7.0, 4)], "g string, x double, w long")
    got = {r["g"]: r["m"] for r in O.exact_quantiles(counts, "x", {"m": 0.5}, ["g"], weight="w").collect()}
    assert got == {"a": pytest.approx(np.median([1, 1, 1, 2, 5, 5])), "b": 7.0}


def test_exact_medians_of_several_columns(spark):
    df = spark.createDataFrame([(1, 1.0, 10.0), (1, 3.0, None), (2, 2.0, 5.0), (2, 4.0, 7.0), (2, 9.0, 9.0)], "g int, a double, b double")
    got = {r["g"]: (r["a"], r["b"]) for r in O.exact_medians(df, ["a", "b"], ["g"]).collect()}
    assert got == {1: (2.0, 10.0), 2: (4.0, 7.0)}


def test_hash_positions_are_a_permutation_and_ignore_partitioning(spark):
    df = spark.range(1000).withColumn("g", (F.col("id") % 3).cast("int"))
    one = O.hash_positions(df.coalesce(1), 42, ["id"], ["g"], rows_per_bucket=50)
    many = O.hash_positions(df.repartition(7), 42, ["id"], ["g"], rows_per_bucket=50)
    a = {(r["id"], r["_pos"]) for r in one.collect()}
    b = {(r["id"], r["_pos"]) for r in many.collect()}
    assert a == b
    per_group = one.groupBy("g").agg(F.count("*").alias("c"), F.min("_pos").alias("lo"), F.max("_pos").alias("hi"), F.countDistinct("_pos").alias("d"))
    for r in per_group.collect():
        assert (r["lo"], r["hi"], r["d"]) == (0, r["c"] - 1, r["c"])


def test_expand_counts_chunks(spark):
    df = spark.createDataFrame([("a", 5), ("b", 0), ("c", 12)], "k string, n long")
    out = O.expand_counts(df, "n", "i", chunk=4).groupBy("k").agg(F.count("*").alias("c"), F.min("i").alias("lo"), F.max("i").alias("hi"))
    assert {r["k"]: (r["c"], r["lo"], r["hi"]) for r in out.collect()} == {"a": (5, 1, 5), "c": (12, 1, 12)}
