"""Cases at the edge of the operators' inputs: ties, collinear columns, white space, very large counts, quotes in CSV."""

from __future__ import annotations

import io
import tempfile
import zipfile

import numpy as np
import pytest
from pyspark.sql import types as T

from baldosa.functions.columns import parse_number
from baldosa.operators.linear import vif_values
from baldosa.plans.books import decile_labels
from baldosa.sources.archive import read_zipped_csv


def test_numbers_between_any_white_space(spark):
    rows = spark.createDataFrame([("\t1998\n",), (" 5 ",), ("s/f",), (None,)], "t string")
    assert [r[0] for r in rows.select(parse_number("t")).collect()] == [1998.0, 5.0, None, None]


def test_deciles_of_equal_values(spark):
    rows = spark.createDataFrame([(5.0,), (5.0,), (None,)], "v double")
    assert sorted(str(r["d"]) for r in decile_labels(rows, "v", "d").collect()) == ["0", "0", "None"]


def test_vif_of_determined_and_free_predictors(spark):
    x = np.random.default_rng(1).normal(size=(200, 2))
    rows = np.column_stack([x, x.sum(axis=1), np.random.default_rng(2).normal(size=200) + x[:, 0]])
    df = spark.createDataFrame(rows.tolist(), "a double, b double, c double, d double")
    assert [v for _, v in vif_values(df, ["a", "b", "c"])] == [None] * 3
    want = np.diag(np.linalg.inv(np.corrcoef(rows[:, [0, 1, 3]].T)))
    assert np.allclose([v for _, v in vif_values(df, ["a", "b", "d"])], want)


def test_zipped_csv_round_trip(spark):
    rows = [('he said "hi", ok', 1.5), ("ends in \\", 2.0), ("two\nlines", None), ("", 3.0), (None, 4.0), ("plain", 5.0)]
    quote = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"'
    text = "t,x\n" + "".join(f"{quote(t)},{'' if x is None else x}\n" for t, x in rows)
    folder = tempfile.mkdtemp(prefix="zip-test-")
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("a.csv", text)
    with open(f"{folder}/a.zip", "wb") as out:
        out.write(packed.getvalue())
    schema = T.StructType([T.StructField("t", T.StringType()), T.StructField("x", T.DoubleType())])
    good, bad = read_zipped_csv(spark, folder, schema)
    assert bad.count() == 0
    assert sorted(map(tuple, good.collect()), key=str) == sorted(rows, key=str)
