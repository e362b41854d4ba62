"""Splits, folds and rebalancing keep their exact counts; zipped CSV exports
parse exactly and quarantine bad lines."""

from __future__ import annotations

import io
import math
import os
import tempfile
import zipfile

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T
from baldosa.plans import listings as L
from baldosa.sources import archive
from baldosa.sources.archive import read_zipped_csv, split_records


def test_holdout_and_sample_sizes(spark, medium):
    n = L.clean(L.listings(spark, medium)).count()
    split = L.holdout_split(spark, medium)
    assert split.count() == n
    assert split.where(F.col("split") == "train").count() == math.floor(n * 0.8)
    sample = L.sample_listings(spark, medium)
    assert sample.count() == min(500, n) and sample.select("id").distinct().count() == min(500, n)


def test_folds_differ_by_at_most_one(spark):
    df = spark.range(103).withColumnRenamed("id", "k")
    sizes = sorted(r["count"] for r in L.assign_folds_rows(df, 10, 42, ["k"]).groupBy("fold").count().collect())
    assert sizes == [10] * 7 + [11] * 3


def test_split_records_respects_quotes():
    text = 'a,b\n1,"x\ny"\n2,"he said ""hi"""\r\n3,\n'
    assert list(split_records(io.StringIO(text, newline="\n"))) == ["a,b", '1,"x\ny"', '2,"he said ""hi"""', "3,"]


def test_zipped_csv_round_trip_and_quarantine(spark):
    # Made-up rows for the test: a quoted line break, an empty string, a null and one bad number.
    folder = tempfile.mkdtemp(prefix="zip-test-")
    member = 'id,name,score\n1,"two\nlines",1.5\n2,"",\n3,,2.0\n4,bad,not-a-number\n'
    with zipfile.ZipFile(os.path.join(folder, "part.zip"), "w") as z:
        z.writestr("rows.csv", member)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("score", T.DoubleType())])
    good, bad = read_zipped_csv(spark, folder, schema)
    assert sorted(good.collect(), key=lambda r: r["id"]) == [(1, "two\nlines", 1.5), (2, "", None), (3, None, 2.0)]
    quarantined = bad.collect()
    assert len(quarantined) == 1 and quarantined[0]["raw"] == "4,bad,not-a-number"
    assert quarantined[0]["archive"].endswith("part.zip")


def test_long_members_are_read_in_parts(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="zip test-")
    monkeypatch.setattr(archive, "PART_CHARS", 50)
    with zipfile.ZipFile(os.path.join(folder, "a b.zip"), "w") as z:
        for m in range(3):
            z.writestr(f"{m}.csv", "id,name\r\n" + "".join(f'{100 * m + i},"n\n{i}"\r\n' for i in range(100)))
        z.writestr("empty.csv", "")
        z.writestr("notes.txt", "not,a table")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    parts = list(archive._records([pd.DataFrame({"archive": [f"file:{folder}/a b.zip"], "member": ["1.csv"]})]))
    assert len(parts) > 10 and sum(map(len, parts)) == 100
    good, bad = archive.read_zipped_csv(spark, folder, schema)
    assert sorted(map(tuple, good.collect())) == [(i, f"n\n{i % 100}") for i in range(300)]
    assert bad.count() == 0


def test_archives_are_parsed_once(spark):
    # Made-up rows for the test, one of them broken on purpose.
    folder = tempfile.mkdtemp(prefix="zip-once-")
    path = os.path.join(folder, "part.zip")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("rows.csv", "id\n1\nbad\n")
    good, bad = archive.read_zipped_csv(spark, folder, T.StructType([T.StructField("id", T.LongType())]))
    # Another export takes the archive's place: neither result reads it again.
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("rows.csv", "id\n2\n3\n")
    assert [tuple(r) for r in good.collect()] == [(1,)]
    assert [r["raw"] for r in bad.collect()] == ["bad"]
