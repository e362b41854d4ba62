"""Replica audits, exact license phrases, language samples and tables with odd column names."""

from __future__ import annotations

import re

import numpy as np
import pytest

from baldosa.llm.decontaminate import remove_contaminated
from baldosa.llm.fixity import audit_replicas
from baldosa.llm.language_id import document_languages, training_sample
from baldosa.llm.licenses import PHRASES, scan_licenses
from baldosa.llm.line_quality import keep_content_documents

RECORDS = "archive int, offset long, record_id int, record string"


def _replica(spark, archives):
    """Records written one after another, as in a file."""
    rows = []
    for archive, records in archives.items():
        offset = 0
        for name, record in records:
            rows.append((archive, offset, name, record))
            offset += len(record or "")
    return spark.createDataFrame(rows, RECORDS).repartition(5)


def test_only_damaged_records_are_reported_though_later_ones_moved(spark):
    random = np.random.default_rng(1)
    # Made-up records of differing lengths.
    first = {a: [(i, f"{a}/{i} " + "x" * int(random.integers(1, 90))) for i in range(900)] for a in range(4)}
    second = {a: list(records) for a, records in first.items()}
    second[1][500] = (500, second[1][500][1] + "!")
    second[2].insert(3, (5000, "new"))
    del second[0][20]
    del second[3][899]
    found = {(r["archive"], r["record_id"]): r["problem"] for r in audit_replicas(_replica(spark, first), _replica(spark, second)).collect()}
    assert found == {(0, 20): "missing", (1, 500): "changed", (2, 5000): "added", (3, 899): "missing"}


def test_equal_empty_and_repeated_records(spark):
    rows = {None: [(1, "a"), (1, "a"), (None, None)], 2: [(1, "a")]}
    one = _replica(spark, rows)
    assert audit_replicas(one, one).count() == 0
    assert audit_replicas(one.limit(0), one.limit(0)).count() == 0
    fewer = _replica(spark, {None: [(1, "a"), (None, None)], 2: [(1, "a")]})
    assert [tuple(r)[2:] for r in audit_replicas(one, fewer).collect()] == [(1, 1, "missing")]
    assert {r["problem"] for r in audit_replicas(one.limit(0), one).collect()} == {"added"}


def test_phrases_match_whole_words_only(spark):
    random = np.random.default_rng(2)
    words = ["all", "rights", "reserved", "reserved”", "“all", "CC", "by", "general", "public", "license", "x", "é"]
    texts = [" ".join(random.choice(words, 60)) for _ in range(200)] + ["All rights reserved”", "all-rights-reserved.", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in scan_licenses(docs, ["doc_id"]).select("doc_id", "license.*").collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[r["doc_id"]] or ""))
        places = [(i, label) for label, phrase in PHRASES.items() for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()]
        assert (r["n_words"], r["n_base"], r["base_labels"]) == (len(found), len(places), ",".join(sorted({p[1] for p in places})))
        assert (r["first_word"], r["last_word"]) == ((min(places)[0], max(places)[0]) if places else (None, None))


def test_languages_of_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    sample = training_sample(docs, 20)
    assert sample["lang"].nunique() == docs.where("lang is not null").select("lang").distinct().count()
    found = document_languages(spark, medium).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null and score > 0")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


@pytest.mark.parametrize("clean", [remove_contaminated, keep_content_documents])
def test_column_names_with_dots(spark, clean):
    text = "Every one of these sentences says something of its own, which makes the whole text worth keeping for later readers."
    docs = spark.createDataFrame([(1, text, "a")], "doc_id long, text string, `a.b` string")
    items = spark.createDataFrame([("i", "nothing like it")], "item_id string, text string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    assert clean(docs, items if clean is remove_contaminated else labels).columns == docs.columns
