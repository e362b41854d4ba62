"""Decontamination, line quality, line deduplication and license scans against plain Python versions."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from baldosa.llm import license_texts
from baldosa.llm.decontaminate import find_benchmark_passages, remove_contaminated
from baldosa.llm.licenses import compile_template, scan_licenses
from baldosa.llm.line_dedup import _fingerprints, remove_repeated_passages
from baldosa.llm.line_quality import Chain, keep_content_documents, label_lines

NAMED = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLANK = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, n_words string"


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _texts(seed: int, count: int, vocabulary: int) -> list[str]:
    random = np.random.default_rng(seed)
    made = []
    for _ in range(count):
        lines = [" ".join(f"w{i}" for i in random.integers(vocabulary, size=random.integers(0, 30))) for _ in range(random.integers(1, 12))]
        made.append("\n".join(lines))
    return made


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_benchmark_passages(spark, block_bytes):
    long = _texts(1, 5, 10_000)
    items = [(1, " ".join(long[0].split()[:25])), (2, "Two  WORDS"), (3, "É-x"), (4, None), (5, "..."), (1, " ".join(long[1].split()[3:15])), (None, "alone")]
    texts = [*long, "see two words, é x twice: É. X", "", None, "alone two", " ".join(long[0].split()[4:40]) + " two words", "x " * 50_000 + "two words"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "two words", None)]
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id long, text string")
    want = []
    for i, text, _ in rows:
        words, hit, found = NAMED.findall(_lower(text)), set(), set()
        for item, passage in items:
            tokens = NAMED.findall(_lower(passage))
            for j in range(max(1, len(tokens) - 9) if tokens else 0):
                window = tokens[j : j + 10]
                for k in range(len(words) - len(window) + 1):
                    if words[k : k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        found.add("" if item is None else str(item))
        want.append((i, len(words), len(hit), sorted(found)))
    got = find_benchmark_passages(docs, benchmark, ["doc_id"], block_bytes=block_bytes)
    got = [(r["doc_id"], r["leak"]["n_words"], r["leak"]["n_hit"], r["leak"]["items"]) for r in got.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted((w[0] for w in want if not w[2]), key=str)
    assert remove_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert remove_contaminated(docs.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_longest_match_and_place(spark, block_bytes):
    words = [f"w{i}" for i in range(30)]
    texts = [(1, "a b " + " ".join(words[5:25]) + " c"), (2, " ".join(words[:10])), (3, "a b"), (4, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(words)), (9, "w0 w1")], "item_id long, text string")
    found = find_benchmark_passages(docs, benchmark, ["doc_id"], block_bytes=block_bytes).collect()
    matches = {r["doc_id"]: [tuple(m) for m in r["leak"]["matches"]] for r in found}
    assert matches == {1: [(2, 22, "9")], 2: [(0, 10, "9")], 3: [], 4: []}


def test_quality_counts(spark):
    texts = [*_texts(2, 30, 12), None, "", " \n\t\n", "# a\n# a\n\n# a", "é|ü <b>", "same words " * 30]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)
    everything = Chain(np.zeros(8), np.zeros((2, 2)))
    for row in label_lines(docs, everything, ["doc_id"]).collect():
        text, q = texts[row["doc_id"]] or "", row["quality"]
        words, lines, windows = BLANK.findall(text), [x for x in text.split("\n") if BLANK.search(x)], {}
        for k in range(len(words) - 7):
            windows.setdefault(tuple(words[k : k + 8]), []).append(k)
        repeated = {p for ks in windows.values() if len(ks) > 1 for k in ks for p in range(k, k + 8)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(q)[:5] == want
        assert q["kept"] == (len(words) >= 20 and 100 * len(repeated) <= 30 * len(words))


def test_boilerplate_is_learnt(spark):
    random = np.random.default_rng(4)
    rows, labels = [], []
    for i in range(120):
        words = [f"{''.join(random.choice(list('abcdefg'), 5))}" for _ in range(60)]
        good = i % 3 > 0
        rows.append((i, (" ".join(words) + ".") if good else " | ".join(words), None))
        labels.append((i, int(good), 0))
    docs = spark.createDataFrame([*rows, (None, None, None)], DOCS)
    labels = spark.createDataFrame([*labels[:60], (None, 1, 0), (7, None, None)], "doc_id long, quality int, toxic int")
    kept = keep_content_documents(docs, labels)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(120) if i % 3]
    assert keep_content_documents(docs, labels.limit(0)).count() == 120
    assert keep_content_documents(docs.limit(0), labels).count() == 0


def test_repeated_passages(spark):
    random = np.random.default_rng(6)
    pool = [" ".join(f"p{k}w{i}" for i in range(random.integers(1, 70))) for k in range(30)]
    rows = [(i, "\n".join(pool[j] for j in np.append(np.arange(s, s + 4) % 30, random.integers(30, size=3)))) for i, s in enumerate(random.integers(30, size=40))]
    rows += [(100, ""), (101, None), (102, pool[0] + "\n\n" + pool[1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], DOCS)
    seen, want = {}, {}
    for i, text in rows:
        lines = [(k, x, len(x.split())) for k, x in enumerate((text or "").split("\n"))]
        full, gone = [x for x in lines if x[2]], set()
        for a in range(len(full)):
            for b in range(a, len(full)):
                if sum(x[2] for x in full[a : b + 1]) >= 50:
                    run = tuple(x[1] for x in full[a : b + 1])
                    if seen.setdefault(run, (i, a)) != (i, a):
                        gone |= set(range(full[a][0], full[b][0] + 1))
        want[i] = None if text is None else "\n".join(x for k, x, _ in lines if k not in gone)
    got = remove_repeated_passages(docs)
    assert got.columns == [*docs.columns, "removed_lines"]
    assert {r["doc_id"]: r["text"] for r in got.collect()} == want
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_fewer_fingerprints_than_lines_cover_every_window(spark):
    random = np.random.default_rng(9)
    sizes = random.integers(1, 12, size=400)
    text = "\n".join(" ".join(f"w{random.integers(500)}" for _ in range(n)) for n in sizes)
    found = spark.createDataFrame([(text,)], "text string").select(_fingerprints(F.col("text"), 50).alias("f")).first()["f"]
    windows = set()
    for i in range(len(sizes)):
        ahead, behind = np.cumsum(sizes[i:]), np.cumsum(sizes[i::-1])
        windows |= {(i, i + int(np.argmax(ahead >= 50)))} if ahead[-1] >= 50 else set()
        windows |= {(i - int(np.argmax(behind >= 50)), i)} if behind[-1] >= 50 else set()
    assert sorted((w["first"], w["last"]) for f in found for w in f["windows"]) == sorted(windows)
    assert len(found) < len(sizes) / 2


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
   in the documentation and/or other materials provided with the distribution.
%s
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS “AS IS” AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
   products derived from this software without specific prior written permission.
"""


def test_licenses_are_compared_to_their_last_word(spark):
    # The changed words are made up for the test.
    gpl = "under the terms of the GNU General Public License as published by the Free Software Foundation, either version %s of the License"
    long = license_texts.GPL_3_0.split("[[end")[0].replace("[[", "").replace("]]", "").replace("{{1-1}}", "https")
    texts = {
        MIT: "mit",
        MIT.replace("OTHER DEALINGS", "OTHER PROFITS"): "",
        BSD % "": "bsd-2-clause",
        BSD % ENDORSEMENT: "bsd-3-clause",
        BSD % ENDORSEMENT.replace("may be used", "must be used"): "",
        (BSD % "").replace("EVEN IF ADVISED", "UNLESS ADVISED"): "",
        gpl % 3: "gpl,gpl-3.0",
        gpl % 2: "gpl,gpl-2.0",
        long: "gpl,gpl-3.0",
        long.replace("absolute waiver of all", "absolute waiver of some"): "gpl",
    }
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r["license"]["labels"] for r in scan_licenses(docs, ["doc_id"]).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_license_templates(spark):
    texts = {
        1: "Licensed under the Apache License, Version 2.0.",
        2: "licensed under the apache license 2.0",
        3: "Licensed under some Apache License, Version 2.0",
        4: "All rights reserved. CC BY; cc  by",
        5: None,
        6: MIT,
        7: "",
        8: MIT[: MIT.index(", including")],
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], DOCS)
    got = {r["doc_id"]: r["license"] for r in scan_licenses(docs, ["doc_id"]).collect()}
    assert [got[i]["labels"] for i in texts] == ["apache-2.0", "apache-2.0", "", "cc-by,reserved", "", "mit", "", ""]
    assert tuple(got[4])[:5] == (7, 3, 0, 5, "cc-by,reserved")
    assert tuple(got[5]) == (0, 0, None, None, "", "", 0.0)
    assert got[1]["score"] == 1.0
    with pytest.raises(ValueError):
        compile_template("x", "[[maybe]] two words")
