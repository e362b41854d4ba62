"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from baldosa.llm import simhash
from baldosa.llm.components import connected_components


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    ones = [sum(xxhash.xxh64_intdigest(s.encode(), 42) >> b & 1 for s in shingles) for b in range(64)]
    return sum(1 << b for b, n in enumerate(ones) if 2 * n > len(shingles))


def _components(prints: dict, max_bits: int) -> dict:
    found = {}
    for start in sorted(prints):
        stack = [] if start in found else [start]
        while stack:
            one = stack.pop()
            if one not in found:
                found[one] = start
                stack += [k for k in prints if (prints[k] ^ prints[one]).bit_count() <= max_bits]
    return found


def test_documents_match_all_pairs(spark):
    random = np.random.default_rng(5)
    words = [f"w{i}É" for i in range(400)]
    rows = [(0, None, "x"), (1, "", "x"), (2, " \n\t", None), (3, "one", "x"), (4, "ONE", "x")]
    for group in range(12):
        text = list(random.choice(words, 300))
        for copy in range(5):
            text[random.integers(300)] = "new"
            rows.append((10 * (group + 1) + copy, " ".join(text), "x"))
    # "fingerprint" is an extra column that clashes with a result column.
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicate_components(docs).collect()}
    prints = {i: _fingerprint(t) for i, t, _ in rows}
    assert {i: f for i, (f, _) in got.items()} == prints
    assert {i: c for i, (_, c) in got.items()} == _components(prints, 4)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(_components(prints, 4).values()))


def test_dense_group_of_fingerprints_stays_connected(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_BLOCK", 16)
    random = np.random.default_rng(3)
    base, prints = 0x0123456789ABCDEF, set()
    for _ in range(150):
        prints.add(base ^ sum(1 << int(b) for b in random.choice(64, 2, replace=False)))
    prints |= {int(x) for x in random.integers(0, 1 << 63, 100)}
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    links = simhash.near_fingerprint_links(spark.createDataFrame(signed, "f long")).collect()
    assert all(((r["a"] ^ r["b"]) % (1 << 64)).bit_count() <= 4 for r in links)
    names = {p: p for p in prints}
    want = _components(names, 4)
    roots = {r["node"] % (1 << 64): r["root"] for r in connected_components(spark.createDataFrame(links)).collect()}
    group = {p: roots.get(p, int(np.uint64(p).astype(np.int64))) for p in prints}
    assert all((group[a] == group[b]) == (want[a] == want[b]) for a in prints for b in prints)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e")], "doc_id long, text string")
    assert [r["component_id"] for r in simhash.near_duplicate_components(docs).collect()] == [7] * 4
    assert [r["doc_id"] for r in simhash.keep_one_of_each_group(docs).collect()] == [7]
    assert simhash.near_duplicate_components(docs.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(5, 5), (100, 99), (None, 3)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(chain).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 100: 99}
