"""Vector codes, vector groups and the prefix trie against plain versions."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from baldosa.llm import embedding_groups, vector_codes
from baldosa.llm.prefix_trie import prefix_trie

SCHEMA = "vec_id long, embedding array<float>, label int, `a.b` string, codes string"


def _vectors(random, n, length=8):
    base = random.normal(size=(n, length)).astype(np.float32)
    base[n // 2 :] = base[: n - n // 2] + random.normal(size=(n - n // 2, length)).astype(np.float32) * 0.05
    return [(int(i), v.tolist(), int(i % 3) if i % 4 else None, "x", "y") for i, v in zip(random.permutation(10 * n)[:n], base)]


ODD = [
    (-1, None, 1, "x", "y"),
    (-2, [None] + [1.0] * 7, 1, "x", "y"),
    (-3, [math.nan] + [1.0] * 7, 1, "x", "y"),
    (-4, [math.inf] + [1.0] * 7, None, None, None),
]


def _plain_codes(rows, parts, entries, rounds):
    """Every part compared with every entry."""
    rows = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = np.array([[math.floor(1024 * x) for x in r[1]] for r in rows]).reshape(len(rows), parts, -1)
    books = whole[:entries].copy()
    for last in [False] * rounds + [True]:
        apart = ((whole[:, None] - books[None]) ** 2).sum(axis=3)
        code = apart.argmin(axis=1)
        if last:
            return {r[0]: (c.tolist(), int(e)) for r, c, e in zip(rows, code, apart.min(axis=1).sum(axis=1))}, books
        for p in range(parts):
            for e in set(code[:, p].tolist()):
                books[e, p] = whole[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()


@pytest.mark.parametrize("entries", [16, 500])
def test_codes_equal_a_full_search(spark, entries):
    rows = _vectors(np.random.default_rng(2), 300) + ODD
    coded, books = vector_codes.vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=2, entries=entries)
    want, plain = _plain_codes(rows, 2, entries, 4)
    assert {r["row"]["vec_id"]: (r["codes"], r["error"]) for r in coded.collect()} == want
    assert books.tolist() == plain.transpose(1, 0, 2).tolist()


def test_equally_near_entries_go_to_the_lower_number(spark):
    rows = [(i, [float(x)] * 4, None, None, None) for i, x in enumerate([0, 2, 1, 1, 0])]
    coded, _ = vector_codes.vector_codes(spark.createDataFrame(rows, SCHEMA), parts=4, entries=2, rounds=0)
    assert [r["codes"][0] for r in sorted(coded.collect())] == [0, 1, 0, 0, 0]


def test_codes_of_no_vectors_and_of_wrong_lengths(spark):
    coded, books = vector_codes.vector_codes(spark.createDataFrame(ODD, SCHEMA))
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError, match="components"):
        vector_codes.vector_codes(spark.createDataFrame([(1, [1.0], 1, "", ""), (2, [1.0, 2.0], 1, "", "")], SCHEMA))


def _plain_groups(rows, cosine=0.95):
    usable = {r[0]: np.array(r[1], float) for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1]) and any(r[1])}
    ids = list(usable)
    unit = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    near = unit @ unit.T >= cosine
    found = {r[0]: (0, r[0]) for r in rows}
    group = {}
    for start in sorted(range(len(ids)), key=lambda k: ids[k]):
        stack = [start]
        while stack:
            one = stack.pop()
            if one not in group:
                group[one] = ids[start]
                stack += np.flatnonzero(near[one]).tolist()
    return found | {i: (int(near[k].sum()) - 1, group[k]) for k, i in enumerate(ids)}


def _groups(spark, rows, **how):
    found = embedding_groups.near_vector_groups(spark.createDataFrame(rows, SCHEMA).repartition(4), **how)
    return {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()}


def test_groups_equal_all_pairs(spark, monkeypatch):
    rows = _vectors(np.random.default_rng(4), 400) + ODD + [(-5, [0.0] * 8, 1, "x", "y")]
    rows += [(5000 + i, rows[7][1], 1, "x", "y") for i in range(30)]
    want = _plain_groups(rows)
    assert _groups(spark, rows) == want
    # Many small cells, cut into blocks, with every cell visited that could hold a link.
    monkeypatch.setattr(embedding_groups, "BLOCK_ROWS", 40)
    assert _groups(spark, rows, cell_rows=20, target_recall=1) == want


def test_small_cells_reach_their_recall(spark):
    random = np.random.default_rng(6)
    first = random.normal(size=(1500, 32))
    first /= np.linalg.norm(first, axis=1)[:, None]
    step = random.normal(size=first.shape)
    second = first + 0.3 * step / np.linalg.norm(step, axis=1)[:, None]
    rows = [(i, v.tolist(), 1, "x", "y") for i, v in enumerate(np.concatenate([first, second]))]
    want = sum(n for n, _ in _plain_groups(rows).values())
    got = sum(n for n, _ in _groups(spark, rows, cell_rows=20).values())
    assert 0.99 * want <= got <= want


def test_groups_of_an_empty_table(spark):
    assert _groups(spark, ODD) == {r[0]: (0, r[0]) for r in ODD}
    assert embedding_groups.near_vector_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def _plain_trie(talks):
    nodes = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    found = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in nodes)]
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(c for c in members if len(talks[c]) == len(node)))
        parent = min(nodes[node[:-1]]) if node else None
        found.add((min(members), len(node), parent, len(members), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_trie_equals_one_built_turn_by_turn(spark):
    random = np.random.default_rng(8)
    # Made-up turns of few words, so that many conversations begin alike.
    talks = {int(c) * 40_000: [("user", str(t)) for t in random.integers(0, 2, random.integers(0, 6))] for c in range(60)}
    talks[3] = [("", "é" * 4000), ("user", "")]
    talks[4] = [("", "é" * 4000), ("user", "")]
    rows = [(c, None if t == 0 else t, role or None, text or None, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "x", "x")], "conv_id long, turn int, role string, text string, depth string")
    every = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = prefix_trie(turns.repartition(7), every).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _plain_trie(talks)


def test_trie_without_conversations_and_without_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(empty).count() == 0
    only = prefix_trie(empty, spark.createDataFrame([(2,), (11,), (2,)], "conv_id long")).collect()
    assert {tuple(r) for r in only} == _plain_trie({2: [], 11: []})
