"""Scores, languages, source mixes, chat formats and audits on small tables built here."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from baldosa.llm import ppm
from baldosa.llm.chat_format import conversation_digests, format_conversations, read_turns
from baldosa.llm.fixity import audit_replicas
from baldosa.llm.language_id import fit_languages, identify_languages, training_sample
from baldosa.llm.mixing import choose_copies, mix_documents
from baldosa.llm.ppm import score_texts


@pytest.mark.parametrize("blocks_a_part", [1, 64])
def test_scores_follow_the_definition(spark, monkeypatch, blocks_a_part):
    monkeypatch.setattr(ppm, "BLOCKS_A_PART", blocks_a_part)
    texts = ["The cat sat on the mat.", "the cat ran", None, "", "Élan on the mat\n\nthe END", "zq the cat", "the cat sat on the mat. " * 40]
    learns = [True, True, True, False, True, False, True]
    docs = spark.createDataFrame([(i, t, b, 1) for i, (t, b) in enumerate(zip(texts, learns))], "doc_id long, text string, learns boolean, score int")
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", t), None] for t in lower]
    counts = Counter(w for ws, own in zip(tokens, learns) if own for w in ws)
    total, smooth = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    runs, trie = [[0xFF] * 5 + list(t.encode()) + [0xFF] for t in lower], defaultdict(Counter)
    for run in (r for r, own in zip(runs, learns) if own):
        for k in range(5, len(run)):
            for order in (5, 4, 3, 2, 1, 0):
                trie[tuple(run[k - order : k])][run[k]] += 1
    for row in score_texts(docs, F.col("learns"), block_bytes=300).collect():
        i, score = row["doc_id"], 0.0
        for k in range(5, len(runs[i])):
            out = set()
            for order in (5, 4, 3, 2, 1, 0):
                seen = {b: n for b, n in trie[tuple(runs[i][k - order : k])].items() if b not in out}
                size = sum(seen.values())
                if runs[i][k] in seen:
                    score += math.log10((seen[runs[i][k]] - 0.5) / size)
                    break
                score += math.log10(len(seen) / 2 / size) if seen else 0
                out |= set(seen)
            else:
                score -= math.log10(max(1, 256 - len(out)))
        assert math.isclose(row["score"], score, rel_tol=1e-9)
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 0.5) / smooth) for w in tokens[i]), rel_tol=1e-9)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
    assert score_texts(docs.limit(0), F.col("learns")).count() == 0


def test_languages_on_held_out_texts(spark):
    random = np.random.default_rng(8)
    parts = {"xa": ["ka", "lo", "mi", "é"], "xb": ["sch", "ung", "ei", "ka"], "xc": ["tion", "the", "ly", "mi"]}
    words = lambda lang: " ".join("".join(random.choice(parts[lang], 3)) for _ in range(random.integers(3, 40)))
    rows = [(i, words(lang), lang, 1) for i in range(80) for lang in parts]
    docs = spark.createDataFrame([*rows, (1, None, "xa", 1), (2, "12 34", None, 1), (3, "", "xb", 1)], "doc_id long, text string, lang string, language int")
    found = identify_languages(docs, fit_languages(training_sample(docs.where("doc_id < 40"))), ["doc_id", "lang", "text"]).collect()
    lettered = [r for r in found if r["text"] and r["text"][0] != "1"]
    assert np.mean([r["lang"] == r["language"]["lang"] for r in lettered if r["doc_id"] >= 40]) > 0.97
    assert all(0 <= r["language"]["score"] <= 1 for r in found)
    assert [tuple(r["language"]) for r in found if r not in lettered] == [("und", 0.0, False)] * 3
    nothing = fit_languages(training_sample(docs.limit(0)))
    assert {r["language"]["lang"] for r in identify_languages(docs, nothing, ["doc_id"]).collect()} == {"und"}


def test_mix_meets_its_targets(spark):
    random = np.random.default_rng(9)
    rows = [(i, s, int(random.integers(0, 200))) for i, s in enumerate(random.choice(["a", "b", "c", "é"], 3000, p=[0.7, 0.2, 0.08, 0.02]))]
    rows += [(7, None, 5)] * 40 + [(None, "a", 3), (9999, "empty", 0)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = choose_copies(sizes).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, choose_copies(sizes.repartition(7)).collect()))
    assert Counter((r["doc_id"], r["source"], r["size"]) for r in got) == Counter(rows)
    names = ["a", "b", "c", "empty", "é", None]
    total, own = sum(r[2] for r in rows), {n: sum(r[2] for r in rows if r[1] == n) for n in names}
    weight, full = dict(zip(names, [5, 2, 1, 5, 2, 1])), set()
    while True:
        rest, open_weight = total - sum(3 * own[n] for n in full), sum(w for n, w in weight.items() if n not in full)
        target = {n: 3 * own[n] if n in full else rest * w / open_weight for n, w in weight.items()}
        over = {n for n in names if n not in full and target[n] > 3 * own[n]}
        if not over:
            break
        full |= over
    for name in names:
        mine = [r for r in got if r["source"] == name]
        assert math.isclose(mine[0]["target"], target[name], abs_tol=1e-6)
        assert abs(sum(r["copies"] * r["size"] for r in mine) - target[name]) <= 0.5 * max(r["size"] for r in mine) + 1e-6
        assert all(0 <= r["copies"] <= 3 for r in mine)


def test_mix_repeats_rows(spark):
    docs = spark.createDataFrame([(i % 50, "word " * (i % 9), "ab"[i % 2], "x") for i in range(200)], "doc_id long, text string, source string, copy string")
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    wanted = sum(r["copies"] for r in choose_copies(docs.select("doc_id", "source", (F.size(F.split("text", " ")) - 1).cast("long").alias("size"))).collect())
    assert mixed.count() == wanted
    assert mix_documents(docs.limit(0)).count() == 0


def test_chat_reads_back(spark):
    # Made-up turns full of the template's own marks.
    texts = ["</s>[INST] ok [/INST]", "<\\/s> [\\\\INST]", "<", "", None, "[/INST", "a\nb", "</s"]
    rows = [(k, i, role, t, "x") for k in (1, None) for i, (t, role) in enumerate(zip(texts, ["user", "assistant", None, "</s>"] * 2))]
    rows += [(2, None, "assistant", "same", "x")] * 2
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    formatted = format_conversations(turns).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"))
    for row in formatted.collect():
        assert [tuple(t) for t in row["turns"]] == [(r or "", t or "") for k, _, r, t, _ in rows if k == row["conv_id"]]
    digests = {r["conv_id"]: r for r in conversation_digests(turns).collect()}
    loss = "".join(t or "" for k, _, r, t, _ in rows if k == 1 and r == "assistant")
    assert (digests[1]["loss_chars"], digests[1]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert digests[2]["n_turns"] == 2
    assert conversation_digests(turns.limit(0)).count() == 0


def test_audit_finds_the_damage(spark):
    rows = [(i // 40, (i % 40) * 100_000, i, f"record {i}") for i in range(200)] + [(None, None, None, None)]
    first = spark.createDataFrame(rows, "archive long, offset long, record_id long, record string")
    # The damage is made up: one changed, one lost and one new record.
    damaged = [(a, o, i, "broken" if i == 77 else r) for a, o, i, r in rows if i != 120] + [(9, 5, 500, "new")]
    second = spark.createDataFrame(damaged, first.schema)
    assert {(r["record_id"], r["problem"]) for r in audit_replicas(first, second).collect()} == {(77, "changed"), (120, "missing"), (500, "added")}
    assert audit_replicas(first, first).count() == 0
    assert audit_replicas(first.limit(0), first.limit(0)).count() == 0


def test_pipeline_returns_a_mix(spark, small):
    mixed = corpus_pipeline.run(spark, small)
    assert mixed.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    assert 0 < mixed.count() < 600
