"""Quality rules by line labelling: a linear-chain CRF marks lines as content or boilerplate.

Each line with words gets a few language-neutral measures. The chain's
weights are fitted on labelled documents by gradient ascent on the
conditional likelihood of their lines' labels; Viterbi decoding then labels
every line of a text, and the share of words in content lines decides
whether the document stays. Counts of a text's words, symbols and repeated
lines and passages come from the same pass and give plain rejection rules.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baldosa.llm.map_texts import map_texts
from baldosa.llm.text_bytes import RangeHasher, find_words, mix, not_space, text_slices
from baldosa.sources.tables import read_table

REPEAT_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
SAMPLE_PER_LABEL = 800
FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_words long, "
    "content_lines long, n_lines long"
)
BOILERPLATE, CONTENT = 0, 1
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LINE_MEASURES = 8


class Chain(NamedTuple):
    """CRF weights: per-measure scores of the content label and the scores of label pairs of neighbouring lines."""

    emission: np.ndarray
    transition: np.ndarray


class Lines(NamedTuple):
    """Measures and word counts of the lines with words of some texts; text i has lines first[i] to first[i + 1]."""

    measures: np.ndarray
    words: np.ndarray
    first: np.ndarray


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True for keys that occur twice or more."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _later_copies(keys: np.ndarray) -> np.ndarray:
    """True for keys equal to an earlier one."""
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return later


def _sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Counts of True between neighbouring edges; the edges reach from the first flag to the last."""
    total = np.zeros(len(flags) + 1, np.int32)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[edges]).astype(np.int64)


def measure_texts(column: pa.Array) -> tuple[np.ndarray, list[tuple[int, int, Lines]]]:
    """Counts per text (the first five FIELDS) and the lines of each slice of texts."""
    counts, lines = np.zeros((len(column), 5), np.int64), []
    hasher = RangeHasher()
    for part in text_slices(column):
        data, texts = part.data, len(part.offsets) - 1
        inside = not_space(data)
        words = find_words(inside, part.offsets)
        breaks = np.flatnonzero(data == 10)
        edges = np.append(0, breaks + 1)
        word_edges = np.searchsorted(words.starts, edges)
        per_line = np.diff(word_edges)
        doc_of_line = np.searchsorted(part.offsets, edges[:-1], "right") - 1
        hashes = hasher(data, words.starts, words.ends)
        doc_salt = mix(np.arange(texts, dtype=np.uint64) + np.uint64(1))

        window = np.arange(max(0, len(hashes) - REPEAT_WORDS + 1))
        doc_of_word = np.repeat(np.arange(texts), np.diff(words.first))
        window = window[doc_of_word[window] == doc_of_word[window + REPEAT_WORDS - 1]] if len(window) else window
        keys = hasher.sums(hashes, window, window + REPEAT_WORDS) ^ doc_salt[doc_of_word[window]]
        covered = np.zeros(len(hashes) + 1, np.int64)
        again = window[_repeated(keys)]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + REPEAT_WORDS, -1)

        full = np.flatnonzero(per_line)
        line_keys = hasher(data, edges[full], edges[full + 1] - 1) ^ doc_salt[doc_of_line[full]]
        copies = _later_copies(line_keys)
        symbols = _SYMBOLS[data]
        counts[part.start : part.stop] = np.column_stack(
            [
                np.diff(words.first),
                _sums(inside & ((data & 0xC0) != 0x80), part.offsets),
                _sums(symbols, part.offsets),
                np.bincount(doc_of_line[full[copies]], minlength=texts),
                _sums(np.cumsum(covered[:-1]) > 0, words.first),
            ]
        )

        n = per_line[full].astype(float)
        of_line = lambda flags: _sums(flags, edges)[full]
        upper, lower = of_line((data >= 65) & (data <= 90)), of_line((data >= 97) & (data <= 122))
        chars = np.maximum(of_line(inside), 1)
        same = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
        last = data[words.ends[word_edges[full + 1] - 1] - 1] if len(full) else data[:0]
        measures = np.column_stack(
            [
                np.ones(len(full)),
                np.log1p(n) / 4,
                np.minimum(2 * of_line(symbols) / n, 1),
                np.minimum(2 * of_line(data == 33) / n, 1),
                upper / np.maximum(upper + lower, 1),
                of_line((data >= 48) & (data <= 57)) / chars,
                np.minimum(2 * _sums(same, word_edges)[full] / n, 1),
                np.isin(last, list(b".!?:")).astype(float),
            ]
        )
        lines.append((part.start, part.stop, Lines(measures, per_line[full], np.searchsorted(doc_of_line[full], np.arange(texts + 1)))))
    return counts, lines


def _steps(first: np.ndarray) -> list[np.ndarray]:
    """Line numbers of the texts' first lines, second lines and so on; longer texts stand first in each."""
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    alive = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), "right")
    return [first[order[:n]] + t for t, n in enumerate(alive)]


def viterbi(lines: Lines, chain: Chain) -> np.ndarray:
    """The best label of every line; equal scores go to content."""
    content = lines.measures @ chain.emission
    labels, back, steps = np.zeros(len(content), np.int8), np.zeros((len(content), 2), np.int8), _steps(lines.first)
    score = np.zeros((len(steps[0]) if steps else 0, 2))
    scores = []
    for t, at in enumerate(steps):
        if t:
            through = score[: len(at), :, None] + chain.transition
            back[at] = through[:, 1] >= through[:, 0]
            score = through.max(axis=1)
        score = score + np.column_stack([np.zeros(len(at)), content[at]])
        scores.append(score)
    for t in range(len(steps) - 1, -1, -1):
        at = steps[t]
        labels[at] = scores[t][:, 1] >= scores[t][:, 0]
        if t + 1 < len(steps):
            after = steps[t + 1]
            labels[at[: len(after)]] = back[after, labels[after]]
    return labels


def _expectations(lines: Lines, chain: Chain, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Content probability of every line and the expected number of each pair of neighbouring labels."""
    emission = np.column_stack([np.zeros(len(lines.words)), lines.measures @ chain.emission])
    forward, backward = np.zeros_like(emission), np.zeros_like(emission)
    for t, at in enumerate(steps):
        forward[at] = emission[at]
        if t:
            forward[at] += np.logaddexp.reduce(forward[steps[t - 1][: len(at)], :, None] + chain.transition, axis=1)
    pairs = np.zeros((2, 2))
    for t in range(len(steps) - 2, -1, -1):
        after = steps[t + 1]
        at = steps[t][: len(after)]
        ahead = emission[after] + backward[after]
        backward[at] = np.logaddexp.reduce(chain.transition + ahead[:, None, :], axis=2)
        joint = forward[at, :, None] + chain.transition + ahead[:, None, :]
        pairs += np.exp(joint - np.logaddexp.reduce(joint, axis=(1, 2), keepdims=True)).sum(axis=0)
    both = forward + backward
    return 1 / (1 + np.exp(both[:, 0] - both[:, 1])), pairs


def fit_chain(lines: Lines, labels: np.ndarray, rounds: int = 150, rate: float = 0.2, ridge: float = 1e-4) -> Chain:
    """Weights of the highest penalised conditional likelihood of the lines' labels, by Adam steps."""
    steps, size = _steps(lines.first), max(1, len(labels))
    follows = np.ones(len(labels), bool)
    follows[lines.first[:-1][np.diff(lines.first) > 0]] = False
    after = np.flatnonzero(follows)
    seen_pairs = np.zeros((2, 2))
    np.add.at(seen_pairs, (labels[after - 1], labels[after]), 1)
    seen = lines.measures.T @ labels
    weights, speed, scale = np.zeros(_LINE_MEASURES + 4), 0, 0
    for step in range(1, rounds + 1):
        chain = Chain(weights[:_LINE_MEASURES], weights[_LINE_MEASURES:].reshape(2, 2))
        content, pairs = _expectations(lines, chain, steps)
        slope = np.append(seen - lines.measures.T @ content, (seen_pairs - pairs).ravel()) / size - ridge * weights
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights = weights + rate * speed / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return Chain(weights[:_LINE_MEASURES], weights[_LINE_MEASURES:].reshape(2, 2))


def train_chain(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> Chain:
    """Fit the chain on whole documents labelled good (quality 1) or bad (0).

    At most ``per_label`` documents of each label are used, chosen by a hash
    of their id, so the driver's work is bounded. Lines of good documents are
    content; lines of bad ones start as boilerplate, and those that a first
    fit takes for content count as content in the second. Without labelled
    documents every line is content.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    order = F.xxhash64(F.col("doc_id").cast("long"))
    chosen = [known.where(F.col("quality") == q).orderBy(order, "doc_id").limit(per_label) for q in (0, 1)]
    narrow = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    sample = narrow.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    found = sample.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("quality").alias("quality")).toPandas()
    found = found.sort_values("doc_id")
    if not len(found):
        return Chain(np.zeros(_LINE_MEASURES), np.zeros((2, 2)))
    parts = measure_texts(pa.array(found["text"], pa.string()))[1]
    firsts = np.cumsum([0] + [len(x.words) for _, _, x in parts])
    first = np.concatenate([x.first[:-1] + low for low, (_, _, x) in zip(firsts, parts)] + [firsts[-1:]])
    lines = Lines(np.concatenate([x.measures for *_, x in parts]), np.concatenate([x.words for *_, x in parts]), first)
    good = np.repeat(found["quality"].to_numpy(np.int64), np.diff(first))
    return fit_chain(lines, good | viterbi(lines, fit_chain(lines, good)))


def label_lines(docs: DataFrame, chain: Chain, keep: list[str], name: str = "quality") -> DataFrame:
    """The columns ``keep`` and a struct ``name`` with FIELDS, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 20 words or with over 30 % of
    its words in eight-word passages that it repeats; otherwise it is kept if
    at least half of its words stand in content lines. Null reads as empty.
    """

    def measured(column: pa.Array) -> list[pa.Array]:
        counts, slices = measure_texts(column)
        content = np.zeros((len(column), 3), np.int64)
        for start, stop, lines in slices:
            labels = viterbi(lines, chain)
            doc = np.repeat(np.arange(start, stop), np.diff(lines.first))
            for k, weight in enumerate((labels * lines.words, labels, np.ones(len(labels)))):
                content[:, k] += np.bincount(doc, weight, len(column)).astype(np.int64)
        return [pa.array(x) for x in np.concatenate([counts, content], axis=1).T]

    found = map_texts(docs, measured, FIELDS, keep, name)
    q = lambda field: F.col(f"`{name}`.{field}")
    failed = (q("n_words") < MIN_WORDS) | (100 * q("n_repeat_words") > MAX_REPEAT_PERCENT * q("n_words"))
    kept = ~failed & (q("content_words") >= MIN_CONTENT_SHARE * q("n_words"))
    return found.withColumn(name, F.struct(F.col(f"`{name}`.*"), failed.alias("base_failed"), kept.alias("kept")))


def keep_content_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns."""
    found = label_lines(docs, train_chain(docs, labels), docs.columns, "line_quality")
    return found.where("line_quality.kept").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition counts of each document and whether it is kept as content."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    return label_lines(docs, train_chain(docs, labels), ["doc_id"]).select(
        "doc_id",
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")],
        "quality.content_words",
    )
