"""Language-model scores of documents: prediction by partial matching over bytes.

The model is a trie of byte contexts with the counts of what followed them in
the training texts. A byte is predicted from the last five bytes; if it never
followed those, the model escapes to the last four, three, two, one, to the
bytes' overall counts, then to all bytes alike. Each different byte seen in a
context gives half of one of its counts to the escape, and bytes already ruled
out by a longer context are left out of the shorter ones' counts (symbol
exclusion). Every text ends in an end mark, which is predicted like a byte. A
score is the sum of the logarithms.

Nothing that grows with the corpus is broadcast or held in one place.
Documents are dealt into blocks of bounded size. A block lists its distinct
words and six-byte strings with their training counts, the lists are summed
by key across blocks, and each block gets back the totals and the costs of
just its own keys. Both uses of the blocks read one and the same shuffle.
The counts of three-byte strings, at most 2^24 rows, are summed beforehand:
they hold the statistics of all shorter contexts. So strings only have to meet
by their last three context bytes, which bounds a group on any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baldosa.llm.map_texts import id_remainder
from baldosa.llm.text_bytes import RangeHasher, TextSlice, find_words, not_space, text_slices
from baldosa.session import materialize
from baldosa.sources.tables import read_table

ORDER = 5
SHORTEST = 3
BLOCK_BYTES = 20 << 20
SLICE_BYTES = 1 << 20
MERGE_KEYS = 3 << 19
BLOCKS_A_PART = 64
WORD, STRING = 0, 1
_END_MARK = 0xFF
_END_WORD = np.int64(1)


def _strings(part: TextSlice) -> np.ndarray:
    """For each position of a slice, its byte and the ORDER before it as one number.

    The line break that closes a text stands for its end mark, which also
    fills the places before a text's first byte; UTF-8 never uses that byte.
    """
    data = part.data.astype(np.uint64)
    data[part.offsets[1:] - 1] = _END_MARK
    keys = data.copy()
    for back in range(1, ORDER + 1):
        keys[back:] |= data[:-back] << np.uint64(8 * back)
    for place in range(ORDER):
        at = part.offsets[:-1] + place
        at = at[at < part.offsets[1:]]
        known = (1 << (8 * (place + 1))) - 1
        keys[at] = (keys[at] & np.uint64(known)) | np.uint64(((1 << (8 * (ORDER + 1))) - 1) ^ known)
    return keys.view(np.int64)


def _word_keys(part: TextSlice, hasher: RangeHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a slice and the first word of each text."""
    words = find_words(not_space(part.data), part.offsets)
    return hasher(part.data, words.starts, words.ends).view(np.int64), words.first


def _total(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and the sums of their counts."""
    joined = np.concatenate(keys)
    order = np.argsort(joined, kind="stable")
    joined = joined[order]
    first = np.flatnonzero(np.diff(joined, prepend=joined[:1] - 1)) if len(joined) else order
    return joined[first], np.add.reduceat(np.concatenate(counts)[order], first) if len(first) else first


def _count_block(texts: pa.Table) -> pa.Table:
    """The distinct words and strings of a block with their counts in its training texts."""
    block = texts["block"][0].as_py()
    hasher, learns = RangeHasher(), texts["learns"].to_numpy().astype(bool)
    found = {WORD: ([np.array([_END_WORD])], [np.array([learns.sum()])]), STRING: ([], [])}
    for part in text_slices(texts["text"], lower=True, size=SLICE_BYTES):
        words, first = _word_keys(part, hasher)
        own = learns[part.start : part.stop]
        for kind, keys, sizes in ((WORD, words, np.diff(first)), (STRING, _strings(part), np.diff(part.offsets))):
            learnt = np.repeat(own, sizes)
            distinct, counts = np.unique(keys[learnt], return_counts=True)
            others = np.unique(keys[~learnt])
            found[kind][0].extend([distinct, others])
            found[kind][1].extend([counts, np.zeros(len(others), np.int64)])
            if sum(map(len, found[kind][0])) > MERGE_KEYS:
                found[kind] = tuple([x] for x in _total(*found[kind]))
    totals = {kind: _total(*lists) for kind, lists in found.items()}
    kinds = np.repeat(np.array(list(totals), np.int8), [len(k) for k, _ in totals.values()])
    keys, counts = (np.concatenate(x) for x in zip(*totals.values()))
    columns = [np.full(len(keys), block, np.int32), kinds, keys, counts]
    return pa.table(dict(zip(("block", "kind", "key", "n"), map(pa.array, columns))))


def _short_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct three-byte strings of each slice of the texts with their training counts."""
    for batch in batches:
        learns = batch.column("learns").to_numpy(zero_copy_only=False)
        for part in text_slices(batch.column("text"), lower=True, size=SLICE_BYTES):
            keys = (_strings(part) & 0xFFFFFF).astype(np.int32)
            learnt = np.repeat(learns[part.start : part.stop], np.diff(part.offsets))
            distinct, counts = np.unique(keys[learnt], return_counts=True)
            others = np.setdiff1d(keys[~learnt], distinct)
            found = [np.append(distinct, others), np.append(counts, np.zeros(len(others), np.int64))]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["string", "n"])


def _shorter_costs(seen: np.ndarray, shorter: list[np.ndarray]) -> np.ndarray:
    """log10 probabilities of all bytes after escaping from some contexts: a row of 256 for each.

    ``seen`` marks the bytes that followed each context; ``shorter`` holds the
    counts of the bytes after each of the shorter contexts that they share.
    """
    out, cost = seen.copy(), np.zeros(seen.shape)
    for counts in shorter:
        left = np.where(out, 0, counts)
        kinds = (left > 0).sum(axis=1, keepdims=True)
        share = np.where(left > 0, left - 0.5, kinds / 2) / np.maximum(left.sum(axis=1, keepdims=True), 1)
        cost += np.where(out, 0, np.log10(np.where(kinds > 0, share, 1)))
        out |= left > 0
    return cost - np.where(out, 0, np.log10(np.maximum(256 - out.sum(axis=1, keepdims=True), 1)))


def context_costs(strings: pa.Table, followers: np.ndarray, pairs: np.ndarray) -> pa.Table:
    """log10 probabilities of the last byte of each string after the others.

    ``strings`` (key, n) holds all strings that share their last SHORTEST
    context bytes, n being the training count, for one or more such contexts
    that agree in the last two bytes. ``followers`` counts the bytes after
    those two, ``pairs`` the bytes after each single byte.
    """
    keys, counts = strings["key"].to_numpy(), strings["n"].to_numpy().astype(float)
    cost, open_rows = np.zeros(len(keys)), np.ones(len(keys), bool)
    longer = None
    for order in range(ORDER, SHORTEST - 1, -1):
        nodes, node = np.unique(keys & ((1 << (8 * (order + 1))) - 1), return_inverse=True)
        seen = np.bincount(node, counts, len(nodes))
        contexts, context = np.unique(nodes >> 8, return_inverse=True)
        total = np.bincount(context, seen, len(contexts))
        kinds = np.bincount(context, seen > 0, len(contexts))
        if longer is None:
            left, left_kinds = total[context[node]], kinds[context[node]]
        else:
            above, above_context, above_seen, first_row = longer
            there = above_seen > 0
            ruled_out = np.bincount(above_context, seen[node[first_row]] * there, above_context.max(initial=-1) + 1)
            ruled_kinds = np.bincount(above_context, there, above_context.max(initial=-1) + 1)
            left = total[context[node]] - ruled_out[above_context[above]]
            left_kinds = kinds[context[node]] - ruled_kinds[above_context[above]]
        hit = open_rows & (seen[node] > 0)
        cost[hit] += np.log10((seen[node[hit]] - 0.5) / left[hit])
        escapes = open_rows & ~hit & (left_kinds > 0)
        cost[escapes] += np.log10(left_kinds[escapes] / 2 / left[escapes])
        open_rows &= ~hit
        longer = (node, context, seen, np.unique(node, return_index=True)[1])
    if open_rows.any():
        followed = np.zeros((len(contexts), 256), bool)
        followed[context[seen > 0], nodes[seen > 0] & 0xFF] = True
        costs = _shorter_costs(followed, [followers, pairs[contexts[0] & 0xFF], pairs.sum(axis=0)])
        cost[open_rows] += costs[context[node[open_rows]], keys[open_rows] & 0xFF]
    return pa.table({"kind": pa.array(np.full(len(keys), STRING, np.int8)), "key": strings["key"], "value": pa.array(cost)})


def _by_key(known: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys of one kind in order and their values."""
    of_kind = known["kind"].to_numpy() == kind
    keys = known["key"].to_numpy()[of_kind]
    order = np.argsort(keys)
    return keys[order], known["value"].to_numpy()[of_kind][order]


def _score_block(texts: pa.Table, known: pa.Table) -> pa.Table:
    """The sums of a block's documents over what is known of their words and strings."""
    rows = texts.num_rows
    word_keys, word_counts = _by_key(known, WORD)
    string_keys, string_costs = _by_key(known, STRING)
    end_count = word_counts[np.searchsorted(word_keys, _END_WORD)] if rows else 0.0
    sums = np.zeros((rows, 3))
    scores = np.zeros(rows)
    hasher = RangeHasher()
    for part in text_slices(texts["text"], lower=True, size=SLICE_BYTES):
        words, first = _word_keys(part, hasher)
        counts = np.append(word_counts[np.searchsorted(word_keys, words)], 0)
        at = slice(part.start, part.stop)
        run = lambda values: np.diff(np.append(0.0, np.cumsum(values))[first])
        sums[at] = np.column_stack([np.diff(first) + 1, run(counts[:-1] > 0) + (end_count > 0), run(np.log10(counts[:-1] + 0.5)) + np.log10(end_count + 0.5)])
        scores[at] = np.add.reduceat(string_costs[np.searchsorted(string_keys, _strings(part))], part.offsets[:-1])
    own_words = np.zeros(rows, np.int64)
    own_words[:1] = known["own"].to_numpy().sum()
    return pa.table(
        {
            "key": texts["key"],
            "learns": texts["learns"],
            "n_tokens": pa.array(sums[:, 0].astype(np.int64)),
            "n_known": pa.array(sums[:, 1].astype(np.int64)),
            "log_counts": pa.array(sums[:, 2]),
            "score": pa.array(scores),
            "own_words": pa.array(own_words),
        }
    )


def score_texts(docs: DataFrame, learns: Column, key: str = "doc_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``key``, ``learns``, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from the documents where ``learns`` is true. Texts are
    lower-cased (A-Z) and null reads as empty: a text of the end mark alone.
    ``score`` is the model's log10 probability of the text; ``base_score`` is
    that of its blank-separated words and end under smoothed word counts.
    ``n_known`` counts tokens that the training texts have. Repeated rows
    count each time; an empty table gives an empty table.
    """
    total = docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    frame = docs.select(
        F.pmod(F.xxhash64(key, "text"), F.lit(blocks)).cast("int").alias("block"),
        F.col(key).alias("key"),
        F.coalesce(learns, F.lit(False)).alias("learns"),
        F.col("text").cast("string").alias("text"),
    )
    # The statistics of contexts of up to two bytes: who follows two bytes (a row for each two), and who follows one.
    short = frame.select("learns", "text").mapInArrow(_short_strings, "string int, n long").groupBy("string").agg(F.sum("n").alias("n"))
    short = materialize(short)
    pairs = np.zeros(1 << 16, np.int64)
    for pair, n in short.groupBy(F.col("string").bitwiseAND(0xFFFF)).agg(F.sum("n")).collect():
        pairs[pair] = n
    parts = min(256, 1 + blocks // BLOCKS_A_PART)
    followers = short.groupBy(F.shiftright("string", 8).cast("long").alias("last")).agg(
        F.collect_list(F.col("string").bitwiseAND(0xFF)).alias("byte"), F.collect_list("n").alias("n")
    )
    followers = followers.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def costs_after(strings: pa.Table, known: pa.Table) -> pa.Table:
        after = np.zeros(256, np.int64)
        if known.num_rows:
            after[known["byte"][0].as_py()] = known["n"][0].as_py()
        return context_costs(strings, after, pairs.reshape(256, 256))

    listed = frame.groupBy("block").applyInArrow(_count_block, "block int, kind byte, key long, n long")
    same_key = Window.partitionBy("kind", "key")
    totals = listed.select(
        "block",
        "kind",
        "key",
        F.sum("n").over(same_key).alias("total"),
        F.min("block").over(same_key).alias("home"),
    )
    # All branches share one shuffle of the lists: the sums take part in both conditions, so that these stay above it,
    # and the left join (each string has its cost) puts no condition below it. Its keys keep the lists where they are.
    words = totals.where((F.col("kind") == WORD) | (F.col("total") < 0))
    strings = totals.where((F.col("kind") == STRING) | (F.col("total") < 0))
    last = F.shiftright("key", 8).bitwiseAND(0xFFFF).alias("last")
    part = (F.shiftright("key", 24).bitwiseAND(0xFF) % parts).cast("int").alias("part")
    distinct_strings = strings.where("block = home").select("key", F.col("total").alias("n"), last, part)
    meeting = distinct_strings.groupBy("last", "part").cogroup(followers.groupBy("last", "part"))
    costs = meeting.applyInArrow(costs_after, "kind byte, key long, value double")
    own = ((F.col("block") == F.col("home")) & (F.col("total") > 0)).cast("int").alias("own")
    known = words.select("block", "kind", "key", F.col("total").cast("double").alias("value"), own).union(
        strings.join(costs, ["kind", "key"], "left").select("block", "kind", "key", "value", F.lit(0).alias("own"))
    )
    schema = frame.select("key", "learns").schema
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("log_counts", "double"), ("score", "double"), ("own_words", "long")):
        schema = schema.add(name, kind)
    scored = materialize(frame.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_score_block, schema))
    tokens, distinct = scored.agg(F.sum(F.when(F.col("learns"), F.col("n_tokens"))), F.sum("own_words")).first()
    tokens, distinct = tokens or 0, distinct or 0
    base = F.col("log_counts") - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (distinct + 1)))
    return scored.select(
        F.col("key").alias(key), "learns", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score"
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Language-model score of every document, learnt from all but a held-out fifth."""
    held_out = id_remainder(F.col("doc_id"), 5) == 1
    scores = score_texts(read_table(spark, tables, "documents"), ~held_out)
    return scores.select(
        "doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
