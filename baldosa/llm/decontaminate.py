"""Benchmark decontamination: verbatim passages of test items found through suffix arrays.

Each slice of the training texts gets a suffix array: its word positions in
the order of the text that follows them. Positions whose first words begin no
test passage can't match and are left out (a sparse suffix array). Every test
suffix is then binary-searched, and hits that continue each other are merged
into the longest verbatim matches with their places.

A benchmark of bounded size is broadcast, and all documents pass by it once
without a shuffle. The passages of a larger one stay in Spark: a bit table of
fixed size picks the places of the documents that may match, and these are
joined with the passages.
"""

from __future__ import annotations

from bisect import bisect_left
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baldosa.llm.map_texts import let, lower_ascii, map_texts
from baldosa.llm.text_bytes import RangeHasher, find_words, letters_and_digits, text_slices
from baldosa.session import materialize
from baldosa.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
ANCHOR_WORDS = 3
BLOCK_BYTES = 16 << 20
_FILTER_BITS = 20
_JOIN_FILTER_BITS = 26


class TestSuffixes(NamedTuple):
    """The test suffixes, with the hash of each one's first words as its anchor."""

    texts: list[bytes]
    words: np.ndarray
    items: np.ndarray
    places: np.ndarray
    names: list[str]
    anchors: np.ndarray


def test_windows(benchmark: DataFrame, window: int = WINDOW_WORDS, item: str = "item_id", text: str = "text") -> DataFrame:
    """Columns ``item``, ``place``, ``n`` and ``passage``: every run of ``window`` words, or all words of a shorter item."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1))
    cut = let(F.col("words"), lambda w: F.transform(starts, lambda i: F.array_join(F.slice(w, i, window), " ")))
    return (
        benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), lower_ascii(F.col(text)).alias("t"))
        .select("item", F.regexp_extract_all("t", F.lit(WORD), F.lit(0)).alias("words"))
        .where(F.size("words") > 0)
        .select("item", F.least(F.size("words"), F.lit(window)).alias("n"), F.posexplode(cut).alias("place", "passage"))
        .distinct()
    )


def _test_block(rows: list) -> TestSuffixes:
    names = sorted({r["item"] for r in rows})
    index = {name: i for i, name in enumerate(names)}
    texts = [r["passage"].encode() for r in rows]
    hasher = RangeHasher()
    words = np.array([r["n"] for r in rows], np.int64)
    anchors = np.zeros(len(rows), np.uint64)
    joined = b"\n".join(texts) + b"\n"
    ends = np.cumsum([len(t) + 1 for t in texts])
    data = np.frombuffer(joined, np.uint8)
    for start in range(0, len(rows), 1 << 14):
        stop = min(len(rows), start + (1 << 14))
        low = int(ends[start - 1]) if start else 0
        part = data[low : ends[stop - 1]]
        found = find_words(letters_and_digits(part), np.append(0, ends[start:stop] - low))
        single = hasher(part, found.starts, found.ends)
        first = found.first[:-1]
        anchors[start:stop] = hasher.sums(single, first, first + np.minimum(words[start:stop], ANCHOR_WORDS))
    order = np.argsort(anchors)
    return TestSuffixes(
        [texts[i] for i in order],
        words[order],
        np.array([index[r["item"]] for r in rows], np.int64)[order],
        np.array([r["place"] for r in rows], np.int64)[order],
        names,
        anchors[order],
    )


class _Matcher:
    """Searches the test suffixes in the texts of Arrow batches."""

    def __init__(self, block, window: int) -> None:
        self.block, self.window = block, window

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        tests: TestSuffixes = self.block.value
        lengths = sorted({min(int(n), ANCHOR_WORDS) for n in np.unique(tests.words)})
        known = np.zeros(1 << _FILTER_BITS, bool)
        known[tests.anchors >> np.uint64(64 - _FILTER_BITS)] = True
        hasher, counts, found = RangeHasher(), np.zeros(len(column), np.int64), []
        for part in text_slices(column, lower=True):
            inside = letters_and_digits(part.data)
            words = find_words(inside, part.offsets)
            counts[part.start : part.stop] = np.diff(words.first)
            if not len(words.starts) or not len(tests.anchors):
                continue
            single = hasher(part.data, words.starts, words.ends)
            text_end = np.repeat(words.first[1:], np.diff(words.first))
            candidates, anchors = [], []
            for n in lengths:
                at = np.arange(len(single) - n + 1)
                keys = hasher.sums(single, at, at + n)
                at = at[known[keys >> np.uint64(64 - _FILTER_BITS)]]
                at = at[at + n <= text_end[at]]
                place = np.searchsorted(tests.anchors, keys[at])
                hit = tests.anchors[np.minimum(place, len(tests.anchors) - 1)] == keys[at]
                candidates.append(at[hit])
                anchors.append(keys[at[hit]])
            at = np.unique(np.concatenate(candidates))
            if len(at):
                text, last = part.data.tobytes(), np.minimum(at + self.window, text_end[at])
                found += self._search(tests, np.unique(np.concatenate(anchors)), text, words, at, last, part.start)
        return [pa.array(counts), self._matches(tests, found, len(column))]

    def _search(self, tests, anchors, text, words, at, last, row) -> list[np.ndarray]:
        """Rows (document, item, diagonal, from, to) of all places of the test suffixes with these anchors."""
        starts, ends = words.starts.tolist(), words.ends.tolist()
        suffixes = [b" ".join([text[starts[i] : ends[i]] for i in range(a, b)]) for a, b in zip(at.tolist(), last.tolist())]
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        suffixes, positions = [suffixes[i] for i in order], at[order]
        low, high = np.searchsorted(tests.anchors, anchors), np.searchsorted(tests.anchors, anchors, "right")
        found = []
        for a, b in zip(low.tolist(), high.tolist()):
            for k in range(a, b):
                first = bisect_left(suffixes, tests.texts[k])
                stop = bisect_left(suffixes, tests.texts[k] + b"!", first)
                if stop > first:
                    places = positions[first:stop]
                    doc = np.searchsorted(words.first, places, "right") - 1
                    begin = places - words.first[doc]
                    item = np.full(len(places), tests.items[k])
                    found.append(np.column_stack([doc + row, item, begin - tests.places[k], begin, begin + tests.words[k]]))
        return found

    def _matches(self, tests, found, rows) -> pa.Array:
        """The longest matches of each document: hits on one diagonal that overlap become one."""
        hits = np.concatenate(found) if found else np.zeros((0, 5), np.int64)
        hits = hits[np.lexsort((hits[:, 3], hits[:, 2], hits[:, 1], hits[:, 0]))]
        new = np.ones(len(hits), bool)
        new[1:] = (hits[1:, :3] != hits[:-1, :3]).any(axis=1) | (hits[1:, 3] > hits[:-1, 3] + 1)
        first = np.flatnonzero(new)
        end = np.maximum.reduceat(hits[:, 4], first) if len(hits) else hits[:, 4]
        docs = hits[first, 0]
        names = pa.array(tests.names, pa.string()).take(pa.array(hits[first, 1]))
        runs = pa.StructArray.from_arrays([pa.array(hits[first, 3]), pa.array(end), names], ["first_word", "end_word", "item"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(docs, np.arange(rows + 1)).astype(np.int32)), runs)


def _passage_bits(column: pa.Array) -> list[pa.Array]:
    """The place of each passage in the bit table."""
    hasher, bits = RangeHasher(), np.zeros(len(column), np.int64)
    for part in text_slices(column, lower=True):
        words = find_words(letters_and_digits(part.data), part.offsets)
        single = hasher(part.data, words.starts, words.ends)
        bits[part.start : part.stop] = hasher.sums(single, words.first[:-1], words.first[1:]) >> np.uint64(64 - _JOIN_FILTER_BITS)
    return [pa.array(bits)]


class _Candidates:
    """Runs of words whose place in the bit table is taken, from the texts of Arrow batches."""

    def __init__(self, table, lengths: list[int]) -> None:
        self.table, self.lengths = table, lengths

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        table, hasher = self.table.value, RangeHasher()
        sizes, begins, passages = np.zeros(len(column), np.int64), [], []
        for part in text_slices(column, lower=True):
            words = find_words(letters_and_digits(part.data), part.offsets)
            if not len(words.starts):
                continue
            single = hasher(part.data, words.starts, words.ends)
            text_end = np.repeat(words.first[1:], np.diff(words.first))
            places = []
            for n in self.lengths:
                at = np.arange(max(0, len(single) - n + 1))
                at = at[at + n <= text_end[at]]
                bits = hasher.sums(single, at, at + n) >> np.uint64(64 - _JOIN_FILTER_BITS)
                at = at[(table[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) > 0]
                places.append(np.column_stack([at, at + n]))
            places = np.concatenate(places)
            places = places[np.argsort(places[:, 0], kind="stable")]
            doc = np.searchsorted(words.first, places[:, 0], "right") - 1
            sizes[part.start : part.stop] = np.bincount(doc, minlength=part.stop - part.start)
            begins.append(places[:, 0] - words.first[doc])
            text, starts, ends = part.data.tobytes(), words.starts, words.ends
            passages += [b" ".join([text[starts[i] : ends[i]] for i in range(a, b)]).decode() for a, b in places.tolist()]
        begin = pa.array(np.concatenate(begins) if begins else np.zeros(0, np.int64))
        runs = pa.StructArray.from_arrays([begin, pa.array(passages, pa.string())], ["begin", "passage"])
        return [pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), runs)]


def _count_words(column: pa.Array) -> list[pa.Array]:
    counts = np.zeros(len(column), np.int64)
    for part in text_slices(column, lower=True):
        counts[part.start : part.stop] = np.diff(find_words(letters_and_digits(part.data), part.offsets).first)
    return [pa.array(counts)]


def _join_passages(frame: DataFrame, windows: DataFrame, columns: list[str]) -> DataFrame:
    """``columns``, n_words and matches of each text, by a join of its likely passages with the test windows.

    Texts are known by their digest, so rows need no key and equal texts are
    compared once.
    """
    bits = map_texts(windows, _passage_bits, "at long", [], "bit", "passage").select("bit.at")
    taken = bits.groupBy(F.shiftright("at", 6).alias("cell")).agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits")).toArrow()
    table = np.zeros(1 << (_JOIN_FILTER_BITS - 6), np.uint64)
    table[taken["cell"].to_numpy()] = taken["bits"].to_numpy().view(np.uint64)
    lengths = sorted(r["n"] for r in windows.select("n").distinct().collect())
    candidates = _Candidates(frame.sparkSession.sparkContext.broadcast(table), lengths)

    digest = F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256)
    texts = frame.select(*columns, "text", digest.alias("digest"))
    near = map_texts(texts, candidates, "runs array<struct<begin long, passage string>>", ["digest"], "near")
    hits = (
        near.select("digest", F.inline("near.runs"))
        .distinct()
        .join(windows, "passage")
        .groupBy("digest", "item", (F.col("begin") - F.col("place")).alias("diagonal"), "begin")
        .agg(F.max(F.col("begin") + F.col("n")).alias("end"))
    )
    following = Window.partitionBy("digest", "item", "diagonal").orderBy("begin")
    matches = (
        hits.withColumn("run", F.col("begin") - F.row_number().over(following))
        .groupBy("digest", "item", "diagonal", "run")
        .agg(F.min("begin").alias("first_word"), F.max("end").alias("end_word"))
        .groupBy("digest")
        .agg(F.collect_list(F.struct("first_word", "end_word", "item")).alias("matches"))
    )
    counted = map_texts(texts, _count_words, "n_words long", [*columns, "digest"], "size")
    return counted.join(matches, "digest", "left").select(
        *columns, "size.n_words", F.coalesce("matches", F.array().cast(matches.schema["matches"].dataType)).alias("matches")
    )


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    keep: list[str],
    name: str = "leak",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The columns ``keep`` of docs and a struct ``name``: n_words, n_hit, items and matches.

    ``matches`` holds the longest verbatim matches of at least ``window``
    words (or of a whole shorter item) as first_word, end_word and item;
    ``n_hit`` counts words inside any of them and ``items`` lists the item ids
    as sorted strings. Null and empty texts have no words, an item with a
    null id counts under the empty id, and repeated rows are judged alike.
    With an empty benchmark nothing matches. Test windows of more than
    ``block_bytes`` are joined in Spark instead of being broadcast.
    """
    spark = docs.sparkSession
    windows = materialize(test_windows(benchmark, window))
    total = windows.agg(F.sum(F.octet_length("passage") + F.octet_length("item") + 32)).first()[0] or 0
    columns = [f"c{i}" for i in range(len(keep))]
    frame = docs.select(*[docs[f"`{c}`"].alias(k) for c, k in zip(keep, columns)], docs["text"].alias("text"))
    if total <= block_bytes:
        matcher = _Matcher(spark.sparkContext.broadcast(_test_block(windows.collect())), window)
        fields = "n_words long, matches array<struct<first_word long, end_word long, item string>>"
        frame = map_texts(frame, matcher, fields, columns, "found").select(*columns, "found.*")
    else:
        frame = _join_passages(frame, windows, columns)
    matches = F.array_sort("matches")
    union = F.aggregate(
        matches,
        F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("hit")),
        lambda a, m: F.struct(
            F.greatest(a["reach"], m["end_word"]).alias("reach"),
            (a["hit"] + F.greatest(F.lit(0), m["end_word"] - F.greatest(m["first_word"], a["reach"]))).alias("hit"),
        ),
        lambda a: a["hit"],
    )
    items = F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["item"])))
    leak = F.struct("n_words", union.alias("n_hit"), items.alias("items"), matches.alias("matches"))
    kept = [(c, k) for c, k in zip(keep, columns) if c != name]
    return frame.select(*[F.col(k).alias(c) for c, k in kept], leak.alias(name))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns."""
    found = find_benchmark_passages(docs, benchmark, docs.columns, "benchmark_leak")
    return found.where("benchmark_leak.n_hit = 0").select(*[F.col(f"`{c}`") for c in docs.columns])


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that lie in a verbatim ten-word passage of a benchmark item, and a digest of those items."""
    docs, benchmark = read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    return find_benchmark_passages(docs, benchmark, ["doc_id"]).select(
        "doc_id",
        "leak.n_words",
        "leak.n_hit",
        F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.items", ","), 256).alias("items_sha256"),
        (F.col("leak.n_hit") > 0).alias("contaminated"),
    )
