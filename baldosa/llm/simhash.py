"""SimHash near-duplicates: fingerprints linked within a few bits and their components.

A text's fingerprint is the bitwise majority of its shingles' XXH64 hashes.
Near fingerprints are found through their counts of set bits: the 64 bits are
cut into 32 segments of two, and a fingerprint becomes the vector of its
segments' bit counts. The Manhattan distance of two such vectors never
exceeds the number of differing bits, so a range join on the vectors finds
every pair and a bit comparison then settles it.

The range join works on a grid. The segments form eight groups; vectors at
Manhattan distance 4 or less differ in at most four groups, so they share a
grid cell over the other four. Each distinct fingerprint is put into its
cell on all 70 choices of four groups. Cells with many fingerprints are cut
into blocks that meet two by two in separate tasks, and a task passes on only
enough links to keep what it found connected, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baldosa.llm.components import connected_components
from baldosa.llm.map_texts import map_texts
from baldosa.llm.text_bytes import find_words, not_space, text_slices
from baldosa.session import materialize
from baldosa.sources.tables import read_table

SEED = 42
GROUPS = 8
MAX_BITS = 4
CELL_BLOCK = 2048
SWEEP_ROWS = 24
_EVEN = 0x5555555555555555


def fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """Unsigned 64-bit fingerprints of the lower-cased texts of an Arrow column."""
    out = np.zeros(len(column), np.uint64)
    digest = xxhash.xxh64_digest
    for part in text_slices(column, lower=True):
        inside = not_space(part.data)
        words = find_words(inside, part.offsets)
        if not len(words.starts):
            continue
        inside[words.ends] = True
        joined = part.data[inside]
        ends = np.cumsum(words.ends - words.starts + 1) - 1
        joined[ends] = 32
        starts = np.append(0, ends[:-1] + 1)
        counts = np.diff(words.first)
        shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
        first = np.cumsum(shingles) - shingles
        at = np.arange(shingles.sum()) + np.repeat(words.first[:-1] - first, shingles)
        last = np.minimum(at + shingle, np.repeat(words.first[1:], shingles)) - 1
        text = joined.tobytes()
        full = np.flatnonzero(shingles)
        edges = np.append(first[full], shingles.sum())
        for a, b in _runs(edges):
            lo, hi = edges[a], edges[b]
            bounds = zip(starts[at[lo:hi]].tolist(), ends[last[lo:hi]].tolist())
            hashes = b"".join([digest(text[s:e], SEED) for s, e in bounds])
            bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
            ones = np.add.reduceat(bits, edges[a:b] - lo, axis=0, dtype=np.int64)
            major = np.packbits(2 * ones > shingles[full[a:b], None], axis=1)
            out[part.start + full[a:b]] = major.view(">u8").ravel()
    return out


def _runs(edges: np.ndarray, limit: int = 1 << 17) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``limit`` shingles together."""
    a, texts = 0, len(edges) - 1
    while a < texts:
        b = min(texts, max(a + 1, int(np.searchsorted(edges, edges[a] + limit, "right")) - 1))
        yield a, b
        a = b


def add_fingerprint(docs: DataFrame, key: str, text: str = "text", shingle: int = 4) -> DataFrame:
    """Columns ``key``, ``row`` (a hash of key and text) and ``fingerprint``, a signed 64-bit integer (0 for no words or null)."""

    def hashed(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(fingerprints(texts, shingle).view(np.int64))]

    keyed = docs.select(F.col(key).alias("key"), F.xxhash64(key, text).alias("row"), F.col(text).alias("text"))
    return map_texts(keyed, hashed, "bits long", ["key", "row"], "made").select("key", "row", F.col("made.bits").alias("fingerprint"))


def _count_code(bits: np.ndarray) -> np.ndarray:
    """The bit counts of two-bit segments in unary: their codes differ in as many bits as the counts differ."""
    even = np.uint64(_EVEN)
    high = bits >> np.uint64(1)
    return ((bits | high) & even) | (((bits & high) & even) << np.uint64(1))


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs within max_bits: the Manhattan distance of the counts first, the exact bits after."""
    near = np.bitwise_count(_count_code(a) ^ _count_code(b)) <= max_bits
    near[near] = np.bitwise_count((a ^ b)[near]) <= max_bits
    return near


_GROUP_MASKS = [((1 << 64 // GROUPS) - 1) << (64 // GROUPS * i) for i in range(GROUPS)]
_GRIDS = list(combinations(range(GROUPS), GROUPS - MAX_BITS))


def _in_first_grid(a: np.ndarray, b: np.ndarray, grid: np.ndarray) -> np.ndarray:
    """True where no earlier grid has both fingerprints in one cell: that of their first equal groups."""
    apart = _count_code(a) ^ _count_code(b)
    equal = np.column_stack([(apart & np.uint64(m)) == 0 for m in _GROUP_MASKS])
    equal &= np.cumsum(equal, axis=1) <= GROUPS - MAX_BITS
    own = np.array([[k in chosen for k in range(GROUPS)] for chosen in _GRIDS])
    return (equal == own[grid]).all(axis=1)


def _spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among the distinct fingerprints of one cell block."""
    found, rest = [], prints
    while len(rest) > 1:
        queue, rest = [rest[:1]], rest[1:]
        while queue and len(rest):
            reached = queue.pop()
            for one in reached:
                near = _near(np.full(len(rest), one), rest, max_bits)
                if near.any():
                    found.append((np.full(near.sum(), one), rest[near]))
                    queue.append(rest[near])
                    rest = rest[~near]
    return found


def _cell_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of the cell blocks in rows sorted by block; a block may span batches.

    A link is left to the first grid that has both ends in one cell: what is
    connected there needs no link here.
    """
    held: list[np.ndarray] = []

    def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.flatnonzero(np.append(True, (rows[1:, :4] != rows[:-1, :4]).any(axis=1)))
        sizes = np.diff(np.append(edges, len(rows)))
        prints = np.ascontiguousarray(rows[:, 4]).view(np.uint64)
        found = []
        for a, n in zip(edges[sizes > SWEEP_ROWS], sizes[sizes > SWEEP_ROWS]):
            found += [(x, y, np.full(len(x), rows[a, 0])) for x, y in _spanning_links(np.unique(prints[a : a + n]), max_bits)]
        small = np.flatnonzero(np.repeat(sizes <= SWEEP_ROWS, sizes))
        block_end = np.repeat(edges + sizes, sizes)
        for step in range(1, SWEEP_ROWS):
            small = small[small + step < block_end[small]]
            if not len(small):
                break
            a, b = prints[small], prints[small + step]
            near = _near(a, b, max_bits)
            found.append((a[near], b[near], rows[small[near], 0]))
        if found:
            a, b, grid = (np.concatenate(x) for x in zip(*found))
            first = _in_first_grid(a, b, grid)
            yield pa.RecordBatch.from_arrays([pa.array(x[first].view(np.int64)) for x in (a, b)], ["a", "b"])

    for batch in batches:
        if batch.num_rows:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            rows = np.concatenate([*held, rows])
            last = rows[-1, :4]
            cut = len(rows) - int((rows[::-1, :4] == last).all(axis=1).argmin() or len(rows))
            held = [rows[cut:]]
            if cut:
                yield from links(rows[:cut])
    if held:
        yield from links(held[0])


def near_fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Columns ``a`` and ``b``: links that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one column of distinct fingerprints. Two that are within
    reach are always connected by a path of returned links, each of which
    joins fingerprints within ``max_bits``. ``max_bits`` is at most 4: beyond
    that four equal groups are not certain.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    f = F.col("f")
    high = F.shiftrightunsigned(f, 1)
    even = F.lit(_EVEN)
    counts = f.bitwiseOR(high).bitwiseAND(even).bitwiseOR(F.shiftleft(f.bitwiseAND(high).bitwiseAND(even), 1))
    masks = [np.uint64(sum(_GROUP_MASKS[k] for k in chosen)).astype(np.int64).item() for chosen in _GRIDS]
    cells = F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in masks])
    placed = prints.toDF("f").withColumn("counts", counts).select("f", F.posexplode(cells).alias("grid", "cell"))
    shared = placed.groupBy("grid", "cell").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / CELL_BLOCK).cast("int")
    met = (
        placed.join(shared, ["grid", "cell"])
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("f"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("grid", "cell", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "f")
    )
    keys = ["grid", "cell", "p", "q"]
    return (
        met.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(lambda batches: _cell_links(batches, max_bits), "a long, b long")
        .distinct()
    )


def near_duplicate_components(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: ``key``, ``fingerprint`` (long), ``component_id``, ``row`` and ``root``.

    ``component_id`` is the smallest key reachable over links of at most
    ``max_bits`` differing bits, the document's own included. Texts without
    words and null texts have fingerprint zero and are linked like any other.
    Repeated rows stay and share a component; a component whose keys are all
    null has a null id. ``row`` is a hash of key and text, ``root`` the smallest
    fingerprint of the component. An empty table gives an empty table.
    """
    prints = materialize(add_fingerprint(docs, key, text, shingle))
    groups = materialize(prints.groupBy("fingerprint").agg(F.min("key").alias("least")))
    roots = connected_components(near_fingerprint_links(groups.select("fingerprint"), max_bits))
    rooted = groups.join(roots, groups["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id", "root")
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id", "row", "root")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each component, with its columns: the one with the smallest doc_id.

    Documents without an id belong to the group of their texts like others and
    stay only where the whole group has none. Among rows with the same id in
    one group a single row stays.
    """
    found = near_duplicate_components(docs, shingle=shingle, max_bits=max_bits)
    first = found.where("doc_id <=> component_id").groupBy("root").agg(F.min("row").alias("row"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    chosen = docs.select(F.struct(*columns).alias("doc"), F.xxhash64("doc_id", "text").alias("row")).join(first, "row")
    numbered = chosen.withColumn("turn", F.row_number().over(Window.partitionBy("row").orderBy(F.lit(0))))
    return numbered.where("turn = 1").select("doc.*")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate component of every document, by four-word shingles and at most four differing bits.

    ``fingerprint`` is given as 16 lower-case hexadecimal digits.
    """
    found = near_duplicate_components(read_table(spark, tables, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
