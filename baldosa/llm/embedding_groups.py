"""Groups of near-equal vectors, found through an inverted multi-index.

Two codebooks, one for each half of the vectors, form a grid of cells: a
vector lies in the cell of its two nearest entries. Its near-duplicates lie
in the same cell or just across a border. For every vector the cells are
visited from the nearest on, until a target share of the vectors at the
least allowed cosine is certain to lie in the visited ones, and everything
that meets in a cell is compared exactly.

Equal vectors are collapsed before, so a vector that is repeated very often
is compared once. Crowded cells are cut into blocks that meet two by two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from baldosa.llm.components import connected_components
from baldosa.llm.vectors import as_matrix, common_length, is_finite
from baldosa.session import materialize
from baldosa.sources.tables import read_table

SAMPLE = 10_000  # vectors that the codebooks and the reach are fitted on
MOST_ENTRIES = 512  # of one half's codebook: the grid has at most 262,144 cells
CELL_ROWS = 2048
BLOCK_ROWS = 8192
ROWS_AT_ONCE = 512


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _codebook(rows: np.ndarray, entries: int, random: np.random.Generator, passes: int = 20) -> np.ndarray:
    """Centres of the sample's k-means clusters."""
    book = rows[random.choice(len(rows), entries, replace=False)]
    for _ in range(passes):
        nearest = ((book * book).sum(axis=1) - 2 * rows @ book.T).argmin(axis=1)
        count = np.bincount(nearest, minlength=entries)
        total = np.zeros_like(book)
        np.add.at(total, nearest, rows)
        book = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], book)
    return book


def _borders(half: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, and the squared distances to its borders with the other entries."""
    apart = (book * book).sum(axis=1) - 2 * half @ book.T
    own = apart.argmin(axis=1)
    between = np.sqrt(((book[:, None] - book[None]) ** 2).sum(axis=2))
    between[between == 0] = np.inf
    beyond = apart - apart[np.arange(len(half)), own][:, None]
    return own, (beyond / (2 * between[own])) ** 2


def _reach(sample: np.ndarray, books: tuple, cosine: float, recall: float, random: np.random.Generator) -> float:
    """How far borders may lie so that ``recall`` of the vectors at the given cosine are in visited cells."""
    step = random.normal(size=sample.shape)
    step -= (step * sample).sum(axis=1, keepdims=True) * sample
    other = cosine * sample + np.sqrt(1 - cosine * cosine) * _unit(step)
    width, total = sample.shape[1] // 2, 0.0
    for cut, book in zip((slice(0, width), slice(width, None)), books):
        _, far = _borders(sample[:, cut], book)
        total = total + far[np.arange(len(sample)), _borders(other[:, cut], book)[0]]
    return float(np.quantile(total, recall)) if recall < 1 else 2 - 2 * cosine


def _visits(first: np.ndarray, second: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multi-sequence traversal: rows with the cells whose two distances add up to ``reach`` at most, nearest first."""
    by_first, by_second = first.argsort(axis=1, kind="stable"), second.argsort(axis=1, kind="stable")
    near, far = np.take_along_axis(first, by_first, 1), np.take_along_axis(second, by_second, 1)
    rows, left, right = [], [], []
    for rank in range(first.shape[1]):
        room = reach - near[:, rank]
        open_ = np.flatnonzero(room >= 0)
        if not len(open_):
            break
        many = (far[open_] <= room[open_, None]).sum(axis=1)
        row = np.repeat(open_, many)
        at = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)
        rows.append(row)
        left.append(by_first[row, rank])
        right.append(by_second[row, at])
    return np.concatenate(rows), np.concatenate(left), np.concatenate(right)


def _placed(nodes: DataFrame, books: tuple, reach: float) -> DataFrame:
    """Each vector in its own cell (``guest`` false) and in those it visits.

    Of two cells that could visit each other only the lower one does, so two
    vectors meet once.
    """
    entries = len(books[1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 2048):
                some = batch.slice(a, 2048)
                unit = _unit(as_matrix(some.column(1)))
                width = unit.shape[1] // 2
                i, first = _borders(unit[:, :width], books[0])
                j, second = _borders(unit[:, width:], books[1])
                row, left, right = _visits(first, second, reach)
                cell, own = left * entries + right, i * entries + j
                up = cell > own[row]
                row = np.append(np.arange(len(own)), row[up])
                guest = np.arange(len(row)) >= len(own)
                columns = [pa.array(np.append(own, cell[up])), pa.array(guest), *[c.take(pa.array(row)) for c in some.columns]]
                yield pa.RecordBatch.from_arrays(columns, ["cell", "guest", "node", "vector", "n"])

    kind = nodes.schema["vector"].dataType.simpleString()
    return nodes.select("node", "vector", "n").mapInArrow(place, f"cell long, guest boolean, node long, vector {kind}, n long")


def _links(unit: np.ndarray, guest: np.ndarray, block: np.ndarray, weight: np.ndarray, cosine: float) -> tuple:
    """Rows with links in a pair of blocks: their numbers, linked weight, and the first row each is connected to.

    Guests aren't compared with guests (they meet elsewhere), nor rows of one
    block where two blocks meet.
    """
    apart = (block != block[0]).any()

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        met = unit[a] @ unit[b].T >= cosine
        met &= ~(guest[a][:, None] & guest[b][None, :])
        met &= a[:, None] != b[None, :]
        return met & (block[a][:, None] != block[b][None, :]) if apart else met

    everyone = np.arange(len(unit))
    linked = np.zeros(len(unit), np.int64)
    for a in range(0, len(unit), ROWS_AT_ONCE):
        linked[a : a + ROWS_AT_ONCE] = near(everyone[a : a + ROWS_AT_ONCE], everyone) @ weight
    some = np.flatnonzero(linked)
    root, rest = np.full(len(unit), -1), some
    while len(rest):
        start, queue, rest = rest[0], [rest[:1]], rest[1:]
        root[start] = start
        while queue and len(rest):
            reached = queue.pop()
            met = near(reached[:ROWS_AT_ONCE], rest).any(axis=0)
            if len(reached) > ROWS_AT_ONCE:
                queue.append(reached[ROWS_AT_ONCE:])
            if met.any():
                root[rest[met]] = start
                queue.append(rest[met])
                rest = rest[~met]
    return some, linked[some], root[some]


def near_vector_groups(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95, target_recall: float = 0.999,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """One row per vector: ``key``, ``n_links`` (other rows within the cosine) and ``component_id``.

    ``component_id`` is the smallest key reachable over links, the vector's own
    included. Every returned link holds exactly; ``target_recall`` is the
    share of links at the very limit that are found (nearer ones are found
    more surely; 1 visits every cell that could hold one). Codebooks are fitted
    on 10,000 vectors, drawn by hash, and all vectors are indexed. Vectors that
    are null, zero or hold null or non-finite components link with nothing.
    Repeated rows link with each other. All vectors must have one length. An
    empty table gives an empty table.
    """
    rows = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector"))
    usable = rows.where(is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    distinct = usable.groupBy("vector").agg(F.count("*").alias("n"), F.min("key").alias("least"))
    # The numbers are stored with the table, so they stay the same when a task is repeated.
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()))
    common_length(nodes, "vector")
    sample = [r[0] for r in nodes.orderBy(F.xxhash64("vector"), "node").select("vector").limit(SAMPLE).collect()]
    if not sample:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    unit, random = _unit(np.array(sample, float)), np.random.default_rng(0)
    entries = int(min(max(1, np.ceil(np.sqrt(nodes.count() / cell_rows))), MOST_ENTRIES, len(unit)))
    width = unit.shape[1] // 2
    books = tuple(_codebook(half, entries, random) for half in (unit[:, :width], unit[:, width:]))
    placed = _placed(nodes, books, _reach(unit, books, cosine, target_recall, random))

    # At most one row for each cell of the grid, whose size is bounded.
    crowded = materialize(placed.groupBy("cell").agg(F.count("*").alias("held")).where(F.col("held") > BLOCK_ROWS))
    blocks = F.coalesce(F.ceil(F.col("held") / BLOCK_ROWS), F.lit(1)).cast("int")
    met = (
        placed.join(F.broadcast(crowded), "cell", "left")
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("cell", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "own", "guest", "node", "vector", "n")
    )

    def compared(table: pa.Table) -> pa.Table:
        numbers = {c: table.column(c).to_numpy() for c in ("own", "guest", "node", "n")}
        some, linked, root = _links(_unit(as_matrix(table.column("vector"))), numbers["guest"], numbers["own"], numbers["n"], cosine)
        return pa.table({"node": numbers["node"][some], "linked": linked, "root": numbers["node"][root]})

    grouped = met.repartition("cell", "p", "q").groupBy("cell", "p", "q")
    found = materialize(grouped.applyInArrow(compared, "node long, linked long, root long"))
    linked = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    roots = connected_components(found.select("node", "root"))
    named = nodes.join(linked, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = named.join(least, "root").select("vector", (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), "component_id")
    return rows.join(named, "vector", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "key").alias("component_id")
    )


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95 or more; ``kept`` marks the first vector of each group."""
    found = near_vector_groups(read_table(spark, tables, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
