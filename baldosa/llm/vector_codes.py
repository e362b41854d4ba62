"""Product codes of vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are refined over all vectors by integer k-means, so every run gives
the same entries on any partitioning. Finding the nearest entry goes through
a grid: a part falls into a coarse cell, and for each cell a task remembers
which entries can be the nearest to any point of it. An entry whose smallest
distance to the cell exceeds another entry's largest distance never is. Only
the remembered entries are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from baldosa.llm.vectors import as_matrix, common_length, is_finite
from baldosa.session import materialize, shared_dir
from baldosa.sources.tables import read_table

SCALE = 1024
LARGEST = 1 << 27  # squared distances of larger components would not fit 64 bits
CELL_BITS = 5
CELLS_HELD = 50_000
CELLS_AT_ONCE = 4096
PAIRS_AT_ONCE = 1 << 17


def _possible(cells: np.ndarray, book: np.ndarray) -> np.ndarray:
    """For each cell (a row of coarse coordinates), which entries may be the nearest to a point inside it."""
    width = 1 << CELL_BITS
    least = np.zeros((len(cells), len(book)), np.int64)
    most = np.zeros_like(least)
    for d in range(cells.shape[1]):
        # Few coarse coordinates occur on a dimension: bounds are worked out once for each.
        seen, at = np.unique(cells[:, d], return_inverse=True)
        low = (seen * width)[:, None] - book[None, :, d]
        high = low + width - 1
        outside = np.maximum(np.maximum(low, -high), 0)
        least += (outside * outside)[at]
        most += np.maximum(low * low, high * high)[at]
    return least <= most.min(axis=1, keepdims=True)


def _nearest(part: np.ndarray, book: np.ndarray, held: dict[bytes, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row (ties to the lower one) and its squared distance; ``held`` remembers cells."""
    coarse = np.ascontiguousarray(part >> CELL_BITS)
    keys, at = np.unique(coarse.view(f"V{coarse.itemsize * coarse.shape[1]}").ravel(), return_inverse=True)
    cells = keys.view(coarse.dtype).reshape(len(keys), -1)
    names = [k.tobytes() for k in keys]
    if len(held) > CELLS_HELD:
        held.clear()
    new = [i for i, name in enumerate(names) if name not in held]
    for a in range(0, len(new), CELLS_AT_ONCE):
        some = new[a : a + CELLS_AT_ONCE]
        held.update(zip([names[i] for i in some], np.packbits(_possible(cells[some], book), axis=1)))
    masks = np.array([held[name] for name in names])
    code, error = np.empty(len(part), np.int64), np.empty(len(part), np.int64)
    step = max(1, PAIRS_AT_ONCE // len(book))
    for a in range(0, len(part), step):
        row, entry = np.nonzero(np.unpackbits(masks[at[a : a + step]], axis=1, count=len(book)))
        apart = part[a + row] - book[entry]
        distance = np.einsum("ij,ij->i", apart, apart)
        first = np.flatnonzero(np.diff(row, prepend=-1))
        best = np.minimum.reduceat(distance, first)
        hit = np.flatnonzero(distance == best[row])
        error[a : a + len(first)] = best
        code[a : a + len(first)] = entry[hit[np.flatnonzero(np.diff(row[hit], prepend=-1))]]
    return code, error


def _refined(whole: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the rounded-down mean of the parts nearest to it; unused entries stay."""
    parts, entries, width = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        held: list[dict] = [{} for _ in range(parts)]
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = as_matrix(batch.column(0), np.int64).reshape(-1, parts, width)
            for p in range(parts):
                code, _ = _nearest(rows[:, p], books[p], held[p])
                count[p] += np.bincount(code, minlength=entries)
                np.add.at(total[p], code, rows[:, p])
        part, entry = np.nonzero(count)
        columns = [part, entry, count[part, entry], *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)

    names = ["part", "entry", "n", *[f"s{i}" for i in range(width)]]
    found = whole.select("whole").mapInArrow(summed, ", ".join(f"{n} long" for n in names))
    sums = found.groupBy("part", "entry").agg(*[F.sum(n).alias(n) for n in names[2:]])
    new = books.copy()
    for part, entry, n, *total in sums.collect():  # one row for each entry
        new[part, entry] = [s // n for s in total]
    return new


def vector_codes(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4
) -> tuple[DataFrame, np.ndarray]:
    """The code of every vector, and the codebooks as an array (part, entry, component).

    The table has all columns of ``vectors`` in a struct ``row``, the codes of
    its parts as an array ``codes`` and their squared distances summed as
    ``error``. Components are multiplied by 1024 and rounded down. Vectors that
    are null or hold null or non-finite components are left out. Each codebook
    begins with the parts of the ``entries`` vectors of the smallest keys (all
    if there are fewer) and is refined ``rounds`` times. Repeated rows count
    each time. No usable vectors give an empty table and empty codebooks.
    Components beyond 131,072 in size, lengths that differ and a length that
    ``parts`` doesn't divide are errors.
    """
    scaled = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    too_large = F.exists("whole", lambda x: F.abs(x) > LARGEST)
    checked = F.when(too_large, F.raise_error(F.lit("components beyond 131072 can't be coded"))).otherwise(F.col("whole"))
    columns = F.struct(*[F.col(f"`{c}`") for c in vectors.columns])
    usable = vectors.where(is_finite(F.col(f"`{vector}`"))).select(columns.alias("row"), scaled.alias("whole"))
    usable = materialize(usable.withColumn("whole", checked))
    length = common_length(usable, "whole")
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    first = usable.orderBy(F.col(f"row.`{key}`").asc_nulls_last(), "whole").select("whole").limit(entries).collect()
    books = np.array([r[0] for r in first], np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds if len(first) else 0):
        books = _refined(usable, books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = [{} for _ in range(parts)]
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = as_matrix(batch.column(1), np.int64).reshape(batch.num_rows, parts, -1)
            found = [_nearest(rows[:, p], books[p], held[p]) for p in range(parts)]
            codes = pa.array(list(np.column_stack([code for code, _ in found])), pa.list_(pa.int64()))
            error = pa.array(sum(error for _, error in found))
            yield pa.RecordBatch.from_arrays([batch.column(0), codes, error], ["row", "codes", "error"])

    schema = StructType([usable.schema["row"]]).add("codes", ArrayType(LongType())).add("error", LongType())
    return usable.mapInArrow(coded, schema), books


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Four-byte codes of all embeddings with their errors, by vector and by label, and a digest of the codebooks."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding", "label")
    coded, books = vector_codes(vectors)
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    flat = coded.select("row.vec_id", F.array_join(digits, "").alias("code"), "error", "row.label")
    stored = shared_dir(spark, "vector-codes")
    flat.write.parquet(f"{stored}/codes")
    flat = spark.read.parquet(f"{stored}/codes")
    # Read back from files, the sums have a known size: Spark broadcasts them only where they are small.
    flat.groupBy("label").agg(F.sum("error").alias("label_error")).write.parquet(f"{stored}/labels")
    by_label = spark.read.parquet(f"{stored}/labels").withColumnRenamed("label", "of")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return flat.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
