"""Apply an Arrow function to the texts of a table and keep chosen columns beside its result."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def map_texts(
    docs: DataFrame,
    function: Callable[[pa.Array], list[pa.Array]],
    fields: str,
    keep: list[str],
    name: str,
    text: str = "text",
) -> DataFrame:
    """The columns ``keep`` and a struct column ``name`` with what ``function`` makes of each text.

    ``function`` gets a batch's texts and returns one array per field of the
    DDL list ``fields``. Any kept column of the same name is replaced, so
    extra columns of the table never clash with the result.
    """
    keep = [c for c in keep if c != name]
    inner = [f"k{i}" for i in range(len(keep))]
    frame = docs.select(*[docs[f"`{c}`"].alias(k) for c, k in zip(keep, inner)], docs[text].cast("string").alias("t"))
    result = StructType.fromDDL(fields)
    schema = StructType(frame.schema.fields[:-1]).add("r", result)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.StructArray.from_arrays(function(batch.column(len(inner))), result.fieldNames())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(inner)], made], [*inner, "r"])

    return frame.mapInArrow(mapped, schema).toDF(*keep, name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where the body uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is; null reads as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ASCII_UPPER, ASCII_UPPER.lower())


def id_remainder(key: Column, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``: a split that never moves. A null id counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % modulus
