"""Reading the domain tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Readers return
lazy DataFrames, so column pruning and filters reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_in_source_order(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table with its position in the source: ``_file`` and ``_row``.

    The position is the file name and the row index inside that file, both
    taken from the Parquet reader, so "first entry" keeps its meaning on any
    number of partitions and after a task is retried.
    """
    df = read_table(spark, root, name)
    return df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def table_version(spark: SparkSession, root: str, names: Sequence[str]) -> int:
    """A number that changes when files of the named tables change: a sum over their paths, sizes and times."""
    total = 0
    for name in names:
        file = [F.col(f"_metadata.file_{what}") for what in ("path", "size", "modification_time")]
        files = read_table(spark, root, name).select(F.xxhash64(*file).alias("file")).distinct()
        total += int(files.agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0] or 0)
    return total
