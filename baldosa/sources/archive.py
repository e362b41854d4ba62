"""Reading folders of zipped CSV exports.

Every CSV member of every ``.zip`` archive is streamed by a task of its own,
a few megabytes at a time, so neither large archives nor large members need
memory. The members are cut into records and every record is parsed by
Spark's CSV parser with the declared schema. A record in which a non-empty
field does not fit its declared type goes to a quarantine table with its
archive, member and raw text, never to the parsed table.

Tasks open the archives through pyarrow, which reads local and shared folders,
HDFS, S3 and Google Cloud Storage.

CSV conventions: a header line per member, double quotes around fields that
hold commas, quotes or line breaks, empty unquoted fields for nulls and
``""`` for empty strings (kept distinct on reading).
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from baldosa.session import materialize, shared_dir
from baldosa.sources.sinks import write_table

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"
EMPTY = "\u0000empty\u0000"
PART_CHARS = 4 << 20


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, as Spark writes it, and the path within."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))


def split_records(lines: Iterable[str]) -> Iterator[str]:
    """CSV records from lines with their line breaks: a break ends a record only outside quotes."""
    open_lines, quoted = [], False
    for line in lines:
        open_lines.append(line)
        quoted ^= line.count('"') % 2 == 1
        if not quoted:
            yield "".join(open_lines).removesuffix("\n").removesuffix("\r")
            open_lines = []
    if open_lines:
        yield "".join(open_lines)


def _members(batches):
    """The CSV members that each archive's directory lists."""
    for pdf in batches:
        found = []
        for path in pdf["path"]:
            system, inner = file_system(path)
            with system.open_input_file(inner) as file, zipfile.ZipFile(file) as archive:
                found += [(path, name) for name in archive.namelist() if name.lower().endswith(".csv")]
        yield pd.DataFrame(found, columns=["archive", "member"])


def _records(batches):
    """The records of each member without its header, in parts of about ``PART_CHARS`` characters."""
    columns = ["archive", "member", "line", "raw"]
    for pdf in batches:
        for path, member in zip(pdf["archive"], pdf["member"]):
            system, inner = file_system(path)
            with system.open_input_file(inner) as file, zipfile.ZipFile(file) as archive, archive.open(member) as packed:
                rows, chars = [], 0
                for n, record in enumerate(split_records(io.TextIOWrapper(packed, "utf-8", newline="\n"))):
                    if n == 0 or record == "":
                        continue
                    rows.append((path, member, n, record))
                    chars += len(record)
                    if chars >= PART_CHARS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, chars = [], 0
                yield pd.DataFrame(rows, columns=columns)


def read_zipped_csv(spark: SparkSession, folder: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantined rows) of every zip archive in ``folder``.

    Archives are read and parsed once, into a table under the shared
    checkpoint folder that both results are read from.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder).select("path")
    members = materialize(archives.mapInPandas(_members, "archive string, member string"))
    records = members.repartition(max(1, members.count())).mapInPandas(_records, "archive string, member string, line long, raw string")
    # A quoted empty field reads as a marker (Spark would otherwise read it as
    # null, like an unquoted empty field); text columns turn it back into "".
    options = {"timestampFormat": TIMESTAMP_FORMAT, "dateFormat": DATE_FORMAT, "mode": "PERMISSIVE", "emptyValue": EMPTY, "escape": '"', "multiLine": True}
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    parsed = records.select(
        "archive",
        "member",
        "line",
        "raw",
        F.from_csv("raw", schema.simpleString()[len("struct<"):-1].replace(":", " "), options).alias("v"),
        F.from_csv("raw", as_text.simpleString()[len("struct<"):-1].replace(":", " "), options).alias("t"),
    )
    bad = F.lit(False)
    for f in schema.fields:
        if not isinstance(f.dataType, T.StringType):
            text = F.col(f"t.`{f.name}`")
            bad = bad | (text.isNotNull() & (text != "") & (text != EMPTY) & F.col(f"v.`{f.name}`").isNull())
    # A record with the wrong number of fields fails as well. Quoted runs are
    # blanked first (an escaped quote only splits a run in two).
    width = F.size(F.split(F.regexp_replace("raw", r'"[^"]*"', "x"), ","))
    bad = bad | (width != len(schema.fields))
    flagged = parsed.withColumn("_bad", bad)
    restored = [
        F.when(F.col(f"v.`{f.name}`") == EMPTY, F.lit("")).otherwise(F.col(f"v.`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f"v.`{f.name}`").alias(f.name)
        for f in schema.fields
    ]
    source = ["archive", "member", "line", "raw"]
    # Filtering before the rows are stored would parse a record again for every field that the filter looks at.
    sorted_out = flagged.select("_bad", *[F.when(F.col("_bad"), F.col(c)).alias(c) for c in source], F.struct(*restored).alias("row"))
    stored = spark.read.parquet(write_table(sorted_out, shared_dir(spark, "archive_records")))
    return stored.where(~F.col("_bad")).select("row.*"), stored.where("_bad").select(*source)
