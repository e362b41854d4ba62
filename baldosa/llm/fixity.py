"""Fixity audit of WARC replicas with hash trees.

Records are hashed in the order of their offsets and cut into ranges. A range
begins at a record whose own hash says so, about every 64th, so a lost or
longer record changes its own range and none of those behind it. The ranges of
all archives are the leaves of a tree with sixteen branches at each node, up to
one root. Two replicas are equal if their roots are. Otherwise only the
branches whose hashes differ are followed down, and the records of the ranges
found there are matched by their content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from baldosa.session import materialize

RANGE_RECORDS = 64
FAN_OUT_BITS = 4


def record_hashes(records: DataFrame) -> DataFrame:
    """Columns ``archive``, ``offset``, ``record_id``, ``length`` and ``digest``. A null record reads as empty."""
    record = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    return records.select("archive", "offset", "record_id", F.octet_length(record).alias("length"), F.sha2(record, 256).alias("digest"))


def _hash_together(order: list[Column], digest: Column) -> Column:
    parts = F.sort_array(F.collect_list(F.struct(*order, digest.alias("digest"))))
    return F.sha2(F.array_join(F.transform(parts, lambda x: x["digest"]), ","), 256).alias("digest")


def _in_ranges(hashes: DataFrame) -> DataFrame:
    """Adds ``range``, a hash that names the record's range by its archive and first record."""
    so_far = Window.partitionBy("replica", "archive").orderBy("offset", "digest").rowsBetween(Window.unboundedPreceding, 0)
    begins = F.pmod(F.xxhash64("digest"), F.lit(RANGE_RECORDS)) == 0
    first = F.last(F.when(begins, F.col("digest")), ignorenulls=True).over(so_far)
    return hashes.withColumn("range", first).withColumn("range", F.xxhash64("archive", "range"))


def hash_tree(ranged: DataFrame) -> list[DataFrame]:
    """Levels of (replica, node, digest) from the ranges up to the roots."""
    level = ranged.groupBy("replica", F.col("range").alias("node")).agg(_hash_together([F.col("archive"), F.col("offset")], F.col("digest")))
    levels = [materialize(level)]
    depth, count = 1, levels[0].count()
    while count > 1 << FAN_OUT_BITS * depth:
        depth += 1
    for height in range(depth, -1, -1):
        # Names are hashes: their lowest bits deal the ranges evenly, and each level up drops four of them.
        up = F.pmod("node", F.lit(1 << FAN_OUT_BITS * height)).alias("up")
        joined = levels[-1].groupBy("replica", up).agg(_hash_together([F.col("node")], F.concat_ws(":", "node", "digest")))
        levels.append(materialize(joined.withColumnRenamed("up", "node")))
    return levels


def _differing(level: DataFrame) -> DataFrame:
    """Nodes whose hashes differ or that only one replica has."""
    counts = level.groupBy("node").agg(F.count("*").alias("n"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    return counts.where("n <> 2 or low <> high").select("node")


def audit_replicas(first: DataFrame, second: DataFrame) -> DataFrame:
    """The records on which two replicas disagree.

    Both have columns archive, offset, record_id and record. Returns
    ``archive``, ``offset`` (in the first replica, else in the second),
    ``record_id``, ``length`` and ``problem``: changed, missing (only the first
    replica has it) or added. Records that merely moved are intact. Several
    records of one archive and id are compared as a whole and reported once;
    nulls in either count as a value. Equal replicas, empty ones included, give
    an empty table.
    """
    both = record_hashes(first).withColumn("replica", F.lit(0)).union(record_hashes(second).withColumn("replica", F.lit(1)))
    ranged = materialize(_in_ranges(both))
    levels = hash_tree(ranged)
    suspects = _differing(levels[-1])
    for height, level in enumerate(reversed(levels[:-1])):
        inside = level.withColumn("up", F.pmod("node", F.lit(1 << FAN_OUT_BITS * height))).join(suspects.withColumnRenamed("node", "up"), "up", "left_semi")
        suspects = materialize(_differing(inside))
    near = ranged.join(suspects.withColumnRenamed("node", "range"), "range", "left_semi")
    here, there = F.col("replica") == 0, F.col("replica") == 1
    contents = near.groupBy("archive", "record_id", "digest").agg(
        (F.count_if(here) - F.count_if(there)).alias("more"),
        F.min(F.when(here, F.col("offset"))).alias("here"),
        F.min("offset").alias("offset"),
        F.max("length").alias("length"),
    )
    problem = F.when(F.min("more") > 0, "missing").when(F.max("more") < 0, "added").otherwise("changed")
    return contents.where("more <> 0").groupBy("archive", "record_id").agg(
        F.coalesce(F.min("here"), F.min("offset")).alias("offset"), F.max("length").alias("length"), problem.alias("problem")
    ).select("archive", "offset", "record_id", "length", "problem")
