"""A prefix trie of conversations, built from whole sequences instead of turn by turn.

Conversations with the same turns are collapsed into one weighted sequence
first, with the list of the conversations that end there. Sequences that are
proper prefixes of others are no leaves; an anti-join finds the rest. Every
node then follows from sums over the prefixes of the weighted sequences.

A prefix is named by two running 64-bit hashes of its turns and their
positions, so texts are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from baldosa.session import materialize

NODE = ["a", "b"]
ENDS_AT_ONCE = 1 << 16


def _paths(turns: DataFrame) -> DataFrame:
    """One row per conversation and turn: the node it leads to, the node before, and text bytes so far."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit("text"), text, role).alias("y"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    placed = placed.withColumns({"x": F.xxhash64("depth", "x", "y"), "y": F.xxhash64("y", "x", "depth")})
    running = placed.withColumns(
        {"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far), "until": F.sum("bytes").over(so_far)}
    )
    return running.select(
        "conv_id", "depth", *NODE, F.col("a").bitwiseXOR(F.col("x")).alias("pa"), F.col("b").bitwiseXOR(F.col("y")).alias("pb"),
        (F.col("until") - F.col("bytes")).alias("before"), "until",
    )


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are joined in runs of at most 65,536 side by side; the digest then
    reads the runs of a node in order and never holds a whole list.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
            if done:
                yield _rows(done)
        if node:
            yield _rows([(*node, state.hexdigest())])

    def _rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])

    run = F.floor(F.col("conv_id") / ENDS_AT_ONCE).alias("run")
    joined = ends.groupBy(*NODE, run).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    ordered = joined.repartition(*NODE).sortWithinPartitions(*NODE, "run").select(*NODE, "ids")
    return ordered.mapInArrow(digests, "a long, b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one (the root) included.

    ``turns`` has columns conv_id (an integer), turn, role and text; other
    columns are ignored. ``conversations`` may name all conversations by
    conv_id, for those without turns. Turns are ordered by number, null first;
    equal numbers by a hash of role and text. A null role or text reads as
    empty, rows without conv_id are left out, repeated rows are turns of their
    own. No conversations give an empty table.

    Columns: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes at or
    below the node), ``saved_tokens`` (text bytes that sharing the turns at or
    below the node saves) and ``ends_sha256`` (of the ids that end there).
    """
    paths = materialize(_paths(turns))
    last = paths.groupBy("conv_id").agg(F.max_by(F.struct(*NODE, "depth", "until"), "depth").alias("end")).select("conv_id", "end.*")
    root = {"a": F.lit(0), "b": F.lit(0), "depth": F.lit(0), "until": F.lit(0)}
    if conversations is not None:
        known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        last = known.join(last, "conv_id", "full").select("conv_id", *[F.coalesce(c, v.cast("long")).alias(c) for c, v in root.items()])
    ends = materialize(last)

    # Equal conversations become one sequence, which stands for n of them and keeps the smallest id.
    sequences = materialize(
        ends.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.first("depth").alias("length"), F.first("until").alias("total")
        )
    )
    kept = sequences.select("conv_id", "n", "length", "total")
    empty = {**root, "pa": F.lit(None), "pb": F.lit(None), "before": F.lit(0)}
    starts = kept.select("conv_id", *[empty[c].cast("long").alias(c) for c in paths.columns[1:]])
    prefixes = materialize(paths.unionByName(starts).join(kept, "conv_id"))
    inner = prefixes.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(True).alias("leaf"))
    weighted = materialize(prefixes.join(leaves, "conv_id", "left"))

    nodes = materialize(
        weighted.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.first("depth").alias("depth"),
            F.first("pa").alias("pa"),
            F.first("pb").alias("pb"),
            F.first("before").alias("before"),
            F.sum("n").alias("n_convs"),
            F.count("leaf").alias("n_leaves"),
            F.min(F.when(F.col("leaf"), F.col("conv_id"))).alias("owner"),
            F.sum(F.col("n") * (F.col("total") - F.col("before"))).alias("all_bytes"),
        )
    )
    # Each node counts once, for its first leaf: that leaf's path owns everything from its first own node down.
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.min("before").alias("own_from"))
    once = (
        weighted.where("leaf")
        .join(owned, "conv_id")
        .groupBy(*NODE)
        .agg(F.sum(F.col("total") - F.greatest("before", "own_from")).alias("once_bytes"))
    )
    children = nodes.where("depth > 0").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(once, NODE).join(children, NODE, "left").join(_end_digests(ends), NODE, "left").join(parents, ["pa", "pb"], "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves",
        (F.col("all_bytes") - F.col("once_bytes")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
