"""Removal of passages that repeat across documents, line by line.

A passage counts from 50 words on and is made of whole lines. Around every
line two windows are laid: the shortest run of lines from it onwards, and the
shortest run back to it, that holds 50 words. Each window selects the line
with its smallest hash; the selected lines are the text's fingerprints, fewer
than its lines. Equal windows select equal lines, so two texts that share a
passage share a fingerprint in it. Joining the fingerprints leaves the places
that occur more than once. From there the match is extended both ways: each
window that selected the line is compared as a whole, and the union of the
equal ones is the shared passage in its full length. A window is compared with
its first position only, so the work grows with the lines, not with their
pairs, however many texts share a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from baldosa.llm.map_texts import let
from baldosa.session import materialize
from baldosa.sources.tables import read_table

PASSAGE_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def _reach(lines: Column, length: int) -> Column:
    """The number of lines from the front that hold ``length`` words together, or of all lines."""
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))
    more = lambda a, x: F.struct((a["words"] + x["words"]).alias("words"), (a["lines"] + 1).alias("lines"))
    return F.aggregate(lines, start, lambda a, x: F.when(a["words"] >= length, a).otherwise(more(a, x)), lambda a: a["lines"])


def _window(run: Column) -> Column:
    """A run of lines as a struct: its words, hash, last line, and the line with the smallest hash."""
    return F.struct(
        F.aggregate(run, F.lit(0), lambda a, x: a + x["words"]).alias("words"),
        F.xxhash64(F.transform(run, lambda x: x["hash"])).alias("print"),
        run[0]["line"].alias("first"),
        F.element_at(run, -1)["line"].alias("last"),
        F.array_min(F.transform(run, lambda x: F.struct(x["hash"], x["place"])))["place"].alias("selected"),
    )


def _fingerprints(text: Column, length: int) -> Column:
    """The lines that any window selects, each with the windows that do.

    Windows are made of lines with words, so none is longer than ``length``
    lines, and only windows that start or end within that distance of a line can select it.
    """
    numbered = F.transform(
        F.split(text, "\n", -1),
        lambda x, i: F.struct(F.xxhash64(x).alias("hash"), F.regexp_count(x, F.lit(WORD)).alias("words"), i.alias("line")),
    )
    placed = lambda lines: F.transform(lines, lambda x, i: x.withField("place", i))

    def ahead(lines: Column, i: Column) -> Column:
        return let(F.slice(lines, i + 1, length), lambda run: let(F.slice(run, 1, _reach(run, length)), _window))

    def behind(lines: Column, i: Column) -> Column:
        low = F.greatest(F.lit(0), i + 1 - length)
        back = F.reverse(F.slice(lines, low + 1, i + 1 - low))
        return let(back, lambda run: let(F.reverse(F.slice(run, 1, _reach(run, length))), _window))

    def selecting(around: Column, place: Column) -> Column:
        low = F.greatest(F.lit(0), place - length)
        near = F.slice(around, low + 1, 2 * length + 1)
        both = F.concat(F.transform(near, lambda w: w["ahead"]), F.transform(near, lambda w: w["behind"]))
        own = F.filter(both, lambda w: (w["words"] >= length) & (w["selected"] == place))
        return F.array_distinct(F.transform(own, lambda w: F.struct(w["print"], w["first"], w["last"])))

    def selected(lines: Column, around: Column) -> Column:
        full = lambda side: F.transform(F.filter(around, lambda w: w[side]["words"] >= length), lambda w: w[side]["selected"])
        places = F.array_union(full("ahead"), full("behind"))
        return F.transform(places, lambda p: F.struct(lines[p]["hash"].alias("hash"), selecting(around, p).alias("windows")))

    both_ways = lambda lines: F.transform(lines, lambda x, i: F.struct(ahead(lines, i).alias("ahead"), behind(lines, i).alias("behind")))
    return let(placed(F.filter(numbered, lambda x: x["words"] > 0)), lambda lines: let(both_ways(lines), lambda around: selected(lines, around)))


def _row_key(key: str, text: str) -> Column:
    return F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`"))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = PASSAGE_WORDS) -> DataFrame:
    """Columns ``row`` (hash of a document's key and text) and ``lines``: the line numbers that repeat an earlier passage."""
    frame = docs.select(F.col(f"`{key}`").alias("key"), _row_key(key, text).alias("row"), F.col(f"`{text}`").alias("text"))
    prints = frame.select("key", "row", F.explode(_fingerprints(F.coalesce("text", F.lit("")), length)).alias("f"))
    prints = materialize(prints.select("key", "row", "f.hash", "f.windows"))
    repeated = prints.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    windows = prints.join(repeated, "hash").select("key", "row", F.explode("windows").alias("w"))
    placed = windows.select(F.col("w.print").alias("print"), F.struct("key", "row", F.col("w.first").alias("line")).alias("at"), F.col("w.last").alias("last"))
    first = placed.groupBy("print").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = placed.join(first, "print").where("at > first")
    lines = later.select(F.col("at.row").alias("row"), F.explode(F.sequence(F.col("at.line"), F.col("last"))).alias("line"))
    return lines.distinct().groupBy("row").agg(F.collect_list("line").alias("lines"))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = PASSAGE_WORDS) -> DataFrame:
    """All documents with their columns, without the lines that repeat an earlier passage, and ``removed_lines``.

    Earlier means a smaller key (null first), or further up in the same text;
    the first copy of each line always stays. Null texts stay null, a text of
    repeated lines only becomes empty, and rows equal in key and text are
    treated alike. A column that is named ``removed_lines`` is replaced.
    """
    gone = repeated_lines(docs, key, text, length)
    others = [c for c in docs.columns if c != "removed_lines"]
    frame = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)], _row_key(key, text).alias("row"))
    at = f"c{others.index(text)}"
    kept = let(
        F.split(at, "\n", -1),
        lambda lines: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("lines")), lambda i: lines[i]), "\n"
        ),
    )
    joined = frame.join(gone, "row", "left").withColumn(at, F.when(F.col("lines").isNull(), F.col(at)).otherwise(kept))
    return joined.select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(others)], F.coalesce(F.size("lines"), F.lit(0)).alias("removed_lines")
    )


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without the passages of 50 words or more that an earlier document, or itself, already has."""
    return remove_repeated_passages(read_table(spark, tables, "documents").select("doc_id", "text"))
