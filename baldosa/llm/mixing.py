"""Mixing sources to target weights: how often each document is taken.

A source's share of the words is set by weights; no source is stretched
beyond three times its size. Every document of a source then has the same
expected number of copies. Its whole part is taken for certain, and the
fractions are rounded by the pivotal method: two fractions meet, and one
gives expected words to the other at random until one of them is 0 or 1; the
other goes on. The expected words of a source never change, so what it takes
is within half of one document's size of its target.

The pairing runs as a reduction tree. Documents of one source and similar
size form groups of about 64; each group settles all but one of its members,
and these residuals meet in the next level, first within a size class, then
across the classes of a source. Random numbers are hashes of the members, so
reruns and other partitionings give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baldosa.llm.map_texts import let
from baldosa.session import materialize
from baldosa.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
GROUP = 64
SEED = 17


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """Columns ``source``, ``source_size`` and ``target`` from one row per source with its size.

    Sources take the weights in turn, by code point with null last. A source
    whose share is above ``most`` times its size stops there and the excess
    is shared again by weight: the common price of a unit of weight is the
    highest that any source, taken in the order of its limit, would set.
    The table has one row per source, so its windows need no partition.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.select("source", "source_size", F.array(*map(F.lit, weights))[turn].cast("double").alias("weight"))
    by_limit = Window.orderBy(most * F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    before = F.coalesce(F.sum("source_size").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    open_weight = F.sum("weight").over(everything) - F.coalesce(
        F.sum("weight").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    price = (F.sum("source_size").over(everything) - before) / open_weight
    priced = weighted.withColumn("price", price).withColumn("price", F.max("price").over(everything))
    target = F.least(F.col("source_size").cast("double") * most, F.col("price") * F.col("weight"))
    return priced.select("source", "source_size", target.alias("target"))


def _chance(*what: Column) -> Column:
    """A number from 0 to 1 that depends on the given columns alone."""
    return F.pmod(F.xxhash64(F.lit(SEED), *what), F.lit(1 << 52)) / float(1 << 52)


def _settle(members: Column) -> Column:
    """Pivotal rounding of one group in order: the members taken, the one left over and its fraction.

    Members are structs with ``words``, ``p`` and ``u``, a chance of their
    own. Two members meet: one gains expected words and the other loses as
    many, until either is certain to be taken or certain not to be.
    """
    number = lambda value, kind="double": F.lit(value).cast(kind)
    state = lambda left, words, p, i, taken: F.struct(
        left.alias("left"), words.alias("words"), p.alias("p"), i.alias("i"), taken.alias("taken")
    )
    empty = state(number(0, "int"), number(0), number(0), number(0, "int"), F.array().cast("array<int>"))

    def meet(a: Column, m: Column) -> Column:
        a_up, a_down = (1 - a["p"]) * a["words"], a["p"] * a["words"]
        m_up, m_down = (1 - m["p"]) * m["words"], m["p"] * m["words"]
        rise, fall = F.least(a_up, m_down), F.least(a_down, m_up)
        rises = m["u"] * (rise + fall) < fall
        settled = F.when(rises, a_up <= m_down).otherwise(a_down <= m_up)
        moved = F.when(rises, rise).otherwise(-fall)
        sure = F.when(rises & settled, a["left"]).when(~rises & ~settled, a["i"])
        return state(
            F.when(settled, a["i"]).otherwise(a["left"]),
            F.when(settled, m["words"]).otherwise(a["words"]),
            F.when(settled, m["p"] - moved / m["words"]).otherwise(a["p"] + moved / a["words"]),
            a["i"] + 1,
            F.when(sure.isNull(), a["taken"]).otherwise(F.concat(a["taken"], F.array(sure))),
        )

    first = lambda a, m: state(a["left"], m["words"], m["p"], a["i"] + 1, a["taken"])
    return F.aggregate(members, empty, lambda a, m: F.when(a["i"] == 0, first(a, m)).otherwise(meet(a, m)))


def _level(members: DataFrame, keys: list[str]) -> DataFrame:
    """Groups of members by keys, settled from the largest on; a struct ``m`` holds each member."""
    grouped = members.groupBy(*keys).agg(F.sort_array(F.collect_list("m"), asc=False).alias("members"))
    return materialize(grouped.withColumn("done", _settle(F.col("members"))))


def _outcomes(groups: DataFrame, decided: Column) -> DataFrame:
    """One row per member with ``m`` and ``take``, given the outcome of the member left over."""
    take = F.when(F.col("i") == F.col("done.left"), decided).otherwise(F.array_contains("done.taken", F.col("i")))
    return groups.select("*", F.posexplode("members").alias("i", "m")).withColumn("take", take)


def choose_copies(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """``sizes`` (doc_id, source, size) with source_size, target, ``place`` and ``copies``.

    Rows equal in all three columns are told apart by ``place``, from 1 on.
    Null ids and null sources are values like any other; documents of size 0
    get the whole copies only.
    """
    counted = sizes.groupBy("source", "doc_id", "size").agg(F.count("*").cast("int").alias("n"))
    targets = materialize(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most))
    same_source = counted["source"].eqNullSafe(targets["source"])
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = counted.join(targets, same_source).select(
        counted["source"], "doc_id", "size", "source_size", "target", wanted.alias("wanted"), F.explode(F.sequence(F.lit(1), F.col("n"))).alias("place")
    )
    kind = F.floor(F.log2(F.col("size") + 1) * 4).cast("int")
    rows = materialize(rows.withColumn("kind", kind))
    crowds = rows.groupBy("source", "kind").agg(F.ceil(F.count("*") / GROUP).cast("long").alias("slots"))
    slots = materialize(crowds)
    share = F.when(F.col("size") > 0, F.col("wanted") - F.floor("wanted")).otherwise(0.0)
    member = F.struct(
        F.greatest("size", F.lit(1)).cast("double").alias("words"),
        "size",
        "doc_id",
        "place",
        share.alias("p"),
        _chance(F.lit(0), F.col("doc_id"), F.col("place"), F.col("size")).alias("u"),
        "source_size",
        "target",
        F.floor("wanted").alias("whole"),
    )
    there = rows["source"].eqNullSafe(slots["source"]) & (rows["kind"] == slots["kind"])
    slot = F.pmod(F.xxhash64(F.lit(SEED), "doc_id", "place"), F.col("slots"))
    placed = rows.join(slots, there).select(rows["source"], rows["kind"], slot.alias("slot"), member.alias("m"))
    levels = [_level(placed, ["source", "kind", "slot"])]
    widest = slots.agg(F.max("slots")).first()[0] or 1
    rest = F.struct(F.col("done.words").alias("words"), F.col("kind"), F.col("slot"), F.col("done.p").alias("p"), _chance(F.lit(1), F.lit(0), F.col("kind"), F.col("slot")).alias("u"))
    while widest > 1:
        up = levels[-1].select("source", "kind", F.floor(F.col("slot") / GROUP).alias("slot"), rest.alias("m"))
        levels.append(_level(up, ["source", "kind", "slot"]))
        widest = -(-widest // GROUP)
    top = _level(levels[-1].select("source", rest.alias("m")), ["source"])
    above = _outcomes(top, F.col("done.p") >= 0.5)
    for groups in reversed(levels):
        fate = above.select(F.col("source").alias("s"), F.col("m.kind").alias("k"), F.col("m.slot").alias("t"), F.col("take").alias("decided"))
        known = groups.join(fate, groups["source"].eqNullSafe(fate["s"]) & (groups["kind"] == fate["k"]) & (groups["slot"] == fate["t"]))
        above = _outcomes(known.drop("s", "k", "t"), F.col("decided"))
    return above.select(
        "m.doc_id", "source", "m.size", "m.source_size", "m.target", "m.place", (F.col("m.whole") + F.col("take").cast("int")).alias("copies")
    )


def _word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def document_sizes(docs: DataFrame) -> DataFrame:
    """Columns doc_id, source and size, the number of words (0 for null)."""
    return docs.select("doc_id", "source", _word_count().alias("size"))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """The mixed corpus: each document as often as it is taken, with its columns and ``copy`` from 1 on."""
    copies = choose_copies(document_sizes(docs), weights, most)
    key = lambda f: F.xxhash64("doc_id", "source", f)
    chosen = copies.where("copies > 0").select(key(F.col("size")).alias("row"), F.col("place").alias("row_place"), "copies")
    others = [c for c in docs.columns if c != "copy"]
    sized = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("doc"), key(_word_count()).alias("row"))
    numbered = sized.withColumn("row_place", F.row_number().over(Window.partitionBy("row").orderBy(F.xxhash64("doc.text"))))
    taken = numbered.join(chosen, ["row", "row_place"])
    return taken.select("doc.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    copies = choose_copies(document_sizes(read_table(spark, tables, "documents")))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")
