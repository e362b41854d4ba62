"""Chat formatting with a grammar that reads back exactly what was written.

A turn is written as ``[INST]role[/INST]text</s>``. A deterministic parser
recovers the turns from the formatted text. A role or text that does not come
back as it was holds something that looks like a mark of the template; it is
escaped by a backslash inside each such string, which the parser takes out
again, and then reads back identically.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baldosa.llm.map_texts import let

OPEN, MIDDLE, END = "[INST]", "[/INST]", "</s>"
_MARK_START = r"(<(?=\\*/s>)|\[(?=\\*/?INST\]))"
_ESCAPE_SIGN = r"(?<=<)\\(?=\\*/s>)|(?<=\[)\\(?=\\*/?INST\])"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, _MARK_START, r"$1\\")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE_SIGN, "")


def write_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(MIDDLE), text, F.lit(END))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of role and text."""

    def read(piece: Column) -> Column:
        head = F.substring_index(piece, MIDDLE, 1)
        return F.struct(
            _unescape(F.substr(head, F.lit(len(OPEN) + 1))).alias("role"),
            _unescape(F.substr(piece, F.length(head) + F.lit(len(MIDDLE) + 1))).alias("text"),
        )

    return let(F.split(formatted, END, -1), lambda pieces: F.transform(F.slice(pieces, 1, F.size(pieces) - 1), read))


def _fitting(value: Column, written: Column) -> Column:
    """The first form of a value, plain or escaped, that is read back as the value."""
    plain = F.array(F.struct(value.alias("role"), value.alias("text")))
    return F.when(read_turns(write_turn(written, written)) == plain, written)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Columns ``conv_id``, ``formatted`` and ``segments``, one row per conversation.

    ``segments`` cut the formatted text into pieces with a ``loss`` flag that
    is true for the assistant's texts alone. Turns stand in the order of
    ``turn`` (null first; ties by role and text, repeated rows stay). Null
    roles and texts read as empty; a null conv_id is a conversation as well.
    A conversation that did not read back identically would be an error.
    """
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    for name in ("role", "text"):
        value = F.col(name)
        turns = turns.withColumn(f"{name}_form", F.coalesce(_fitting(value, value), _fitting(value, _escape(value))))
    row = F.struct("turn", "role", "text", "role_form", "text_form")
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                piece(F.concat(F.lit(OPEN), t["role_form"], F.lit(MIDDLE)), F.lit(False)),
                piece(t["text_form"], t["role"] == "assistant"),
                piece(F.lit(END), F.lit(False)),
            ),
        )
    )
    written = whole.select("conv_id", "turns", segments.alias("segments"))
    formatted = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = let(
        formatted, lambda f: F.when(read_turns(f) == source, f).otherwise(F.raise_error(F.lit("a conversation does not read back")))
    )
    return written.select("conv_id", checked.alias("formatted"), "segments")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from it: turns, text under the loss mask and lengths."""
    lines = F.transform(F.col("turns"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    masked = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescape(s["text"]))
    return (
        format_conversations(conversations)
        .select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("loss"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
