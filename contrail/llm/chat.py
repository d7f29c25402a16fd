"""Chats as training text, with a proof that the text can be read back.

Each turn is written as ``<turn role="ROLE" escapes="N">TEXT</turn>`` and a line
end. A turn is first written as it is and parsed again by the same grammar; where
the parser does not return exactly the turn, its ``&``, ``<`` and ``"`` are
escaped and the turn is written anew. The whole chat is parsed once more, and a
difference to the source raises an error.

Everything here is a column expression: no Python runs on the rows. Null roles
and texts count as empty. Turns without a number come last; equal numbers are
ordered by role and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "<turn "
END = "</turn>\n"
LINE_END = "</turn>\n?"
HEAD = r'^<turn role="([^"<]*)" escapes="([01])">'
# Characters the grammar gives a meaning, and what stands for them in a text.
ESCAPES = {"&": "&amp;", "<": "&lt;", '"': "&quot;"}


def escaped(text: Column) -> Column:
    for character, code in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for character, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(character))
    return text


def written_turn(role: Column, text: Column, escapes: int) -> Column:
    body = escaped(text) if escapes else text
    return F.concat(F.lit('<turn role="'), escaped(role), F.lit(f'" escapes="{escapes}">'), body, F.lit(END))


def parsed_turns(chat: Column) -> Column:
    """The turns of a written chat: ``array<struct<role, text>>``. Text outside
    the grammar comes out as a turn with null fields."""

    def turn(piece: Column) -> Column:
        body = F.regexp_replace(piece, HEAD, "")
        known = piece.rlike(HEAD) & ~body.contains(START)
        return F.struct(
            F.when(known, unescaped(F.regexp_extract(piece, HEAD, 1))).alias("role"),
            F.when(known, F.when(F.regexp_extract(piece, HEAD, 2) == "1", unescaped(body)).otherwise(body)).alias("text"),
        )

    pieces = F.split(chat, LINE_END, -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def formatted_chats(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``): the chat as ``formatted``, and its ``loss_mask``. The mask has one
    entry per turn, the part of the turn's line that a model learns from: the
    whole text of an assistant, nothing of others (start from 1, and length, in
    characters)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    plain = written_turn(F.col("role"), F.col("text"), 0)
    same = parsed_turns(plain) == F.array(F.struct("role", "text"))
    rows = (
        turns.select("conv_id", F.col("turn").isNull().alias("unnumbered"), "turn", role.alias("role"), text.alias("text"))
        .withColumn("plain", F.coalesce(same, F.lit(False)))
        .withColumn("line", F.when(F.col("plain"), plain).otherwise(written_turn(F.col("role"), F.col("text"), 1)))
        .withColumn("body", F.length(F.when(F.col("plain"), F.col("text")).otherwise(escaped(F.col("text")))))
    )
    order = F.struct("unnumbered", "turn", "role", "text", "line", "body")
    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(order)).alias("turns"))
    chats = chats.withColumn("formatted", F.array_join(F.transform("turns", lambda t: t["line"]), ""))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = F.when(parsed_turns(F.col("formatted")) == source, F.col("formatted")).otherwise(
        F.raise_error(F.concat(F.lit("Chat does not read back: "), F.col("conv_id").cast("string")))
    )
    mask = F.transform(
        "turns",
        lambda t: F.struct(
            (F.length(t["line"]) - len(END) - t["body"] + 1).alias("start"),
            F.when(t["role"] == "assistant", t["body"]).otherwise(0).alias("length"),
        ),
    )
    return chats.select("conv_id", checked.alias("formatted"), mask.alias("loss_mask"))


def text_under_mask(chat: Column, mask: Column) -> Column:
    """The masked texts of a written chat, unescaped, one after the other."""

    def masked(line: Column, part: Column) -> Column:
        found = F.substring(line, part["start"], part["length"])
        return F.when(F.regexp_extract(line, HEAD, 2) == "1", unescaped(found)).otherwise(found)

    lines = F.split(chat, LINE_END, -1)
    return F.array_join(F.zip_with(F.slice(lines, 1, F.size(mask)), mask, masked), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per chat, read back from its written form: number of turns, digests of
    the turns and of the text under the loss mask, and both lengths."""
    chats = formatted_chats(turns).select(
        "conv_id",
        "formatted",
        parsed_turns(F.col("formatted")).alias("turns"),
        text_under_mask(F.col("formatted"), F.col("loss_mask")).alias("loss"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
