"""Conversations as training text with a loss mask, by Spark expressions alone.

The turns of a conversation are collected as structs, sorted, and folded into text:
adjacent turns of one role stand under a single heading. A text may hold the
template's own control strings, so a backslash breaks them up, and reading back
removes it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADING, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without any control string: a backslash is doubled, and one parts each ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text given to ``escape``."""
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def format_conversations(turns: DataFrame, learn_role: str = "assistant", id_col: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns`` (id, turn, role, text): id, ``formatted`` and ``loss_mask``.

    ``loss_mask`` lists the spans (start, length; in characters of ``formatted``) that
    a model should learn to write: the texts of ``learn_role``, without control strings.

    Turns are ordered by ``turn``, nulls first; those with equal numbers, repeated
    rows included, all stay, ordered by role and text. A null role or text counts as
    empty, and a null id is an id of its own. Other columns are ignored, and an empty
    table gives none. All turns of a conversation meet in one row, as its text does.
    """
    of = lambda name: F.coalesce(escape(F.col(name)), F.lit("")).alias(name)
    collected = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("turn", of("role"), of("text")))).alias("turns"))

    def add(so_far: Column, turn: Column) -> Column:
        """Append a turn, with a heading only where the role changes."""
        heading = F.when(so_far["role"].eqNullSafe(turn["role"]), "").otherwise(F.concat(F.lit(HEADING), turn["role"], F.lit(SAYS)))
        start, length = so_far["length"] + F.length(heading), F.length(turn["text"])
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct(turn["role"].alias("role"), (start + length + len(END)).alias("length"),
                        F.array_append(so_far["parts"], F.concat(heading, turn["text"], F.lit(END))).alias("parts"),
                        F.when(turn["role"] == learn_role, F.array_append(so_far["mask"], span)).otherwise(so_far["mask"]).alias("mask"))

    nothing = F.expr("named_struct('role', cast(null as string), 'length', 0, 'parts', cast(array() as array<string>), "
                     "'mask', cast(array() as array<struct<start: int, length: int>>))")
    return (collected.select(id_col, F.aggregate("turns", nothing, add).alias("folded"))
            .select(id_col, F.array_join("folded.parts", "").alias("formatted"), F.col("folded.mask").alias("loss_mask")))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation: an array of (role, text)."""
    def pieces(text: Column, mark: str) -> Column:
        return F.split(text, mark.replace("|", r"\|"), -1)

    def of_heading(part: Column) -> Column:
        role, texts = F.substring_index(part, SAYS, 1), pieces(F.substring_index(part, SAYS, -1), END)
        return F.transform(F.slice(texts, 1, F.size(texts) - 1),
                           lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    headings = pieces(formatted, HEADING)
    return F.flatten(F.transform(F.slice(headings, 2, F.size(headings)), of_heading))


def masked_text(formatted: Column, mask: Column) -> Column:
    """The text under the spans of ``mask``, in order and as it was before it was escaped."""
    return unescape(F.array_join(F.transform(mask, lambda s: F.substring(formatted, s["start"] + 1, s["length"])), ""))
