"""Chat formatting: conversations as marked-up training texts with a loss mask.

The template opens a run of turns by one role with ``<|role:NAME|>``, separates
adjacent turns of the same role, which share one opening, with ``<|part|>``, and
closes the run with ``<|end|>``. Inside roles and texts a backslash goes before
backslashes and into ``<|`` and ``|>``, so no text can forge a mark and every
text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART, END = "<|part|>", "<|end|>"


def escape(text: Column) -> Column:
    for plain, safe in (("\\", "\\\\"), ("<|", "<\\|"), ("|>", "|\\>")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, segments`` from rows ``conv_id, turn, role, text``.

    ``segments`` are the pieces that make up ``formatted`` in order, each with
    ``loss``, true for exactly the (escaped) texts of ``learned_role``. Turns are
    sorted by number, null first, ties by role and text; repeated rows are
    repeated turns. Null roles and texts count as empty. Rows without a
    conversation id form one conversation of their own.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        last_role = F.get(F.col("turns"), i - 1)["role"]
        opening = F.concat(F.when(i > 0, END).otherwise(""), F.lit("<|role:"), escape(turn["role"]), F.lit("|>"))
        return F.array(
            F.struct(F.when(last_role == turn["role"], PART).otherwise(opening).alias("text"),
                     F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), (turn["role"] == learned_role).alias("loss")))

    segments = F.concat(F.flatten(F.transform("turns", pieces)),
                        F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss"))))
    return (sorted_turns.select("conv_id", segments.alias("segments"))
            .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
                    "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role, text``."""
    runs = F.filter(F.split(formatted, r"<\|end\|>"), lambda r: r != "")

    def turns(run: Column) -> Column:
        opened = F.substring_index(run, "|>", 1)
        role = unescape(F.substring(opened, len("<|role:") + 1, 1 << 30))
        texts = F.split(F.substring(run, F.length(opened) + 3, F.lit(1 << 30)), r"<\|part\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(runs, turns))


def read_learned(segments: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))
