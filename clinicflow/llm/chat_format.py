"""Chat formatting for training: one example per assistant turn.

Each example holds all turns before an assistant turn as context and that turn's text as
the only part to learn from.  A conversation that does not end with an assistant turn
gives one more example without a part to learn from, so that every turn is written.

    <|im_start|>role
    text<|im_end|>

Control strings inside texts are made harmless by a backslash after each "<" that a "|"
follows; the number of backslashes there grows by one, which can be undone.  Roles are
written URL-encoded, which leaves ordinary names as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _opening(turn: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n"))


def expand_replies(turns: DataFrame) -> DataFrame:
    """Training examples from the columns conv_id, turn, role and text.

    Returns conv_id, example (from 0), text, loss_start and loss_length; the last two mark
    the characters to learn from, and are null where an example has none.  Null texts
    and roles are empty.  Turns are ordered by turn, nulls first, then by role and text;
    repeated rows stay.  Other columns are ignored.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(_opening(t), escape(t["text"]), F.lit(f"{END}\n")))
    ends = F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (F.element_at("turns", i)["role"] == ASSISTANT) | (i == F.size("turns")),
    )
    last = F.element_at("turns", F.col("end"))
    learnt = last["role"] == ASSISTANT
    return (
        conversations.select("conv_id", "turns", written.alias("written"), F.posexplode(ends).alias("example", "end"))
        .withColumn("context", F.array_join(F.slice("written", F.lit(1), F.col("end") - 1), ""))
        .select(
            "conv_id",
            "example",
            F.concat("context", F.element_at("written", F.col("end"))).alias("text"),
            F.when(learnt, F.length("context") + F.length(_opening(last))).alias("loss_start"),
            F.when(learnt, F.length(escape(last["text"]))).alias("loss_length"),
        )
    )


def read_turns(text: Column) -> Column:
    """The turns written in an example, as an array of role and text."""
    parts = F.filter(F.split(text, r"<\|im_start\|>"), lambda p, i: i > 0)
    return F.transform(
        parts,
        lambda p: F.struct(
            F.url_decode(F.substring_index(p, "\n", 1)).alias("role"),
            unescape(F.substring_index(_after_line(p), END, 1)).alias("text"),
        ),
    )


def _after_line(part: Column) -> Column:
    return F.substr(part, F.length(F.substring_index(part, "\n", 1)) + 2)


def summarise(examples: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its examples.

    Returns conv_id, n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars:
    the turns of the last example, and the learnt text of all examples in order.
    """
    learnt = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_length")))
    read = (
        examples.select("conv_id", "example", "text", learnt.alias("learnt"))
        .groupBy("conv_id")
        .agg(
            F.max_by("text", "example").alias("whole"),
            F.sort_array(F.collect_list(F.struct("example", "learnt"))).alias("replies"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
        .select(
            "conv_id",
            read_turns(F.col("whole")).alias("turns"),
            F.array_join(F.col("replies.learnt"), "").alias("loss"),
            "formatted_chars",
        )
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
