"""Format conversations as training examples, one for each assistant turn.

An example holds all turns before an assistant turn as context and trains on that reply alone.
Turns are marked ``<|im_start|>role\\n`` ... ``<|im_end|>\\n``. Strings in a text that could be
taken for control strings of this or another common template get a backslash after their first
character, so that only the template itself marks turns; ``unescaped`` takes exactly that one out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
# What follows the first character of a control string: <s> </s> <|...|> [INST] [/INST] <<SYS>> <</SYS>>
_REST = r"(?=/?s>|\|\w+\|>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def _role_written(role: Column) -> Column:
    # a role ends at its line end, so line ends inside it are written as \n
    return escaped(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _role_read(role: Column) -> Column:
    # an escaped backslash becomes the character U+0000 for a moment, which tells \\n from \n
    parked = F.replace(unescaped(role), F.lit("\\\\"), F.lit("\x00"))
    return F.replace(F.replace(parked, F.lit("\\n"), F.lit("\n")), F.lit("\x00"), F.lit("\\"))


def chat_examples(turns: DataFrame) -> DataFrame:
    """One row for each assistant turn of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``example`` (from 0, in turn order), ``formatted`` (context and reply),
    ``loss_start`` and ``loss_length`` (the trainable reply as code points of ``formatted``) and
    ``is_last``. Turns after the last reply, and conversations without one, form an example with
    ``loss_length`` 0, so that no turn is lost. Null roles and texts count as empty. Turns with the
    same number are ordered by role, then text; repeated rows stay. Other columns are ignored.
    """
    turn = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    head = lambda t: F.concat(F.lit(START), _role_written(t["role"]), F.lit("\n"))
    written = conversations.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(head(t), escaped(t["text"]), F.lit(END))).alias("parts"),
        F.transform("turns", lambda t: F.length(escaped(t["text"]))).alias("lengths"),
        F.filter(
            F.transform("turns", lambda t, i: F.when((t["role"] == "assistant") | (i == F.size("turns") - 1), i)),
            lambda i: i.isNotNull(),
        ).alias("ends"),
        F.transform("turns", lambda t: t["role"] == "assistant").alias("replies"),
    )
    return written.select("*", F.posexplode("ends").alias("example", "end")).select(
        "conv_id",
        "example",
        F.array_join(F.slice("parts", F.lit(1), F.col("end") + 1), "").alias("formatted"),
        F.when(F.get("replies", F.col("end")), F.get("lengths", F.col("end"))).otherwise(0).alias("loss_length"),
        (F.col("example") == F.size("ends") - 1).alias("is_last"),
    ).select(
        "conv_id",
        "example",
        "formatted",
        (F.length("formatted") - len(END) - F.col("loss_length")).alias("loss_start"),
        "loss_length",
        "is_last",
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted example, as they were before formatting."""
    pieces = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda p: p != "")
    return F.transform(
        pieces,
        lambda p: F.struct(
            _role_read(F.substring_index(F.substr(p, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
            unescaped(F.substr(p, F.locate("\n", p) + 1)).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read every conversation back from its examples, to compare it with its source.

    ``turns_sha256`` covers role, line end, text, line end of each turn; ``loss_chars`` and
    ``loss_sha256`` cover the trainable replies in order; ``formatted_chars`` counts the code
    points of all examples.
    """
    reply = F.substr(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_length"))
    whole = examples.groupBy("conv_id").agg(
        F.max(F.when(F.col("is_last"), F.col("formatted"))).alias("all_turns"),
        F.sort_array(F.collect_list(F.struct("example", unescaped(reply).alias("reply")))).alias("replies"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
    )
    turns, loss = F.col("turns"), F.col("loss")
    return whole.select(
        "conv_id",
        read_turns(F.col("all_turns")).alias("turns"),
        F.array_join(F.transform("replies", lambda r: r["reply"]), "").alias("loss"),
        "formatted_chars",
    ).select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(
            F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256
        ).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
