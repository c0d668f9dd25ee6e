"""Conversations as training examples, one for each assistant reply.

Every assistant turn becomes an example of its own: all turns before it are
context, and only the text of that reply is under the loss mask. Turns after the
last reply form one more example without a mask, so that the examples hold the
whole conversation. A turn is written as

    <|start|>role<|text|>text<|end|>

Control strings inside roles and texts, of this template and of other common
ones, get a backslash after their first character, and one more if they had
some already; ``unescaped`` takes it away again. Everything here is built-in
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"

# What may follow the first character of a control string: <| <s> </s> [INST] [/INST] <<SYS>> <</SYS>>
_REST = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escaped(text: Column) -> Column:
    """``text`` without any control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_REST}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_REST}", "$1$2$3")


def training_examples(turns: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """conv_id, example, text, loss_start, loss_length and complete for every reply in ``turns``.

    ``turns`` has conv_id, turn, role and text; rows are taken by turn (null first), equal turns
    by role and text. Null roles and texts are empty. ``loss_start`` counts
    characters from 0; the example that only holds what follows the last reply has
    loss_length null. ``complete`` marks the example with all turns. Repeated rows are turns like any other.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), text.alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    marked = F.transform("turns", lambda t: F.concat(
        F.lit(START), escaped(t["role"]), F.lit(TEXT), escaped(t["text"]), F.lit(END)))
    last = F.size("turns") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: (F.get("turns", i)["role"] == trained_role) | (i == last))
    rows = whole.select("conv_id", "turns", marked.alias("marked"), ends.alias("ends"))
    parts = F.transform("ends", lambda i: F.struct(
        i.alias("end"), (F.get("turns", i)["role"] == trained_role).alias("trained"), (i == last).alias("complete")))
    rows = rows.select("conv_id", "marked", F.posexplode(parts).alias("example", "at"))
    reply = F.get("marked", F.col("at.end"))
    context = F.array_join(F.slice("marked", F.lit(1), F.col("at.end")), "")
    head = len(START) + len(trained_role) + len(TEXT)
    return rows.select("conv_id", "example", F.concat(context, reply).alias("text"),
                       (F.length(reply) - head - len(END)).alias("reply_length"), "at.*").select(
        "conv_id", "example", "text",
        F.when(F.col("trained"), F.length("text") - len(END) - F.col("reply_length")).alias("loss_start"),
        F.when(F.col("trained"), F.col("reply_length")).alias("loss_length"), "complete")


def parsed_turns(text: Column) -> Column:
    """The turns in an example's text, as an array of (role, text)."""
    marked = F.split(text, r"<\|end\|>")
    return F.transform(F.slice(marked, F.lit(1), F.size(marked) - 1), lambda t: F.struct(
        unescaped(F.substring(F.split(t, r"<\|text\|>")[0], len(START) + 1, 1 << 30)).alias("role"),
        unescaped(F.split(t, r"<\|text\|>")[1]).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples hold of each conversation, read from their texts and masks.

    n_turns and turns_sha256 cover all turns, loss_chars and loss_sha256 the text under
    the masks, formatted_chars all the text of the conversation's examples.
    """
    trained = unescaped(F.expr("substring(text, loss_start + 1, loss_length)"))
    turns = F.when(F.col("complete"), parsed_turns(F.col("text")))
    written = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.select("conv_id", F.size(turns).alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
                           F.struct("example", F.coalesce(trained, F.lit("")).alias("text")).alias("trained"),
                           F.length("text").alias("chars"))
    loss = F.array_join(F.transform(F.array_sort("trained"), lambda x: x["text"]), "")
    return read.groupBy("conv_id").agg(
        F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        F.collect_list("trained").alias("trained"), F.sum("chars").alias("formatted_chars")).select(
        "conv_id", "n_turns", "turns_sha256", F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars")
