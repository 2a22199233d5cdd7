"""Chat conversations as training examples, one per assistant turn.

Every assistant turn becomes an example of its own: all preceding turns are
its context, and only the reply's text is trainable.  Turns that follow the
last reply form one more row with nothing trainable, so that the rows of a
conversation hold all of it.

The template is ``<|start|>role<|text|>text<|end|>`` per turn.  Control
strings inside roles and texts are broken up by a backslash after their first
character, and backslashes are doubled; ``unescape`` undoes both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>"
# Strings with a meaning to this template or to common chat templates.
CONTROL = [START, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>"]


def _quoted(text: str) -> str:
    return "".join(f"\\{c}" if not c.isalnum() else c for c in text)


def escape(text: Column) -> Column:
    """``text`` without control strings; null becomes empty."""
    rests = "|".join(f"(?<={_quoted(c[0])}){_quoted(c[1:])}" for c in CONTROL)
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, f"(?={rests})", r"\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text)`` to ``(conv_id, example, text, loss_start, loss_end)``.

    ``example`` numbers the rows of a conversation from 0; ``text`` is the
    formatted example and ``loss_start:loss_end`` its trainable characters, end
    exclusive.  Turns are ordered by ``turn``, equal ones by role and text;
    repeated rows are repeated turns.  Null roles and texts count as empty, null
    turns come first, and rows without a ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.concat(F.lit(START), escape(F.col("role")), F.lit(TEXT)).alias("head"), escape(F.col("text")).alias("body"),
    )
    whole = conversations.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("t")).alias("turns")
    )
    last = F.size("turns") - 1
    wanted = F.filter(F.sequence(F.lit(0), last), lambda i: (F.col("turns")[i].role == "assistant") | (i == last))
    rows = whole.select("conv_id", "turns", F.posexplode(wanted).alias("example", "at"))
    before = F.array_join(
        F.transform(F.slice("turns", F.lit(1), F.col("at")), lambda t: F.concat(t.head, t.body, F.lit(END))), ""
    )
    own = F.col("turns")[F.col("at")]
    rows = rows.select("conv_id", "example", F.concat(before, own.head).alias("context"), own.body.alias("body"),
                       (own.role == "assistant").alias("reply"))
    start = F.length("context")
    return rows.select(
        "conv_id", "example", F.concat("context", "body", F.lit(END)).alias("text"), start.alias("loss_start"),
        F.when(F.col("reply"), start + F.length("body")).otherwise(start).alias("loss_end"),
    )


def conversations_in(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, read back from their texts.

    ``(conv_id, turns array<struct<role,text>>, losses array<string>,
    formatted_chars)``: the turns of the longest example, the trainable texts in
    order, and the length of all examples.
    """
    loss = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    rows = examples.withColumn("loss", F.struct("example", unescape(loss).alias("text")))
    read = rows.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.array_sort(F.collect_list("loss")).alias("losses"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    pieces = F.filter(F.split("text", _quoted(END)), lambda p: p != "")
    turns = F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(F.substring_index(p, TEXT, 1), START, -1)).alias("role"),
        unescape(F.substring_index(p, TEXT, -1)).alias("text"),
    ))
    return read.select("conv_id", turns.alias("turns"), F.transform("losses", lambda x: x.text).alias("losses"), "formatted_chars")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, lengths and SHA-256 digests of its turns and trainable texts, read back from the examples."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    loss = F.array_join("losses", "")
    return conversations_in(chat_examples(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )
