"""Format conversations as training examples, one for each assistant reply.

Every assistant turn becomes an example of its own: all turns before it are the
context, and only the reply is trainable.  Turns are marked as
``<|im_start|>role``, line feed, text, ``<|im_end|>``, line feed.  Control
strings inside roles and texts get a backslash after their first character, and
backslashes are doubled, so every text can be read back exactly and none can
open or close a turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

# What follows the first character of the control strings of common templates.
_CONTROL = r"(?:\||/?s>|/?INST\]|/?SYS>|</?SYS>|/?(?:start_of_turn|end_of_turn|bos|eos|pad|unk)>)"


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(text, rf"([<\[])(?={_CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    """A doubled backslash is one of the text's own, any other was put in."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_examples(turns: DataFrame) -> DataFrame:
    """conv_id, example, n_examples, prompt, completion and rest.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as
    empty, and equal turn numbers are ordered by role and text.  Rows without a
    conversation id make up one conversation.  ``prompt`` holds the marked turns
    before the reply and the reply's own mark, ``completion`` the reply up to
    its end mark, which is the part to train on.  ``rest`` holds the marked
    turns after the last reply; it is empty for other examples.  A conversation
    without a reply gives one row with a null completion, so no turn is lost.
    A conversation's turns are put together in one row.
    """

    def text(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(""))

    # A line feed inside a role would end it early.
    role = F.replace(escape(text("role")), F.lit("\n"), F.lit("\\n"))
    rows = turns.select("conv_id", F.struct("turn", text("role").alias("role"), text("text").alias("text"), role.alias("mark"), escape(text("text")).alias("body")).alias("t"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    numbers = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda k: F.element_at("turns", k)["role"] == "assistant")
    talks = talks.withColumn("replies", numbers)
    each = talks.select("*", F.posexplode_outer("replies").alias("example", "at"))

    def marked(part: Column) -> Column:
        return F.array_join(F.transform(part, lambda t: F.concat(F.lit(OPEN), t["mark"], F.lit("\n"), t["body"], F.lit(CLOSE))), "")

    at, last = F.col("at"), F.col("example") == F.size("replies") - 1
    reply = F.element_at("turns", at)
    return each.select(
        "conv_id",
        F.coalesce("example", F.lit(0)).alias("example"),
        F.size("replies").alias("n_examples"),
        F.when(at.isNull(), "").otherwise(F.concat(marked(F.slice("turns", F.lit(1), at - 1)), F.lit(OPEN), reply["mark"], F.lit("\n"))).alias("prompt"),
        F.when(at.isNotNull(), F.concat(reply["body"], F.lit(CLOSE))).alias("completion"),
        F.when(at.isNull(), marked(F.col("turns"))).when(last, marked(F.slice("turns", at + 1, F.size("turns")))).otherwise("").alias("rest"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """conv_id, turns (role and text, from the last example) and replies (texts
    under the loss mask, from every example), and formatted_chars."""
    full = F.concat("prompt", F.coalesce("completion", F.lit("")), "rest")
    last = F.col("example") == F.greatest(F.col("n_examples") - 1, F.lit(0))
    body = F.expr(f"left(completion, length(completion) - {len(CLOSE)})")
    talks = examples.groupBy("conv_id").agg(
        F.max(F.when(last, full)).alias("full"),
        F.array_sort(F.collect_list(F.when(F.col("completion").isNotNull(), F.struct("example", unescape(body).alias("text"))))).alias("replies"),
        F.sum(F.length(full)).alias("formatted_chars"),
    )
    parts = F.filter(F.split("full", r"<\|im_start\|>"), lambda p: p != "")

    def turn(part: Column) -> Column:
        # An escaped line feed follows an even number of backslashes.
        role = F.regexp_replace(F.substring_index(part, "\n", 1), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
        text = F.substring(part, F.instr(part, "\n") + 1, F.length(part) - F.instr(part, "\n") - len(CLOSE))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return talks.select("conv_id", F.transform(parts, turn).alias("turns"), F.transform("replies", lambda r: r["text"]).alias("replies"), "formatted_chars")
