"""Chat transcripts as training examples, one per assistant turn.

Each assistant turn becomes an example of its own: all preceding turns are the
context, and only that reply is trainable. A conversation that does not end with
a reply adds one example without a trainable part, so no turn is lost.

A turn is written as ``<|role|>``, a line break, the text, ``</s>`` and a line
break. Control strings inside a text get a backslash after their first
character, and look-alikes that already have backslashes get one more, so
``unescape`` restores every text exactly.

Null roles and texts count as empty. Turns sort by number, then role, then text;
repeated turns stay. Rows with a null ``conv_id`` form one conversation. A
conversation is assembled in one row, and its examples grow with the square of
its turns, as the format asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(/?s>|\||/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def expand_replies(turns: DataFrame) -> DataFrame:
    """Examples from ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``example`` (position of its last turn), ``formatted``,
    and ``loss_start`` and ``loss_end``: the trainable characters of
    ``formatted``, counted from 0. Both are 0 where nothing is trainable.
    """
    role = F.url_encode(F.coalesce("role", F.lit("")))
    head = F.concat(F.lit("<|"), role, F.lit("|>\n"))
    body = escape(F.coalesce("text", F.lit("")))
    written = turns.select(
        "conv_id", F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), body.alias("body"),
                            head.alias("head")).alias("turn"))
    whole = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    last = F.size("turns") - 1
    ends = F.filter(F.sequence(F.lit(0), last),
                    lambda i: (F.get("turns", i)["role"] == "assistant") | (i == last))
    target = F.get("turns", F.col("example"))
    formatted = F.array_join(F.transform(
        F.slice("turns", F.lit(1), F.col("example") + 1),
        lambda t: F.concat(t["head"], t["body"], F.lit("</s>\n"))), "")
    stop = F.length("formatted") - F.length(F.lit("</s>\n"))
    trainable = F.col("target.role") == "assistant"
    return (whole.select("conv_id", "turns", F.explode(ends).alias("example"))
            .select("conv_id", "example", formatted.alias("formatted"), target.alias("target"))
            .select("conv_id", "example", "formatted",
                    F.when(trainable, stop - F.length("target.body")).otherwise(0).alias("loss_start"),
                    F.when(trainable, stop).otherwise(0).alias("loss_end")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    parts = F.split(formatted, "</s>\n")

    def turn(part: Column) -> Column:
        cut = F.instr(part, "|>\n")
        return F.struct(F.url_decode(F.substring(part, F.lit(3), cut - 3)).alias("role"),
                        unescape(F.substring(part, cut + 3, F.length(part))).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def read_loss(examples: DataFrame) -> DataFrame:
    """Add ``loss_text``: what an example trains on, as it was said."""
    span = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return examples.withColumn("loss_text", unescape(span))
