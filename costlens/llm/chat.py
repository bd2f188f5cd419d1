r"""Chat formatting: conversations as one text with turn marks, built by Spark expressions only.

A conversation's turns are collected and sorted, neighbouring turns of the same role are merged
into one section, and the sections are joined:

    ### user:
    first message</turn>
    ### assistant:
    reply<turn/>more of the reply</turn>

A section's messages are parted by ``<turn/>``. Inside messages and roles, ``\``, ``<`` and the first of
three ``#`` are written as ``\s``, ``\l`` and ``\h``, so no text can form a mark, and the marks can be
taken apart again without loss. The loss mask lists the spans of the assistants' messages, without the marks, in bytes
of the text's UTF-8 form.

Defined results for odd input: a null text or role is empty. Turns are ordered by turn, then
role, then text, with nulls first; repeated rows are turns of their own. A conversation is one output
row, so it must fit into a task's memory. Rows without a conv_id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, AFTER_ROLE, BETWEEN, END = "### ", ":\n", "<turn/>", "</turn>\n"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    text = F.replace(F.replace(text, F.lit("\\"), F.lit(r"\s")), F.lit("<"), F.lit(r"\l"))
    return F.regexp_replace(text, "#(?=##)", r"\\h")


def unescaped(text: Column) -> Column:
    for code, char in ((r"\h", "#"), (r"\l", "<"), (r"\s", "\\")):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_mask`` for each conversation of ``turns`` (conv_id, turn, role, text).

    A turn goes on with its section if the one before has the same role. Its mark and its message then have
    their place in the text from a running sum of sizes, so the work grows with the number of turns.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    before = F.lag("role").over(order)
    head = F.concat(F.lit(START), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit(r"\n")), F.lit(AFTER_ROLE))
    mark = F.when(before.isNull(), head).when(before == F.col("role"), F.lit(BETWEEN)).otherwise(F.concat(F.lit(END), head))
    parts = rows.withColumns({"place": F.row_number().over(order), "mark": mark, "message": escaped(F.col("text"))})
    upto = F.sum(F.octet_length("mark") + F.octet_length("message")).over(Window.partitionBy("conv_id").orderBy("place"))
    size = F.octet_length("message")
    span = F.when(F.col("role") == LEARNED_ROLE, F.struct((upto - size).alias("start"), size.cast("long").alias("length")))
    part = F.struct("place", F.concat("mark", "message").alias("text"), "span")
    gathered = parts.withColumn("span", span).groupBy("conv_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    return gathered.select("conv_id", F.concat(F.array_join("parts.text", ""), F.lit(END)).alias("formatted"), F.array_compact("parts.span").alias("loss_mask"))


def learned_text(formatted: str = "formatted", loss_mask: str = "loss_mask") -> Column:
    """All messages under the loss mask, one after the other, as they were before formatting."""
    def messages(raw: Column) -> Column:
        return F.transform(loss_mask, lambda s: unescaped(F.substring(raw, s["start"].cast("int") + 1, s["length"].cast("int")).cast("string")))

    # As the element of an array, the text is turned into bytes once, not for each message.
    return F.array_join(F.transform(F.array(F.col(formatted).cast("binary")), messages)[0], "")


def read_turns(formatted: str = "formatted") -> Column:
    """The turns of a formatted conversation, ``array<struct<role, text>>``, in order."""

    def section(s: Column) -> Column:
        head = F.substring_index(s, AFTER_ROLE, 1)
        role = F.replace(F.substring(head, len(START) + 1, F.length(head)), F.lit(r"\n"), F.lit("\n"))
        texts = F.split(F.substring(s, F.length(head) + len(AFTER_ROLE) + 1, F.length(s)), BETWEEN)
        return F.transform(texts, lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text")))

    sections = F.split(F.col(formatted), END)
    return F.flatten(F.transform(F.slice(sections, 1, F.size(sections) - 1), section))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: number and digest of turns, and of the text under the loss mask."""
    read = format_conversations(turns).select("conv_id", "formatted", read_turns().alias("turns"), learned_text().alias("loss"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
