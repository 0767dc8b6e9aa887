"""Chat conversations as training text, with a mask of what the assistant said.

A turn reads ``<|turn|>role``, a line break, the text and ``<|end|>``.
Neighbouring turns of one role share these marks, with ``<|part|>`` between
their texts.  ``<`` and ``[`` inside roles and texts are escaped as in HTML, so
no text can look like a mark, of this template or of others that use brackets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, PART, END = "<|turn|>", "<|part|>", "<|end|>"
LEARNED_ROLE = "assistant"
#: A line break inside a role.
LINE_BREAK = "&#10;"
#: What stands for each character that marks may hold; the first is escaped first and read back last.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ("[", "&#91;"))


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, segments, formatted)`` for each conversation of ``turns(conv_id, turn, role, text)``.

    ``formatted`` is the text of all ``segments`` together; a segment's
    ``loss`` is true where a model should learn to write it.  Null roles and
    texts count as empty.  Turns go by number, null first; equal numbers by
    role and text; repeated rows stay.  A null ``conv_id`` is one conversation.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            "turn",
            F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE_BREAK)).alias("role"),
            escape(F.coalesce("text", F.lit(""))).alias("text"),
        ).alias("row"),
    )
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))

    def written(turn: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)["role"]
        opening = F.concat(F.lit(TURN), turn["role"], F.lit("\n"))
        mark = F.when(i == 0, opening).when(before == turn["role"], F.lit(PART)).otherwise(F.concat(F.lit(END + "\n"), opening))
        return F.array(
            F.struct(mark.alias("text"), F.lit(False).alias("loss")), F.struct(turn["text"].alias("text"), (turn["role"] == LEARNED_ROLE).alias("loss"))
        )

    last = F.array(F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))
    segments = sorted_turns.select("conv_id", F.concat(F.flatten(F.transform("turns", written)), last).alias("segments"))
    return segments.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column | str) -> Column:
    """The ``(role, text)`` turns that a formatted conversation holds, in order."""

    def parts(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.substr(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END + "\n"))
        return F.transform(F.split(body, r"<\|part\|>"), lambda text: F.struct(unescape(F.replace(role, F.lit(LINE_BREAK), F.lit("\n"))).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1 << 30), parts))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and hashes of what formatted conversations hold, read back from them."""
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = unescape(F.array_join(F.filter("segments", lambda s: s["loss"])["text"], ""))
    return formatted.select("conv_id", read_turns("formatted").alias("turns"), learned.alias("learned"), F.length("formatted").cast("bigint").alias("formatted_chars")).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
