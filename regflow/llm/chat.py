"""Chat formatting: conversations as training text with marked turns and a loss mask.

A conversation's turns are sorted and joined by array expressions alone. Neighbouring turns of
one role become one message, its parts set off by a mark. Control strings inside texts
are escaped, so that no text can open or close a turn, and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, BREAK = "<|im_start|>", "<|im_next|>", "<|im_end|>\n", "<|br|>"
#: The role whose texts a model learns from.
LEARNT = "assistant"


def escape(text: Column) -> Column:
    """Every ``<|`` gets one more bar, so that none is left that a control string could start with."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): ``formatted`` and ``parts``.

    ``parts`` are the pieces of ``formatted`` in order, (text, learnt): a loss applies to those with
    ``learnt``, which hold the assistant's texts and nothing else. Turns are in order of ``turn``
    (NULL first), equal ones of role and text; repeated rows stay. NULL roles and texts are
    empty. Rows without a conversation form one of their own. A conversation is one row of
    text, so it has to fit into memory, as it does where it is trained on.
    """
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    sorted_turns = F.sort_array(F.collect_list(F.struct(F.col("turn"), blank("role").alias("role"), blank("text").alias("text"))))
    grouped = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        goes_on = F.when(i > 0, F.get("turns", i - 1).role == turn.role).otherwise(F.lit(False))
        role = F.replace(escape(turn.role), F.lit("\n"), F.lit(BREAK))
        opening = F.when(goes_on, F.lit(NEXT)).otherwise(F.concat(F.lit(START), role, F.lit("\n")))
        ends = ~F.coalesce(F.get("turns", i + 1).role == turn.role, F.lit(False))
        part = lambda text, learnt: F.struct(text.alias("text"), learnt.alias("learnt"))
        return F.array(part(opening, F.lit(False)), part(escape(turn.text), turn.role == LEARNT),
                       part(F.when(ends, F.lit(END)).otherwise(F.lit("")), F.lit(False)))

    parts = grouped.select("conv_id", F.filter(F.flatten(F.transform("turns", pieces)), lambda p: p.text != "").alias("parts"))
    return parts.select("conv_id", F.array_join("parts.text", "").alias("formatted"), "parts")


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation was made of."""
    def turns(message: Column) -> Column:
        role = unescape(F.replace(F.substring_index(message, "\n", 1), F.lit(BREAK), F.lit("\n")))
        body = F.substring(message, F.locate("\n", message) + 1, F.length(message))
        return F.transform(F.split(body, r"<\|im_next\|>"), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    messages = F.transform(F.split(formatted, r"<\|im_end\|>\n"), lambda m: F.substring(m, len(START) + 1, F.length(m)))
    return F.flatten(F.transform(F.filter(messages, lambda m: m != ""), turns))


def chat_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations of ``turns`` hold, read back from them: counts and checksums.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of every turn), loss_chars and
    loss_sha256 (the texts that are learnt), formatted_chars.
    """
    learnt = F.array_join(F.transform(F.filter("parts", lambda p: p.learnt), lambda p: unescape(p.text)), "")
    back = format_chats(turns).select("conv_id", "formatted", learnt.alias("learnt"), read_turns(F.col("formatted")).alias("turns"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
