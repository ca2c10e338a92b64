"""Chat formatting: conversations as marked-up training texts, with a loss mask.

A formatted conversation is a row of messages::

    <|im_start|>role⏎text<|im_sep|>text<|im_end|>⏎

Neighbouring turns of one role share a message.  Control strings start with
``<|``, so ``<|`` inside a text is written ``<\\|``, with one backslash more
than the text has there; reading back takes one away.  Everything is built from Spark
expressions, in time linear in the length of a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellwatch.llm.text_statistics import bind

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
LINE_BREAK = "<|nl|>"


def escape(text: Column) -> Column:
    """``text`` without any control string, reversibly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _part(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _messages(turns: Column) -> Column:
    """Merge neighbouring turns of one role into ``struct<role, texts>``."""
    n = F.size(turns)

    def starts_message(i: Column) -> Column:
        return (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"])

    def merge(starts: Column) -> Column:
        def message(start: Column, k: Column) -> Column:
            stop = F.coalesce(F.get(starts, k + 1), n)
            return F.struct(
                F.get(turns, start)["role"].alias("role"),
                F.transform(F.slice(turns, start + 1, stop - start), lambda t: t["text"]).alias("texts"))
        return F.transform(starts, message)

    return bind(F.filter(F.sequence(F.lit(0), n - 1), starts_message), merge)


def _parts(message: Column, trained_role: str) -> Column:
    """A message as ``struct<text, loss>`` parts; ``loss`` marks what the model learns to say."""
    trained, context = message["role"] == trained_role, F.lit(False)
    role = F.replace(escape(message["role"]), F.lit("\n"), F.lit(LINE_BREAK))
    texts = F.flatten(F.transform(message["texts"], lambda text, i: F.array(
        _part(F.when(i > 0, SEPARATOR).otherwise(""), context), _part(escape(text), trained))))
    return F.concat(F.array(_part(F.concat(F.lit(START), role, F.lit("\n")), context)), texts,
                    F.array(_part(F.lit(END), context)))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, parts)`` per conversation of ``turns(conv_id, turn, role, text)``.

    Turns are ordered by number, ties by role and text; repeated rows are all
    kept.  ``parts`` are the pieces of ``formatted`` in order, with ``loss``
    true for the texts of ``trained_role``.  A null role or text is empty, a
    null turn number comes first, and rows with a null ``conv_id`` form one
    conversation.  Other columns are ignored; an empty table gives an empty
    result.  A conversation becomes one value, so it must fit one (2 GB).
    """
    turn = F.struct(F.col("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.collect_list(turn).alias("turns"))
    parts = bind(F.sort_array("turns"), lambda ordered: F.flatten(
        F.transform(_messages(ordered), lambda message: _parts(message, trained_role))))
    return (collected.select("conv_id", parts.alias("parts"))
            .select("conv_id", F.array_join(F.col("parts.text"), "").alias("formatted"), "parts"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as ``array<struct<role, text>>``."""
    def message_turns(message: Column) -> Column:
        return bind(F.split(message, "\n", 2), lambda halves: bind(
            unescape(F.replace(halves[0], F.lit(LINE_BREAK), F.lit("\n"))),
            lambda role: F.transform(
                F.split(F.left(halves[1], F.length(halves[1]) - len(END)), r"<\|im_sep\|>"),
                lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))))
    messages = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda _, i: i > 0)
    return F.flatten(F.transform(messages, message_turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of what is read back from ``format_conversations``.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn; ``loss_sha256`` all trained text, unescaped and without gaps.
    """
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: unescape(p["text"]))
    return (formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                             F.array_join(trained, "").alias("loss"),
                             F.length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
