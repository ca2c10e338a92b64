"""Per-text counts for quality rules, as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` loops over it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words in three-word windows that occur more than once in the text."""
    def window(i: Column) -> Column:
        return F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))

    def covered(windows: Column) -> Column:
        def repeats(ordered: Column) -> Column:
            return F.filter(ordered, lambda w, k: (
                F.coalesce(F.get(ordered, k - 1)["hash"] == w["hash"], F.lit(False))
                | F.coalesce(F.get(ordered, k + 1)["hash"] == w["hash"], F.lit(False))))
        ordered = F.sort_array(F.transform(
            windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        places = F.transform(bind(ordered, repeats), lambda w: F.sequence(w["at"], w["at"] + 2))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            F.size(F.array_distinct(F.flatten(places))))

    last = F.size(words) - 3
    return F.when(last < 1, 0).otherwise(
        bind(F.transform(F.sequence(F.lit(0), last), window), covered))


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    return bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def with_text_statistics(docs: DataFrame, text: Column) -> DataFrame:
    """Add the counts of ``text`` to ``docs``, all ``long`` and 0 for a null text.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, marks
    common in markup and junk; ``n_upper``, upper-case letters;
    ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words in three-word windows found twice or more.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda word: word != "")
    counts = bind(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        _repeat_words(w).alias("n_repeat_words")))
    length = F.length(text)
    return docs.withColumn("_counts", counts).withColumns({
        "n_words": F.col("_counts.n_words").cast("long"),
        "word_chars": F.col("_counts.word_chars").cast("long"),
        "n_symbols": (length - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long"),
        "n_upper": (length - F.length(F.regexp_replace(text, r"\p{Lu}", ""))).cast("long"),
        "n_dup_lines": _duplicate_lines(text).cast("long"),
        "n_repeat_words": F.col("_counts.n_repeat_words").cast("long"),
    }).drop("_counts")
