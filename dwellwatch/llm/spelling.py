"""Spelling variants: words of a corpus that one edit turns into each other.

Two words are one edit apart exactly when their common prefix and their common
suffix together reach the longer length less one.  One of the two then covers
half of the longer word, so words are compared within groups that share such a
half.  A group is cut into blocks of bounded size, and every pair of blocks is
one tile: dense matrices of code points, compared in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = "[A-Za-zÀ-ÿ]"
#: Most words of one length in a block, and most code points in it.
BLOCK_WORDS, BLOCK_SYMBOLS = 512, 1 << 20
#: Most code points that are compared at once.
CHUNK_SYMBOLS = 1 << 23

NEAR = "word string, n_near long, form_n long, form string"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case; other letters stay as they are."""
    return F.translate(text, _UPPER, _UPPER.lower())


def count_words(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``(word, n)`` of every word of at least ``min_length`` code points and ``min_count`` occurrences."""
    words = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"{WORD}{{{min_length},}}"), F.lit(0))
    return (docs.select(F.explode(words).alias("word")).groupBy(lower_ascii(F.col("word")).alias("word"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def _tiles(words: DataFrame) -> DataFrame:
    """``(longest, suffix, words)``: pairs of blocks of words that share a half, all in one list."""
    length = F.length("word")

    def key(longest: Column, suffix: bool) -> Column:
        half = F.floor(longest / 2).cast("int")
        shared = F.right("word", half) if suffix else F.left("word", half)
        return F.struct(longest.alias("longest"), F.lit(suffix).alias("suffix"), shared.alias("shared"))
    keyed = words.select("word", "n", F.explode(F.array(
        *[key(longest, suffix) for longest in (length, length + 1) for suffix in (False, True)])).alias("key"))
    block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.lit(BLOCK_SYMBOLS) / F.col("key.longest"))))
    large = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
             .select("key", F.ceil(F.col("size") / block).cast("int").alias("blocks")).where("blocks > 1"))
    placed = keyed.join(large, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (pairs.groupBy("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .agg(F.collect_list(F.struct("word", "n", "block")).alias("words")).where(F.size("words") > 1)
            .select("key.longest", "key.suffix", (F.col("low") != F.col("high")).alias("two_blocks"), "words"))


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, all below 256, and the position where each word begins."""
    words = words.cast(pa.large_binary())
    bounds = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    # In UTF-8 the letters from U+00C0 on are the byte C3 and the code point less 40 (hexadecimal).
    accent = data == 0xC3
    points = data.copy()
    points[1:][accent[:-1]] += 0x40
    return points[~accent], np.concatenate([[0], np.cumsum(~accent)])[bounds - bounds[0]]


def _matrix(points: np.ndarray, begin: np.ndarray, lengths: np.ndarray, shift: np.ndarray, width: int) -> np.ndarray:
    """One row for each word, padded with zeros, with its first code point in column ``shift``."""
    out = np.zeros((len(begin), width), np.uint8)
    column = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row = np.repeat(np.arange(len(begin)), lengths)
    out[row, column + shift[row]] = points[column + begin[row]]
    return out


def _near_pairs(points, begin, lengths, tile, block, longest, suffix, two_blocks) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words of one tile that are one edit apart; each word is a row of the arrays."""
    width = int(lengths.max())
    left = _matrix(points, begin, lengths, np.zeros(len(begin), np.int64), width)
    right = _matrix(points, begin, lengths, width - lengths, width)[:, ::-1]
    after = np.searchsorted(tile, tile, side="right") - np.arange(len(tile)) - 1
    total, found, at = np.concatenate([[0], np.cumsum(after)]), [], 0
    while at < len(tile):
        # Rows whose pairs fit into one chunk; a row has no more than two blocks of partners.
        stop = max(at + 1, int(np.searchsorted(total, total[at] + CHUNK_SYMBOLS // width, side="right")) - 1)
        a = np.repeat(np.arange(at, stop), after[at:stop])
        b = a + 1 + np.arange(len(a)) - np.repeat(total[at:stop] - total[at], after[at:stop])
        use = np.maximum(lengths[a], lengths[b]) == longest[a]
        use &= ~two_blocks[a] | (block[a] != block[b])
        a, b, at = a[use], b[use], stop
        if not len(a):
            continue
        prefix = np.argmin(left[a] == left[b], axis=1)
        near = np.flatnonzero(prefix + np.argmin(right[a] == right[b], axis=1) >= longest[a] - 1)
        # Words that share both halves meet in two tiles; only the prefix counts them.
        near = near[~suffix[a[near]] | (prefix[near] < longest[a[near]] // 2)]
        found.append((a[near], b[near]))
    return tuple(np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in (0, 1))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of every word inside each tile: their number and the most frequent one."""
    for batch in batches:
        longest, suffix, two_blocks, tiles = batch.columns
        sizes = tiles.value_lengths().to_numpy().astype(np.int64)
        order = np.argsort(longest.to_numpy(), kind="stable")
        symbols = np.cumsum(sizes[order] * longest.to_numpy()[order]) // CHUNK_SYMBOLS
        for part in np.split(order, np.flatnonzero(np.diff(symbols)) + 1):
            if not len(part):
                continue
            rows = tiles.take(pa.array(part)).flatten()
            words, n, block = (rows.field(i) for i in range(3))
            tile = np.repeat(np.arange(len(part)), sizes[part])
            points, begin = _code_points(words)
            whole = [c.to_numpy(zero_copy_only=False)[part][tile] for c in (longest, suffix, two_blocks)]
            a, b = _near_pairs(points, begin[:-1], np.diff(begin), tile, block.to_numpy(), *whole)
            links = pa.table({"row": np.concatenate([a, b]), "near": np.concatenate([b, a])})
            near = links["near"].combine_chunks()
            links = links.append_column("n", n.take(near)).append_column("word", words.take(near)).sort_by(
                [("row", "ascending"), ("n", "descending"), ("word", "ascending")])
            row, first, count = np.unique(links["row"].to_numpy(), return_index=True, return_counts=True)
            best = links.take(pa.array(first))
            yield pa.RecordBatch.from_arrays(
                [words.take(pa.array(row)), pa.array(count.astype(np.int64)), best["n"].combine_chunks(),
                 best["word"].combine_chunks()], ["word", "n_near", "form_n", "form"])


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last form that is reached from each word of ``forms(word, form)``.

    Every pass doubles the steps taken, and forms grow more frequent at each
    step, so a handful of passes is enough for any corpus.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Group the words of ``docs(text)`` by the spelling that they are variants of.

    Words are runs of letters up to U+00FF with A to Z in lower case, of at
    least ``min_length`` code points and ``min_count`` occurrences.  Words are
    near if one code point inserted, deleted or replaced makes them equal.

    Returns ``(word, form, root, n, n_near, form_n)``: occurrences, number of
    near words, and as ``form`` the most frequent near word (the first in
    code-point order of several) if it occurs at least ``ratio`` times as
    often, else null.  ``root`` is the end of the chain of forms, the word
    itself if it has none.  A null text has no words; repeated rows count each
    time; other columns are ignored; an empty table gives an empty result.
    """
    words = count_words(docs, min_length, min_count).checkpoint()
    near = _tiles(words).mapInArrow(_compare, NEAR)
    # The least of (-n, word) is the most frequent one, then the first in order.
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(
        F.struct((-F.col("form_n")).alias("less"), F.col("form").alias("form"))).alias("best"))
    is_form = -F.col("best.less") >= F.lit(ratio) * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
