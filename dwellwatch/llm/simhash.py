"""Near-duplicate texts by SimHash fingerprints and a pigeonring filter.

A fingerprint has 64 bits, cut into ``max_bits + 2`` segments arranged in a
ring.  If two fingerprints differ in at most ``max_bits`` bits, at least two
segments are equal, which gives the join keys; and from some segment on,
every chain of consecutive segments stays within its share of the budget
(``l`` segments may differ in at most ``l * max_bits / segments`` bits).
Pairs without such a chain are dropped before the full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellwatch.llm.components import smallest_reachable
from dwellwatch.llm.words import find_words, text_blocks
from dwellwatch.llm.xxh64 import hash_slices

BITS = 64
# The lowest bit of each byte of a 64-bit word.
_LANES = np.uint64(0x0101010101010101)


def block_fingerprints(data: np.ndarray, offsets: np.ndarray, shingle_words: int,
                       seed: int) -> np.ndarray:
    """Unsigned fingerprints of a block of texts; 0 for a text without words."""
    words = find_words(data, offsets, lower=True)
    n_words = words.counts
    shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(shingles)])
    out = np.zeros(len(n_words), np.uint64)
    if not first[-1]:
        return out
    begin = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], shingles)
    end = np.minimum(begin + shingle_words, np.repeat(words.first[1:], shingles)) - 1
    hashes = hash_slices(words.buffer, words.starts[begin], words.ends[end], seed)
    # Eight counters of one byte fit a 64-bit word, so runs of up to 255
    # hashes are added up before the counters are widened.
    full = np.flatnonzero(shingles)
    runs = -(-shingles[full] // 255)
    run_first = np.concatenate([[0], np.cumsum(runs)[:-1]])
    bounds = (np.repeat(first[full], runs)
              + 255 * (np.arange(runs.sum()) - np.repeat(run_first, runs)))
    for bit in range(8):
        packed = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, bounds)
        counts = np.add.reduceat(packed.view(np.uint8).reshape(-1, 8).astype(np.int64), run_first)
        for byte in range(8):
            above = 2 * counts[:, byte] > shingles[full]
            out[full] |= above.astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every text, the fingerprint as a signed long."""
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                prints = block_fingerprints(data, offsets, shingle_words, seed)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])
    return docs.select(F.col(id_column).cast("long").alias("id"),
                       F.col(text_column).cast("string").alias("text")).mapInArrow(
        hash_batches, "id long, fingerprint long")


def _segments(count: int) -> list[tuple[int, int]]:
    """``(shift, mask)`` of each of ``count`` segments of nearly equal width."""
    cuts = [BITS * i // count for i in range(count + 1)]
    return [(lo, (1 << (hi - lo)) - 1) for lo, hi in zip(cuts, cuts[1:])]


def _segment(fingerprint: Column, shift: int, mask: int) -> Column:
    return F.shiftrightunsigned(fingerprint, shift).bitwiseAND(F.lit(mask))


def _has_chain(differences: Column, max_bits: int, segments: list[tuple[int, int]]) -> Column:
    """Whether some chain around the ring keeps to its share of the budget throughout."""
    counts = [F.bit_count(_segment(differences, *s)) for s in segments]
    n = len(segments)
    starts = []
    for start in range(n):
        total, within = F.lit(0), F.lit(True)
        for length in range(1, n + 1):
            total = total + counts[(start + length - 1) % n]
            within = within & (total <= length * max_bits // n)
        starts.append(within)
    return reduce(Column.__or__, starts)


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of rows of ``prints(node, fingerprint)`` within ``max_bits`` bits.

    Fingerprints must be distinct.
    """
    segments = _segments(max_bits + 2)
    keys = [F.struct(F.lit(i * len(segments) + j).alias("pair"),
                     _segment(F.col("fingerprint"), *segments[i]).alias("one"),
                     _segment(F.col("fingerprint"), *segments[j]).alias("two"))
            for i, j in combinations(range(len(segments)), 2)]
    keyed = prints.select("node", "fingerprint", F.explode(F.array(*keys)).alias("key"))
    keyed = keyed.select("node", "fingerprint", F.xxhash64("key").alias("key"))
    left = keyed.select("key", F.col("node").alias("a"), F.col("fingerprint").alias("fa"))
    right = keyed.select("key", F.col("node").alias("b"), F.col("fingerprint").alias("fb"))
    differences = F.col("fa").bitwiseXOR(F.col("fb"))
    return (left.join(right, (left["key"] == right["key"]) & (F.col("a") < F.col("b"))
                      & _has_chain(differences, max_bits, segments)
                      & (F.bit_count(differences) <= max_bits))
            .select("a", "b").distinct())


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, seed: int = 42,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, fingerprint, component_id)`` for every row of ``docs``.

    Texts are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over such links.
    Texts with equal fingerprints are one node of the graph, so any number of
    copies costs one row.  A null, empty or blank text has fingerprint 0 and
    is linked like any other.  Other columns are ignored; repeated ids each
    keep their row; an empty table gives an empty result.
    """
    prints = fingerprints(docs, shingle_words, seed, id_column, text_column).checkpoint(eager=True)
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("node"))
    nodes = nodes.where("node is not null").checkpoint(eager=True)
    reached = smallest_reachable(link_fingerprints(nodes, max_bits))
    labels = nodes.join(reached, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return (prints.join(labels, "fingerprint", "left")
            .select(F.col("id").alias(id_column), "fingerprint", "component_id"))
