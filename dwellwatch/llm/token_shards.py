"""Token files compressed by a grammar, with access to any part of them.

The ids of all documents, in the order of their ids, form one stream, which is
cut into blocks.  In each block Re-Pair replaces frequent pairs of ids by new
symbols, again and again, as long as two bytes have room for symbols.  A block
keeps its rules and the number of ids behind each of them, so a reader finds a
position by adding up lengths and expands only the symbols that it needs.  No
symbol reaches from one document into the next.

The files are Parquet, with one row for each block (see ``BLOCKS``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellwatch.llm.chunks import take_ranges
from dwellwatch.llm.files import ship_file
from dwellwatch.llm.word_tokens import load_tokenizer
from dwellwatch.llm.words import text_blocks

#: ``symbols`` and ``rules`` (two symbols each) are little-endian two-byte numbers, ``lengths`` four-byte
#: ones.  Symbols below ``vocabulary`` are ids; ``doc_symbols`` and ``doc_tokens`` count those of each document.
BLOCKS = ("shard int, block int, shard_tokens long, tokens long, vocabulary int, doc_ids array<long>, "
          "doc_symbols array<int>, doc_tokens array<int>, symbols binary, rules binary, lengths binary")
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"
SYMBOLS = 1 << 16
#: Text behind one grammar, and distinct chunks that a task remembers.
BLOCK_BYTES, KNOWN_CHUNKS = 2 << 20, 1_000_000
#: A pair is worth a symbol from this number of occurrences on.
MIN_COUNT = 8
#: With no more free symbols than this, another round isn't worth its time.
FEW_SYMBOLS = 2048
_SLOT_BITS = 17


def _frequent_pairs(pairs: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` most frequent of ``pairs``, in ascending order of their number."""
    ordered = np.sort(pairs)
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.diff(np.append(begins, len(ordered)))
    frequent = np.flatnonzero(counts >= MIN_COUNT)
    return ordered[begins[frequent[np.argsort(counts[frequent], kind="stable")[-most:]]]]


def compress(ids: np.ndarray, ends: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(symbols, rules, symbols of each document)``; ``ends`` are the positions after each document.

    Every round takes three quarters of the symbols that are still free.
    """
    symbols, rules, free = ids.astype(np.uint16), [np.zeros((0, 2), np.uint16)], vocabulary
    last = np.zeros(len(ids), bool)
    last[ends - 1] = True
    while SYMBOLS - free > FEW_SYMBOLS:
        pairs = (symbols[:-1].astype(np.uint32) << np.uint32(16)) | symbols[1:]
        inside = ~last[:-1]
        chosen = _frequent_pairs(pairs[inside], (SYMBOLS - free) * 3 // 4) if inside.any() else pairs[:0]
        if not len(chosen):
            break
        # A table by hash; of two pairs with one slot the more frequent is replaced in this round.
        slots, own = np.zeros(1 << _SLOT_BITS, np.uint32), _slot(chosen)
        slots[own] = chosen
        chosen = chosen[slots[own] == chosen]
        number = np.zeros(1 << _SLOT_BITS, np.uint16)
        number[_slot(chosen)] = free + np.arange(len(chosen))
        slot = _slot(pairs)
        at = np.flatnonzero((slots[slot] == pairs) & inside & (pairs > 0))
        # Of overlapping pairs every other one is taken, from the left.
        begins = np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0)
        at = at[(np.arange(len(at)) - np.maximum.accumulate(begins)) % 2 == 0]
        symbols[at], last[at] = number[slot[at]], last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules.append(np.stack([chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)], axis=1).astype(np.uint16))
        free += len(chosen)
    return symbols, np.concatenate(rules), np.diff(np.flatnonzero(last) + 1, prepend=0)


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint32(0x9E3779B1)) >> np.uint32(32 - _SLOT_BITS)


def rule_lengths(rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """The number of ids behind each rule; a rule only uses those of earlier rounds."""
    lengths = np.ones(vocabulary + len(rules), np.int64)
    while True:
        total = lengths[rules].sum(axis=1)
        if (total == lengths[vocabulary:]).all():
            return total
        lengths[vocabulary:] = total


class Grammar:
    """The rules of a block, ready to expand symbols."""

    def __init__(self, vocabulary: int, rules: bytes, lengths: bytes):
        pairs = np.frombuffer(rules, "<u2").reshape(-1, 2)
        behind = np.frombuffer(lengths, "<u4").astype(np.int64)
        self.lengths = np.concatenate([np.ones(vocabulary, np.int64), behind])
        # Expand all rules side by side, one level at a time.
        row = np.arange(vocabulary, vocabulary + len(pairs))
        while (inner := row >= vocabulary).any():
            size = 1 + inner
            out = np.repeat(row, size)
            at = (np.cumsum(size) - size)[inner]
            out[at], out[at + 1] = pairs[row[inner] - vocabulary].T
            row = out
        self._values = np.concatenate([np.arange(vocabulary), row]).astype("<u4")
        self._begins = np.cumsum(self.lengths) - self.lengths

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids behind ``symbols``, as little-endian four-byte numbers."""
        return take_ranges(self._values, self._begins[symbols], self.lengths[symbols])

    def part(self, symbols: np.ndarray, start: int, length: int) -> np.ndarray:
        """``length`` ids behind ``symbols`` from position ``start`` on, expanding no others."""
        after = np.cumsum(self.lengths[symbols])
        first, last = np.searchsorted(after, [start, start + length - 1], side="right") if length > 0 else (0, -1)
        before = int(after[first - 1]) if first else 0
        return self.expand(symbols[first:last + 1])[start - before:max(start + length - before, 0)]


def write_shards(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2) -> None:
    """Write the ids of ``docs(doc_id, text)``, each document with ``end_id`` last, to the new folder ``path``.

    Documents follow each other in ascending ``doc_id``, null first; rows with
    one id stay side by side in any order.  A null or empty text is ``end_id``
    alone; other columns are ignored; an empty table gives files without rows.
    The vocabulary must leave some two-byte numbers free.
    """
    name = ship_file(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, shard, done, block = load_tokenizer(name, KNOWN_CHUNKS), TaskContext.get().partitionId(), 0, 0
        vocabulary = tokenizer.library.get_vocab_size()
        if vocabulary >= SYMBOLS:
            raise ValueError(f"a vocabulary of {vocabulary} ids leaves no two-byte number free")
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, limit=BLOCK_BYTES):
                ids, first = tokenizer.encode_block(rows.column(1), data, offsets)
                ids, first = np.insert(ids, first[1:], end_id), first + np.arange(len(first))
                symbols, rules, in_doc = compress(ids, first[1:], vocabulary)
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "block": block, "shard_tokens": done, "tokens": len(ids), "vocabulary": vocabulary,
                    "doc_ids": rows.column(0).to_numpy(zero_copy_only=False) if not rows.column(0).null_count
                    else rows.column(0).to_pylist(),
                    "doc_symbols": in_doc, "doc_tokens": np.diff(first), "symbols": symbols.astype("<u2").tobytes(),
                    "rules": rules.astype("<u2").tobytes(),
                    "lengths": rule_lengths(rules, vocabulary).astype("<u4").tobytes()}], _SCHEMA)
                done, block = done + len(ids), block + 1
    # The row number spreads rows that share an id over several tasks.
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .withColumn("row", F.monotonically_increasing_id())
               .repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").drop("row"))
    ordered.mapInArrow(encode, BLOCKS).write.option("compression", "zstd").parquet(path)


_SCHEMA = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("shard_tokens", pa.int64()), ("tokens", pa.int64()),
    ("vocabulary", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("doc_symbols", pa.list_(pa.int32())),
    ("doc_tokens", pa.list_(pa.int32())), ("symbols", pa.binary()), ("rules", pa.binary()), ("lengths", pa.binary())])


def _placed(spark: SparkSession, path: str) -> DataFrame:
    """The blocks below ``path``, with the number of ids in all files before each as ``begin``."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote, so small enough to broadcast.
    shards = blocks.groupBy("shard").agg(F.sum("tokens").alias("total")).select(
        "shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_begin"))
    return blocks.join(F.broadcast(shards), "shard").withColumn(
        "begin", F.col("shard_begin") + F.col("shard_tokens")).drop("shard_begin")


def _decode(keep_ids: bool):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                begin, vocabulary, docs, sizes, symbols, rules, lengths = (c[i] for c in batch.columns)
                ids = Grammar(vocabulary.as_py(), rules.as_py(), lengths.as_py()).expand(
                    np.frombuffer(symbols.as_buffer(), "<u2"))
                ends = np.concatenate([[0], np.cumsum(sizes.values.to_numpy())])
                data, cuts = memoryview(ids).cast("B"), (4 * ends).tolist()
                sums = [zlib.crc32(data[a:b]) for a, b in zip(cuts, cuts[1:])]
                columns = [docs.values, pa.array(begin.as_py() + ends[:-1]), pa.array(np.diff(ends)),
                           pa.array(sums, pa.int64())]
                if keep_ids:
                    columns.append(pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "start", "n_tokens", "ids_crc32", "ids"][:len(columns)])
    return decode


def read_shards(spark: SparkSession, path: str, keep_ids: bool = True) -> DataFrame:
    """The documents of the files that ``write_shards`` wrote to ``path``.

    ``start`` counts the ids of all documents before, ``n_tokens`` those of the
    document with its end id, and ``ids_crc32`` is the CRC-32 of its ids as
    little-endian 32-bit numbers.  ``ids`` holds them unless ``keep_ids`` is false.
    """
    return _placed(spark, path).select(
        "begin", "vocabulary", "doc_ids", "doc_tokens", "symbols", "rules", "lengths").mapInArrow(
        _decode(keep_ids), DOCUMENTS + ", ids array<int>" * keep_ids)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            vocabulary, sizes, symbols, rules, lengths, wanted = (c[i] for c in batch.columns)
            grammar, symbols = Grammar(vocabulary.as_py(), rules.as_py(), lengths.as_py()), np.frombuffer(
                symbols.as_buffer(), "<u2")
            stops = np.cumsum(sizes.values.to_numpy())
            rows = [(w["doc_id"], w["start"], w["length"], grammar.part(
                symbols[stops[w["place"]] - sizes.values[w["place"]].as_py():stops[w["place"]]],
                w["start"], w["length"]).tolist()) for w in wanted.as_py()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())))],
                ["doc_id", "start", "length", "ids"])


def read_slices(spark: SparkSession, path: str, slices: DataFrame) -> DataFrame:
    """``ids`` of parts of documents: ``length`` ids from the document's id ``start`` on.

    ``slices`` has ``doc_id``, ``start`` (from 0) and ``length``; a part beyond
    a document's end is cut short, one of a document that isn't there is left
    out.  Only the symbols under each part are expanded.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    places = blocks.select("shard", "block", F.posexplode("doc_ids").alias("place", "doc_id"))
    wanted = slices.select(*[F.col(c).cast("long") for c in ("doc_id", "start", "length")]).join(places, "doc_id")
    by_block = wanted.groupBy("shard", "block").agg(
        F.collect_list(F.struct("doc_id", "start", "length", "place")).alias("wanted"))
    return blocks.join(by_block, ["shard", "block"]).select(
        "vocabulary", "doc_symbols", "symbols", "rules", "lengths", "wanted").mapInArrow(
        _slices, "doc_id long, start long, length long, ids array<int>")
