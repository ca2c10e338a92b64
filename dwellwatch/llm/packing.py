"""Packing by concatenate and cut: token streams of all documents in windows of fixed length.

Pass one tokenizes the texts and writes the ids, each document with its
position in the stream of its task.  A prefix sum over the tasks' totals then
gives every document its place in one global stream, and pass two cuts that
stream into windows; a document across a border has a record on either side.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwellwatch.llm.files import ship_file, write_and_read
from dwellwatch.llm.word_tokens import BLOCK_BYTES, load_tokenizer
from dwellwatch.llm.words import text_blocks

STREAM = "doc_id long, task int, task_start long, ids array<int>"
PIECES = ("doc_id long, start long, length long, sequence_id long, offset long, doc_tokens long, "
          "ids_crc32 long")


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Ids of every text, ``end_id`` last, with the document's place in its task's stream."""
    name = ship_file(docs.sparkSession, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, task, done = load_tokenizer(name), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, limit=BLOCK_BYTES):
                ids, first = tokenizer.encode_block(rows.column(1), data, offsets)
                ids = np.insert(ids, first[1:], end_id)
                first = first + np.arange(len(first))
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array(np.full(len(rows), task, np.int32)),
                    pa.array(done + first[:-1]),
                    pa.ListArray.from_arrays(first.astype(np.int32), ids.astype(np.int32))],
                    ["doc_id", "task", "task_start", "ids"])
                done += int(first[-1])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, STREAM)


def _cut(window: int, keep_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin = batch.column(1).to_numpy()
            ids = batch.column(2)
            length = ids.value_lengths().to_numpy().astype(np.int64)
            first = begin // window
            pieces = (begin + length - 1) // window - first + 1
            doc = np.repeat(np.arange(len(begin)), pieces)
            sequence = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + first[doc]
            start = np.maximum(begin[doc], sequence * window)
            stop = np.minimum((begin + length)[doc], (sequence + 1) * window)
            # The pieces of a batch cover its ids in order.
            cuts = np.concatenate([[0], np.cumsum(stop - start)]).astype(np.int32)
            data = memoryview(ids.flatten().to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
            pieces = [
                batch.column(0).take(pa.array(doc)), pa.array(start - begin[doc]), pa.array(stop - start),
                pa.array(sequence), pa.array(start - sequence * window), pa.array(length[doc]), pa.array(sums, pa.int64())]
            names = ["doc_id", "start", "length", "sequence_id", "offset", "doc_tokens", "ids_crc32"]
            if keep_ids:
                pieces.append(pa.ListArray.from_arrays(cuts, ids.flatten()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(pieces, names)
    return cut


def pack(docs: DataFrame, tokenizer_path: str, window: int = 4096, end_id: int = 2,
         keep_ids: bool = True) -> DataFrame:
    """Cut the ids of ``docs(doc_id, text)`` into sequences of ``window`` tokens.

    Returns one row per piece: ``start`` counts the document's ids before it,
    ``offset`` the ids before it in sequence ``sequence_id``, ``doc_tokens``
    all ids of the document, and ``ids_crc32`` is the CRC-32 of the piece's ids
    as little-endian 32-bit numbers.  ``ids`` holds the ids themselves, unless
    ``keep_ids`` is false.  Only the last sequence can be short.  A null or
    empty text is ``end_id`` alone; repeated rows are packed each; other
    columns are ignored; an empty table gives an empty result.
    """
    stream = write_and_read(tokenize(docs, tokenizer_path, end_id), "packing")
    totals = stream.groupBy("task").agg(F.sum(F.size("ids")).alias("total"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task of the first pass, so small enough to broadcast.
    begins = totals.select("task", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("task_begin"))
    placed = stream.join(F.broadcast(begins), "task").select(
        "doc_id", (F.col("task_begin") + F.col("task_start")).alias("begin"), "ids")
    return placed.mapInArrow(_cut(window, keep_ids), PIECES + ", ids array<int>" * keep_ids)
