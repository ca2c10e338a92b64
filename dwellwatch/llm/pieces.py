"""SentencePiece encoding and decoding with a table of distinct chunks.

No piece of the supported models holds a white-space marker after another
character, so a text falls into chunks (markers, then the characters up to the
next marker) that are segmented independently.  Every distinct chunk is
segmented once with the sentencepiece library and remembered for later blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwatch.llm.chunks import ChunkTable
from dwellwatch.llm.files import ship_file
from dwellwatch.llm.words import text_blocks

MARKER = "▁"
BLOCK_BYTES = 2 << 20
KNOWN_CHUNKS = 400_000


@lru_cache(maxsize=2)
def load_model(name: str):
    """The model that was sent to this machine under ``name``."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=SparkFiles.get(name))
    for i in range(model.get_piece_size()):
        if MARKER in model.id_to_piece(i).lstrip(MARKER):
            raise ValueError(f"piece {i} crosses a white-space marker; chunks cannot be told apart")
    return model


@lru_cache(maxsize=2)
def load_chunks(name: str) -> ChunkTable:
    """The table of chunks that this process has segmented with the model ``name``."""
    model = load_model(name)
    lone_marker = [model.piece_to_id(MARKER)]

    def encode(chunks: list[str]) -> list[list[int]]:
        ids = model.encode([chunk[1:] for chunk in chunks], num_threads=1)
        return [found or lone_marker for found in ids]
    return ChunkTable(encode, KNOWN_CHUNKS)


def encode_block(table: ChunkTable, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a block of texts, and where each text's ids begin."""
    sizes = np.diff(offsets)
    # Every text but an empty one gets the leading space that the library adds itself.
    added = np.concatenate([[0], np.cumsum(sizes > 0)])
    buffer = np.full(len(data) + added[-1], 0x20, np.uint8)
    buffer[np.arange(len(data)) + np.repeat(added[1:], sizes)] = data
    begins = offsets + added
    opens = buffer == 0x20
    opens[1:] &= buffer[:-1] != 0x20
    opens[begins[:-1][sizes > 0]] = True
    starts = np.flatnonzero(opens)
    return table.encode_block(buffer, starts, np.searchsorted(starts, begins))


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``(doc_id, ids)`` with the SentencePiece ids of every whole text of ``docs``.

    The ids are those of the library's ``encode`` without begin or end ids.  A
    null or empty text has none.  Repeated rows are encoded each, other
    columns are ignored, and an empty table gives an empty result.
    """
    name = ship_file(docs.sparkSession, model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = load_chunks(name)
        for batch in batches:
            texts = pc.replace_substring(batch.column(1).cast(pa.large_string()), MARKER, " ")
            batch = pa.RecordBatch.from_arrays([batch.column(0), texts], ["doc_id", "text"])
            for rows, data, offsets in text_blocks(batch, limit=BLOCK_BYTES):
                ids, first = encode_block(table, data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.ListArray.from_arrays(first.astype(np.int32), ids)],
                    ["doc_id", "ids"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded(doc_id, ids)`` with the ``text`` that the library decodes from the ids."""
    name = ship_file(encoded.sparkSession, model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(name)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                texts = model.decode([ids or [] for ids in rows.column(1).to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(texts, pa.string())],
                    ["doc_id", "ids", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(
        decode, "doc_id long, ids array<int>, text string")
