"""Token counts of the documents in flat token files that have no index.

A file is a plain sequence of little-endian ids of two or four bytes, with an
end-of-document id after each document.  Blocks of a file are searched for
that id independently, and a prefix scan over the blocks (one row each) tells
every block how many documents ended before it and where the last one did.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dwellwatch.llm.files import open_file, write_and_read
from dwellwatch.sources.storage import open_uri, resolve

BLOCKS = "path string, begin long, tokens long, ends array<long>"


def _scan(end_id: int, block_tokens: int, width: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, begin in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_file(path) as file:
                    data = file.read_at(block_tokens * width, begin * width)
                ids = np.frombuffer(data, f"<u{width}", len(data) // width)
                yield pa.RecordBatch.from_arrays([
                    pa.array([path]), pa.array([begin]), pa.array([len(ids)]),
                    pa.array([begin + np.flatnonzero(ids == end_id)], pa.list_(pa.int64()))],
                    ["path", "begin", "tokens", "ends"])
    return scan


def count_tokens(spark: SparkSession, path: str, end_id: int, block_tokens: int = 4 << 20,
                 width: int = 4) -> DataFrame:
    """``(path, document, start, n_tokens, ended)`` for every document of the files below ``path``.

    ``document`` counts from 0 in each file, ``start`` is the position of the
    first id, and ``n_tokens`` leaves out the end-of-document id.  Ids after
    the last one form a document with ``ended`` false.  Two neighbouring end
    ids enclose an empty document; an empty file has none.  ``width`` is the
    number of bytes of an id.
    """
    files = spark.read.format("binaryFile").load(path).select("path", F.expr(f"length div {width}").alias("size"))
    blocks = files.where("size > 0").select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("size") - 1, F.lit(block_tokens).cast("long"))).alias("begin"))
    found = (blocks.repartition("path", "begin").mapInArrow(_scan(end_id, block_tokens, width), BLOCKS)
             .checkpoint(eager=True))
    before = Window.partitionBy("path").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("path").orderBy("begin").rowsBetween(1, Window.unboundedFollowing)
    borders = found.select("path", "begin", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "begin", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open"),
        F.count(F.lit(1)).over(after).alias("later"))
    ends = F.transform("ends", lambda end: F.struct(end.alias("stop"), F.lit(True).alias("ended")))
    stop = F.col("begin") + F.col("tokens")
    rest = (F.col("later") == 0) & (F.coalesce(F.array_max("ends") + 1, F.col("open")) < stop)
    ends = F.when(rest, F.array_append(ends, F.struct(stop.alias("stop"), F.lit(False).alias("ended")))).otherwise(ends)
    placed = found.join(borders, ["path", "begin"]).select(
        "path", "documents", F.array_prepend(F.transform("ends", lambda end: end + 1), F.col("open")).alias("starts"),
        ends.alias("ends"))
    return placed.select("path", "documents", "starts", F.posexplode("ends").alias("place", "end")).select(
        "path", (F.col("documents") + F.col("place")).alias("document"), F.get("starts", "place").alias("start"),
        (F.col("end.stop") - F.get("starts", "place")).alias("n_tokens"), "end.ended")


def _write(folder: str, end_id: int, width: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A repeated attempt writes a file of its own, so the rows that Spark keeps name whole files.
        filesystem, base = open_uri(folder)
        filesystem.create_dir(base)
        name, document = f"{uuid.uuid4().hex}.ids", 0
        with filesystem.open_output_stream(f"{base}/{name}") as file:
            for batch in batches:
                ids = batch.column(1)
                bounds = ids.value_lengths().fill_null(0).to_numpy().cumsum()
                file.write(np.insert(ids.flatten().to_numpy(), bounds, end_id).astype(f"<u{width}").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([name] * len(batch), pa.string()),
                     pa.array(np.arange(document, document + len(batch)))], ["doc_id", "file", "document"])
                document += len(batch)
    return write


def write_token_files(encoded: DataFrame, path: str, end_id: int, width: int = 4) -> DataFrame:
    """Write the ids of ``encoded(doc_id, ids)`` as flat files below the new folder ``path``.

    Returns ``(doc_id, file, document)``: where each document went, recorded in
    the pass that wrote it.  Files that it doesn't name come from attempts that
    failed.  Null ids are none; an empty table gives no rows.
    """
    return write_and_read(encoded.select("doc_id", "ids").mapInArrow(
        _write(resolve(path), end_id, width), "doc_id long, file string, document long"), "token-places")


def count_document_tokens(places: DataFrame, path: str, end_id: int, width: int = 4) -> DataFrame:
    """``(doc_id, n_tokens, file, document, start)`` of the documents that ``write_token_files`` wrote to ``path``."""
    found = count_tokens(places.sparkSession, path, end_id, width=width)
    found = found.withColumn("file", F.element_at(F.split("path", "/"), -1))
    return places.join(found, ["file", "document"]).select("doc_id", "n_tokens", "file", "document", "start")
