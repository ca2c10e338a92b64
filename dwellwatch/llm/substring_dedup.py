"""Removal of long repeated passages by prefix doubling over positions.

Two positions start the same ``length`` bytes exactly when the strings there
have the same name, and names of growing length come from pairs of shorter
names (``names.py``).  Names have 64 bits, so among n different strings a false
match has a chance of about n ** 2 / 2 ** 65.  Comparing every position would
take one row per byte, so Spark compares anchors first: in each window of
``length`` bytes the string of a quarter to half that length with the smallest
name is its anchor, and
equal windows have equal anchors at equal distances.  A run of windows around
an anchor is settled as a whole when the part common to all of them (its core)
is unique, or when everything that they cover (its hull) is repeated.  What is
left, the edges of repeated passages, is split into shorter runs, down to
single positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dwellwatch.llm.names import Names
from dwellwatch.llm.words import text_blocks

#: Bytes whose names are held at once, each by some 70 bytes of memory.
BLOCK_BYTES = 1 << 20
#: Longest runs of window starts that are compared, after those of a whole anchor.
RUNS = (16, 1)

TEXT = ["doc_id", "text_key"]
ANCHORS = "doc_id long, text_key long, at long, first long, last long, core long, hull long"
CONTEXTS = "doc_id long, text_key long, first long, reach int, copies long, data binary, context long"
PIECES = "context long, block int, low int, high int, copies long, core long, hull long"


def anchor_power(length: int) -> int:
    """Anchors of windows of ``length`` bytes have ``2 ** anchor_power(length)`` bytes."""
    return length.bit_length() - 2


def _column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(anchor, first, last, core, hull)`` of every run of windows with one anchor.

    ``first`` and ``last`` are the first and last starts of the run's windows.
    """
    windows = np.maximum(np.diff(offsets) - length + 1, 0)
    if not windows.any():
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    names = Names(data)
    power = anchor_power(length)
    grams = names.every(power)
    # The lower half holds the position, so that the leftmost of equal strings wins.
    lowest = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, width = length - (1 << power) + 1, 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    if width < span:
        lowest = np.minimum(lowest[:width - span], lowest[span - width:])
    starts = np.arange(windows.sum()) + np.repeat(offsets[:-1] - (np.cumsum(windows) - windows), windows)
    anchors = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    changes = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    first, last = starts[changes], starts[np.append(changes[1:], len(starts)) - 1]
    return (anchors[changes], first, last, grams[anchors[changes]].view(np.int64),
            names.at(first, last - first + length).view(np.int64))


def _anchor_rows(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, limit=BLOCK_BYTES):
                if len(rows) == 1:
                    # A long text is cut; its windows are compared one by one all the same.
                    found = []
                    for begin in range(0, max(len(data) - length + 1, 1), BLOCK_BYTES):
                        part = data[begin:begin + BLOCK_BYTES + length - 1]
                        *places, core, hull = find_anchors(part, np.array([0, len(part)]), length)
                        found.append((*(place + begin for place in places), core, hull))
                    at, first, last, core, hull = map(np.concatenate, zip(*found))
                else:
                    at, first, last, core, hull = find_anchors(data, offsets, length)
                doc = np.searchsorted(offsets, first, side="right") - 1
                begin, doc = offsets[doc], pa.array(doc)
                yield pa.RecordBatch.from_arrays([
                    _column(rows, "doc_id").take(doc), _column(rows, "text_key").take(doc),
                    *map(pa.array, (at - begin, first - begin, last - begin, core, hull))],
                    ["doc_id", "text_key", "at", "first", "last", "core", "hull"])
    return find


def _cut_contexts(length: int):
    """Cut the bytes that the windows of each listed run cover out of the texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                data = memoryview(_column(batch, "text")[i].as_buffer())
                key = {"doc_id": _column(batch, "doc_id")[i].as_py(), "text_key": _column(batch, "text_key")[i].as_py()}
                runs = _column(batch, "runs")[i].as_py()
                for at in range(0, len(runs), 1000):
                    yield pa.RecordBatch.from_pylist([{
                        **key, "first": r["first"], "reach": r["at"] - r["first"], "copies": r["copies"],
                        "data": bytes(data[r["first"]:r["last"] + length]), "context": r["context"]}
                        for r in runs[at:at + 1000]], CONTEXT_SCHEMA)
    return cut


CONTEXT_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("text_key", pa.int64()), ("first", pa.int64()), ("reach", pa.int32()),
    ("copies", pa.int64()), ("data", pa.binary()), ("context", pa.int64())])


def _split(length: int, width: int, outer: int) -> Callable:
    """Split runs into runs of ``width`` starts, counted back from their anchor.

    ``outer`` is the width of the blocks listed in ``blocks``, or 0 to split
    whole contexts.
    """
    span = length - (1 << anchor_power(length)) + 1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in chain.from_iterable(text_blocks(b, "data", BLOCK_BYTES) for b in batches):
            names = Names(data)
            begin, starts = bounds[:-1], np.diff(bounds) - length + 1
            reach = _column(batch, "reach").to_numpy().astype(np.int64)
            if outer:
                blocks = _column(batch, "blocks")
                row = np.repeat(np.arange(len(batch)), blocks.value_lengths().to_numpy())
                near = blocks.flatten().to_numpy().astype(np.int64) * outer
                far = np.minimum(near + outer, span) - 1
            else:
                row, near, far = np.arange(len(batch)), np.zeros(len(batch), np.int64), np.full(len(batch), span - 1)
            near = np.maximum(near, reach[row] - starts[row] + 1) // width
            far = np.minimum(far, reach[row]) // width
            count = far - near + 1
            block = np.arange(count.sum()) + np.repeat(near - (np.cumsum(count) - count), count)
            row = np.repeat(row, count)
            near, far = block * width, np.minimum((block + 1) * width, span) - 1
            low, high = np.maximum(reach[row] - far, 0), np.minimum(reach[row] - near, starts[row] - 1)
            core = names.at(begin[row] + reach[row] - near, length - (far - near))
            hull = names.at(begin[row] + low, high - low + length)
            yield pa.RecordBatch.from_arrays([
                _column(batch, "context").take(pa.array(row)), pa.array(block.astype(np.int32)),
                pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)),
                _column(batch, "copies").take(pa.array(row)),
                pa.array(core.view(np.int64)), pa.array(hull.view(np.int64))],
                ["context", "block", "low", "high", "copies", "core", "hull"])
    return split


def _repeated_cores(pieces: DataFrame, copies) -> DataFrame:
    """Cores that occur more than once; ``mixed`` if not all of their hulls are equal."""
    return (pieces.groupBy("core").agg(F.sum(copies).alias("total"), F.min("hull").alias("low_hull"),
                                       F.max("hull").alias("high_hull"))
            .where("total > 1").select("core", (F.col("low_hull") != F.col("high_hull")).alias("mixed")))


def repeated_passages(texts: DataFrame, length: int) -> DataFrame:
    """``(doc_id, text_key, start, stop)`` of passages whose every ``length`` bytes occur elsewhere.

    ``texts`` has ``doc_id``, ``text_key`` and ``text``.  Passages can overlap.
    """
    anchors = texts.mapInArrow(_anchor_rows(length), ANCHORS).checkpoint(eager=True)
    found = anchors.join(_repeated_cores(anchors, F.lit(1)), "core").checkpoint(eager=True)
    whole = found.where("not mixed")
    mixed = found.where("mixed")
    # One run stands for all with the same hull.
    runs = mixed.groupBy("core", "hull").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in (*TEXT, "at", "first", "last")])
    runs = runs.withColumn("context", F.xxhash64(*TEXT, "first")).checkpoint(eager=True)
    copied = mixed.join(runs.where("copies > 1").select("core", "hull"), ["core", "hull"], "left_semi")
    by_text = runs.groupBy(*TEXT).agg(
        F.collect_list(F.struct("at", "first", "last", "copies", "context")).alias("runs"))
    contexts = (_join_texts(texts, by_text, "inner").select(*TEXT, "text", "runs")
                .mapInArrow(_cut_contexts(length), CONTEXTS).checkpoint(eager=True))
    passages = [part.select(*TEXT, F.col("first").alias("start"), (F.col("last") + length).alias("stop"))
                for part in (whole, copied)]
    places = contexts.where("copies = 1").select("context", *TEXT, "first")
    pending, outer = contexts, 0
    for width in RUNS:
        pieces = pending.mapInArrow(_split(length, width, outer), PIECES).checkpoint(eager=True)
        repeated = pieces.join(_repeated_cores(pieces, F.col("copies")), "core")
        settled = repeated.where("not mixed and copies = 1").join(places, "context")
        passages.append(settled.select(*TEXT, (F.col("first") + F.col("low")).alias("start"),
                                       (F.col("first") + F.col("high") + length).alias("stop")))
        if width > 1:
            blocks = repeated.where("mixed").groupBy("context").agg(F.collect_list("block").alias("blocks"))
            pending, outer = contexts.join(blocks, "context"), width
    return passages[0].unionByName(passages[1]).unionByName(passages[2]).unionByName(passages[3])


def _join_texts(texts: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join on id and text; the text key tells rows with a repeated id apart."""
    other = other.withColumnsRenamed({c: f"_{c}" for c in TEXT})
    return texts.join(other.hint("shuffle_hash"), (texts["text_key"] == other["_text_key"])
                      & texts["doc_id"].eqNullSafe(other["_doc_id"]), how).drop(*[f"_{c}" for c in TEXT])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, _, _ in chain.from_iterable(text_blocks(b, "text", 4 * BLOCK_BYTES) for b in batches):
        kept, spans = [], []
        for text, passages in zip(_column(batch, "text"), _column(batch, "passages").to_pylist()):
            data, at, parts, removed = text.as_py().encode(), 0, [], []
            for p in sorted(passages or [], key=lambda p: p["start"]):
                if removed and p["start"] <= removed[-1]["stop"]:
                    removed[-1]["stop"] = max(removed[-1]["stop"], p["stop"])
                else:
                    removed.append(dict(p))
            for p in removed:
                parts.append(data[at:p["start"]])
                at = p["stop"]
            kept.append(b"".join([*parts, data[at:]]))
            spans.append(removed)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array(kept, pa.binary()), pa.array(spans, SPANS)],
            [*batch.schema.names[:-2], "kept", "removed"])


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def remove_repeats(docs: DataFrame, length: int = 400, carry: Sequence[str] = ()) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that starts elsewhere too.

    ``docs`` has ``doc_id`` and ``text``; the result is ``(doc_id, n_bytes,
    kept, removed)``, with the remaining UTF-8 bytes and the removed spans in
    order, and the columns named in ``carry`` before ``kept``.  Strings are
    judged on the input: all copies go, within a text as well as across texts.
    A null text is empty; repeated rows are copies of each other; other columns
    are ignored; an empty table gives an empty result.
    """
    if length < 32:
        raise ValueError("length must be 32 or more")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_key"), text.alias("text"),
                        *carry)
    passages = repeated_passages(texts, length).groupBy(*TEXT).agg(
        F.collect_set(F.struct("start", "stop")).alias("passages"))
    fields = StructType.fromDDL(
        "doc_id long, n_bytes long, kept binary, removed array<struct<start:long,stop:long>>").fields
    return _join_texts(texts, passages, "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), *carry, "text", "passages").mapInArrow(
        _remove, StructType([*fields[:2], *[docs.schema[c] for c in carry], *fields[2:]]))
