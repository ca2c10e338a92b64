"""Text quality scored by an additive model over simple text statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwatch.llm import additive_model
from dwellwatch.llm.words import find_words, sums_by_text, text_blocks, word_hashes

# Classes of bytes whose share of a text is a feature.
_BYTES = {
    "symbols": b"#*$%&|<>", "sentence_marks": b".,;:!?", "other_marks": b"\"'()[]{}+-=/\\@^_`~",
    "upper": bytes(range(ord("A"), ord("Z") + 1)), "digits": b"0123456789", "lines": b"\n",
}
FEATURES = ["words", "word_length", *_BYTES, "distinct_words", "distinct_pairs", "same_as_previous"]


def _distinct(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Distinct hashes of each text; ``text`` is the ascending text number of each hash."""
    keys = (hashes >> np.uint64(24)) | (text.astype(np.uint64) << np.uint64(40))
    keys.sort()
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=n_texts)


def block_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Feature rows (texts by ``FEATURES``) of a block of texts."""
    words = find_words(data, offsets)
    n, count = len(offsets) - 1, words.counts
    letters = sums_by_text(words.ends - words.starts, words.first)
    hashes, text = word_hashes(words), np.repeat(np.arange(n), count)
    inner = np.flatnonzero(text[1:] == text[:-1]) if len(text) else np.zeros(0, np.int64)
    pairs = hashes[inner] * np.uint64(0x9E3779B97F4A7C15) + hashes[inner + 1]
    same = np.bincount(text[inner][hashes[inner] == hashes[inner + 1]], minlength=n)
    columns = [np.log1p(count), letters / np.maximum(count, 1)]
    for chars in _BYTES.values():
        table = np.zeros(256, bool)
        table[list(chars)] = True
        # A few assumed bytes keep the shares of short texts near zero.
        columns.append(sums_by_text(table[data], offsets) / (letters + 20))
    # Long texts repeat more words by chance, so the counts are set against a root.
    columns += [np.log((_distinct(hashes, text, n) + 1) / (count + 1) ** 0.85),
                (_distinct(pairs, text[inner], n) + 1) / (count + 1), same / (count + 1)]
    return np.column_stack(columns)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_blocks(batch):
            values = pa.array(block_features(data, offsets).ravel())
            cuts = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(cuts, values), rows.column(1)], ["features", "label"])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> additive_model.AdditiveModel:
    """Fit the model on the texts of at most ``max_rows`` rows of ``labels(doc_id, label)``.

    The rows are chosen by a hash of their id.  Null labels take no part.
    """
    chosen = (labels.where("doc_id is not null and label is not null").orderBy(F.xxhash64("doc_id"))
              .limit(max_rows).select(F.col("doc_id").alias("_labelled"), F.col("label").cast("double").alias("_label")))
    rows = docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["_labelled"]).select(
        F.col("text").cast("string").alias("text"), F.col("_label").alias("label"))
    found = rows.mapInArrow(_feature_rows, "features array<double>, label double").toArrow()
    features = found["features"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return additive_model.fit(features, found["label"].to_numpy())


def score_quality(docs: DataFrame, model: additive_model.AdditiveModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``; 1 is the best score.

    Only the text counts.  A null text is empty and scored as such; repeated
    rows get equal scores; an empty table gives an empty result.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(model.score(block_features(data, offsets)))], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")


def keep_good(docs: DataFrame, model: additive_model.AdditiveModel, least: float) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores ``least`` or more, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                yield rows.filter(pa.array(model.score(block_features(data, offsets)) >= least))
    return docs.mapInArrow(keep, docs.schema)
