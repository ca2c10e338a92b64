"""Toxic texts, found by a convolutional classifier with a threshold for each language."""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwatch.llm.files import write_and_read
from dwellwatch.llm.text_network import BLANKS, BUCKETS, TextNetwork, Texts, count_words
from dwellwatch.llm.words import find_words, text_blocks, word_hashes

#: Texts that a task trains on at least, if there are as many.
SHARD_TEXTS = 8_000
#: Texts that the network sees at least in training, repeats included.
LEAST_TEXTS = 6_400
#: Parts of the arrays that tasks sum up together.
SUM_PARTS = 256

# Frequent words that tell the languages apart; the language of a text is the
# one with most of them, and comes from the text alone.
FREQUENT_WORDS = {
    "en": "the of and to in is that for was with",
    "de": "der die und das ist zu den nicht mit von",
    "fr": "le les et des est une dans pour avec sur",
    "es": "el los las del una por con para como y",
}
_MARKS_TO_SPACES = np.arange(256, dtype=np.uint8)
_MARKS_TO_SPACES[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = 0x20


def block_words(data: np.ndarray, offsets: np.ndarray) -> Texts:
    """Hashed words of a block of texts, without regard to case and marks."""
    words = find_words(_MARKS_TO_SPACES[data], offsets, lower=True)
    n = len(offsets) - 1
    first = words.first + BLANKS * np.arange(n + 1)
    buckets = np.zeros((first[-1], 2), np.int32)
    rows = np.arange(len(words.starts)) + np.repeat(BLANKS * np.arange(n), words.counts)
    for kind, letters in enumerate((None, 4)):
        buckets[rows, kind] = 1 + (word_hashes(words, letters) >> np.uint64(20)) % np.uint64(BUCKETS - 1)
    return Texts(buckets, first)


@lru_cache(maxsize=1)
def _language_table() -> np.ndarray:
    """Language number of each word bucket: 0 for none, else the place in ``FREQUENT_WORDS`` from 1."""
    data = " ".join(FREQUENT_WORDS.values()).encode()
    found = block_words(np.frombuffer(data, np.uint8), np.array([0, len(data)])).buckets[:-BLANKS, 0]
    table = np.zeros(BUCKETS, np.int64)
    table[found] = np.repeat(np.arange(1, len(FREQUENT_WORDS) + 1), [len(w.split()) for w in FREQUENT_WORDS.values()])
    return table


def guess_languages(texts: Texts) -> np.ndarray:
    """Number of the likeliest language of each text, 0 if no frequent word occurs."""
    kinds, n = len(FREQUENT_WORDS) + 1, len(texts.first) - 1
    language = _language_table()[texts.buckets[:, 0]]
    text = np.repeat(np.arange(n), np.diff(texts.first))
    seen = language > 0
    counts = np.bincount(text[seen] * kinds + language[seen], minlength=n * kinds).reshape(n, kinds)
    return counts.argmax(axis=1)


def _best_threshold(logits: np.ndarray, counts: np.ndarray) -> float:
    """Middle of the gap that separates the two labels best, each label counting the same.

    ``counts`` has the texts of label 0 and 1 at each of the ``logits``.
    """
    logits, place = np.unique(logits, return_inverse=True)
    if len(logits) == 1:
        return float(logits[0])
    below = np.cumsum([np.bincount(place, part) for part in counts.T], axis=1)[:, :-1]
    clean, toxic = counts.sum(axis=0)
    # Whole numbers, so that equally good gaps are equal.
    cost = below[1] * clean - below[0] * toxic
    best = np.flatnonzero(cost == cost.min())
    return float((logits[best[0]] + logits[best[-1] + 1]) / 2)


@dataclass
class ToxicityModel:
    network: TextNetwork
    thresholds: np.ndarray

    def score(self, texts: Texts) -> np.ndarray:
        """Probability-like score per text; 0.5 is the threshold of the text's language."""
        margin = self.network.logits(texts) - self.thresholds[guess_languages(texts)]
        return 1 / (1 + np.exp(-np.clip(margin, -50, 50)))


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, offsets in text_blocks(batch):
            texts = block_words(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays((2 * texts.first).astype(np.int32), texts.buckets.ravel()),
                 rows.column(1), rows.column(2)], ["words", "label", "held_back"])


def _labelled_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Texts, np.ndarray]]:
    for batch in batches:
        if len(batch):
            words = batch.column(0)
            first = np.concatenate([[0], np.cumsum(words.value_lengths().to_numpy() // 2)])
            yield Texts(words.flatten().to_numpy().reshape(-1, 2), first), batch.column(1).to_numpy()


def _sum_over_tasks(rows: DataFrame, summarize: Callable[[Iterator[pa.RecordBatch]], tuple[float, np.ndarray]]
                    ) -> np.ndarray:
    """Sum of the arrays that ``summarize`` makes of each task's rows, each times the weight that comes with it.

    Every part of the arrays is added up in one place, so only one array
    reaches the driver, however many tasks there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, numbers = summarize(batches)
        parts = np.array_split(numbers.astype(np.float32), SUM_PARTS)
        yield pa.RecordBatch.from_pydict({"part": range(SUM_PARTS), "weight": [float(weight)] * SUM_PARTS,
                                          "numbers": [part.tobytes() for part in parts]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for row in batch.to_pylist():
                numbers = np.frombuffer(row["numbers"], np.float32).astype(np.float64)
                sums[row["part"]] = sums.get(row["part"], 0) + row["weight"] * numbers
        if sums:
            yield pa.RecordBatch.from_pydict({"part": list(sums), "numbers": [part.tobytes() for part in sums.values()]})
    found = (rows.mapInArrow(run, "part long, weight double, numbers binary").repartition("part")
             .mapInArrow(add, "part long, numbers binary").collect())
    return np.concatenate([np.frombuffer(row["numbers"]) for row in sorted(found, key=lambda row: row["part"])])


def _count_task(batches: Iterator[pa.RecordBatch]) -> tuple[float, np.ndarray]:
    counts = np.zeros((2, BUCKETS, 2))
    for texts, label in _labelled_texts(batches):
        counts += count_words(texts, label)
    return 1, counts.ravel()


def _train_task(network: TextNetwork, importance: np.ndarray, epochs: int, rate: float):
    """Train on a task's texts; returns their number and the network's state."""
    def train(batches: Iterator[pa.RecordBatch]) -> tuple[float, np.ndarray]:
        own, n = copy.deepcopy(network), 0
        for texts, label in _labelled_texts(batches):
            own.train(texts, label, importance, epochs, rate=rate)
            n += len(label)
        return n, own.state()
    return train


def _find_thresholds(network: TextNetwork, rows: DataFrame, least: int) -> np.ndarray:
    """Threshold of each language; the common one where either label has fewer than ``least`` texts."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, label in _labelled_texts(batches):
            # Hundredths, so that the counts stay few however many texts there are.
            logits = np.round(100 * np.clip(network.logits(texts), -50, 50)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"language": guess_languages(texts), "logit": logits, "label": label})
    found = (rows.mapInArrow(judge, "language long, logit long, label long").groupBy("language", "logit")
             .agg(F.sum(1 - F.col("label")).alias("clean"), F.sum("label").alias("toxic")).toArrow())
    languages, logits = found["language"].to_numpy(), found["logit"].to_numpy() / 100
    counts = np.column_stack([found["clean"].to_numpy(), found["toxic"].to_numpy()])
    thresholds = np.zeros(len(FREQUENT_WORDS) + 1)
    if counts.sum(axis=0).all():
        thresholds[:] = _best_threshold(logits, counts)
        for language in np.unique(languages):
            own = languages == language
            if counts[own].sum(axis=0).min() >= least:
                thresholds[language] = _best_threshold(logits[own], counts[own])
    return thresholds


def fit_toxicity(docs: DataFrame, labels: DataFrame, rounds: int = 4, least: int = 20) -> ToxicityModel:
    """Fit on the texts of all rows of ``labels(doc_id, label)`` with label 0 or 1.

    Four fifths of the texts, chosen by a hash of their id, train the network:
    in each round every task trains it on its own texts, and the mean of the
    results, weighted by texts, begins the next round.  The other fifth sets
    the thresholds.  Either label weighs the same in all, however rare.  A
    language with fewer than ``least`` texts of either label in that fifth gets
    the common threshold.  With labels of one kind only, every text gets the
    same score.
    """
    usable = labels.where("doc_id is not null and label in (0, 1)").select(
        F.col("doc_id").alias("_labelled"), F.col("label").cast("long").alias("_label"))
    # The labels grow with the texts, so they are not sent whole to every executor.
    rows = docs.join(usable.hint("shuffle_hash"), docs["doc_id"] == usable["_labelled"]).select(
        F.col("text").cast("string").alias("text"), F.col("_label").alias("label"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0).alias("held_back"))
    words = write_and_read(rows.mapInArrow(_word_rows, "words array<int>, label long, held_back boolean"), "toxicity")
    totals = np.zeros(2)
    seen = words.where("not held_back")
    for row in seen.groupBy("label").count().collect():
        totals[row["label"]] = row["count"]
    network = TextNetwork()
    if not totals.all():
        network.weights[:] = 0
        network.bias = 1.0 if totals[1] else -1.0
        return ToxicityModel(network, np.zeros(len(FREQUENT_WORDS) + 1))
    # A task with few texts would learn little that holds for the others.
    shards = seen.coalesce(int(totals.sum() // SHARD_TEXTS) + 1)
    network.weigh_words(_sum_over_tasks(shards, _count_task).reshape(2, BUCKETS, 2), totals)
    # Few texts are gone through more often.
    epochs = math.ceil(LEAST_TEXTS / rounds / totals.sum())
    for i in range(rounds):
        state = _sum_over_tasks(shards, _train_task(network, totals.sum() / totals / 2, epochs, 0.05 / (i + 1)))
        network.restore(state / totals.sum())
    return ToxicityModel(network, _find_thresholds(network, words.where("held_back"), least))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``; texts from 0.5 on are toxic.

    Only the text counts.  A null text is empty and scored as such; repeated
    rows get equal scores; an empty table gives an empty result.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch, limit=2 << 20):
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(model.score(block_words(data, offsets)))], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double")
