"""A small convolutional text classifier, trained and applied with numpy.

A word's vector is the sum of two hashed embeddings, one of the whole word and
one of its first letters, so that inflected forms share what they have in
common.  Filters of several widths slide over the words of a text; the highest
answer of each filter, wherever it occurs, enters a logistic output.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BUCKETS, VECTOR, FILTERS, WIDTHS = 1 << 15, 8, 8, (1, 2, 3)
BLANKS = max(WIDTHS)


@dataclass
class Texts:
    """Bucket numbers of the words of many texts, as two columns (word, first letters).

    Text ``d`` has the rows ``first[d]`` to ``first[d + 1] - 1``; the last
    ``BLANKS`` of them are blank words of bucket 0.
    """

    buckets: np.ndarray
    first: np.ndarray

    def take(self, texts: np.ndarray) -> Texts:
        sizes = np.diff(self.first)[texts]
        first = np.concatenate([[0], np.cumsum(sizes)])
        rows = np.arange(first[-1]) + np.repeat(self.first[texts] - first[:-1], sizes)
        return Texts(self.buckets[rows], first)


def count_words(texts: Texts, labels: np.ndarray) -> np.ndarray:
    """Texts of each label (0, 1) that hold a word, by kind of bucket and bucket."""
    text = np.repeat(np.arange(len(labels)), np.diff(texts.first))
    counts = np.zeros((2, BUCKETS, 2))
    for kind in range(2):
        pairs = np.unique(text * BUCKETS + texts.buckets[:, kind])
        found = pairs % BUCKETS * 2 + labels[pairs // BUCKETS]
        counts[kind] = np.bincount(found, minlength=2 * BUCKETS).reshape(BUCKETS, 2)
    return counts


class TextNetwork:
    def __init__(self, seed: int = 9):
        rng = np.random.default_rng(seed)
        self.embeddings = rng.normal(0, 0.01, (2, BUCKETS, VECTOR)).astype(np.float32)
        self.embeddings[:, 0] = 0
        self.filters = {w: rng.normal(0, 0.5, (w, VECTOR, FILTERS)).astype(np.float32) for w in WIDTHS}
        # The first component starts as evidence for label 1 (see ``weigh_words``).
        for part in self.filters.values():
            part[:, 0] = 0
            part[0, 0] = 1
        self.weights = np.abs(rng.normal(0, 0.1, (len(WIDTHS), FILTERS))).astype(np.float32)
        self.bias = 0.0

    def _vectors(self, texts: Texts) -> np.ndarray:
        return self.embeddings[0][texts.buckets[:, 0]] + self.embeddings[1][texts.buckets[:, 1]]

    def _answers(self, vectors: np.ndarray, width: int) -> np.ndarray:
        """Answer of every filter of a width at every word."""
        reach = len(vectors) - width + 1
        out = np.zeros((len(vectors), FILTERS), np.float32)
        for i, part in enumerate(self.filters[width]):
            out[:reach] += vectors[i:i + reach] @ part
        return out

    def logits(self, texts: Texts) -> np.ndarray:
        total = np.full(len(texts.first) - 1, self.bias)
        if len(total):
            vectors = self._vectors(texts)
            for i, width in enumerate(WIDTHS):
                answers = self._answers(vectors, width)
                # Windows that begin on later blanks would reach into the next text.
                for blank in range(1, BLANKS):
                    answers[texts.first[1:] - blank] = 0
                total += np.maximum(np.maximum.reduceat(answers, texts.first[:-1]), 0) @ self.weights[i]
        return total

    def state(self) -> np.ndarray:
        """Everything that training changes, as one row of numbers."""
        return np.concatenate([part.ravel() for part in (self.embeddings, *self.filters.values(), self.weights)]
                              + [[self.bias]]).astype(np.float32)

    def restore(self, state: np.ndarray) -> None:
        """Take over what ``state`` returned, or a mean of several such rows."""
        at = 0
        for part in (self.embeddings, *self.filters.values(), self.weights):
            part[...] = state[at:at + part.size].reshape(part.shape)
            at += part.size
        self.bias = float(state[at])

    def train(self, texts: Texts, labels: np.ndarray, importance: np.ndarray, epochs: int = 1, batch: int = 32,
              rate: float = 0.05, seed: int = 9) -> None:
        """Logistic loss, AdaGrad steps; gradients flow through the highest answers only.

        ``importance[label]`` weighs the texts of a label.
        """
        rng = np.random.default_rng(seed)
        squares = {"embeddings": np.zeros((2, BUCKETS), np.float32)}
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                self._step(texts.take(chosen), labels[chosen], importance, rate, squares)

    def weigh_words(self, counts: np.ndarray, totals: np.ndarray, doubt: float = 10) -> None:
        """Begin with how much more often a word is in texts of label 1 than in those of label 0.

        ``counts`` are those of ``count_words``, ``totals`` the texts of either
        label.  Every word gets ``doubt`` texts more that say nothing, so a word
        of one or two texts weighs little, and an unknown word nothing.
        """
        shares = (counts + doubt * totals / totals.sum()) / totals
        self.embeddings[:, 1:, 0] = np.clip(np.log(shares[..., 1] / shares[..., 0]), -3, 3)[:, 1:]

    def _step(self, texts: Texts, labels: np.ndarray, importance: np.ndarray, rate: float,
              squares: dict) -> None:
        vectors, n = self._vectors(texts), len(labels)
        places, pooled = [], []
        for width in WIDTHS:
            answers = self._answers(vectors, width)
            best = np.array([a + answers[a:b].argmax(axis=0)
                             for a, b in zip(texts.first[:-1], texts.first[1:] - BLANKS + 1)])
            places.append(best)
            pooled.append(np.maximum(answers[best, np.arange(FILTERS)], 0))
        logits = self.bias + sum(p @ w for p, w in zip(pooled, self.weights))
        error = ((1 / (1 + np.exp(-logits)) - labels) * importance[labels]).astype(np.float32) / n

        def move(name, value, gradient):
            total = squares[name] = squares.get(name, 0) + gradient * gradient
            return value - rate * gradient / np.sqrt(total + 1e-6)
        rows, changes = [], []
        weights = self.weights.copy()
        for i, width in enumerate(WIDTHS):
            back = error[:, None] * weights[i] * (pooled[i] > 0)
            self.weights[i] = move(("weights", i), self.weights[i], error @ pooled[i])
            gradient = np.zeros_like(self.filters[width])
            for j in range(width):
                gradient[j] = np.einsum("nf,nfd->df", back, vectors[places[i] + j])
                rows.append((places[i] + j).ravel())
                changes.append((back[:, :, None] * self.filters[width][j].T).reshape(-1, VECTOR))
            self.filters[width] = move(("filters", width), self.filters[width], gradient)
        self.bias = float(move("bias", self.bias, error.sum()))
        rows, changes = np.concatenate(rows), np.concatenate(changes)
        for kind in range(2):
            buckets, inverse = np.unique(texts.buckets[rows, kind], return_inverse=True)
            gradient = np.zeros((len(buckets), VECTOR), np.float32)
            np.add.at(gradient, inverse, changes)
            total = squares["embeddings"][kind]
            total[buckets] += (gradient ** 2).mean(axis=1)
            step = rate * gradient / np.sqrt(total[buckets] + 1e-8)[:, None]
            step[buckets == 0] = 0
            self.embeddings[kind][buckets] -= step
