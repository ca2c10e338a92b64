"""Tables of distinct chunks: encode every distinct chunk once, join ids back by position."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

Encode = Callable[[list[str]], Sequence[Sequence[int]]]


def take_ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[starts[i]:starts[i] + lengths[i]]`` for every ``i``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return values[np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)]


class ChunkTable:
    """Token ids of chunks that ``encode`` treats independently of each other.

    About the first ``limit`` distinct chunks are remembered from block to block.
    """

    def __init__(self, encode: Encode, limit: int):
        self._encode, self._limit = encode, limit
        self._known: dict[str, int] = {}
        # Ids of all known chunks in a row, and where each chunk's ids begin (and the end).
        self._ids, self._begins = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode_block(self, buffer: np.ndarray, starts: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts made of chunks.

        The chunks begin at ``starts`` and cover ``buffer``; text ``d`` has the
        chunks ``first[d]`` to ``first[d + 1] - 1``.  Returns all ids (int32)
        and the number of ids before each text, with the total at the end.
        """
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(first), np.int64)
        bounds = np.append(starts, len(buffer)).astype(np.int64)
        chunks = pa.Array.from_buffers(pa.large_string(), len(starts), [
            None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(buffer))]).dictionary_encode()
        texts = chunks.dictionary.to_numpy(zero_copy_only=False)
        rows = np.fromiter(map(self._known.get, texts, repeat(-1)), np.int64, len(texts))
        missing = np.flatnonzero(rows < 0)
        new = texts[missing].tolist()
        encoded = self._encode(new)
        sizes = np.fromiter(map(len, encoded), np.int64, len(new))
        ids = np.concatenate([self._ids, np.fromiter(chain.from_iterable(encoded), np.int32, int(sizes.sum()))])
        begins = np.concatenate([self._begins, self._begins[-1] + np.cumsum(sizes)])
        rows[missing] = len(self._begins) - 1 + np.arange(len(new))
        if len(self._known) < self._limit:
            self._known.update(zip(new, rows[missing].tolist()))
            self._ids, self._begins = ids, begins
        places = rows[chunks.indices.to_numpy()]
        taken = begins[places + 1] - begins[places]
        before = np.concatenate([[0], np.cumsum(taken)])
        return take_ranges(ids, begins[places], taken), before[first]
