"""Words of many texts at once, as numpy arrays over Arrow's UTF-8 bytes.

A word is a run of bytes other than space and the control characters 9 to 13.
Everything here works on blocks of a few megabytes of text, whatever the
number or length of the texts in a batch, so memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def text_blocks(batch: pa.RecordBatch, column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """``(rows, bytes, offsets)`` slices of a batch, each of about ``limit`` text bytes.

    ``offsets`` has one entry more than ``rows``; a null text is empty.  A
    single text longer than ``limit`` forms a block of its own.
    """
    texts = batch.column(batch.schema.get_field_index(column))
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, bounds, values = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        stop = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
        stop = min(max(stop, at + 1), len(texts))
        yield (batch.slice(at, stop - at), data[offsets[at]:offsets[stop]],
               offsets[at:stop + 1] - offsets[at])
        at = stop


@dataclass
class Words:
    """Words of a block: ``buffer`` holds them in order, one space after each.

    Word ``i`` is ``buffer[starts[i]:ends[i]]``; text ``d`` has the words
    ``first[d]`` to ``first[d + 1] - 1``.
    """

    buffer: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Split a block of texts into words, with A-Z lower-cased if ``lower``."""
    inside = ~_IS_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[cuts < len(data)]
    opens[cuts] = inside[cuts]
    begin = np.flatnonzero(opens)
    kept = np.flatnonzero(inside)
    rank = np.searchsorted(kept, begin)
    lengths = np.diff(np.append(rank, len(kept)))
    starts = rank + np.arange(len(begin))
    buffer = np.full(len(kept) + len(begin), 0x20, np.uint8)
    letters = data[kept]
    buffer[np.arange(len(kept)) + np.repeat(np.arange(len(begin)), lengths)] = (
        _LOWER[letters] if lower else letters)
    return Words(buffer, starts, starts + lengths, np.searchsorted(begin, offsets))


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive entries of ``first``; 0 where there are none."""
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


_HASH_TABLE = np.random.default_rng(64).integers(0, 2**64, (16, 256), dtype=np.uint64)


def word_hashes(words: Words, first_bytes: int | None = None) -> np.ndarray:
    """A 64-bit hash of every word, or of at most its ``first_bytes`` first bytes."""
    lengths = words.ends - words.starts
    if first_bytes is not None:
        lengths = np.minimum(lengths, first_bytes)
    out = np.zeros(len(lengths), np.uint64)
    # Words of up to 16 bytes are the rule; longer ones take further rounds.
    active = np.arange(len(lengths))
    for i in range(int(lengths.max(initial=0))):
        active = active[lengths[active] > i]
        if i % 16 == 0 and i:
            out[active] *= np.uint64(0x9E3779B97F4A7C15)
        out[active] += _HASH_TABLE[i % 16][words.buffer[words.starts[active] + i]]
    return out
