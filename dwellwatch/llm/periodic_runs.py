"""Passages that repeat one group of words over and over, found in a grammar of each text.

Re-Pair replaces pairs of neighbouring symbols that occur more than once in a
text by a new symbol, until none is left.  Every passage with a period lies
inside the words of some symbol and crosses the border between its two halves,
or crosses a border of the final sequence.  So it is enough to look for
periods around those borders: once for each symbol, whose findings then hold
wherever the symbol stands.  A text of many repetitions has few symbols.

All texts of a block are handled together; their words have separate names, so
no pair and no period reaches from one text into another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellwatch.llm.words import Words, find_words, text_blocks

RUNS = "array<struct<start:long,length:long,period:long>>"
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def expand(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of ``starts[row], starts[row] + 1, ...``, ``counts[row]`` values for each row."""
    row = np.repeat(np.arange(len(starts)), counts)
    return row, np.arange(len(row)) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


class Names:
    """Names of the strings of ``2 ** k`` words that occur more than once in their text.

    ``levels[k]`` has the positions of such strings, ascending, and their names.
    """

    def __init__(self, names: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.words = len(names)
        places = np.arange(len(names))
        while True:
            _, names, counts = np.unique(names, return_inverse=True, return_counts=True)
            repeated = np.flatnonzero(counts[names] > 1)
            places, names = places[repeated], names[repeated]
            if not len(places):
                return
            self.levels.append((places, names))
            follower = self.at(len(self.levels) - 1, places + (1 << len(self.levels) - 1))
            has = np.flatnonzero(follower >= 0)
            places, names = places[has], names[has] * (int(names.max()) + 1) + follower[has]

    def at(self, k: int, places: np.ndarray) -> np.ndarray:
        """Names of length ``2 ** k`` at ``places``, -1 where the string occurs once or reaches too far."""
        known, names = self.levels[k]
        i = np.minimum(np.searchsorted(known, places), len(known) - 1)
        return np.where(known[i] == places, names[i], -1)

    def common(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """Number of equal words from ``a`` and ``b`` on (``step`` 1), or just before them (``step`` -1)."""
        total = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            width = 1 << k
            shift = total if step > 0 else -total - width
            left = self.at(k, a + shift)
            total += width * ((left >= 0) & (left == self.at(k, b + shift)))
        return total


def repair(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace repeated pairs of symbols until every pair is unique.

    Returns the starts of the symbols that are left, and for every replaced
    pair a row ``(symbol, start, middle, end)`` with the words that it covers,
    ordered by symbol, and the first row of each symbol.  Each round replaces
    the most frequent pair of every neighbourhood.
    """
    symbols, starts = names.astype(np.int64), np.arange(len(names) + 1)
    # Once a pair is unique, whatever replaces its halves makes unique pairs again.
    open_pairs = np.ones(len(symbols), bool)
    open_pairs[-1:] = False
    replaced, used = [np.zeros((4, 0), np.int64)], int(symbols.max(initial=0)) + 1
    while True:
        at = np.flatnonzero(open_pairs)
        _, pair, counts = np.unique(symbols[at] * used + symbols[at + 1], return_inverse=True, return_counts=True)
        repeated = counts[pair] > 1
        open_pairs[at[~repeated]] = False
        at, pair = at[repeated], pair[repeated]
        if not len(at):
            break
        # Ties are broken by a spread of the pair's number, so that many pairs win at once.
        rank = np.empty(len(counts), np.int64)
        rank[np.lexsort((np.arange(len(counts)).astype(np.uint64) * _SPREAD, counts))] = np.arange(1, len(counts) + 1)
        ranks = np.zeros(len(symbols) + 1, np.int64)
        ranks[at] = rank[pair]
        own, before, after = ranks[at], ranks[at - 1], ranks[at + 1]
        # In a row of one symbol every other pair is taken.
        begins = np.where((before != own) | (np.diff(at, prepend=-2) > 1), np.arange(len(at)), 0)
        even = (np.arange(len(at)) - np.maximum.accumulate(begins)) % 2 == 0
        taken = (own >= before) & (own >= after) & even
        at, pair = at[taken], pair[taken]
        replaced.append(np.stack([used + pair, starts[at], starts[at + 1], starts[at + 2]]))
        symbols[at] = used + pair
        used += len(counts)
        open_pairs[at] = open_pairs[at + 1]
        keep = np.ones(len(symbols) + 1, bool)
        keep[at + 1] = False
        symbols, starts, open_pairs = symbols[keep[:-1]], starts[keep], open_pairs[keep[:-1]]
    rows = np.concatenate(replaced, axis=1)
    rows = rows[:, np.argsort(rows[0], kind="stable")]
    return starts[:-1], rows, np.flatnonzero(np.diff(rows[0], prepend=-1))


def _periods(names: Names, borders: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(border, place, period)`` candidates: two periods lie on one side of the border at least.

    A period from ``2 ** k`` to ``2 ** (k + 1)`` brings back the string of
    ``2 ** k`` words that starts or ends at the border at that distance.  The
    words from ``place`` on equal those one period later.
    """
    found, size = [], names.words + 1
    for k, (places, ids) in enumerate(names.levels):
        width = 1 << k
        order = np.argsort(ids, kind="stable")
        known = ids[order] * size + places[order]
        for start, low, high in ((borders, width, 2 * width), (borders - width, 1 - 2 * width, 1 - width)):
            own = names.at(k, start)
            row = np.flatnonzero(own >= 0)
            base = own[row] * size
            # Never look beyond the strings with this name.
            first = np.searchsorted(known, base + np.maximum(start[row] + low, 0))
            last = np.searchsorted(known, base + np.clip(start[row] + high, 0, size))
            i, match = expand(first, np.maximum(last - first, 0))
            period = np.abs(places[order[match]] - start[row[i]])
            found.append(np.stack([row[i], borders[row[i]] - (0 if low > 0 else period), period]))
    return tuple(np.concatenate(found, axis=1))


def find_runs(names: np.ndarray, first: np.ndarray, min_length: int, min_periods: int) -> np.ndarray:
    """``(start, end, period)`` columns of all runs, ordered by start and period.

    ``names`` has a number for every word, different in every text, and
    ``first`` the position of each text's first word and the end.
    """
    strings = Names(names)
    if not strings.levels:
        return np.zeros((3, 0), np.int64)
    tops, nodes, node_first = repair(names)
    text = np.searchsorted(first, tops, side="right") - 1
    inner = first[text] != tops
    symbol = nodes[:, node_first]
    # Borders of the final sequence see their whole text, those of a symbol its own words.
    border = np.concatenate([tops[inner], symbol[2]])
    low = np.concatenate([first[text[inner]], symbol[1]])
    high = np.concatenate([first[text[inner] + 1], symbol[3]])
    row, place, period = _periods(strings, border)
    start = np.maximum(place - strings.common(place, place + period, -1), low[row])
    end = np.minimum(place + period + strings.common(place, place + period, 1), high[row])
    long = end - start >= np.maximum(min_length, min_periods * period)
    row, period, start, end = row[long], period[long], start[long], end[long]
    # A symbol's runs are found at its first place; carry them to the others.
    top, number = row < inner.sum(), row - int(inner.sum())
    i, node = expand(node_first[number[~top]], np.diff(np.append(node_first, nodes.shape[1]))[number[~top]])
    i = np.flatnonzero(~top)[i]
    shift = nodes[1][node] - low[row[i]]
    return _merge(*(np.concatenate(c) for c in (
        (start[top], start[i] + shift), (end[top], end[i] + shift), (period[top], period[i]))))


def _merge(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Join the parts of one run, and keep the smallest period of each stretch."""
    if not len(start):
        return np.zeros((3, 0), np.int64)
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    # Ends so far, counted anew for every period.
    base = period * (int(end.max()) + 1)
    reached = np.maximum.accumulate(base + end)
    opens = np.ones(len(start), bool)
    # Parts of one run share a full period; neighbouring runs of that period don't.
    opens[1:] = (period[1:] != period[:-1]) | (start[1:] + period[1:] > reached[:-1] - base[1:])
    begin = np.flatnonzero(opens)
    stop = (reached - base)[np.append(begin[1:], len(start)) - 1]
    start, period = start[begin], period[begin]
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    least = np.ones(len(start), bool)
    least[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    runs = np.stack([start, stop, period])[:, least]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _word_names(words: Words) -> np.ndarray:
    """A number for every word, equal for equal words of one text only."""
    bounds = np.append(words.starts, len(words.buffer)).astype(np.int64)
    ids = pa.Array.from_buffers(pa.large_binary(), len(words.starts), [
        None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(words.buffer))]).dictionary_encode()
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    return text * len(ids.dictionary) + ids.indices.to_numpy()


def _kept_text(words: Words, dropped: np.ndarray) -> pa.Array:
    """The words of each text that are not dropped, with one space between them."""
    kept = np.flatnonzero(~dropped)
    first = np.searchsorted(kept, words.first)
    lengths = np.append(words.starts[1:], len(words.buffer)) - words.starts if len(words.starts) else words.starts
    use = np.repeat(~dropped, lengths)
    # No space after the last word of a text.
    last = kept[first[1:][first[1:] > first[:-1]] - 1]
    use[words.ends[last]] = False
    before = np.concatenate([[0], np.cumsum(use)])
    begins = np.append(words.starts, len(words.buffer))[words.first]
    return pa.Array.from_buffers(pa.string(), len(words.counts), [
        None, pa.py_buffer(before[begins].astype(np.int32)), pa.py_buffer(words.buffer[use])])


def _find(min_length: int, min_periods: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                words = find_words(data, offsets)
                start, end, period = find_runs(_word_names(words), words.first, min_length, min_periods)
                change = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                place = np.searchsorted(start, words.first).astype(np.int32)
                begin = words.first[np.searchsorted(words.first, start, side="right") - 1]
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - begin), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(place, runs),
                    _kept_text(words, np.cumsum(change[:-1]) > 0)], ["doc_id", "n_words", "runs", "collapsed"])
    return find


def periodic_runs(docs: DataFrame, min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """Runs of repeated words in every text of ``docs(doc_id, text)``.

    A run is a stretch of words in which words ``period`` apart are equal, with
    the smallest such period.  It has ``min_length`` words and ``min_periods``
    periods at least (4 or more), and no neighbouring word extends it.

    Returns ``(doc_id, n_words, runs, collapsed)``: ``runs`` in order of
    ``start`` (counted in words from 0), then ``period``, and in ``collapsed``
    the text's words with one space between them, without those that a run has
    after its first period.  A null or empty text has no words and no runs;
    repeated rows are treated one by one; other columns are ignored; an empty
    table gives an empty result.  A text is never divided, so a task needs
    memory for its longest one.
    """
    if min_periods < 4:
        raise ValueError("min_periods must be 4 or more")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _find(min_length, min_periods), f"doc_id long, n_words long, runs {RUNS}, collapsed string")
