"""Names of the strings at every position of a text, by prefix doubling.

Strings of length one are named by their byte.  The name of a string of twice
the length combines the names of its two halves, and overlapping halves give
any length in between, so equal strings have equal names wherever they start.
Names are 64-bit values that are compared across texts.
"""

from __future__ import annotations

import numpy as np

_SEED_NAMES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2)
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def join_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Name of the strings made of (or covered by) two named strings."""
    x = left * _K1
    x += right
    x ^= x >> np.uint64(31)
    x *= _K2
    x ^= x >> np.uint64(29)
    return x


class Names:
    """Names at every position of one block of bytes, for the lengths asked for.

    A position less than ``length`` bytes from the end has no name of that
    length; the arrays get shorter accordingly.
    """

    def __init__(self, data: np.ndarray):
        self._doubled = [_SEED_NAMES[data]]

    def _power(self, k: int) -> np.ndarray:
        while len(self._doubled) <= k:
            half, width = self._doubled[-1], 1 << len(self._doubled) - 1
            self._doubled.append(join_names(half[:-width], half[width:]))
        return self._doubled[k]

    def at(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Names of the strings at ``positions`` with ``lengths`` of 1 or more."""
        out = np.empty(len(positions), np.uint64)
        powers = np.frexp(lengths)[1] - 1
        for k in np.unique(powers):
            rows = np.flatnonzero(powers == k)
            names, p, n = self._power(int(k)), positions[rows], lengths[rows]
            # The length takes part, since two halves can overlap by any amount.
            out[rows] = join_names(names[p], names[p + n - (1 << int(k))] + n.astype(np.uint64))
        return out

    def every(self, k: int) -> np.ndarray:
        """Names of length ``2 ** k`` at all positions."""
        return self._power(k)
