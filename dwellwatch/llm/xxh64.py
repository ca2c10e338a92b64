"""XXH64 of many byte strings at once."""

from __future__ import annotations

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
P1 = np.uint64(0x9E3779B185EBCA87)
P2 = np.uint64(0xC2B2AE3D27D4EB4F)
P3 = np.uint64(0x165667B19E3779F9)
P4 = np.uint64(0x85EBCA77C2B2AE63)
P5 = np.uint64(0x27D4EB2F165667C5)


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def hash_slices(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """Unsigned XXH64 of every ``buffer[starts[i]:ends[i]]``.

    Strings of the same length are hashed together, a step of the algorithm
    at a time; the few of 32 bytes or more go through the xxhash library.
    """
    lengths = ends - starts
    out = np.empty(len(starts), np.uint64)
    padded = np.concatenate([buffer, np.zeros(8, np.uint8)])
    two = padded[:-1].astype(np.uint16) | (padded[1:].astype(np.uint16) << np.uint16(8))
    four = two[:-2].astype(np.uint32) | (two[2:].astype(np.uint32) << np.uint32(16))
    eight = four[:-4].astype(np.uint64) | (four[4:].astype(np.uint64) << np.uint64(32))
    short = np.flatnonzero(lengths < 32)
    short = short[np.argsort(lengths[short].astype(np.uint8), kind="stable")]
    bounds = np.searchsorted(lengths[short], np.arange(33))
    for length in range(32):
        rows = short[bounds[length]:bounds[length + 1]]
        if not len(rows):
            continue
        at = starts[rows]
        h = np.full(len(rows), (seed + int(P5) + length) % 2**64, np.uint64)
        left = length
        while left >= 8:
            h = _rotate(h ^ (_rotate(eight[at] * P2, 31) * P1), 27) * P1 + P4
            at, left = at + 8, left - 8
        if left >= 4:
            h = _rotate(h ^ (four[at].astype(np.uint64) * P1), 23) * P2 + P3
            at, left = at + 4, left - 4
        while left:
            h = _rotate(h ^ (padded[at].astype(np.uint64) * P5), 11) * P1
            at, left = at + 1, left - 1
        h = (h ^ (h >> np.uint64(33))) * P2
        h = (h ^ (h >> np.uint64(29))) * P3
        out[rows] = h ^ (h >> np.uint64(32))
    view = memoryview(np.ascontiguousarray(buffer))
    for i in np.flatnonzero(lengths >= 32):
        out[i] = xxhash.xxh64_intdigest(view[starts[i]:ends[i]], seed)
    return out
