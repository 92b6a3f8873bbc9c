"""Hashed word shingles of texts, computed on whole Arrow buffers."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE = 5
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

# A-Z lower-cased, and white space (0x09 to 0x0D and 0x20), for each byte.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=2)
def _powers(bits: int, factor: int) -> np.ndarray:
    """factor ** i modulo 2 ** 64, for i below 2 ** bits."""
    out = np.full(1 << bits, factor, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes, A-Z counted as a-z; ``mix`` spreads it over all bits."""
    # A span's sum of byte * odd ** position, moved back to position 0.
    bits = max(16, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_FOLD[data].astype(np.uint64) + np.uint64(1)) * _powers(bits, _ODD)[: len(data)], out=sums[1:])
    return (sums[ends] - sums[starts]) * _powers(bits, pow(_ODD, -1, 1 << 64))[starts]


def shingle_hashes(text: bytes | memoryview) -> np.ndarray:
    """A 64-bit hash of each run of five words; of the whole sequence if it is shorter.

    Words are separated by ASCII white space, and A-Z count as a-z.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    inside = np.concatenate(([False], ~_BLANK[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    words = mix(span_hashes(data, starts, ends))
    run = min(SHINGLE, len(words))
    count = len(words) - run + 1
    out = np.full(count, run, dtype=np.uint64)
    for i in range(run):
        out = out * np.uint64(_ODD) + words[i : i + count]
    return mix(out)


def shingle_set(text: bytes | memoryview) -> np.ndarray:
    """The distinct shingle hashes, ascending."""
    return np.unique(shingle_hashes(text))
