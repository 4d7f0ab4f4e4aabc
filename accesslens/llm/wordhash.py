"""Hashes of words and of runs of words, computed on a text's bytes with numpy.

A word is a run of characters other than space and U+0009 to U+000D.  These
are single bytes in UTF-8, so word bounds are found on the encoded text and
no string is made per word.  A word's hash is the polynomial of its bytes
modulo 2**64, read off prefix sums and then mixed; the hash of a run of
words is the same polynomial over word hashes.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Every ASCII character but letters; what other characters are encoded with counts as letters.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.base = base
        self.inverse = pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up), 1 << 16)
            with np.errstate(over="ignore"):
                self.up = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, self.base, dtype=np.uint64)])
                self.down = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, self.inverse, dtype=np.uint64)])
        return self.up[:n], self.down[:n]


_BYTES = _Powers(_BASE)
_WORDS = (_Powers(0xC2B2AE3D27D4EB4F), _Powers(0x165667B19E3779F9))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def word_bounds(data: bytes, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where each word starts and ends (exclusive); ``breaks`` marks the bytes between words."""
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = breaks[np.frombuffer(data, dtype=np.uint8)]
    edge = np.flatnonzero(space[1:] != space[:-1])
    return edge[0::2], edge[1::2]


def word_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word; equal words have equal hashes."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    up, down = _BYTES.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum((np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        value = (sums[ends] - sums[starts]) * down[starts]
    return mix(value + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, size: int, family: int = 0) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` consecutive words; ``family`` picks one of two functions."""
    n = len(words) - size + 1
    if n < 1:
        return np.empty(0, dtype=np.uint64)
    up, down = _WORDS[family].upto(len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(words * up[:-1], out=sums[1:])
        return mix((sums[size:] - sums[:n]) * down[:n])


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least value of every run of ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to, not including, its end."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
