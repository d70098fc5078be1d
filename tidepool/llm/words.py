"""Hashes of words and of runs of words, in numpy, for code that runs inside tasks."""

from __future__ import annotations

import sys

import numpy as np
import xxhash

from tidepool.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])

FIRST = np.uint64(0x9E3779B97F4A7C15)
SECOND = np.uint64(0xD1342543DE82EF95)


class WordHashes(dict):
    """64-bit hashes of words (UTF-8), remembered for up to ``most`` words at a time."""

    most = 300_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = x ^ (x >> np.uint64(32))
    x *= FIRST
    x ^= x >> np.uint64(29)
    x *= SECOND
    x ^= x >> np.uint64(32)
    return x


def run_hashes(words: np.ndarray, size: int, factor: np.uint64 = SECOND) -> np.ndarray:
    """A hash of each ``size`` neighbouring word hashes; empty if there are fewer words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total *= factor
        total += words[i : i + n]
    return mixed(total)
