"""Words and word shingles of a text as 64-bit hashes, for use inside tasks."""

from __future__ import annotations

import re

import numpy as np
import xxhash

WORD = re.compile(r"\w+")
SHINGLE_WORDS = 5
_CACHED_WORDS = 500_000
_LONGEST_CACHED = 64
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    """Lower-case words; punctuation and white space only separate them."""
    return WORD.findall(text.lower()) if text else []


class BoundedCache(dict):
    """Computes a value per word once; starts anew at ``limit`` words and never keeps huge ones."""

    def __init__(self, compute, limit: int = _CACHED_WORDS):
        super().__init__()
        self._compute = compute
        self._limit = limit

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= _LONGEST_CACHED:
            if len(self) >= self._limit:
                self.clear()
            self[key] = value
        return value


_word_hashes = BoundedCache(lambda word: xxhash.xxh3_64_intdigest(word))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the splitmix64 finaliser), wrapping on overflow."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(words: list[str]) -> np.ndarray:
    return np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: list[str], size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash per run of ``size`` words, in text order; a shorter text is one shingle."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_words(words)
    size = min(size, len(words))
    count = len(words) - size + 1
    total = hashes[:count].copy()
    for i in range(1, size):
        total *= _STEP
        total += hashes[i : i + count]
    return mix(total)
