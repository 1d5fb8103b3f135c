"""Words and word shingles of whole texts as 64-bit hashes, for use inside Spark's Python tasks."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
# Odd multipliers that spread polynomial and finalizer bits over 64 bits.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word: runs of anything but ASCII white space, with A-Z lower-cased."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words, in text order; empty if too short."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, length, np.uint64)
    for k in range(length):
        out = (out * _STEP) + words[k:k + n]
        out ^= out >> _HALF
    return (out * _MIX) ^ (out >> _HALF)


def shingle_set(text: str | None, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes; a shorter text is one shingle, a text without words none."""
    words = word_hashes(text)
    return np.unique(windows(words, min(length, len(words)))) if len(words) else words
