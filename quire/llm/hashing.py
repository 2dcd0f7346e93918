"""Hashes of words and of word or byte sequences, computed in bulk inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix64(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: str | None, lower: bool = False) -> np.ndarray:
    """One 64-bit hash for each word; words end at the space and the controls tab to carriage return.

    ``lower`` folds the letters A to Z only.
    """
    data = (text or "").encode()
    words = (data.lower() if lower else data).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(units: np.ndarray, terms: int, step: int = 1) -> np.ndarray:
    """A hash for every run of ``terms`` units, ``step`` apart, by the place where it starts."""
    n = len(units) - (terms - 1) * step
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = np.full(n, terms, np.uint64)
    for k in range(terms):
        h = (h + units[k * step:k * step + n]) * _ODD
        h ^= h >> np.uint64(29)
    return mix64(h)


def shingles(text: str | None, n: int, lower: bool = True) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``n`` words; a shorter text is one run."""
    words = word_hashes(text, lower)
    return np.unique(run_hashes(words, min(n, len(words)))) if len(words) else words
