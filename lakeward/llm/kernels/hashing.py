"""64-bit hashing of words and word n-grams."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash


def hash_words(words: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash each ordered ``(left, right)`` pair."""
    return mix64(left * 0x9E3779B97F4A7C15 + right.astype(np.uint64, copy=False))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash per n-gram, or an empty array if there are fewer than ``n`` words."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    ngrams = word_hashes[:num_ngrams]
    for offset in range(1, n):
        ngrams = combine_hashes(ngrams, word_hashes[offset : offset + num_ngrams])
    return ngrams


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0, 1, ..., n - 1`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)
