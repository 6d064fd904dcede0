"""Logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lakeward.llm.kernels.hashing import hash_ngrams, hash_words

_WORD_PATTERN = re.compile(r"\w+|[^\w\s]+")
_REPEATED_WORD = 0x5851F42D4C957F2D
_INTERCEPT = 0


@dataclass(frozen=True)
class NgramHasher:
    """Hashes a text into a sparse feature vector of n-grams of up to ``max_words`` words.

    Case is preserved and a run of punctuation counts as a word, since both help distinguish junk from
    prose. Any word that repeats the previous one is replaced with the same sentinel token.
    """

    bits: int = 20
    max_words: int = 2

    @property
    def size(self) -> int:
        return 1 + (1 << self.bits)

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return feature indices and values: the intercept followed by the L2-normalised n-gram counts."""
        word_hashes = hash_words(_WORD_PATTERN.findall(text))
        word_hashes[1:][word_hashes[1:] == word_hashes[:-1]] = _REPEATED_WORD
        ngrams = np.concatenate(
            [hash_ngrams(word_hashes, n) for n in range(1, self.max_words + 1)]
        )
        indices, counts = np.unique(
            (ngrams >> 64 - self.bits).astype(np.int32) + 1, return_counts=True
        )
        return np.append(_INTERCEPT, indices), np.append(
            1.0, counts / (math.sqrt(counts @ counts) or 1)
        )

    def score(self, weights: np.ndarray, text: str) -> float:
        indices, values = self.vector(text)
        return _sigmoid(weights[indices] @ values)


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimiser with per-coordinate learning rates ``alpha / (beta + sqrt(n))`` and L1/L2 regularisation.

    Its state is ``z``, the gradient sum adjusted for earlier steps, and ``n``, the sum of squared gradients.
    """

    alpha: float = 4.0
    beta: float = 0.2
    l1: float = 0.01
    l2: float = 0.001

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the model weights, which are exactly zero wherever ``abs(z) <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update ``z`` and ``n`` in place from one training example."""
        old_n = n[indices]
        weights = self.weights(z[indices], old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[indices] = new_n = old_n + gradient**2
        z[indices] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


def learn_shard(
    batches: Iterable[pa.RecordBatch],
    hasher: NgramHasher,
    learner: Ftrl,
    state: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Train one epoch on ``(text, label)`` rows, starting from ``state``, and yield each updated coordinate's delta."""
    z, n = state.astype(np.float64)
    for batch in batches:
        for text, label in zip(
            batch["text"].cast(pa.large_binary()),
            batch["label"].to_pylist(),
            strict=True,
        ):
            learner.update(
                z, n, *hasher.vector(text.as_py().decode(errors="replace")), label
            )
    z, n = (np.array([z, n]) - state).astype(np.float32)
    updated_indices = np.flatnonzero(z)
    yield pa.record_batch(
        {
            "coordinate": updated_indices,
            "z": z[updated_indices],
            "n": n[updated_indices],
        }
    )


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)
