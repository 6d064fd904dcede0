"""DartMinHash (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element has a plane with a weight axis and a rank axis, divided into unit regions. Hashing
places a Poisson(1) number of darts in each region, identically for every set. A dart hits a set if
it lies below the set's weight for that element. Each dart maps to one signature bucket, which
keeps the minimum rank of its hits. Two sets then match in a bucket with probability equal to their
weighted Jaccard similarity, and ``k`` buckets cost about ``max(weight, k log k)`` darts instead of
``k`` hashes per element.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash

from lakeward.llm.kernels.hashing import (
    combine_hashes,
    mix64,
    hash_ngrams,
    positions_in_runs,
    hash_words,
)

_EMPTY_RANK = np.iinfo(np.uint64).max
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)]) * 2.0**64
).astype(np.uint64)


def count_shingles(text: str, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and counts of the distinct lowercased shingles. A text with too few words is one shingle."""
    words = text.lower().split()
    if len(words) < shingle_words:
        return hash_words([" ".join(words)]), np.ones(1, np.int64)
    return np.unique(hash_ngrams(hash_words(words), shingle_words), return_counts=True)


def expand_weighted_elements(
    elements: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each element into ``ceil(weight)`` unit cells and return each cell's hash and remaining weight.

    For integer weights, the Jaccard similarity of the cells equals the weighted Jaccard similarity of the sets.
    """
    cell_counts = np.ceil(weights).astype(np.int64)
    levels = positions_in_runs(cell_counts)
    return (
        combine_hashes(np.repeat(elements, cell_counts), levels),
        np.repeat(weights, cell_counts) - levels,
    )


def weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return the minimum rank of the hits in each signature bucket. The weights must not all be zero."""
    cells, remaining_weights = expand_weighted_elements(elements, weights)
    signature = np.full(num_buckets, _EMPTY_RANK, np.uint64)
    # This many integer ranks fill every bucket in one pass with a probability of about 7/8.
    step = math.ceil(num_buckets * (math.log(num_buckets) + 2) / weights.sum())
    ranks = np.arange(step, dtype=np.uint64)
    while signature.max() == _EMPTY_RANK:
        regions = combine_hashes(cells[:, None], ranks).ravel()
        dart_counts = _POISSON_CDF.searchsorted(regions)
        cell_indices, rank_indices = np.divmod(
            np.repeat(np.arange(len(regions)), dart_counts), step
        )
        darts = combine_hashes(
            np.repeat(regions, dart_counts), positions_in_runs(dart_counts)
        )
        is_hit = (darts >> 32) / 2**32 < remaining_weights[cell_indices]
        darts = darts[is_hit]
        rank_indices = rank_indices[is_hit]
        buckets = ((darts & 0xFFFFFFFF) * num_buckets >> 32).view(np.int64)
        np.minimum.at(
            signature, buckets, (ranks[rank_indices] << 40) | (mix64(darts) >> 24)
        )
        ranks += step
    return signature


def sketch(text: str, shingle_words: int, bands: int, band_rows: int) -> dict:
    """Return a digest of the text's shingle counts, their total, and one LSH key per signature band."""
    shingles, counts = count_shingles(text, shingle_words)
    signature = weighted_minhash(shingles, counts, bands * band_rows)
    band_keys = (
        combine_hashes(signature, np.arange(len(signature)))
        .reshape(bands, band_rows)
        .sum(axis=1)
    )
    digest = xxhash.xxh3_128_digest(shingles.tobytes() + counts.tobytes())
    return {
        "digest": digest,
        "size": int(counts.sum()),
        "keys": band_keys.view(np.int64),
    }


def text_cells(text: str, shingle_words: int) -> np.ndarray:
    """Return the unit cell hashes of the text's shingle counts as signed integers."""
    return expand_weighted_elements(*count_shingles(text, shingle_words))[0].view(
        np.int64
    )
