"""Bounded edit distance for near-duplicate lines."""

from __future__ import annotations

from os.path import commonprefix

import numpy as np
import xxhash

from lakeward.llm.kernels.hashing import mix64, hash_ngrams

PARITY_WORDS = 4


def banded_distance(a: str, b: str, limit: int) -> int:
    """Return the Levenshtein distance in code points, or ``limit + 1`` if it exceeds ``limit``.

    Only the ``2 * limit + 1`` central diagonals of the distance matrix are computed, one column at a time
    as bit vectors of deltas (Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and
    Damerau Edit Distances", 2003). As in the paper, ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative
    vertical and horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    distance = abs(len(a) - len(b))
    if distance > limit:
        return limit + 1
    a, b = _strip_common_affixes(a, b)
    band_mask = (1 << 2 * limit + 1) - 1
    bottom_row_bit = 1 << 2 * limit
    final_diagonal_bit = 1 << limit + len(a) - len(b)
    vn = (1 << limit) - 1
    vp = band_mask ^ vn
    # Maps each character of ``a`` to its row bitmask and the column, both as of when it last entered the band.
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, column: int) -> int:
        mask, last_column = match_masks.get(char, (0, column))
        return mask >> column - last_column

    for column in range(-limit, len(b)):
        if column + limit < len(a):
            next_char = a[column + limit]
            match_masks[next_char] = (
                get_match_mask(next_char, column) | bottom_row_bit,
                column,
            )
        if column < 0:
            continue
        matches = get_match_mask(b[column], column)
        d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
        distance += not d0 & final_diagonal_bit
        if distance > limit:
            break
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
    return distance


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    prefix_len = len(commonprefix([a, b]))
    suffix_len = len(commonprefix([a[prefix_len:][::-1], b[prefix_len:][::-1]]))
    return a[prefix_len : len(a) - suffix_len], b[prefix_len : len(b) - suffix_len]


def outline(line: str, limit: int) -> dict:
    """Compute fingerprints that cheaply rule out pairs of lines more than ``limit`` edits apart.

    ``views`` holds a hash of the line filtered to each of ``2 * limit + 1`` alphabet buckets. ``characters``
    and ``pairs`` are parity bitmaps of its character and bigram counts. An edit removes and inserts at most
    one character each, so it changes at most two views, two character bits and four bigram bits.
    """
    codes = np.frombuffer(line.encode("utf-32-le"), np.uint32)
    num_buckets = 2 * limit + 1
    views = [
        xxhash.xxh32_intdigest(codes[codes % num_buckets == i].tobytes(), i)
        for i in range(num_buckets)
    ]
    bigrams = hash_ngrams(mix64(codes.astype(np.uint64)), 2)
    return {
        "views": views,
        "characters": _parity_bitmap(codes),
        "pairs": _parity_bitmap(bigrams),
    }


def _parity_bitmap(values: np.ndarray) -> np.ndarray:
    num_bits = 64 * PARITY_WORDS
    return np.packbits(
        np.bincount((values % num_bits).astype(np.intp), minlength=num_bits) % 2
    ).view(np.int64)
