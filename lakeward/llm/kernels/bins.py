"""Sum-of-squares bin packing (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def pack_sum_of_squares(
    lengths: Iterable[int], capacity: int
) -> Iterator[tuple[int, int]]:
    """Yield the ``(bin, offset)`` assigned to each item length.

    Each item goes to the open bin that minimises the sum, over all gap sizes, of the squared number of
    bins with that gap; ties go to the tightest fit. A new bin is opened only if no open bin has room.
    For lengths in descending order, this wastes less space than always treating a new bin as a candidate.
    """
    gap_counts = np.zeros(capacity, np.int64)
    bins_by_gap: dict[int, list[int]] = defaultdict(list)
    num_bins = 0
    for length in lengths:
        remaining = np.flatnonzero(gap_counts[length:])
        if len(remaining):
            # Removing a bin changes a squared count by 1 - 2n and adding one by 2n + 1. Full bins are not counted.
            cost_delta = 2 * (
                gap_counts[remaining] - gap_counts[remaining + length]
            ) + (remaining > 0)
            gap = length + int(remaining[cost_delta.argmin()])
            gap_counts[gap] -= 1
            bin_id = bins_by_gap[gap].pop()
        else:
            gap, bin_id = capacity, num_bins
            num_bins += 1
        if gap > length:
            gap_counts[gap - length] += 1
            bins_by_gap[gap - length].append(bin_id)
        yield bin_id, capacity - gap


def pack_shard(pieces: pa.Table, capacity: int) -> pa.Table:
    """Pack ``pieces`` in descending order of length and return their ``(slot, shard, bin, offset)``."""
    pieces = pieces.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    bins, offsets = zip(
        *pack_sum_of_squares(pieces["length"].to_pylist(), capacity), strict=True
    )
    return (
        pieces.select(["slot", "shard"])
        .append_column("bin", [bins])
        .append_column("offset", [offsets])
    )
