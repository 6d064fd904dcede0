"""A blocked Bloom filter stored as a DataFrame, so that both building and probing are distributed.

A key hashes to one block of a few 64-bit words and sets one bit in each word (Putze et al.,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Building takes a single aggregation by
block, and probing takes a single equi-join.
"""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Gives a false positive rate of about 0.4% at 1.5 bytes per key.
BITS_PER_KEY = 12
BLOCK_WORDS = 8
# Caps the bit array of a broadcast filter at 16 MiB.
BROADCAST_BLOCKS = 1 << 18


def build_filter(keys: DataFrame, max_blocks: float = math.inf) -> DataFrame:
    """Build a ``(block, blocks, words)`` Bloom filter from the non-null values in the single column of ``keys``.

    If ``max_blocks`` is too small, the false positive rate rises, but there are still no false negatives.
    """
    keys = keys.dropna()
    key = keys.columns[0]
    distinct_count = keys.agg(approx_count_distinct(key, 0.05)).first()[0]
    num_blocks = max(
        1,
        math.ceil(min(max_blocks, distinct_count * BITS_PER_KEY / (64 * BLOCK_WORDS))),
    )
    words = array(*[bit_or(mask) for mask in _bit_masks(key)])
    return keys.groupBy(_block_index(key, num_blocks)).agg(
        lit(num_blocks).cast("long").alias("blocks"), words.alias("words")
    )


def probe_filter(df: DataFrame, key: str, bloom: DataFrame, result: str) -> DataFrame:
    """Add a boolean column named by ``result`` that is false only if ``key`` is definitely not in the filter."""
    first_block = bloom.select("blocks").first()
    with_block = df.select(
        "*", _block_index(key, first_block.blocks if first_block else 1)
    )
    joined = with_block.join(bloom.select("block", "words"), "block", "left")
    bit_checks = [
        col("words")[i].bitwiseAND(mask).eqNullSafe(mask)
        for i, mask in enumerate(_bit_masks(key))
    ]
    return joined.select(*df.columns, reduce(operator.and_, bit_checks).alias(result))


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys`` and rows that definitely do not.

    ``df`` must have the columns of ``keys`` with the same types. Only the possible matches need an exact join.
    """
    digest = xxhash64(*keys.columns).alias("digest")
    bloom = broadcast(build_filter(keys.select(digest), BROADCAST_BLOCKS))
    probed = probe_filter(
        df.select(struct("*").alias("row"), digest), "digest", bloom, "possible"
    )
    return probed.where("possible").select("row.*"), probed.where(
        "NOT possible"
    ).select("row.*")


def _block_index(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(lit("block"), key), lit(num_blocks)).alias("block")


def _bit_masks(key: str) -> list[Column]:
    """Return a single-bit mask for each word in the key's block, derived from successive 6-bit slices of one hash."""
    digest = xxhash64(lit("bits"), key)
    bit_positions = [
        shiftrightunsigned(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOCK_WORDS)
    ]
    return [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
