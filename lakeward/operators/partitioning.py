"""Repartitioning by key, scaling the partition count with the input to keep task size bounded.

Partial aggregation over nearly unique keys does not reduce the shuffle, yet holds a whole input
split in memory. Repartitioning first avoids that. Only hot keys benefit from partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

from lakeward.functions.sql_text import in_values, quote_identifier

ROWS_PER_TASK = 500_000
# The minimum support that Spark's freqItems accepts.
_MIN_SUPPORT = 1e-4


def task_count(df: DataFrame) -> int:
    """Return the number of tasks needed to use every core with at most about ``ROWS_PER_TASK`` rows per task."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / ROWS_PER_TASK),
    )


def is_hot_key(df: DataFrame, key: str, num_tasks: int) -> Column:
    """Return a predicate matching ``key`` values that would fill half an average task. False positives are possible."""
    hash_expr = f"xxhash64({quote_identifier(key)})"
    frequent_df = df.selectExpr(f"{hash_expr} AS hash").freqItems(
        ["hash"], max(_MIN_SUPPORT, 0.5 / num_tasks)
    )
    return in_values(hash_expr, frequent_df.first()[0])


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into regular rows, repartitioned by ``key``, and hot-key rows, left unshuffled to avoid skew."""
    num_tasks = task_count(df)
    is_hot = is_hot_key(df, key, num_tasks)
    return df.where(~is_hot).repartition(num_tasks, key), df.where(is_hot)
