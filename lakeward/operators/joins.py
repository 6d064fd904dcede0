"""Join helpers for skewed keys and folder prefixes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from lakeward.functions.keys import ancestor_folders


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a ``lookup`` table with few rows per key.

    Spark broadcasts the lookup if its runtime size allows, and otherwise splits skewed partitions across
    tasks. Skew join optimization only applies when both sides come directly from a shuffle. An aggregate on
    the join key does not, so the lookup is rebalanced to add that shuffle.
    """
    return df.join(
        lookup.hint("rebalance"), [on] if isinstance(on, str) else list(on), how
    )


def join_ancestor_folders(
    df: DataFrame,
    key_col: str,
    folders: DataFrame,
    folder_col: str,
    root_prefix: str = "",
    how: str = "inner",
) -> DataFrame:
    """Join each row to every folder in ``folders`` that is an ancestor of its ``key_col``, at any depth.

    The cost is the row count times the path depth, regardless of the number of folders. Only
    folders deeper than ``root_prefix`` are considered.
    """
    candidates = df.withColumn(
        folder_col, explode(ancestor_folders(key_col, root_prefix))
    )
    return lookup_join(candidates, folders, folder_col, how)
