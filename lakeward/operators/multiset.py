"""Null-safe multiset comparison of DataFrames, taking duplicate rows into account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, least, lit, sequence


def count_occurrences(**dfs: DataFrame) -> DataFrame:
    """Return each distinct row across the inputs, with one occurrence count column per input.

    Uses a single aggregation instead of a join. Partial aggregation combines duplicates before the
    shuffle, so a row repeated millions of times does not cause skew.
    """
    union_df, *other_dfs = [
        df.withColumn("_side", lit(i)) for i, df in enumerate(dfs.values())
    ]
    for df in other_dfs:
        union_df = union_df.unionByName(df)
    counts = [count_if(col("_side") == i).alias(name) for i, name in enumerate(dfs)]
    return union_df.groupBy(union_df.drop("_side").columns).agg(*counts)


def repeat_rows(df: DataFrame, count_col: str, task_rows: int = 100_000) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, splitting large counts across tasks."""
    offsets = sequence(lit(0), col(count_col) - 1, lit(task_rows))
    chunks_df = df.where(col(count_col) > 0).withColumn("_start", explode(offsets))
    chunks_df = chunks_df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    chunk_size = least(col(count_col) - col("_start"), lit(task_rows))
    return chunks_df.withColumn("_copy", explode(sequence(lit(1), chunk_size))).drop(
        "_start", "_copy", count_col
    )
