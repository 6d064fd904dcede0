"""Running aggregates and exact quantiles for groups of any size.

A window function processes each group in a single task. These operators use a plain window only if
every group is small enough. Otherwise they range-partition the groups and process the ranges in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    when,
)

from lakeward.scratch import materialize

# Maximum rows per window partition, and the minimum row count worth splitting across tasks.
TASK_ROWS = 1_000_000
SMALL_INPUT_ROWS = 100_000

# Aggregate name -> (aggregate function, null-safe function that merges two partial results).
_AGGREGATES = {
    "sum": (F.sum, lambda a, b: coalesce(col(a) + col(b), a, b)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}

Aggregates = Mapping[str, tuple[str, Column | str]]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Aggregates,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Add running aggregates within each group of ``keys``.

    ``aggregates`` maps a name to ``("sum" | "min" | "max", column)``. Each entry adds three columns:
    ``name`` includes the current row, ``name_before`` excludes it (null on the first row) and
    ``name_total`` covers the whole group. ``keys`` must not be null, and ``order_by`` must be unique
    within a group, so aggregate ties first. Without keys, all rows form one group.
    """
    if not keys:
        num_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return _aggregate_over_ranges(df, keys, order_by, aggregates, num_ranges)
    df = materialize(df)
    row_count = df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    max_group_rows = min(task_rows, max(SMALL_INPUT_ROWS, row_count // num_cores))
    if (
        row_count <= max_group_rows
        or df.groupBy(*keys).count().where(col("count") > max_group_rows).isEmpty()
    ):
        return _aggregate_over_window(df, keys, order_by, aggregates)
    return _aggregate_over_ranges(
        df, keys, order_by, aggregates, max(num_cores, math.ceil(row_count / task_rows))
    )


def _aggregate_over_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Aggregates,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    frame_ends = {
        "": Window.currentRow,
        "_before": -1,
        "_total": Window.unboundedFollowing,
    }
    return df.withColumns(
        {
            name
            + suffix: _AGGREGATES[agg_type][0](column).over(
                window.rowsBetween(Window.unboundedPreceding, end)
            )
            for name, (agg_type, column) in aggregates.items()
            for suffix, end in frame_ends.items()
        }
    )


def _aggregate_over_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Aggregates,
    num_ranges: int,
) -> DataFrame:
    """Compute running aggregates per range partition, then merge in the totals of the group's preceding ranges."""
    partitioned_df = materialize(
        df.repartitionByRange(num_ranges, *keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*keys, "_range"]
    range_totals_df = partitioned_df.groupBy(*range_keys).agg(
        *[
            _AGGREGATES[agg_type][0](column).alias(f"_{name}")
            for name, (agg_type, column) in aggregates.items()
        ]
    )
    offset_aggs = {
        f"_{name}": (agg_type, f"_{name}") for name, (agg_type, _) in aggregates.items()
    }
    offsets_df = _aggregate_over_window(
        range_totals_df, keys, ["_range"], offset_aggs | {"_pieces": ("sum", lit(1))}
    )
    # Only the first and last group of a range can span multiple ranges, so at most two rows per range remain.
    offsets_df = offsets_df.where(col("_pieces_total") > 1)

    partial_df = _aggregate_over_window(
        partitioned_df, range_keys, order_by, aggregates
    )
    merged_cols = {}
    for name, (agg_type, _) in aggregates.items():
        merge = _AGGREGATES[agg_type][1]
        merged_cols[name] = merge(f"_{name}_before", name)
        merged_cols[f"{name}_before"] = merge(f"_{name}_before", f"{name}_before")
        merged_cols[f"{name}_total"] = coalesce(f"_{name}_total", f"{name}_total")
    return (
        partial_df.join(offsets_df, range_keys, "left")
        .withColumns(merged_cols)
        .select(partial_df.drop("_range").columns)
    )


def ranked_values(
    df: DataFrame,
    keys: Sequence[str],
    value_col: Column | str,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Return each group's distinct non-null values with their cumulative count (``rank``) and total (``rank_total``).

    Group the result by ``keys`` and aggregate it with :func:`percentile` or :func:`median`.
    """
    values_df = df.select(
        *keys,
        (col(value_col) if isinstance(value_col, str) else value_col).alias("value"),
    )
    counts_df = (
        values_df.where(col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(count("*").alias("copies"))
    )
    return with_running_aggregates(
        counts_df, keys, ["value"], {"rank": ("sum", "copies")}, task_rows
    )


def percentile(percent: int, condition: Column | None = None) -> Column:
    """Return the nearest-rank percentile: the smallest value with at least ``percent``% of the group at or below it."""
    meets_threshold = col("rank") * 100 >= col("rank_total") * percent
    return F.min(
        when(
            meets_threshold if condition is None else meets_threshold & condition,
            col("value"),
        )
    )


def median() -> Column:
    """Return the exact median, averaging the two middle values when the count is even."""
    upper_median = F.min(when(col("rank") * 2 > col("rank_total"), col("value")))
    return percentile(50) / 2 + upper_median / 2
