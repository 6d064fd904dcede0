"""Sessionization of events by inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, unix_micros

from lakeward.functions.days import floor_time, to_micros


def merge_sessions(
    intervals_df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    gap: timedelta,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap`` apart into sessions, summing ``sum_cols``.

    A single event is a zero-length interval, so the same logic merges new events into stored
    sessions. Intervals that start in the same ``gap``-wide time bucket always share a session and
    are pre-aggregated before the shuffle. The window then has one row per bucket, so its size depends
    on how long a key has been active rather than on its event count.
    """
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]
    buckets_df = intervals_df.groupBy(
        key, floor_time(start_col, gap).alias("_slot")
    ).agg(*agg_exprs)

    window = Window.partitionBy(key).orderBy("_slot")
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = buckets_df.withColumn(
        "_paused", unix_micros(start_col) - unix_micros(prev_max_end) > to_micros(gap)
    )
    sessionized_df = flagged_df.withColumn("_session", count_if("_paused").over(window))
    return sessionized_df.groupBy(key, "_session").agg(*agg_exprs).drop("_session")
