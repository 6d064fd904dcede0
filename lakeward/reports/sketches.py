"""Approximate reports based on sketches whose size is independent of the row count."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from lakeward.filesystem import Location
from lakeward.functions.days import PARTITION_COLUMNS, lake_day, rollup_periods
from lakeward.functions.records import measured_value, with_parsed_fields
from lakeward.operators.bloom import build_filter, probe_filter
from lakeward.sources.keyed_table import KeyedTable

# 2**14 registers give a standard error of 0.8% in at most 16 KiB.
HLL_PRECISION = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A frequent-items sketch of this size has a count error below 0.1% of the total row count.
TRACKED_KEYS = 2_000
_MERGE_GROUPS = 256


class DistinctIds:
    """HyperLogLog sketches of record ids, stored per partition date and merged to query any date range."""

    def __init__(self, folder: Location):
        self._table = KeyedTable(
            folder, "lake_day date, row_count bigint, sketch binary", ["lake_day"]
        )

    def update(self, df: DataFrame) -> None:
        """Upsert a sketch for each day in ``df``, which must contain all rows for those days."""
        # Hash first so that empty ids are counted; the sketch would otherwise skip them.
        id_hash = when(col("record_id").isNotNull(), xxhash64("record_id"))
        daily_sketches = df.groupBy(*PARTITION_COLUMNS).agg(
            count("*").alias("row_count"),
            hll_sketch_agg(id_hash, HLL_PRECISION).alias("sketch"),
        )
        self._table.upsert(daily_sketches.withColumn("lake_day", lake_day()))

    def per_period(self, levels: Sequence[str] = ("day", "month", "all")) -> DataFrame:
        """Return the row count and approximate distinct id count per period at each rollup level."""
        sketches = self._table.read().select(
            "row_count", "sketch", inline(rollup_periods("lake_day", levels))
        )
        return self._merge(sketches, "level", "period")

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the row count and approximate distinct id count for an inclusive date range."""
        return self._merge(
            self._table.read().where(col("lake_day").between(start_date, end_date))
        )

    @staticmethod
    def _merge(sketches: DataFrame, *group_cols: str) -> DataFrame:
        estimate = hll_sketch_estimate(hll_union_agg("sketch"))
        return sketches.groupBy(*group_cols).agg(
            F.sum("row_count").alias("row_count"), estimate.alias("distinct_estimate")
        )


def store_id_filter(df: DataFrame, folder: Location) -> None:
    """Write a Bloom filter of the record ids (under two bytes per id) to ``folder``, which must not exist."""
    build_filter(df.select("record_id")).write.parquet(folder.uri)


def screen_ids(incoming: DataFrame, folder: Location) -> DataFrame:
    """Count rows per incoming record id and probe the stored Bloom filter. False means the id is definitely new."""
    id_counts = (
        incoming.dropna(subset="record_id")
        .groupBy("record_id")
        .agg(count("*").alias("incoming_rows"))
    )
    return probe_filter(
        id_counts,
        "record_id",
        incoming.sparkSession.read.parquet(folder.uri),
        "maybe_loaded",
    )


def hot_keys(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the record ids and devices that account for at least ``min_share`` of the rows.

    Keys slightly below the threshold may be included. Runs in one pass without shuffling keys: each
    task builds a frequent-items sketch, and a two-stage merge avoids combining them all in one task.
    """
    keys = (
        with_parsed_fields(df, "device")
        .unpivot([], ["record_id", "device"], "key_kind", "key_value")
        .dropna()
    )
    grouped = keys.withColumn("group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "key_kind", "group"
    )
    sketches = grouped.agg(
        expr(f"approx_top_k_accumulate(key_value, {TRACKED_KEYS})").alias("sketch"),
        count("*").alias("rows"),
    )
    merged = sketches.groupBy("key_kind").agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_KEYS})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_keys = inline(expr(f"approx_top_k_estimate(sketch, {TRACKED_KEYS})")).alias(
        "key_value", "estimated_rows"
    )
    return merged.select("key_kind", top_keys, "total_rows").where(
        col("estimated_rows") >= 0.75 * min_share * col("total_rows")
    )


def value_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Return approximate percentiles of valid measurements per month and model, for drift detection."""
    parsed = with_parsed_fields(df, "status", "model", "value")
    grouped = parsed.where(
        measured_value().isNotNull() & col("model").isNotNull()
    ).groupBy("year", "month", "model")
    estimates = percentile_approx(
        "value", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    summary = grouped.agg(count("*").alias("value_count"), estimates.alias("estimates"))
    exploded = explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
        "percentile", "estimate"
    )
    return summary.select("*", exploded).select(
        "year", "month", "model", "percentile", "value_count", "estimate"
    )
