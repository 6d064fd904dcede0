"""Maintenance jobs that rewrite only the affected day partitions and can recover from interruption."""

from __future__ import annotations

import math
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from lakeward.functions.days import (
    PARTITION_COLUMNS,
    collect_distinct_days,
    lake_day,
    on_days,
)
from lakeward.functions.records import fingerprint, with_parsed_fields
from lakeward.lakehouse import Lakehouse
from lakeward.scratch import local_table, materialize
from lakeward.session import option_set, run_concurrently
from lakeward.sources.day_store import DayStore, count_by_day
from lakeward.sources.lake_table import LakeTable
from lakeward.sources.versioned_table import VersionedTable

TARGET_FILE_BYTES = 128 << 20
# On-disk size limit for small partitions packed into one task. The task sorts their rows, which are far larger in memory.
SHARED_TASK_BYTES = 16 << 20
# A write task falls back to sorting by partition once it has this many writers open. By default it always sorts.
_MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def deduplicate_by_day(store: DayStore) -> list[date]:
    """Remove duplicate rows within each day partition and return the days that had duplicates."""
    store.recover()
    df = store.read()
    counts_df = df.groupBy(
        *PARTITION_COLUMNS, fingerprint(df.drop(*PARTITION_COLUMNS).columns)
    ).count()
    days = collect_distinct_days(counts_df.where(col("count") > 1), lake_day())
    if days:
        store.rewrite_days(df.where(on_days(days)).distinct())
    return days


def delete_device_records(lake: Lakehouse, device: str) -> DataFrame:
    """Delete rows whose calibration belongs to ``device`` from the lake table and the silver zone.

    Returns daily row counts before and after. Bronze is not modified, so backfilling a day that is
    still in bronze restores the deleted rows.
    """
    lake_report_df, silver_report_df = run_concurrently(
        lake.spark,
        partial(_delete_device, lake.table, device),
        partial(_delete_device, lake.silver, device),
    )
    return lake_report_df.select(lit("lake").alias("store"), "*").union(
        silver_report_df.select(lit("silver"), "*")
    )


def _delete_device(store: DayStore, device: str) -> DataFrame:
    store.recover()
    grouped_by_day = _flag_device_rows(store.read(), device).groupBy(lake_day())
    counts = grouped_by_day.agg(count("*"), count_if("withdrawn")).collect()
    if affected_days := [day for day, _, delete_count in counts if delete_count]:
        flagged_df = _flag_device_rows(
            store.read().where(on_days(affected_days)), device
        )
        emptied_days = [
            day for day, row_count, delete_count in counts if row_count == delete_count
        ]
        store.rewrite_days(
            flagged_df.where(~col("withdrawn")).drop("withdrawn"), emptied_days
        )
    report_df = local_table(
        store.spark, counts, "lake_day date, rows_before bigint, rows_deleted bigint"
    )
    return report_df.join(
        count_by_day(store.read(), "lake_day", "rows_after"), "lake_day", "left"
    ).fillna(0)


def _flag_device_rows(rows: DataFrame, device: str) -> DataFrame:
    """Flag rows for ``device``, parsing only JSON that contains its name or an escape that could encode it."""
    intrinsics = col("intrinsics")
    candidates_df = rows.withColumns(
        {
            "stored": intrinsics,
            "intrinsics": when(
                intrinsics.contains(device) | intrinsics.contains("\\"), intrinsics
            ),
        }
    )
    parsed_df = with_parsed_fields(candidates_df, "device").withColumn(
        "intrinsics", col("stored")
    )
    return parsed_df.select(
        *rows.columns, col("device").eqNullSafe(device).alias("withdrawn")
    )


def compact(table: LakeTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact small files to about ``target_bytes`` each and return daily file counts before and after."""
    table.recover()
    initial_stats = current_stats = _get_daily_file_stats(table)
    # Compacted files compress better, so another pass may reduce a partition's file count further.
    while sizes := _find_fragmented_days(current_stats, target_bytes):
        # Large partitions get dedicated tasks, which can stream rows to their files without buffering them.
        with option_set(table.spark, _MAX_CONCURRENT_WRITERS_CONF, "2"):
            table.rewrite_days(
                table.read().where(on_days(sizes)),
                layout=partial(_repartition_for_compaction, sizes, target_bytes),
            )
        current_stats = _get_daily_file_stats(table)
    return local_table(
        table.spark,
        [
            (day.year, day.month, day.day, initial_stats[day][0], num_files)
            for day, (num_files, _) in current_stats.items()
        ],
        "year int, month int, day int, files_before bigint, files_after bigint",
    )


def _get_daily_file_stats(table: LakeTable) -> dict[date, tuple[int, int]]:
    stats_df = table.file_sizes().groupBy(lake_day()).agg(count("*"), F.sum("bytes"))
    return {day: (num_files, size) for day, num_files, size in stats_df.collect()}


def _find_fragmented_days(
    days: dict[date, tuple[int, int]], target_bytes: int
) -> dict[date, int]:
    """Return the size in bytes of each multi-file day partition whose files average under half the target."""
    return {
        day: size
        for day, (num_files, size) in days.items()
        if num_files
        > (1 if size <= target_bytes else math.ceil(2 * size / target_bytes))
    }


def _repartition_for_compaction(
    sizes: dict[date, int], target_bytes: int, rows: DataFrame
) -> DataFrame:
    """Distribute each day's rows evenly across tasks, using one task per output file.

    Rows are hashed by input position, so duplicate rows do not cause skew.
    """
    spark = rows.sparkSession
    shared_bytes = min(
        SHARED_TASK_BYTES, sum(sizes.values()) // spark.sparkContext.defaultParallelism
    )
    assignments, num_tasks, remaining_bytes = [], 0, 0
    for day, size in sorted(sizes.items()):
        num_files = math.ceil(size / target_bytes)
        if num_files > 1 or size > remaining_bytes:
            num_tasks = num_tasks + num_files
            remaining_bytes = shared_bytes
        assignments.append((day, num_files, num_tasks - num_files))
        remaining_bytes -= size
    # Safe to broadcast: there is only one row per day.
    layout_df = broadcast(
        local_table(spark, assignments, "lake_day date, files int, first_task int")
    )
    indexed_df = rows.withColumns(
        {"lake_day": lake_day(), "position": monotonically_increasing_id()}
    )
    task_id = col("first_task") + pmod(xxhash64("position"), col("files"))
    return (
        indexed_df.join(layout_df, "lake_day")
        .repartitionById(num_tasks, task_id.cast("int"))
        .select(rows.columns)
    )


def expire_versions(table: VersionedTable, keep: int) -> DataFrame:
    """Expire all but the latest ``keep`` versions. Returns daily row counts and file stats before and after."""

    def get_file_stats(suffix: str) -> DataFrame:
        files_by_day = table.stored_files().groupBy("lake_day")
        return files_by_day.agg(
            count("*").alias(f"files_{suffix}"), F.sum("bytes").alias(f"bytes_{suffix}")
        )

    before_df = materialize(get_file_stats("before"))
    table.expire(keep)
    row_counts_df = count_by_day(table.read(), "lake_day", "row_count")
    return (
        before_df.join(get_file_stats("after"), "lake_day", "left")
        .join(row_counts_df, "lake_day", "left")
        .fillna(0)
    )
