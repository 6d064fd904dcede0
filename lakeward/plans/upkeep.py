"""Maintenance queries that load, repair and expire daily partitions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from lakeward.functions.days import PARTITION_COLUMNS, lake_day, target_day
from lakeward.functions.keys import silver_folder_col
from lakeward.jobs import repairs, retention, silver_loads
from lakeward.plans.working_copy import (
    SNAPSHOT_TIME,
    create_read_only_copy,
    create_working_copy,
)
from lakeward.scratch import new_folder
from lakeward.sources.day_store import cluster_by_day
from lakeward.sources.snapshot import Snapshot
from lakeward.sources.versioned_table import VersionedTable


def lake_append_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Append every silver partition to the table and return the full table."""
    lake = create_working_copy(Snapshot(spark, folder), table=True, silver=True)
    silver_loads.append_silver(lake)
    return lake.table.read()


def lake_replace_days(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the table's partitions for the days in silver and return the full table."""
    lake = create_working_copy(Snapshot(spark, folder), table=True, silver=True)
    silver_loads.replace_from_silver(lake)
    return lake.table.read()


def lake_insert_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the silver rows missing from the table and return the full table."""
    lake = create_working_copy(Snapshot(spark, folder), table=True, silver=True)
    silver_loads.insert_missing(lake)
    return lake.table.read()


def silver_register(spark: SparkSession, folder: str) -> DataFrame:
    """Register the silver folders as an external table and return its counts per partition."""
    lake = create_working_copy(Snapshot(spark, folder), silver=True)
    return (
        silver_loads.register_silver(lake)
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            silver_folder_col(lake.settings.silver_prefix, lake_day()).alias("folder"),
            count("*").alias("row_count"),
            count_distinct("record_id").alias("distinct_record_ids"),
        )
    )


def lake_range_select(
    spark: SparkSession,
    folder: str,
    first: date = date(2024, 12, 20),
    last: date = date(2025, 1, 10),
) -> DataFrame:
    """Return the table's rows for a date range, using partition pruning to skip other days."""
    return create_working_copy(Snapshot(spark, folder), table=True).table.read_range(
        first, last
    )


def lake_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate rows within each day and return the full table."""
    lake = create_working_copy(Snapshot(spark, folder), table=True)
    repairs.deduplicate_by_day(lake.table)
    return lake.table.read()


def lake_delete_device(
    spark: SparkSession, folder: str, device: str = "cam-000003"
) -> DataFrame:
    """Delete one camera's records from the table and silver, and return one row per store and day."""
    return repairs.delete_device_records(
        create_working_copy(Snapshot(spark, folder), table=True, silver=True), device
    )


def lake_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the silver days as a new table version, then write and return the added and removed rows."""
    snapshot = Snapshot(spark, folder)
    root = new_folder(spark, "versions")
    table = VersionedTable(root / "table")
    old_version = table.append(cluster_by_day(snapshot.table("lake_records")))
    new_version = table.replace_days(cluster_by_day(snapshot.table("silver_records")))
    table.changes(old_version, new_version).write.parquet((root / "changes").uri)
    return spark.read.parquet((root / "changes").uri)


def bronze_expire(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Delete expired bronze days that are fully loaded into the table, and return the decision for each day."""
    lake = create_read_only_copy(Snapshot(spark, folder))
    return retention.expire_bronze(lake, target_day(now, 0, lake.settings.time_zone))
