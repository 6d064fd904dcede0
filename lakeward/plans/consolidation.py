"""Queries that consolidate daily bronze partitions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lakeward.functions.days import target_day
from lakeward.jobs import (
    catch_up,
    consolidation,
    ingest,
    quarantine,
    retention,
    typed_load,
)
from lakeward.jobs.bronze_load import BronzeLoad
from lakeward.plans.working_copy import (
    SNAPSHOT_TIME,
    create_copy_with_both_zones,
    create_working_copy,
)
from lakeward.reports.holdings import daily_inventory
from lakeward.scratch import materialize
from lakeward.sources.day_store import count_by_day
from lakeward.sources.snapshot import Snapshot
from lakeward.streaming.loader import start_loader

NIGHTLY_RUN_TIME = datetime(2025, 3, 30, 21, 59, tzinfo=UTC)


def consolidate_day(
    spark: SparkSession,
    folder: str,
    run_time: datetime = NIGHTLY_RUN_TIME,
    day_offset: int = 0,
) -> DataFrame:
    """Run the nightly job once and return the table's rows for the processed day."""
    lake = create_working_copy(Snapshot(spark, folder), table=True)
    day = consolidation.consolidate_day(lake, run_time, day_offset)
    return lake.table.read_range(day, day)


def consolidate_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every day still in bronze, overwriting its partition, and return the full table."""
    lake = create_working_copy(Snapshot(spark, folder), table=True)
    consolidation.backfill(lake)
    return lake.table.read()


def consolidate_late_days(spark: SparkSession, folder: str) -> DataFrame:
    """Reload days that were missed or have late-arriving files, and return the decision for each day."""
    snapshot = Snapshot(spark, folder)
    return catch_up.consolidate_late_days(
        create_working_copy(snapshot, table=True), snapshot.table("consolidation_runs")
    )


def consolidate_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Load only days with no invalid files into a new table and return the outcome for each date."""
    return consolidation.consolidate_strict(
        create_working_copy(Snapshot(spark, folder))
    )


def consolidate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the bronze CSV files into a new table and return it."""
    snapshot = Snapshot(spark, folder)
    lake = create_working_copy(snapshot)
    start_loader(lake, snapshot.stream("bronze_objects")).awaitTermination()
    return lake.table.read()


def consolidate_inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    """Load a new table with an inferred schema and return the types and outcome per day and column."""
    return typed_load.load_with_inferred_types(
        create_working_copy(Snapshot(spark, folder))
    )


def upload_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the uploads, consolidate the affected days and return the new table."""
    lake = create_copy_with_both_zones(Snapshot(spark, folder))
    consolidation.upload_to_lake(lake)
    return lake.table.read()


def lake_lifecycle(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill, expire old bronze days, ingest late uploads, run catch-up twice and return the daily inventory."""
    lake = create_copy_with_both_zones(Snapshot(spark, folder))
    consolidation.backfill(lake)
    retention.expire_bronze(lake, target_day(now, 0, lake.settings.time_zone))
    initial_counts_df = materialize(
        count_by_day(lake.table.read(), "lake_day", "rows_before")
    )
    ingest.ingest(lake)
    for _ in range(2):
        catch_up.consolidate_late_days(lake)
    inventory_df = daily_inventory(lake)
    return (
        inventory_df.join(initial_counts_df, "lake_day", "left")
        .fillna(0, "rows_before")
        .select(*initial_counts_df.columns, *inventory_df.columns[1:])
    )


def bronze_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return every bronze CSV record with its source file, position and day."""
    lake = create_working_copy(Snapshot(spark, folder))
    load = BronzeLoad(lake, lake.bronze_files(), by_day=False)
    load.report()
    return load.records(load.days)


def consolidated_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each bronze day as a single ordered CSV file and return the exported data."""
    lake = create_working_copy(Snapshot(spark, folder))
    load = BronzeLoad(lake, lake.bronze_files(), by_day=False)
    load.write_csv(load.readable_days())
    return lake.daily_csv.read(load.readable_days())


def silver_overwrite_days(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the silver partition for each bronze day and return the full silver zone."""
    lake = create_working_copy(Snapshot(spark, folder), silver=True)
    load = BronzeLoad(lake, lake.bronze_files())
    load.write_silver(load.readable_days())
    return lake.silver.read()


def bronze_record_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid records, quarantine the rest, and return every record with its validation result."""
    return quarantine.load_valid_records(create_working_copy(Snapshot(spark, folder)))


def lake_add_column(
    spark: SparkSession, folder: str, column: str = "operator"
) -> DataFrame:
    """Add a CSV column to the table schema, backfill it from bronze and return the full table."""
    lake = create_working_copy(Snapshot(spark, folder), table=True)
    consolidation.add_column(lake, column)
    return lake.table.read()
