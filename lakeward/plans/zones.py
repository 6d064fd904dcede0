"""Reports on the landing and bronze zones and on the runs that populate them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeward.plans.working_copy import SNAPSHOT_TIME
from lakeward.reports import (
    bronze,
    csv_quality,
    landing,
    reconciliation,
    runs,
    stalled,
    storage,
)
from lakeward.settings import DEFAULTS
from lakeward.sources.bronze_csv import BronzeCsv
from lakeward.sources.snapshot import Snapshot


def list_objects(spark: SparkSession, folder: str) -> DataFrame:
    """List all landing and bronze files with their path components and modification times."""
    snapshot = Snapshot(spark, folder)
    return storage.describe_files(
        landing=snapshot.files("upload_objects", DEFAULTS.landing_prefix).listing(),
        bronze=snapshot.files("bronze_objects", DEFAULTS.bronze_prefix).listing(),
    )


def storage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up storage usage at every folder level."""
    snapshot = Snapshot(spark, folder)
    return storage.folder_sizes(
        landing=snapshot.files("upload_objects").listing(),
        bronze=snapshot.files("bronze_objects").listing(),
    )


def discover_batches(spark: SparkSession, folder: str) -> DataFrame:
    """List complete upload folders with their size and target bronze day."""
    return landing.pending_batches(
        Snapshot(spark, folder).files("upload_objects").listing()
    )


def sensor_tick(spark: SparkSession, folder: str) -> DataFrame:
    """List the run requests for one sensor tick and flag those that launch a move."""
    snapshot = Snapshot(spark, folder)
    return landing.run_requests(
        snapshot.files("upload_objects").listing(), snapshot.table("ingest_runs")
    )


def nested_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Find marker folders nested inside other marker folders."""
    return landing.nested_folders(
        Snapshot(spark, folder).files("upload_objects").listing()
    )


def orphan_uploads(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find upload folders that are not covered by any marker."""
    snapshot = Snapshot(spark, folder)
    return landing.orphan_folders(
        snapshot.files("upload_objects").listing(), snapshot.table("ingest_runs"), now
    )


def stuck_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Find complete upload folders that the sensor will never retry, with the reason for each."""
    snapshot = Snapshot(spark, folder)
    return stalled.stalled_batches(
        snapshot.files("upload_objects").listing(), snapshot.table("ingest_runs")
    )


def notice_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the landing zone's object listing and its event notifications."""
    snapshot = Snapshot(spark, folder)
    return stalled.notice_mismatches(
        snapshot.files("upload_objects").listing(), snapshot.table("upload_events")
    )


def interrupted_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Find upload folders that were fully or partially copied by an interrupted move."""
    snapshot = Snapshot(spark, folder)
    return landing.partially_moved_batches(
        snapshot.files("upload_objects"), snapshot.files("bronze_objects")
    )


def premature_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Find folders whose marker was uploaded before some of their other files."""
    return landing.early_markers(Snapshot(spark, folder).table("upload_events"))


def bronze_day_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the files that consolidation would include and skip for each bronze day."""
    return storage.day_manifest(
        Snapshot(spark, folder).files("bronze_objects").listing()
    )


def late_bronze_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find CSV files that arrived after their day's scheduled consolidation time."""
    return storage.late_files(Snapshot(spark, folder).files("bronze_objects").listing())


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each CSV file for readability, missing columns and ragged rows."""
    return csv_quality.file_audit(
        BronzeCsv(Snapshot(spark, folder).files("bronze_objects"))
    )


def csv_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the columns that producers send each day and how much data the fixed schema drops."""
    return csv_quality.header_drift(
        BronzeCsv(Snapshot(spark, folder).files("bronze_objects"))
    )


def csv_type_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days on which a column's inferred type conflicts across files."""
    return csv_quality.type_drift(
        BronzeCsv(Snapshot(spark, folder).files("bronze_objects"))
    )


def bronze_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each bronze folder for completeness and for records that do not match its marker."""
    return bronze.batch_audit(Snapshot(spark, folder).files("bronze_objects"))


def bronze_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find CSV files that were ingested into bronze more than once."""
    return bronze.duplicate_files(Snapshot(spark, folder).files("bronze_objects"))


def resend_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group CSV files that share re-sent records."""
    return bronze.overlapping_files(Snapshot(spark, folder).files("bronze_objects"))


def bronze_lake_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lake table's missing and surplus rows for each bronze day."""
    snapshot = Snapshot(spark, folder)
    return reconciliation.reconcile_bronze(
        snapshot.files("bronze_objects"), snapshot.table("lake_records")
    )


def silver_lake_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lake table's missing and surplus rows for each silver day."""
    snapshot = Snapshot(spark, folder)
    return reconciliation.reconcile_silver(
        snapshot.table("silver_records"), snapshot.table("lake_records")
    )


def record_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each distinct lake row to its bronze source file."""
    snapshot = Snapshot(spark, folder)
    return bronze.lineage(
        snapshot.files("bronze_objects"), snapshot.table("lake_records")
    )


def resolve_target_days(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the target day, paths and available files for each consolidation run."""
    snapshot = Snapshot(spark, folder)
    return runs.consolidation_targets(
        snapshot.table("consolidation_runs"), snapshot.files("bronze_objects").listing()
    )


def ingest_run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize ingest runs, failures, retries, wait times and durations by day."""
    return runs.daily_ingest_health(Snapshot(spark, folder).table("ingest_runs"))


def ingest_queue_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of queued folder moves per hour."""
    return runs.hourly_queue_depth(Snapshot(spark, folder).table("ingest_runs"))
