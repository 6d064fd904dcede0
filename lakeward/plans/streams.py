"""Streaming tables, each run to completion over a snapshot's events or records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeward.scratch import new_folder
from lakeward.sources.snapshot import Snapshot
from lakeward.streaming.camera_status import CameraStatus
from lakeward.streaming.notices import (
    HourlyRates,
    MarkedFolders,
    ObjectInventory,
    UploadBursts,
)
from lakeward.streaming.readiness import BatchReadiness


def stream_discover_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the folders that received a marker file, emitting each once."""
    return MarkedFolders(new_folder(spark, "folders")).drain(
        Snapshot(spark, folder).stream("upload_events")
    )


def stream_upload_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly counts of files and bytes entering and leaving the landing zone."""
    return HourlyRates(new_folder(spark, "rates")).drain(
        Snapshot(spark, folder).stream("upload_events")
    )


def stream_object_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files that exist after all upload events are applied."""
    return ObjectInventory(new_folder(spark, "inventory")).drain(
        Snapshot(spark, folder).stream("upload_events")
    )


def stream_batch_ready(spark: SparkSession, folder: str) -> DataFrame:
    """Return each marker event and whether its folder's CSV arrived on time."""
    return BatchReadiness(new_folder(spark, "readiness")).drain(
        Snapshot(spark, folder).stream("upload_events")
    )


def stream_upload_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return upload bursts per top-level folder."""
    return UploadBursts(new_folder(spark, "bursts")).drain(
        Snapshot(spark, folder).stream("upload_events")
    )


def stream_device_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each camera's data freshness and error count."""
    return CameraStatus(new_folder(spark, "status")).drain(
        Snapshot(spark, folder).stream("lake_records")
    )
