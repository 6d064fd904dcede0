"""Queries that ingest uploads into bronze."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeward.functions.keys import run_key
from lakeward.jobs import ingest
from lakeward.plans.working_copy import SNAPSHOT_TIME, create_working_copy
from lakeward.sources.snapshot import Snapshot
from lakeward.streaming.watcher import UploadWatcher


def ingest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Move every complete upload folder to bronze and return one row per file with its destination checksum."""
    lake = create_working_copy(Snapshot(spark, folder), "upload_objects")
    return ingest.checksum_moved_files(lake, ingest.ingest(lake))


def ingest_uploads_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each folder discovered by the stream that has no previous run, and return one row per moved batch."""
    snapshot = Snapshot(spark, folder)
    lake = create_working_copy(snapshot, "upload_objects")
    uploads_df = snapshot.stream("upload_objects").select("object_key")
    UploadWatcher(lake, uploads_df, snapshot.table("ingest_runs")).drain()
    batches_df = ingest.summarize_move_history(lake)
    return batches_df.select(
        "source_prefix",
        run_key("source_prefix").alias("run_key"),
        *batches_df.columns[1:],
    )


def ingest_retry_failed(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Retry the failed moves in the run history and return the outcome of each retried run."""
    snapshot = Snapshot(spark, folder)
    return ingest.retry_failed(
        create_working_copy(snapshot, "upload_objects"),
        snapshot.table("ingest_runs"),
        now,
        within="",
    )
