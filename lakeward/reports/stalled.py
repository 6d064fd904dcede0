"""Reports on completed uploads that the watcher will not ingest automatically."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from lakeward.functions import keys
from lakeward.reports.landing import pending_batches
from lakeward.settings import DEFAULTS, Settings
from lakeward.sources.notices import file_changes, is_created


def stalled_batches(
    listing: DataFrame, runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return landing zone batches that will not be triggered again because their run key was already used.

    ``cause`` is derived from the latest run: ``uploaded_again`` if it succeeded, ``in_progress`` if it is
    queued or running, otherwise ``not_moved``. A manual ingest processes all of these batches.
    """
    run_summary = runs.groupBy("run_key").agg(
        count("*").alias("runs"),
        F.max(struct("created_at", "run_id", "status")).alias("last"),
    )
    status = col("last.status")
    cause = (
        when(status == "SUCCESS", "uploaded_again")
        .when(status.isin("QUEUED", "STARTED"), "in_progress")
        .otherwise("not_moved")
    )
    stalled = pending_batches(listing, settings).join(run_summary, "run_key")
    classified = stalled.withColumns(
        {"last_run_id": col("last.run_id"), "cause": cause}
    )
    return classified.select(
        "source_prefix", "marker_time", "files", "bytes", "runs", "last_run_id", "cause"
    )


def notice_mismatches(
    listing: DataFrame, notifications: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return landing zone files whose state in the store differs from their latest change notification.

    ``drift`` is ``unannounced``, ``vanished`` or ``size_differs``. A notification-driven watcher
    never detects a folder whose marker file has no notification.
    """
    in_zone = col("object_key").startswith(settings.required("landing_prefix"))
    event = struct("event_time", "event_id", is_created().alias("created"), "size")
    latest_events = (
        file_changes(notifications)
        .where(in_zone)
        .groupBy("object_key")
        .agg(F.max(event).alias("notice"))
    )

    is_stored = col("size").isNotNull()
    has_create_event = col("notice.created").eqNullSafe(True)
    drift = (
        when(has_create_event & ~is_stored, "vanished")
        .when(is_stored & ~has_create_event, "unannounced")
        .when(col("size") != col("notice.size"), "size_differs")
    )
    files = listing.where(in_zone).join(latest_events, "object_key", "full")
    return files.where(drift.isNotNull()).select(
        "object_key",
        drift.alias("drift"),
        keys.is_marker().alias("is_marker"),
        col("size").alias("stored_size"),
        col("notice.event_time").alias("last_notice_at"),
    )
