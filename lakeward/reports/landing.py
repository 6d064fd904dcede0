"""Reports on landing zone contents and how they would be ingested."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    min_by,
    regexp_extract,
    row_number,
    when,
)

from lakeward.functions import keys
from lakeward.operators.batches import (
    BATCH_COLUMNS,
    batch_files,
    is_folder_marker,
    marker_folders,
)
from lakeward.operators.joins import join_ancestor_folders, lookup_join
from lakeward.scratch import materialize
from lakeward.settings import DEFAULTS, Settings
from lakeward.sources.notices import is_created
from lakeward.sources.object_store import FileSet


def pending_batches(listing: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """List each pending batch with its size and target bronze day, as a dry run of the ingest."""
    batches = batch_files(listing, settings).groupBy(*BATCH_COLUMNS)
    return batches.agg(count("*").alias("files"), F.sum("size").alias("bytes")).select(
        "source_prefix",
        keys.run_key("source_prefix").alias("run_key"),
        "marker_key",
        "marker_time",
        "bronze_day",
        keys.bronze_folder_col(settings.bronze_prefix, "bronze_day").alias(
            "day_prefix"
        ),
        "files",
        "bytes",
    )


def run_requests(
    listing: DataFrame, runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the run requests for one stateless sensor tick (the first markers by key) and flag those that launch a move.

    A request is skipped if its run key appears in ``runs`` or earlier in the tick, but it still counts
    toward the per-tick limit. Many skipped requests mean that stuck folders are starving new ones.
    """
    markers = (
        listing.where(is_folder_marker(settings))
        .orderBy("object_key")
        .limit(settings.folders_per_tick)
    )
    requests = markers.select(
        row_number().over(Window.orderBy("object_key")).alias("request_no"),
        col("object_key").alias("marker_key"),
        keys.parent_folder().alias("source_prefix"),
        keys.run_key(keys.parent_folder()).alias("run_key"),
        col("last_modified").alias("marker_time"),
    )
    # Both broadcast DataFrames have at most one row per request.
    run_counts = (
        runs.join(broadcast(requests), "run_key", "left_semi")
        .groupBy("run_key")
        .count()
    )
    is_first_request = col("request_no") == F.min("request_no").over(
        Window.partitionBy("run_key")
    )
    is_launched = col("count").isNull() & is_first_request
    return requests.join(broadcast(run_counts), "run_key", "left").select(
        *requests.columns, is_launched.alias("launched")
    )


def nested_folders(listing: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find nested marker folders, which are moved with the outermost marker folder and inherit its bronze day."""
    landing_prefix = settings.landing_prefix
    folders = marker_folders(listing, settings).select("source_prefix", "bronze_day")
    ancestor_pairs = join_ancestor_folders(
        folders.toDF("folder", "own_day"),
        "folder",
        folders,
        "source_prefix",
        landing_prefix,
    )
    nested = (
        ancestor_pairs.where(col("source_prefix") != col("folder"))
        .groupBy("folder", "own_day")
        .agg(
            F.max("source_prefix").alias("parent_folder"),
            F.min("source_prefix").alias("batch_prefix"),
            count("*").cast("int").alias("depth"),
            min_by("bronze_day", "source_prefix").alias("batch_day"),
        )
    )
    file_ancestors = listing.select(
        explode(keys.ancestor_folders("object_key", landing_prefix)).alias("folder")
    )
    file_counts = file_ancestors.groupBy("folder").agg(count("*").alias("files"))
    return nested.join(file_counts, "folder").select(
        "folder",
        "parent_folder",
        "batch_prefix",
        "depth",
        "own_day",
        "batch_day",
        "files",
    )


def orphan_folders(
    listing: DataFrame,
    runs: DataFrame,
    now: datetime,
    settings: Settings = DEFAULTS,
    stale_after: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Find folders whose files are not covered by any marker and so will never be ingested.

    ``ingested_before`` flags the usual cause: files that arrived after their folder had been moved.
    """
    files = listing.where(
        col("object_key").startswith(settings.required("landing_prefix"))
    )
    folders = files.groupBy(keys.parent_folder().alias("folder")).agg(
        count("*").alias("files"),
        F.sum("size").alias("bytes"),
        F.max("last_modified").alias("newest"),
        F.max(keys.is_data_file_name()).alias("has_data"),
    )
    marker_prefixes = files.where(is_folder_marker(settings)).select(
        keys.parent_folder(), lit("marker")
    )
    ingested_prefixes = runs.where(col("status") == "SUCCESS").select(
        "source_prefix", lit("run")
    )
    known_prefixes = (
        marker_prefixes.union(ingested_prefixes).toDF("outer", "by").distinct()
    )
    with_ancestors = join_ancestor_folders(
        folders, "folder", known_prefixes, "outer", how="left"
    )
    flagged = with_ancestors.groupBy(folders.columns).agg(
        F.max(col("by").eqNullSafe("marker")).alias("covered"),
        F.max(col("by").eqNullSafe("run")).alias("ingested_before"),
    )
    is_stale = col("newest") < lit(now - stale_after)
    return flagged.where(~col("covered")).select(
        *folders.columns, is_stale.alias("stale"), "ingested_before"
    )


def partially_moved_batches(
    landing: FileSet, bronze: FileSet, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find batches with identical files already in a bronze folder of the same day and name."""
    sources = materialize(
        batch_files(materialize(landing.checksums()), settings).select(
            "source_prefix",
            "bronze_day",
            keys.folder_name("source_prefix").alias("name"),
            keys.relative_to("source_prefix").alias("relative_key"),
            "size",
            "sha256",
        )
    )
    dest_pattern = rf"\A{re.escape(settings.bronze_prefix)}[0-9/]{{11}}([^/]*)_[0-9a-f]{{{keys.UID_DIGITS}}}/"
    dest_prefix = regexp_extract("object_key", dest_pattern, 0)
    dest_files = (
        bronze.where(col("object_key").rlike(dest_pattern))
        .checksums()
        .select(
            dest_prefix.alias("dest_prefix"),
            keys.parse_bronze_day(settings.bronze_prefix).alias("bronze_day"),
            regexp_extract("object_key", dest_pattern, 1).alias("name"),
            keys.relative_to(dest_prefix).alias("relative_key"),
            "sha256",
        )
    )
    matches = sources.join(dest_files, ["bronze_day", "name", "relative_key", "sha256"])
    copied_totals = matches.groupBy("source_prefix", "dest_prefix").agg(
        count("*").alias("copied_files"), F.sum("size").alias("copied_bytes")
    )
    source_totals = sources.groupBy("source_prefix").agg(
        count("*").alias("files"), F.sum("size").alias("bytes")
    )
    return lookup_join(copied_totals, source_totals, "source_prefix").select(
        "source_prefix",
        "dest_prefix",
        "files",
        "copied_files",
        (col("bytes") - col("copied_bytes")).alias("missing_bytes"),
        when(col("copied_files") == col("files"), "complete")
        .otherwise("partial")
        .alias("state"),
    )


def early_markers(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find folders whose marker arrived before some of their files, which risks moving an incomplete batch."""
    landing_prefix = settings.required("landing_prefix")
    create_events = events.where(
        is_created() & keys.in_subfolder(landing_prefix) & keys.is_file()
    )
    markers = create_events.where(keys.is_marker()).groupBy(
        keys.parent_folder().alias("folder")
    )
    marker_arrivals = markers.agg(F.min("event_time").alias("marker_at"))
    file_arrivals = (
        create_events.where(~keys.is_marker())
        .groupBy("object_key")
        .agg(F.min("event_time").alias("arrival"))
    )
    files_with_markers = join_ancestor_folders(
        file_arrivals, "object_key", marker_arrivals, "folder", landing_prefix
    )
    return (
        files_with_markers.where(col("arrival") > col("marker_at"))
        .groupBy("folder", "marker_at")
        .agg(
            count("*").alias("late_files"),
            F.max("arrival").alias("last_file_at"),
            F.max(keys.is_data_file_name()).alias("data_late"),
        )
    )
