"""Detect completed upload batches in a listing of the landing zone.

A camera marks a folder as complete by writing ``intrinsics.json`` (case-insensitive) directly in
it. A batch is a marker folder that is not nested in another, and it includes all files below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, min_by, struct

from lakeward.functions import keys
from lakeward.functions.days import local_day
from lakeward.operators.joins import join_ancestor_folders
from lakeward.settings import DEFAULTS, Settings

BATCH_COLUMNS = ("source_prefix", "marker_key", "marker_time", "bronze_day")


def is_folder_marker(settings: Settings = DEFAULTS) -> Column:
    """Match marker files in subfolders of the landing zone. Markers at its root are ignored."""
    return keys.in_subfolder(settings.required("landing_prefix")) & keys.is_marker()


def marker_folders(listing: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return ``BATCH_COLUMNS`` for every marker folder, including nested ones, using its smallest marker key."""
    markers = listing.where(is_folder_marker(settings))
    folders = markers.groupBy(keys.parent_folder().alias("source_prefix")).agg(
        F.min("object_key").alias("marker_key"),
        min_by("last_modified", "object_key").alias("marker_time"),
    )
    return folders.withColumn(
        "bronze_day", local_day("marker_time", settings.time_zone)
    )


def batch_files(listing: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the listing rows of files that belong to a batch, with that batch's ``BATCH_COLUMNS``."""
    landing_prefix = settings.required("landing_prefix")
    files = listing.where(col("object_key").startswith(landing_prefix))
    return select_outermost_prefix(
        join_ancestor_folders(
            files,
            "object_key",
            marker_folders(files, settings),
            "source_prefix",
            landing_prefix,
        )
    )


def select_outermost_prefix(matches: DataFrame) -> DataFrame:
    """Return the row with the shortest ``source_prefix`` for each ``object_key``."""
    shortest_match = min_by(
        struct(matches.drop("object_key").columns), length("source_prefix")
    )
    return (
        matches.groupBy("object_key")
        .agg(shortest_match.alias("claim"))
        .select("object_key", "claim.*")
    )
