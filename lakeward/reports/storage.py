"""Storage reports based only on file metadata: keys, sizes and modification times."""

from __future__ import annotations

from datetime import time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    make_timestamp_ltz,
    substr,
    unix_seconds,
    when,
)

from lakeward.functions import keys
from lakeward.functions.days import format_iso_utc, local_day, to_partition_columns
from lakeward.settings import DEFAULTS, Settings
from lakeward.sources.bronze_csv import data_files

# Scheduled local time of the nightly consolidation.
NIGHTLY_RUN = time(23, 59)


def describe_files(**zones: DataFrame) -> DataFrame:
    """Return every file in the zone listings with its key components and ISO 8601 modification time."""
    return _union_zones(zones).select(
        "object_key",
        "zone",
        keys.parent_folder().alias("folder"),
        keys.folder_name(keys.parent_folder()).alias("folder_name"),
        keys.file_name().alias("file_name"),
        "size",
        "last_modified",
        format_iso_utc("last_modified").alias("modified_iso"),
    )


def folder_sizes(**zones: DataFrame) -> DataFrame:
    """Return storage usage for every folder in the zone listings, at every depth.

    Files are pre-aggregated by folder, so only folder rows are exploded to their ancestors.
    """
    by_folder = _union_zones(zones).groupBy(
        "zone", keys.parent_folder().alias("folder")
    )
    folder_stats = by_folder.agg(
        count("*").alias("files"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest_bytes"),
        F.min("last_modified").alias("oldest"),
        F.max("last_modified").alias("newest"),
    )
    with_ancestors = folder_stats.withColumn(
        "prefix", explode(keys.ancestor_folders("folder"))
    )
    return with_ancestors.groupBy("zone", "prefix").agg(
        keys.path_depth("prefix").alias("depth"),
        F.sum("files").alias("files"),
        F.sum("bytes").alias("bytes"),
        F.sum(when(col("folder") == col("prefix"), col("files")).otherwise(0)).alias(
            "direct_files"
        ),
        F.max("largest_bytes").alias("largest_bytes"),
        F.min("oldest").alias("oldest"),
        F.max("newest").alias("newest"),
    )


def day_manifest(listing: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarize the files that a consolidation would include and skip for each bronze day."""
    bronze_files = listing.withColumn(
        "bronze_day", keys.parse_bronze_day(settings.bronze_prefix)
    ).dropna(subset="bronze_day")
    is_data_file = keys.is_data_file_name()
    size = col("size")
    key = col("object_key")
    relative_key = substr(key, lit(len(f"{settings.bronze_prefix}YYYY/MM/DD/") + 1))
    return bronze_files.groupBy("bronze_day").agg(
        count_if(is_data_file).alias("data_files"),
        F.sum(when(is_data_file, size).otherwise(0)).alias("data_bytes"),
        count_if(~is_data_file).alias("other_files"),
        F.sum(when(~is_data_file, size).otherwise(0)).alias("other_bytes"),
        F.min(when(is_data_file, key)).alias("first_key"),
        F.max(when(is_data_file, key)).alias("last_key"),
        F.max(relative_key == keys.CONSOLIDATED_FOLDER + keys.CONSOLIDATED_CSV).alias(
            "has_consolidated"
        ),
    )


def late_files(
    listing: DataFrame, settings: Settings = DEFAULTS, cutoff_time: time = NIGHTLY_RUN
) -> DataFrame:
    """Return data files that arrived after their day's consolidation cutoff, with the delay."""
    time_parts = [
        lit(part)
        for part in (
            cutoff_time.hour,
            cutoff_time.minute,
            cutoff_time.second,
            settings.time_zone,
        )
    ]
    cutoff = make_timestamp_ltz(*to_partition_columns("bronze_day"), *time_parts)
    files = data_files(listing, settings).select(
        "object_key",
        "bronze_day",
        cutoff.alias("cutoff"),
        col("last_modified").alias("landed_at"),
    )
    return files.where(col("landed_at") > col("cutoff")).withColumns(
        {
            "seconds_late": unix_seconds("landed_at") - unix_seconds("cutoff"),
            "days_late": datediff(
                local_day("landed_at", settings.time_zone), "bronze_day"
            ),
        }
    )


def _union_zones(zones: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [listing.withColumn("zone", lit(name)) for name, listing in zones.items()],
    )
