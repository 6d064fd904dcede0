"""Bronze zone audits and bronze-to-lake record lineage."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    min_by,
    struct,
    try_validate_utf8,
    when,
    xxhash64,
)

from lakeward.functions import keys
from lakeward.functions.days import lake_day
from lakeward.functions.json_fields import is_json_object
from lakeward.functions.records import (
    CALIBRATION_FIELDS,
    RECORD_COLUMNS,
    fingerprint,
    with_parsed_fields,
)
from lakeward.operators.components import connected_components
from lakeward.operators.joins import lookup_join
from lakeward.scratch import materialize
from lakeward.settings import DEFAULTS, Settings
from lakeward.sources.bronze_csv import BronzeCsv, data_files
from lakeward.sources.object_store import FileSet

_MARKER_FIELDS = ("device", *CALIBRATION_FIELDS)


def batch_audit(files: FileSet, settings: Settings = DEFAULTS) -> DataFrame:
    """Report each bronze folder's size, marker state and number of records that do not match the marker."""
    batch_prefix = keys.bronze_batch_folder(settings.bronze_prefix).alias(
        "batch_prefix"
    )
    has_bronze_day = keys.parse_bronze_day(settings.bronze_prefix).isNotNull()
    files = files.where(
        has_bronze_day & ~batch_prefix.endswith(f"/{keys.CONSOLIDATED_FOLDER}")
    )

    sizes = files.listing().groupBy(batch_prefix)
    sizes = sizes.agg(
        count("*").alias("files"),
        F.sum("size").alias("bytes"),
        count_if(keys.is_data_file_name()).alias("data_files"),
    )
    markers = materialize(
        _markers(files.where(keys.is_marker() & (keys.parent_folder() == batch_prefix)))
    )

    # Most records in a folder share the same intrinsics JSON, so aggregate first to parse it once per file.
    intrinsics_counts = (
        BronzeCsv(files, settings)
        .records(["intrinsics"])
        .groupBy("object_key", "intrinsics")
        .count()
    )
    parsed = with_parsed_fields(
        intrinsics_counts.select(batch_prefix, "intrinsics", "count"), *_MARKER_FIELDS
    )
    is_mismatch = reduce(
        operator.or_, [col(name) != col(f"declared.{name}") for name in _MARKER_FIELDS]
    )
    record_counts = (
        parsed.join(markers, "batch_prefix", "left")
        .groupBy("batch_prefix")
        .agg(
            F.sum("count").alias("records"),
            F.sum(when(is_mismatch, col("count"))).alias("mismatched_records"),
        )
    )
    return (
        sizes.join(record_counts, "batch_prefix", "left")
        .join(markers, "batch_prefix", "left")
        .select(
            *sizes.columns,
            "records",
            "marker_state",
            "declared.device",
            "mismatched_records",
        )
        .fillna({"records": 0, "marker_state": "missing", "mismatched_records": 0})
    )


def _markers(files: FileSet) -> DataFrame:
    by_folder = files.contents().groupBy(keys.parent_folder().alias("batch_prefix"))
    payloads = by_folder.agg(
        try_validate_utf8(min_by("body", "object_key").cast("string")).alias(
            "intrinsics"
        )
    )
    state = when(is_json_object("intrinsics"), "ok").otherwise("invalid")
    return with_parsed_fields(payloads, *_MARKER_FIELDS).select(
        "batch_prefix",
        state.alias("marker_state"),
        struct(*_MARKER_FIELDS).alias("declared"),
    )


def duplicate_files(files: FileSet, settings: Settings = DEFAULTS) -> DataFrame:
    """Find non-empty data files with the same checksum as an earlier bronze file."""
    candidates = files.where(keys.is_data_file_name() & (col("size") > 0))
    checksums = materialize(data_files(candidates.checksums(), settings))
    groups = checksums.groupBy("sha256").agg(
        F.min(struct("last_modified", "object_key", "bronze_day")).alias("original"),
        count("*").alias("copies"),
    )
    duplicates = lookup_join(checksums, groups.where(col("copies") > 1), "sha256")
    return duplicates.where(col("object_key") != col("original.object_key")).select(
        "object_key",
        col("original.object_key").alias("original_key"),
        "copies",
        "size",
        (col("bronze_day") == col("original.bronze_day")).alias("same_day"),
    )


def overlapping_files(files: FileSet, settings: Settings = DEFAULTS) -> DataFrame:
    """Assign each data file to a connected component of files linked by shared complete records.

    Each file is linked only to the first file (by key) containing the same record, so the number
    of edges is linear rather than quadratic in the number of duplicates.
    """
    complete_records = (
        BronzeCsv(files, settings).records().dropna(subset=list(RECORD_COLUMNS))
    )
    record_files = materialize(
        complete_records.select(fingerprint().alias("record"), "object_key")
    )
    key_ranges = record_files.groupBy("record").agg(
        F.min("object_key").alias("first"), F.max("object_key").alias("last")
    )
    edges = lookup_join(
        record_files, key_ranges.where(col("first") != col("last")), "record"
    ).select("object_key", "first")
    components = connected_components(edges).toDF("object_key", "group_key")

    members = data_files(files.listing(), settings).join(
        components, "object_key", "left"
    )
    members = members.select(
        "object_key",
        coalesce("group_key", "object_key").alias("group_key"),
        "bronze_day",
    )
    groups = members.groupBy("group_key").agg(
        count("*").alias("group_files"),
        F.min("bronze_day").alias("first_day"),
        F.max("bronze_day").alias("last_day"),
    )
    return lookup_join(members, groups, "group_key").select(
        "object_key", *groups.columns
    )


def lineage(
    files: FileSet, lake_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each distinct lake row with its same-day bronze file count and its first source file and row."""
    # Group and join both sides on the same keys so that each is shuffled by those keys only once. Struct
    # comparison is null-safe, and the leading hash resolves nearly all sort comparisons.
    join_keys = ["hash", "lake_day", "record"]
    key_exprs = {"hash": xxhash64(*RECORD_COLUMNS), "record": struct(*RECORD_COLUMNS)}
    records = (
        BronzeCsv(files, settings)
        .records()
        .withColumns(key_exprs | {"lake_day": col("bronze_day")})
    )
    first_per_file = records.groupBy(*join_keys, "object_key").agg(
        F.min("row_no").alias("row_no")
    )
    sources = first_per_file.groupBy(join_keys).agg(
        count("*").alias("source_files"),
        F.min("object_key").alias("source_key"),
        min_by("row_no", "object_key").alias("source_row"),
    )
    lake_counts = (
        lake_df.withColumns(key_exprs | {"lake_day": lake_day()})
        .groupBy(join_keys)
        .agg(count("*").alias("lake_copies"))
    )
    joined = lake_counts.join(sources, join_keys, "left").fillna(0, "source_files")
    return joined.select(
        "record.*",
        "lake_day",
        "lake_copies",
        "source_files",
        "source_key",
        "source_row",
    )
