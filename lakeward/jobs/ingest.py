"""Ingestion job: move each complete upload folder to the bronze partition for its marker file's date."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    explode,
    expr,
    left,
    lit,
    struct,
    when,
    year,
    zeroifnull,
)

from lakeward.functions import keys
from lakeward.functions.days import local_day
from lakeward.functions.records import parse_iso_time_sql
from lakeward.jobs.moves import Move, Mover, dest_stem
from lakeward.lakehouse import Lakehouse
from lakeward.operators.batches import batch_files, select_outermost_prefix
from lakeward.operators.joins import lookup_join
from lakeward.scratch import materialize

log = logging.getLogger(__name__)


def ingest(lake: Lakehouse) -> Move:
    """Move all batches in the landing zone. If any cannot be copied, raise ``MoveError`` after moving the others."""
    return move_batches(lake).checked()


def move_batches(lake: Lakehouse) -> Move:
    """Resume any interrupted move, then move all batches, including earlier failures. Returns the combined result."""
    landing_prefix = lake.settings.required("landing_prefix")
    mover = Mover(lake)
    resumed = mover.resume()
    move = mover.move(
        batch_files(lake.landing_files().listing(), lake.settings), landing_prefix
    )
    if resumed:
        move = replace(
            move,
            files=resumed.files.unionByName(move.files),
            days=sorted({*resumed.days, *move.days}),
        )
    log.info("moved batches into %d bronze days", len(move.days))
    return move


def summarize_batches(moved_df: DataFrame) -> DataFrame:
    """Return the count and total size of the moved files for each batch."""
    batches = moved_df.groupBy(
        "source_prefix", "marker_time", "bronze_day", "dest_prefix"
    )
    return batches.agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))


def summarize_move_history(lake: Lakehouse) -> DataFrame:
    """Apply :func:`summarize_batches` to the full move history, counting only files currently in bronze."""
    bronze_df = lake.bronze_files().listing().withColumnRenamed("object_key", "new_key")
    return summarize_batches(
        bronze_df.join(Mover(lake).history().drop("size"), "new_key")
    )


def checksum_moved_files(lake: Lakehouse, move: Move) -> DataFrame:
    """Return each moved file with the size and SHA-256 checksum of the object at its destination key."""
    checksums_df = (
        lake.bronze_files(move.days)
        .checksums()
        .withColumnRenamed("object_key", "new_key")
    )
    return checksums_df.join(
        move.files.drop("size", "last_modified"), "new_key"
    ).select(
        "old_key",
        "source_prefix",
        keys.relative_to("source_prefix", "old_key").alias("relative_key"),
        "bronze_day",
        dest_stem(lake.settings.bronze_prefix).alias("dest_stem"),
        "new_key",
        "size",
        "sha256",
    )


def trace_file_lineage(lake: Lakehouse) -> DataFrame:
    """Return every file in the store with its original upload key, to verify that none was lost or duplicated."""
    moves_df = (
        Mover(lake)
        .history()
        .select(col("new_key").alias("object_key"), "old_key", "bronze_day")
    )
    lineage_df = lake.store.files().checksums().join(moves_df, "object_key", "left")
    return lineage_df.select(
        coalesce("old_key", "object_key").alias("original_key"),
        col("old_key").isNotNull().alias("moved"),
        "bronze_day",
        col("object_key").alias("current_key"),
        "size",
        "sha256",
    )


def retry_failed(
    lake: Lakehouse,
    runs: DataFrame,
    now: datetime | None = None,
    within: str | None = None,
) -> DataFrame:
    """Retry the failed moves in the run history ``runs`` using their tags, and return each outcome.

    Runs with no source prefix or an invalid marker time are rejected without affecting the others. A missing
    marker time defaults to ``now``. Files are listed under the ``within`` prefix, by default the landing zone.
    If some folders cannot be copied, the others are moved before ``MoveError`` is raised.
    """
    within = lake.settings.required("landing_prefix") if within is None else within
    retries_df = materialize(
        _validate_tags(
            _get_failed_runs(runs), now or datetime.now(UTC), lake.settings.time_zone
        )
    )
    valid_df = retries_df.where(col("refusal").isNull()).select(
        "source_prefix", "marker_time", "bronze_day"
    )

    mover = Mover(lake)
    mover.resume()
    move = mover.move(
        _match_files_by_prefix(lake.store.files(within).listing(), valid_df), within
    ).checked()

    moved_df = summarize_batches(move.files).select("source_prefix", "files", "bytes")
    outcomes_df = lookup_join(retries_df, moved_df, "source_prefix", "left").select(
        "run_id",
        "source_prefix",
        coalesce(
            "refusal", when(col("files").isNull(), "empty").otherwise("moved")
        ).alias("outcome"),
        "bronze_day",
        zeroifnull("files").alias("files"),
        zeroifnull("bytes").alias("bytes"),
    )
    for outcome, count in (
        outcomes_df.where(col("outcome") != "moved")
        .groupBy("outcome")
        .count()
        .collect()
    ):
        log.warning("%d retried runs moved nothing: %s", count, outcome)
    return outcomes_df


def _get_failed_runs(runs_df: DataFrame) -> DataFrame:
    """Return the latest run for each source prefix if it failed, plus all failed runs with no prefix."""
    has_prefix = _has_prefix()
    run = struct("created_at", "run_id", "status", "marker_time")
    latest_df = (
        runs_df.where(has_prefix).groupBy("source_prefix").agg(F.max(run).alias("run"))
    )
    candidates_df = latest_df.unionByName(
        runs_df.where(~has_prefix).select("source_prefix", run.alias("run"))
    )
    return candidates_df.select("source_prefix", "run.*").where(
        col("status") == "FAILURE"
    )


def _validate_tags(runs_df: DataFrame, now: datetime, time_zone: str) -> DataFrame:
    """Return each run with its ``bronze_day`` if valid, otherwise with a ``refusal`` identifying the invalid tag."""
    timestamp = when(
        col("marker_time") != "", expr(parse_iso_time_sql("marker_time"))
    ).otherwise(lit(now))
    parsed_df = runs_df.select(
        "run_id", "source_prefix", timestamp.alias("marker_time")
    )
    day = local_day("marker_time", time_zone)
    # Bronze partition paths use a four-digit year.
    is_valid_day = year(day).between(1, 9999).eqNullSafe(True)
    reject_reason = when(~_has_prefix(), "no_prefix").when(~is_valid_day, "bad_time")
    return parsed_df.withColumns(
        {"refusal": reject_reason, "bronze_day": when(reject_reason.isNull(), day)}
    )


def _has_prefix() -> Column:
    return coalesce(col("source_prefix") != "", lit(False))


def _match_files_by_prefix(files_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Match each file to the run with the shortest ``source_prefix`` that its key starts with.

    Tags are free text and need not end in a slash, so the candidate join keys include both a file's
    ancestor folders and its key truncated to the length of each such tag.
    """
    lengths_df = runs_df.where(keys.is_file("source_prefix")).select(
        F.length("source_prefix").alias("length")
    )
    max_key_length = files_df.agg(F.max(F.length("object_key"))).first()[0] or 0
    prefix_lengths = [
        row.length
        for row in lengths_df.where(col("length") <= max_key_length)
        .distinct()
        .collect()
    ]
    truncated_keys = array(
        *[left("object_key", lit(length)) for length in prefix_lengths]
    ).cast("array<string>")
    prefixes = array_union(
        coalesce(keys.ancestor_folders("object_key"), truncated_keys), truncated_keys
    )
    return select_outermost_prefix(
        files_df.withColumn("source_prefix", explode(prefixes)).join(
            runs_df, "source_prefix"
        )
    )
