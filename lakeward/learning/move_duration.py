"""Predict the duration of a folder move from its file count and total size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from lakeward.filesystem import Location
from lakeward.functions.days import seconds_between
from lakeward.functions.keys import is_file
from lakeward.operators import regression
from lakeward.operators.joins import join_ancestor_folders
from lakeward.operators.running import with_running_aggregates
from lakeward.scratch import materialize
from lakeward.sources.commit_log import CommitLog
from lakeward.sources.notices import is_created

FEATURES = ("files", "bytes")


def measured_moves(runs_df: DataFrame, notices_df: DataFrame) -> DataFrame:
    """Return successful runs with ``actual_seconds`` and the ``files`` and ``bytes`` uploaded as of their start.

    Each folder's uploads and runs are unioned into one timeline with running file and byte totals,
    so the cost scales with the sum of runs and files rather than their product.
    """
    is_successful = (col("status") == "SUCCESS") & (
        col("ended_at") >= col("started_at")
    )
    moves_df = runs_df.where(is_successful & ~is_file("source_prefix")).select(
        "run_id",
        "created_at",
        "source_prefix",
        col("started_at").alias("at"),
        seconds_between("started_at", "ended_at").alias("actual_seconds"),
    )
    folders_df = moves_df.select("source_prefix").distinct()
    uploads = join_ancestor_folders(
        _compute_upload_deltas(notices_df), "object_key", folders_df, "source_prefix"
    ).groupBy("source_prefix", "at")
    uploads = uploads.agg(
        F.sum("new_files").alias("new_files"), F.sum("new_bytes").alias("new_bytes")
    )

    # Uploads have a null run_id, so they sort before a run with the same timestamp.
    totals_df = with_running_aggregates(
        moves_df.unionByName(uploads, allowMissingColumns=True),
        ["source_prefix"],
        ["at", "run_id"],
        {
            "files": ("sum", zeroifnull("new_files")),
            "bytes": ("sum", zeroifnull("new_bytes")),
        },
    )
    return materialize(
        totals_df.dropna(subset="run_id").select(
            "run_id", "created_at", *FEATURES, "actual_seconds"
        )
    )


def _compute_upload_deltas(notices_df: DataFrame) -> DataFrame:
    """Compute each upload's deltas: one file if its key is new, and the increase in the key's maximum size."""
    created_df = notices_df.where(is_created() & is_file())
    writes_df = created_df.groupBy("object_key", col("event_time").alias("at")).agg(
        F.max("size").alias("size")
    )
    running_stats_df = with_running_aggregates(
        writes_df,
        ["object_key"],
        ["at"],
        {"greatest": ("max", "size"), "writes": ("sum", lit(1))},
    )
    return running_stats_df.select(
        "object_key",
        "at",
        (col("writes") == 1).cast("int").alias("new_files"),
        (zeroifnull("greatest") - zeroifnull("greatest_before")).alias("new_bytes"),
    )


class MoveDurationModel:
    """Linear regression of duration on file count and size, persisted in ``folder``. Earlier fits are retained."""

    def __init__(self, folder: Location):
        self._fits = CommitLog(folder)

    def learn(self, moves_df: DataFrame) -> None:
        """Fit the model to the output of :func:`measured_moves` and persist it."""
        self._fits.append(
            self._fits.latest(),
            line=regression.fit_linear_model(moves_df, FEATURES, "actual_seconds"),
        )

    def predict(self, folders_df: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` from ``files`` and ``bytes``, or null if there was no training data."""
        model = self._fits.latest()["line"]
        seconds = (
            greatest(regression.predict(model, FEATURES), lit(0.0))
            if model
            else lit(None).cast("double")
        )
        return folders_df.withColumn("predicted_seconds", seconds)
