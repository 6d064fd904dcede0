"""Scheduler run history for the ingest and consolidation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add

from lakeward.functions.days import local_day
from lakeward.settings import DEFAULTS, Settings

_RUN_TIMES = "status string, created_at timestamp_ltz, started_at timestamp_ltz, ended_at timestamp_ltz"

INGEST_RUN_SCHEMA = f"run_id bigint, run_key string, source_prefix string, marker_time string, {_RUN_TIMES}"
CONSOLIDATION_RUN_SCHEMA = (
    f"run_id bigint, launched_by string, day_offset int, {_RUN_TIMES}"
)


def with_target_day(
    consolidation_runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter to started runs and add ``target_day``, the local start date plus ``day_offset``."""
    target_day = date_add(
        local_day("started_at", settings.time_zone), col("day_offset")
    )
    return consolidation_runs.where(col("started_at").isNotNull()).withColumn(
        "target_day", target_day
    )


def successful_loads(
    consolidation_runs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the runs that successfully loaded their ``target_day``."""
    return with_target_day(consolidation_runs, settings).where(
        col("status") == "SUCCESS"
    )
