"""Catch-up job: reload only the days that the nightly job missed or that have late-arriving files."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, when

from lakeward.functions.days import collect_distinct_days
from lakeward.functions.sql_text import in_values
from lakeward.jobs.bronze_load import LoadTimes
from lakeward.jobs.consolidation import consolidate
from lakeward.lakehouse import Lakehouse
from lakeward.scratch import local_table, materialize
from lakeward.session import run_concurrently
from lakeward.sources.bronze_csv import BronzeCsv, data_files
from lakeward.sources.csv_blocks import READABLE
from lakeward.sources.object_store import FileSet
from lakeward.sources.run_history import successful_loads


def consolidate_late_days(lake: Lakehouse, runs: DataFrame | None = None) -> DataFrame:
    """Reload the days that were never loaded or have files newer than their last load.

    The lake tracks its own load times; ``runs`` adds the run history of a scheduler that loaded it previously.
    Returns the action and the table row counts before and after, for each day with a readable file.
    """
    lake.table.create()
    plan_df = materialize(_plan_day_actions(lake, _get_last_load_times(lake, runs)))
    actions = plan_df.select("bronze_day", "action", "first_key").collect()
    to_load = [row.bronze_day for row in actions if row.action != "skip"]
    skipped = {row.bronze_day: row.first_key for row in actions if row.action == "skip"}
    report_df = materialize(
        lake.table.with_row_counts(
            plan_df.drop("first_key"), [*to_load, *skipped], "rows_before"
        )
    )

    summary, readable = run_concurrently(
        lake.spark,
        lambda: consolidate(lake, to_load, replace=True),
        lambda: _find_readable_days(lake, skipped),
    )
    readable += [day for day, stats in summary.items() if stats.is_readable]
    return lake.table.with_row_counts(
        report_df.where(in_values("bronze_day", readable)), readable, "rows_after"
    )


def _get_last_load_times(lake: Lakehouse, runs: DataFrame | None) -> DataFrame:
    loads_df = local_table(
        lake.spark,
        LoadTimes(lake).read().items(),
        "bronze_day date, started_at timestamp_ltz",
    )
    if runs is not None:
        loads_df = loads_df.union(
            successful_loads(runs, lake.settings).select("target_day", "started_at")
        )
    return loads_df.groupBy("bronze_day").agg(
        F.max("started_at").alias("last_loaded_at")
    )


def _plan_day_actions(lake: Lakehouse, last_loads_df: DataFrame) -> DataFrame:
    """Determine the ``action`` for each bronze day from the file listing, without reading any files."""
    never_loaded = col("last_loaded_at").isNull()
    # The load times have one row per day, so they are small enough to broadcast.
    df = data_files(lake.bronze_files().listing(), lake.settings).join(
        broadcast(last_loads_df), "bronze_day", "left"
    )
    daily_df = df.groupBy("bronze_day", "last_loaded_at").agg(
        count_if(never_loaded | (col("last_modified") > col("last_loaded_at"))).alias(
            "new_files"
        ),
        F.min("object_key").alias("first_key"),
    )
    action = (
        when(never_loaded, "first_load")
        .when(col("new_files") > 0, "reload")
        .otherwise("skip")
    )
    return daily_df.withColumn("action", action)


def _find_readable_days(lake: Lakehouse, first_keys: Mapping[date, str]) -> list[date]:
    """Return the days with a readable file. A day's other files are read only if its first file is unreadable."""

    def collect_readable_days(files: FileSet) -> list[date]:
        return collect_distinct_days(
            BronzeCsv(files, lake.settings).blocks.where(col("status") == READABLE),
            "bronze_day",
        )

    if not first_keys:
        return []
    readable = collect_readable_days(
        lake.bronze_files(first_keys).where(
            in_values("object_key", first_keys.values())
        )
    )
    if remaining_days := first_keys.keys() - readable:
        readable += collect_readable_days(lake.bronze_files(remaining_days))
    return readable
