"""Consolidate each bronze day's CSV files into a single CSV, a silver partition and lake table rows."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame

from lakeward.functions.days import day_range, collect_distinct_days, target_day
from lakeward.functions.keys import DATA_NAME, bronze_folder
from lakeward.jobs.bronze_load import BronzeLoad, DaySummary, LoadTimes
from lakeward.jobs.ingest import move_batches
from lakeward.lakehouse import Lakehouse
from lakeward.scratch import local_table
from lakeward.session import run_concurrently
from lakeward.sources.bronze_csv import data_files

Summary = dict[date, DaySummary]


class NoDataError(RuntimeError):
    """Raised when a job expects input data but finds none."""


def consolidate(
    lake: Lakehouse,
    days: Collection[date] | None,
    replace: bool,
    choose: Callable[[BronzeLoad], list[date]] = BronzeLoad.readable_days,
) -> Summary:
    """Consolidate the given bronze days (all if ``None``) in one pass and return per-day statistics.

    A day's CSV and silver files are always overwritten. Its table rows are replaced if ``replace``
    is set. Otherwise they are appended, so rerunning the job creates duplicates.
    In either mode, an expired day keeps its existing records and those from new files are appended.
    ``choose`` selects the days to write after all files are parsed.
    """
    lake.table.create()
    if days is not None and not days:
        return {}
    listed_at = datetime.now(UTC)
    load = BronzeLoad(lake, lake.bronze_files(days), lake.table.record_columns())
    selected_days = choose(load)
    idempotent_tasks = [
        load.report,
        partial(load.write_csv, selected_days),
        partial(load.write_silver, selected_days),
    ]
    if replace:
        run_concurrently(
            lake.spark, *idempotent_tasks, partial(load.replace_in_table, selected_days)
        )
    else:
        # Append last, so a run that fails earlier can be retried without creating duplicates.
        run_concurrently(lake.spark, *idempotent_tasks)
        load.append_to_table(selected_days)
    load.add_late_records(selected_days, table=load.lake_rows)
    LoadTimes(lake).record(selected_days, listed_at)
    return load.days


def consolidate_day(
    lake: Lakehouse,
    run_time: datetime | None = None,
    day_offset: int = 0,
    replace: bool = False,
) -> date:
    """Run the nightly consolidation for the local date of ``run_time`` plus ``day_offset``, and return that day."""
    day = target_day(run_time, day_offset, lake.settings.time_zone)

    def require_files(load: BronzeLoad) -> list[date]:
        if not load.days:
            raise NoDataError(
                f"no {DATA_NAME} under {bronze_folder(lake.settings.bronze_prefix, day)}"
            )
        return load.readable_days()

    consolidate(lake, [day], replace, require_files)
    return day


def backfill(
    lake: Lakehouse, first: date | None = None, last: date | None = None
) -> Summary:
    """Reload and overwrite every bronze day from ``first`` through ``last``. Safe to rerun if interrupted."""
    return consolidate(lake, _resolve_day_range(lake, first, last), replace=True)


def consolidate_strict(
    lake: Lakehouse, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Like :func:`backfill`, but skip any day with a bad file. Returns the outcome for every date in the range."""
    summary = consolidate(
        lake,
        _resolve_day_range(lake, first, last),
        replace=True,
        choose=lambda load: [
            day for day, stats in load.days.items() if not stats.bad_files
        ],
    )
    bounds = [day for day in (first, last, *summary) if day]
    dates = day_range(min(bounds), max(bounds)) if bounds else []
    outcomes_df = local_table(
        lake.spark,
        [(day, *_get_strict_load_status(summary.get(day))) for day in dates],
        "bronze_day date, outcome string, files bigint, bad_files bigint, first_bad_key string",
    )
    return lake.table.with_row_counts(outcomes_df, dates, "rows_loaded")


def upload_to_lake(lake: Lakehouse, replace: bool = False) -> Summary:
    """Run the full pipeline: move all complete uploads to bronze, then consolidate the affected days.

    If a folder cannot be copied, the run fails only after all other folders are loaded.
    """
    move = move_batches(lake)
    summary = consolidate(lake, move.days, replace)
    move.checked()
    return summary


def add_column(lake: Lakehouse, column_name: str) -> None:
    """Add the CSV column ``column_name`` to the table schema and backfill it for the days still in bronze.

    Older and expired days are not rewritten and read as null. Later consolidations populate the column automatically.
    """
    lake.table.add_text_column(column_name)
    load = BronzeLoad(lake, lake.bronze_files(), lake.table.record_columns())
    run_concurrently(
        lake.spark, load.report, lambda: load.replace_in_table(load.readable_days())
    )


def _resolve_day_range(
    lake: Lakehouse, first: date | None, last: date | None
) -> list[date] | None:
    """Return the days to list, or ``None`` for all. An open-ended range is limited to the days present in bronze."""
    if first and last:
        return day_range(first, last)
    if not first and not last:
        return None
    bronze_days = collect_distinct_days(
        data_files(lake.bronze_files().listing(), lake.settings), "bronze_day"
    )
    return [
        day for day in bronze_days if (first or date.min) <= day <= (last or date.max)
    ]


def _get_strict_load_status(
    stats: DaySummary | None,
) -> tuple[str, int, int, str | None]:
    if stats is None:
        return "no_files", 0, 0, None
    return (
        "failed" if stats.bad_files else "loaded",
        stats.files,
        stats.bad_files,
        stats.first_bad_key,
    )
