"""CLI subcommands. Each handler's docstring is used as its help text."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Mapping
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from lakeward.cli.reports import REPORTS, ReportInputs
from lakeward.filesystem import Location
from lakeward.jobs import (
    catch_up,
    consolidation,
    ingest,
    quarantine,
    repairs,
    retention,
    silver_loads,
    typed_load,
)
from lakeward.jobs.bronze_load import bad_files
from lakeward.jobs.moves import Mover
from lakeward.lakehouse import Lakehouse
from lakeward.models.data_tests import run_data_tests
from lakeward.models.project import STANDARD_PROJECT, Project, run_sql
from lakeward.reports.holdings import daily_inventory
from lakeward.reports.landing import pending_batches
from lakeward.sources.notices import NOTICE_SCHEMA
from lakeward.sources.object_store import LISTING_SCHEMA
from lakeward.streaming.camera_status import follow_cameras
from lakeward.streaming.loader import start_loader
from lakeward.streaming.notices import (
    HourlyRates,
    MarkedFolders,
    ObjectInventory,
    UploadBursts,
)
from lakeward.streaming.readiness import BatchReadiness
from lakeward.streaming.watcher import UploadWatcher

# A handler returns a report to output, a success flag, or None.
CommandHandler = Callable[[Lakehouse, Namespace], DataFrame | bool | None]
# Maps each option name to its ``ArgumentParser.add_argument`` keyword arguments.
Options = Mapping[str, Mapping[str, object]]

COMMANDS: dict[str, tuple[CommandHandler, Options]] = {}


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


KEY_VALUE_ARG = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_FLAG_ARG = {"action": "store_true"}
_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_RUN_HISTORY_ARG = {"help": "a Parquet export of the scheduler's run history"}
_INBOX_ARG = {"help": "a folder in which they arrive as Parquet files"}
_DRAIN_OPTION = {"--drain": _FLAG_ARG | {"help": "stop when nothing is waiting"}}
_DAYS_OPTION = {
    "--day": _DATE_ARG
    | {"action": "append", "help": "repeatable; by default all bronze days"}
}
_REPLACE_OPTION = {
    "--replace": _FLAG_ARG
    | {"help": "replace the table's rows of a day instead of appending"}
}
_PROJECT_OPTION = {
    "--project": {
        "type": Path,
        "default": STANDARD_PROJECT,
        "help": "a folder of SQL models",
    }
}

_SILVER_LOADS = {
    "append": silver_loads.append_silver,
    "replace": silver_loads.replace_from_silver,
    "missing": silver_loads.insert_missing,
}
_LIVE_TABLES = {
    "folders": MarkedFolders,
    "rates": HourlyRates,
    "inventory": ObjectInventory,
    "bursts": UploadBursts,
    "readiness": BatchReadiness,
}


def _command(
    name: str, options: Options | None = None
) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[name] = handler, options or {}
        return handler

    return register


@_command(
    "ingest", {"--dry-run": _FLAG_ARG | {"help": "only list what would be moved"}}
)
def _ingest(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Move all complete upload folders to bronze."""
    if options.dry_run:
        return pending_batches(lake.landing_files().listing(), lake.settings)
    return ingest.summarize_batches(ingest.ingest(lake).files)


@_command("watch", {"--runs": _RUN_HISTORY_ARG, **_DRAIN_OPTION})
def _watch(lake: Lakehouse, options: Namespace) -> None:
    """Poll the landing zone and move each new folder once."""
    watcher = UploadWatcher(
        lake, earlier_runs=ReportInputs(lake, options.runs).ingest_runs()
    )
    return watcher.drain() if options.drain else watcher.watch()


@_command("retry", {"runs": _RUN_HISTORY_ARG})
def _retry(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Retry the failed moves in a run history."""
    return ingest.retry_failed(lake, ReportInputs(lake, options.runs).ingest_runs())


@_command("failed-folders")
def _list_failed_folders(lake: Lakehouse, _: Namespace) -> DataFrame:
    """List the upload folders whose latest move failed, with the error."""
    return Mover(lake).failures()


@_command(
    "consolidate",
    {
        "--run-time": {"type": datetime.fromisoformat, "help": "by default now"},
        "--day-offset": {
            "type": int,
            "default": 0,
            "help": "0 for the run's own local date, -1 for the day before",
        },
        **_REPLACE_OPTION,
    },
)
def _consolidate(lake: Lakehouse, options: Namespace) -> None:
    """Consolidate one day of data (the nightly job)."""
    consolidation.consolidate_day(
        lake, options.run_time, options.day_offset, options.replace
    )


@_command(
    "backfill",
    {
        "--first": _DATE_ARG,
        "--last": _DATE_ARG,
        "--strict": _FLAG_ARG | {"help": "skip days with a bad file"},
    },
)
def _backfill(lake: Lakehouse, options: Namespace) -> DataFrame | None:
    """Reload and overwrite a date range (default: all days in bronze)."""
    if options.strict:
        return consolidation.consolidate_strict(lake, options.first, options.last)
    consolidation.backfill(lake, options.first, options.last)
    return None


@_command("catch-up", {"--runs": _RUN_HISTORY_ARG})
def _catch_up(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Reload days that were missed or have late-arriving files."""
    return catch_up.consolidate_late_days(
        lake, ReportInputs(lake, options.runs).consolidation_runs()
    )


@_command("run", _REPLACE_OPTION)
def _run(lake: Lakehouse, options: Namespace) -> None:
    """Ingest, then consolidate the days that received uploads."""
    consolidation.upload_to_lake(lake, options.replace)


@_command("load-valid", _DAYS_OPTION)
def _load_valid(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Load only valid records and quarantine the others."""
    return quarantine.load_valid_records(lake, options.day).groupBy("verdict").count()


@_command("load-typed", _DAYS_OPTION)
def _load_typed(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Load a table whose column types are inferred from the values."""
    return typed_load.load_with_inferred_types(lake, options.day)


@_command("load-silver", {"mode": {"choices": list(_SILVER_LOADS)}})
def _load_silver(lake: Lakehouse, options: Namespace) -> None:
    """Load the silver zone's daily partitions into the table."""
    _SILVER_LOADS[options.mode](lake)


@_command("register-silver", {"name": {}})
def _register_silver(lake: Lakehouse, options: Namespace) -> None:
    """Expose the silver folders as a table without copying them."""
    silver_loads.register_silver(lake, options.name)


@_command("add-column", {"name": {}})
def _add_column(lake: Lakehouse, options: Namespace) -> None:
    """Add a CSV column to the table schema and backfill it for the days still in bronze."""
    lake.table.create()
    consolidation.add_column(lake, options.name)


@_command("dedupe")
def _dedupe(lake: Lakehouse, _: Namespace) -> None:
    """Deduplicate rows within each daily partition."""
    lake.table.create()
    repairs.deduplicate_by_day(lake.table)


@_command(
    "compact", {"--target-bytes": {"type": int, "default": repairs.TARGET_FILE_BYTES}}
)
def _compact(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Compact the table's small files."""
    lake.table.create()
    return repairs.compact(lake.table, options.target_bytes)


@_command("withdraw", {"device": {}})
def _delete_device(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Delete one camera's records from the table and from silver."""
    lake.table.create()
    return repairs.delete_device_records(lake, options.device)


@_command(
    "expire-bronze",
    {"--today": _DATE_ARG, "--retention-days": {"type": int, "default": 7}},
)
def _expire_bronze(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Soft-delete expired bronze days that are fully loaded into the table, and add their files to the purge list."""
    lake.table.create()
    return retention.expire_bronze(lake, options.today, options.retention_days)


@_command("purge-list", {"output": {"help": "a folder that does not exist yet"}})
def _export_purge_list(lake: Lakehouse, options: Namespace) -> None:
    """Export soft-deleted keys that still use storage, as CSV for the object store's own tools."""
    lake.store.purgeable().write.csv(
        options.output,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


@_command("holdings")
def _count_rows_by_day(lake: Lakehouse, _: Namespace) -> DataFrame:
    """Count each day's rows in the table, in silver and in its CSV."""
    lake.table.create()
    return daily_inventory(lake)


@_command("bad-files")
def _list_bad_files(lake: Lakehouse, _: Namespace) -> DataFrame:
    """List files flagged during loading as unreadable or having extra fields."""
    return bad_files(lake)


@_command("report", {"name": {"choices": list(REPORTS)}, "--runs": _RUN_HISTORY_ARG})
def _run_report(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Run one of the reports on the zones, the table or the run history."""
    return REPORTS[options.name](ReportInputs(lake, options.runs))


@_command("test", {"runs": _RUN_HISTORY_ARG})
def _test(lake: Lakehouse, options: Namespace) -> bool:
    """Run the standard data quality tests on the table."""
    inputs = ReportInputs(lake, options.runs)
    results = run_data_tests(inputs.rows(), inputs.consolidation_runs(), lake.settings)
    for name, failures in results.failures.items():
        print(name, "failed" if failures else "ok", failures)
    return results.passed


@_command("models", _PROJECT_OPTION)
def _build_models(lake: Lakehouse, options: Namespace) -> bool:
    """Build a project of SQL views, then run its tests and snapshots."""
    lake.table.create()
    results = Project(lake, options.project).build()
    for result in results:
        print(*[value for value in result if value is not None])
    return all(result.status == "ok" for result in results)


@_command("sql", {"statement": {}, "--parameter": KEY_VALUE_ARG, **_PROJECT_OPTION})
def _run_sql(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Run a SQL statement, where {{ ref('lake') }} refers to the table and {{ ref('NAME') }} to a view."""
    lake.table.create()
    Project(lake, options.project).create_views_for(options.statement)
    return run_sql(lake, options.statement, dict(options.parameter))


@_command(
    "follow",
    {"name": {"choices": list(_LIVE_TABLES)}, "notices": _INBOX_ARG, **_DRAIN_OPTION},
)
def _stream_landing(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Stream object store event notifications into a live table of the landing zone."""
    table = _LIVE_TABLES[options.name](
        lake.state / "live" / options.name, lake.settings
    )
    notifications_df = Location(lake.spark, options.notices).stream_rows(NOTICE_SCHEMA)
    table.start(notifications_df, _get_poll_seconds(lake, options)).awaitTermination()
    return table.read()


@_command("follow-bronze", {"landed": _INBOX_ARG, **_DRAIN_OPTION})
def _stream_bronze(lake: Lakehouse, options: Namespace) -> None:
    """Append CSV files to the table as their listing rows arrive, instead of in a nightly batch."""
    listing_df = Location(lake.spark, options.landed).stream_rows(LISTING_SCHEMA)
    start_loader(lake, listing_df, _get_poll_seconds(lake, options)).awaitTermination()


@_command("follow-cameras", _DRAIN_OPTION)
def _stream_cameras(lake: Lakehouse, options: Namespace) -> DataFrame:
    """Stream from the table to update each camera's freshness and error count."""
    lake.table.create()
    return follow_cameras(lake, _get_poll_seconds(lake, options))


def _get_poll_seconds(lake: Lakehouse, options: Namespace) -> int | None:
    return None if options.drain else lake.settings.poll_seconds
