"""Registry of the reports that ``lakeward report`` can run against a live lakehouse."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from lakeward.filesystem import Location, read_parquet
from lakeward.functions.days import target_day
from lakeward.lakehouse import Lakehouse
from lakeward.learning.daily_volume import forecast_volume
from lakeward.reports import (
    bronze,
    cameras,
    csv_quality,
    lake,
    landing,
    reconciliation,
    runs,
    sketches,
    stalled,
    storage,
)
from lakeward.sources.bronze_csv import BronzeCsv
from lakeward.sources.object_store import FileSet
from lakeward.sources.run_history import CONSOLIDATION_RUN_SCHEMA, INGEST_RUN_SCHEMA


class ReportInputs:
    """Data sources available to reports. Files are listed lazily.

    ``run_history`` is the path to a Parquet export of scheduler runs; if omitted, the run history is empty.
    """

    def __init__(self, lakehouse: Lakehouse, run_history: str | None = None):
        self.settings = lakehouse.settings
        self._lake = lakehouse
        self._run_history = (
            [Location(lakehouse.spark, run_history)] if run_history else []
        )

    def landing(self) -> FileSet:
        return self._lake.landing_files()

    def bronze(self) -> FileSet:
        return self._lake.bronze_files()

    def zones(self) -> dict[str, DataFrame]:
        return {"landing": self.landing().listing(), "bronze": self.bronze().listing()}

    def csv(self) -> BronzeCsv:
        return BronzeCsv(self.bronze(), self.settings)

    def silver(self) -> DataFrame:
        return self._lake.silver.read()

    def rows(self) -> DataFrame:
        self._lake.table.create()
        return self._lake.table.read()

    def ingest_runs(self) -> DataFrame:
        return read_parquet(self._lake.spark, INGEST_RUN_SCHEMA, self._run_history)

    def consolidation_runs(self) -> DataFrame:
        return read_parquet(
            self._lake.spark, CONSOLIDATION_RUN_SCHEMA, self._run_history
        )

    def day(self, offset: int) -> date:
        """Return the local date ``offset`` days from today."""
        return target_day(None, offset, self.settings.time_zone)


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    "files": lambda inputs: storage.describe_files(**inputs.zones()),
    "storage": lambda inputs: storage.folder_sizes(**inputs.zones()),
    "run-requests": lambda inputs: landing.run_requests(
        inputs.landing().listing(), inputs.ingest_runs(), inputs.settings
    ),
    "nested-folders": lambda inputs: landing.nested_folders(
        inputs.landing().listing(), inputs.settings
    ),
    "orphans": lambda inputs: landing.orphan_folders(
        inputs.landing().listing(),
        inputs.ingest_runs(),
        datetime.now(UTC),
        inputs.settings,
    ),
    "stuck": lambda inputs: stalled.stalled_batches(
        inputs.landing().listing(), inputs.ingest_runs(), inputs.settings
    ),
    "half-moved": lambda inputs: landing.partially_moved_batches(
        inputs.landing(), inputs.bronze(), inputs.settings
    ),
    "day-manifest": lambda inputs: storage.day_manifest(
        inputs.bronze().listing(), inputs.settings
    ),
    "late-files": lambda inputs: storage.late_files(
        inputs.bronze().listing(), inputs.settings
    ),
    "csv-files": lambda inputs: csv_quality.file_audit(inputs.csv()),
    "csv-headers": lambda inputs: csv_quality.header_drift(inputs.csv()),
    "csv-types": lambda inputs: csv_quality.type_drift(inputs.csv()),
    "bronze-folders": lambda inputs: bronze.batch_audit(
        inputs.bronze(), inputs.settings
    ),
    "duplicate-files": lambda inputs: bronze.duplicate_files(
        inputs.bronze(), inputs.settings
    ),
    "resends": lambda inputs: bronze.overlapping_files(
        inputs.bronze(), inputs.settings
    ),
    "bronze-vs-table": lambda inputs: reconciliation.reconcile_bronze(
        inputs.bronze(), inputs.rows(), inputs.settings
    ),
    "silver-vs-table": lambda inputs: reconciliation.reconcile_silver(
        inputs.silver(), inputs.rows()
    ),
    "lineage": lambda inputs: bronze.lineage(
        inputs.bronze(), inputs.rows(), inputs.settings
    ),
    "missing-days": lambda inputs: lake.missing_days(
        inputs.rows(),
        inputs.consolidation_runs(),
        inputs.silver(),
        inputs.bronze().listing(),
        inputs.day(-1),
        inputs.settings,
    ),
    "double-loads": lambda inputs: lake.double_loads(
        inputs.rows(), inputs.consolidation_runs(), inputs.settings
    ),
    "columns": lambda inputs: lake.column_profile(inputs.rows()),
    "repeated-ids": lambda inputs: lake.duplicate_ids(inputs.rows()),
    "arrival-lag": lambda inputs: lake.arrival_lag(inputs.rows(), inputs.settings),
    "json-members": lambda inputs: lake.json_key_profile(inputs.rows()),
    "calendar": lambda inputs: lake.period_totals(inputs.rows()),
    "calibrations": lambda inputs: cameras.calibration_history(inputs.rows()),
    "sessions": lambda inputs: cameras.sessionize_readings(inputs.rows()),
    "outliers": lambda inputs: cameras.find_outliers(inputs.rows()),
    "quantiles": lambda inputs: sketches.value_quantiles(inputs.rows()),
    "hot-keys": lambda inputs: sketches.hot_keys(inputs.rows()),
    "forecast": lambda inputs: forecast_volume(inputs.rows(), inputs.day(0)),
    "ingest-health": lambda inputs: runs.daily_ingest_health(
        inputs.ingest_runs(), inputs.settings
    ),
    "queue-depth": lambda inputs: runs.hourly_queue_depth(inputs.ingest_runs()),
    "target-days": lambda inputs: runs.consolidation_targets(
        inputs.consolidation_runs(), inputs.bronze().listing(), inputs.settings
    ),
}
