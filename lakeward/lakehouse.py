"""Entry point to a lakehouse's zones and tables, configured from its settings."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import SparkSession

from lakeward.functions.keys import bronze_folder
from lakeward.session import configure
from lakeward.settings import DEFAULTS, Settings
from lakeward.sources.daily_csv import DailyCsv
from lakeward.sources.file_store import FileStore
from lakeward.sources.lake_table import LakeTable
from lakeward.sources.object_store import FileSet, ObjectStore
from lakeward.sources.silver_zone import SilverZone


class Lakehouse:
    """Shared context for all jobs: an object store, its zones and the lake table."""

    def __init__(self, store: ObjectStore, settings: Settings = DEFAULTS):
        self.spark = configure(store.spark)
        self.store = store
        self.settings = settings
        self.state = store.state

    @classmethod
    def at(
        cls, spark: SparkSession, root: str, settings: Settings = DEFAULTS
    ) -> Lakehouse:
        """Return a lakehouse whose zones are folders under ``root``, such as ``s3a://bucket``."""
        return cls(FileStore(spark, root, settings.store_options), settings)

    def landing_files(self) -> FileSet:
        """Return the pending files in the landing zone."""
        return self.store.files(self.settings.required("landing_prefix"))

    def bronze_files(self, days: Collection[date] | None = None) -> FileSet:
        """Return the bronze files for the given days (default: all), listing only those partitions."""
        prefix = self.settings.bronze_prefix
        if days is None:
            return self.store.files(prefix)
        if not days:
            return self.store.no_files()
        return self.store.files(*[bronze_folder(prefix, day) for day in days])

    @cached_property
    def table(self) -> LakeTable:
        """The lake table. It does not exist until a job creates it."""
        return LakeTable(
            self.settings,
            self.state / "tables" / f"{self.settings.database}.{self.settings.table}",
        )

    @cached_property
    def quarantine(self) -> LakeTable:
        """The table of rejected records, in the same database as the lake table."""
        return Lakehouse(
            self.store,
            replace(self.settings, table=f"{self.settings.table}_quarantine"),
        ).table

    @cached_property
    def silver(self) -> SilverZone:
        """The silver zone."""
        return SilverZone(
            self.store.root / self.settings.required("silver_prefix"),
            self.state / "silver",
        )

    @cached_property
    def daily_csv(self) -> DailyCsv:
        """The consolidated daily CSV files for the bronze zone."""
        return DailyCsv(self.store, self.settings.bronze_prefix)
