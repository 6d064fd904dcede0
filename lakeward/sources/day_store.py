"""Shared base for the lake table and the silver zone: storage partitioned and overwritten by day."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from lakeward.filesystem import Location, ManagedFolder, read_parquet
from lakeward.functions.days import (
    PARTITION_COLUMNS,
    collect_distinct_days,
    lake_day,
    on_days,
)
from lakeward.session import run_concurrently
from lakeward.sources.commit_log import Entry, Journal

Layout = Callable[[DataFrame], DataFrame]


def cluster_by_day(rows: DataFrame) -> DataFrame:
    """Rebalance rows by day before a write; skewed days are split across multiple tasks."""
    return rows.hint("rebalance", *PARTITION_COLUMNS)


def count_by_day(rows: DataFrame, day_column: str, count_column: str) -> DataFrame:
    """Count the rows in each day partition, using the given output column names."""
    return (
        rows.groupBy(*PARTITION_COLUMNS)
        .agg(count("*").alias(count_column))
        .select(lake_day().alias(day_column), count_column)
    )


def file_sizes(folder: Location) -> DataFrame:
    """Return ``(year, month, day, bytes)`` for each data file in the partitions of ``folder``, without opening it."""
    files = folder.spark.read.format("binaryFile").load(folder.uri)
    if "day" not in files.columns:
        return read_parquet(
            folder.spark, "year int, month int, day int, bytes bigint", []
        )
    return files.select(*PARTITION_COLUMNS, col("length").alias("bytes"))


def commit_staged_files(drafts: Location) -> list[date]:
    """Move the files staged in ``drafts`` to its parent's day partitions. A retry moves only the remaining files."""

    def commit_partition(day_folder: str) -> None:
        for staged_file in (drafts / day_folder).children():
            staged_file.rename(drafts.parent / day_folder / staged_file.name)

    folders = drafts.day_folders()
    run_concurrently(
        drafts.spark,
        *[partial(commit_partition, folder) for folder in folders.values()],
    )
    return list(folders)


class DayStore(ABC):
    """A single-writer store partitioned by ``year``, ``month`` and ``day``.

    Writes do not repartition their input. Pass rows through :func:`cluster_by_day` unless
    they were read from files that are already partitioned by day.
    """

    def __init__(self, state: Location):
        self.spark = state.spark
        self._state = state
        self._rewrites = Journal(state / "rewrites")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows. Filters on the partition columns enable partition pruning."""

    @abstractmethod
    def draft(self, rows: DataFrame) -> ManagedFolder:
        """Write ``rows`` to a staging folder that is not visible to readers."""

    @abstractmethod
    def adopt(self, staging_name: str) -> None:
        """Append the rows in the named staging folder exactly once, even across interruptions and retries."""

    @abstractmethod
    def _overwrite(self, rows: DataFrame, days_to_clear: Collection[date]) -> None:
        """Overwrite the day partitions present in ``rows`` and truncate those in ``days_to_clear``."""

    def with_row_counts(
        self, report: DataFrame, days: Collection[date], count_column: str
    ) -> DataFrame:
        """Add ``count_column`` with the stored row count for each ``bronze_day``. Only ``days`` are scanned."""
        counts = count_by_day(
            self.read().where(on_days(days)), "bronze_day", count_column
        )
        return report.join(counts, "bronze_day", "left").fillna(0, count_column)

    def replace_days(
        self, rows: DataFrame, days_to_clear: Collection[date] = ()
    ) -> None:
        """Overwrite the day partitions present in ``rows`` and truncate those in ``days_to_clear``."""
        self.recover()
        if days_to_clear:
            days_to_clear = collect_distinct_days(
                self.read().where(on_days(days_to_clear)), lake_day()
            )
        self._overwrite(rows, days_to_clear)

    def rewrite_days(
        self,
        rows: DataFrame,
        days_to_clear: Collection[date] = (),
        layout: Layout = cluster_by_day,
    ) -> None:
        """Like :meth:`replace_days`, but for rows derived from the partitions being overwritten.

        An overwrite deletes a partition's old files just before committing the new ones, so a failure in
        between would lose the only copy. The new rows are therefore fully staged and journaled first.
        Call :meth:`recover` before deriving them. ``layout`` partitions them for the final write.
        """
        staging_folder = ManagedFolder(self._state, "rewrite")
        rows.write.parquet(staging_folder.uri)
        details = {
            "rows": staging_folder.name,
            "schema": rows.schema.jsonValue(),
            "emptied": [str(day) for day in days_to_clear],
        }
        self._apply(self._rewrites.begin(**details), layout)
        staging_folder.remove()

    def recover(self) -> None:
        """Complete an interrupted rewrite, if any."""
        if entry := self._rewrites.unfinished():
            self._apply(entry, cluster_by_day)

    def _apply(self, entry: Entry, layout: Layout) -> None:
        rows = self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            (self._state / entry["rows"]).uri
        )
        self._overwrite(
            layout(rows), [date.fromisoformat(day) for day in entry["emptied"]]
        )
        self._rewrites.finish(entry)
