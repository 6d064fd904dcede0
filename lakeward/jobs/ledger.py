"""Track which data files are permanently loaded and which days have expired from bronze.

A day is normally reloaded in full from its bronze files. That would lose records once the files have
expired, and duplicate them in an append-mode stream. In those cases, each file is loaded exactly once instead.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeward.filesystem import ManagedFolder, partition_path, read_parquet
from lakeward.functions.days import PARTITION_COLUMNS, on_days, to_partition_columns
from lakeward.functions.records import RECORD_COLUMNS
from lakeward.functions.sql_text import in_values
from lakeward.lakehouse import Lakehouse
from lakeward.session import run_concurrently
from lakeward.sources.commit_log import Entry, Journal
from lakeward.sources.day_store import commit_staged_files, cluster_by_day


class FileLedger:
    """Keys of the loaded files, partitioned by day. Opening the ledger completes any interrupted commit."""

    def __init__(self, lake: Lakehouse):
        folder = (
            lake.state / "ledgers" / f"{lake.settings.database}.{lake.settings.table}"
        )
        self._lake = lake
        self._keys = folder / "files"
        self._journal = Journal(folder / "journal")
        if entry := self._journal.unfinished():
            for table in entry["drafts"].keys() - {"silver"}:
                getattr(lake, table).create()
            self._adopt(entry)

    def expired_days(self) -> set[date]:
        return set(map(date.fromisoformat, self._journal.latest().get("expired", [])))

    def expire(self, files_df: DataFrame, days: Collection[date]) -> None:
        """Mark ``days`` as expired and their ``(object_key, bronze_day)`` files as loaded. Call before deletion."""
        self._commit(
            files_df, {}, expired=sorted(map(str, self.expired_days().union(days)))
        )

    def unseen(self, df: DataFrame, days: Collection[date]) -> DataFrame:
        """Return the rows whose ``object_key`` is not in the ledger, reading only its partitions for ``days``."""
        folders = [
            folder
            for day in days
            if (folder := self._keys / partition_path(day)).exists()
        ]
        return df.join(
            read_parquet(self._lake.spark, "object_key string", folders),
            "object_key",
            "left_anti",
        )

    def add(
        self, new_df: DataFrame, days: Collection[date], tables: Mapping[str, DataFrame]
    ) -> None:
        """Append the rows derived from ``new_df`` to the lake's ``table`` and ``quarantine``, all or nothing.

        Records for expired days are also appended to silver, since no later load can rewrite those partitions.
        """
        expired = self.expired_days().intersection(days)
        self._commit(
            new_df,
            (
                {**tables, "silver": self._silver_rows(new_df, expired)}
                if expired
                else tables
            ),
        )

    def _silver_rows(self, df: DataFrame, days: set[date]) -> DataFrame:
        """Build the rows to append to silver, backfilling any day missing from silver from the lake table."""
        new_df = df.where(in_values("bronze_day", days)).select(
            *RECORD_COLUMNS, *to_partition_columns("bronze_day")
        )
        old_df = self._lake.table.read().where(
            on_days(days - set(self._lake.silver.folder.days()))
        )
        return new_df.union(
            old_df.select(
                *[col(name).cast("string") for name in RECORD_COLUMNS],
                *PARTITION_COLUMNS,
            )
        )

    def _commit(
        self,
        files_df: DataFrame,
        dfs_by_store: Mapping[str, DataFrame],
        **metadata: object,
    ) -> None:
        staged_keys = ManagedFolder(self._keys, "_append")
        keys_df = cluster_by_day(
            files_df.select(
                "object_key", *to_partition_columns("bronze_day")
            ).distinct()
        )
        writer = keys_df.write.partitionBy(*PARTITION_COLUMNS)
        write_tasks = [
            partial(getattr(self._lake, name).draft, df)
            for name, df in dfs_by_store.items()
        ]
        *staging_folders, _ = run_concurrently(
            self._lake.spark, *write_tasks, partial(writer.parquet, staged_keys.uri)
        )
        staging_names = {
            store: folder.name
            for store, folder in zip(dfs_by_store, staging_folders, strict=True)
        }
        self._adopt(
            self._journal.begin(keys=staged_keys.name, drafts=staging_names, **metadata)
        )
        for folder in (*staging_folders, staged_keys):
            folder.remove()

    def _adopt(self, entry: Entry) -> None:
        for store, staging_name in entry["drafts"].items():
            getattr(self._lake, store).adopt(staging_name)
        commit_staged_files(self._keys / entry["keys"])
        self._journal.finish(entry)
