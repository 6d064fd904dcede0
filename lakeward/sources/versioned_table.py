"""Versioning, time travel and rollback for a lake table on plain Parquet.

Table formats such as Iceberg provide these natively. Without one, each load is written once to its
own folder, and a version is a commit log entry listing the daily partitions it includes from each load.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when

from lakeward.filesystem import Location, ManagedFolder, read_parquet
from lakeward.functions.days import PARTITION_COLUMNS, lake_day
from lakeward.functions.records import LAKE_COLUMNS, LAKE_SCHEMA
from lakeward.functions.sql_text import in_values
from lakeward.operators.multiset import count_occurrences
from lakeward.sources.commit_log import CommitLog, Entry
from lakeward.sources.day_store import file_sizes

# Identifies one daily partition of a load, formatted as "<load>/<YYYY-MM-DD>".
Slice = str


class VersionedTable:
    """A versioned lake table stored under ``folder``. Each write returns the new version number."""

    def __init__(self, folder: Location):
        self.spark = folder.spark
        self._loads = folder / "loads"
        self._versions = CommitLog(folder / "versions")
        self._expiries = CommitLog(folder / "expiries")
        self._written_here: dict[str, ManagedFolder] = {}

    def append(self, rows: DataFrame) -> int:
        """Commit a new version that appends ``rows`` to the latest one."""
        current = self._versions.latest()
        return self._commit(
            current, "append", [*current.get("slices", []), *self._write(rows)]
        )

    def replace_days(self, rows: DataFrame) -> int:
        """Overwrite the daily partitions present in ``rows``. Earlier versions are unaffected."""
        current = self._versions.latest()
        new_slices = self._write(rows)
        replaced_days = {_slice_day(slice_id) for slice_id in new_slices}
        retained = [
            slice_id
            for slice_id in current.get("slices", [])
            if _slice_day(slice_id) not in replaced_days
        ]
        return self._commit(current, "replace_days", [*retained, *new_slices])

    def roll_back(self, version: int) -> int:
        """Restore ``version`` as a new version. This is a metadata-only commit that preserves history."""
        return self._commit(
            self._versions.latest(),
            f"roll_back_to_{version}",
            sorted(self._slices(version)),
        )

    def versions(self) -> range:
        """Return the versions that have not expired."""
        return range(
            self._expiries.latest().get("oldest", 1), self._versions.count() + 1
        )

    def history(self) -> list[tuple[int, str, datetime]]:
        """Return ``(version, operation, time)`` for every version, including expired ones."""
        entries = self._versions.entries()
        return [
            (entry["number"], entry["operation"], datetime.fromisoformat(entry["at"]))
            for entry in entries
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self._scan(
            self._slices(self._versions.count() if version is None else version)
        ).select(*LAKE_COLUMNS)

    def changes(self, from_version: int, to_version: int) -> DataFrame:
        """Return distinct rows whose count differs between versions, with ``change`` (insert or delete) and ``copies``.

        Files shared by both versions cannot affect the diff and are not read.
        """
        old = self._slices(from_version)
        new = self._slices(to_version)
        counts = count_occurrences(
            old=self._scan(old - new).select(*LAKE_COLUMNS),
            new=self._scan(new - old).select(*LAKE_COLUMNS),
        )
        delta = col("new") - col("old")
        change = when(delta > 0, "insert").otherwise("delete")
        return counts.where(delta != 0).select(
            *LAKE_COLUMNS, change.alias("change"), F.abs(delta).alias("copies")
        )

    def expire(self, keep: int) -> dict[Slice, bool]:
        """Expire all but the latest ``keep`` versions and return whether each newly unreferenced slice was deleted.

        Only files written by this instance are deleted. Files from earlier runs are just reported,
        so the store's owner can purge them.
        """
        if keep < 1:
            raise ValueError("at least one version must be kept")
        versions = self.versions()
        expired = versions[:-keep]
        retained = versions[-keep:]
        if not expired:
            return {}
        unreferenced = (
            set()
            .union(*map(self._slices, expired))
            .difference(*map(self._slices, retained))
        )
        self._expiries.append(
            self._expiries.latest(), oldest=retained[0], freed=sorted(unreferenced)
        )
        return {slice_id: self._remove(slice_id) for slice_id in sorted(unreferenced)}

    def stored_files(self) -> DataFrame:
        """Return ``(lake_day, bytes)`` for every stored Parquet file, regardless of which versions reference it."""
        return file_sizes(self._loads).select(lake_day().alias("lake_day"), "bytes")

    def _write(self, rows: DataFrame) -> list[Slice]:
        folder = ManagedFolder(self._loads, "load=id")
        rows.select(*LAKE_COLUMNS).write.parquet(
            folder.uri, partitionBy=list(PARTITION_COLUMNS), compression="snappy"
        )
        load_id = folder.name.removeprefix("load=")
        self._written_here[load_id] = folder
        return [f"{load_id}/{day}" for day in folder.days()]

    def _commit(self, current: Entry, operation: str, slices: list[Slice]) -> int:
        committed_at = datetime.now(UTC).isoformat()
        return self._versions.append(
            current, operation=operation, at=committed_at, slices=slices
        )["number"]

    def _slices(self, version: int) -> set[Slice]:
        if version not in self.versions():
            raise LookupError(f"version {version} does not exist or has expired")
        return set(self._versions.entry(version)["slices"])

    def _scan(self, slices: set[Slice]) -> DataFrame:
        folders = [
            self._loads / f"load={load_id}"
            for load_id in sorted(set(map(_slice_load_id, slices)))
        ]
        df = read_parquet(
            self.spark, f"{LAKE_SCHEMA}, load string", folders, basePath=self._loads.uri
        )
        return df.withColumn("slice", concat_ws("/", "load", lake_day())).where(
            in_values("slice", slices)
        )

    def _remove(self, piece: Slice) -> bool:
        folder = self._written_here.get(_slice_load_id(piece))
        if folder:
            folder.remove_day(_slice_day(piece))
        return folder is not None


def _slice_load_id(piece: Slice) -> str:
    return piece.partition("/")[0]


def _slice_day(piece: Slice) -> date:
    return date.fromisoformat(piece.partition("/")[2])
