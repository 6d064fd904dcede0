"""Parse daily bronze partitions once and write them to multiple sinks."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from lakeward.functions.days import lake_day, on_days, to_partition_columns
from lakeward.functions.records import RECORD_COLUMNS, text_bytes
from lakeward.functions.sql_text import in_values
from lakeward.jobs.ledger import FileLedger
from lakeward.lakehouse import Lakehouse
from lakeward.scratch import materialize
from lakeward.sources.bronze_csv import BronzeCsv, extract_records
from lakeward.sources.commit_log import CommitLog
from lakeward.sources.csv_blocks import READABLE
from lakeward.sources.day_store import DayStore
from lakeward.sources.object_store import FileSet

log = logging.getLogger(__name__)

BAD_FILE_SCHEMA = "object_key string, bronze_day date, reason string"


@dataclass(frozen=True)
class DaySummary:
    """Statistics for one bronze day. A bad file is unreadable or has a row with more fields than its header."""

    files: int
    unreadable_files: int
    bad_files: int
    first_bad_key: str | None
    records: int
    text_bytes: int

    @property
    def is_readable(self) -> bool:
        """Whether at least one of the day's files could be read."""
        return self.files > self.unreadable_files


class BronzeLoad:
    """Records parsed from the data files in ``files``, with per-day statistics in ``days``.

    Records are repartitioned by day, so partitioned writes produce few files and need no further
    shuffle. Pass ``by_day=False`` to skip this step when there is no partitioned write.

    For an expired day, bronze contains only late-arriving files, so that day is never overwritten.
    Use :meth:`add_late_records` to append to it instead.
    """

    def __init__(
        self,
        lake: Lakehouse,
        files: FileSet,
        columns: Sequence[str] = RECORD_COLUMNS,
        by_day: bool = True,
    ):
        self._lake = lake
        self._columns = columns
        self._ledger = FileLedger(lake)
        self._expired = self._ledger.expired_days()
        parsed_df = BronzeCsv(files, lake.settings).rows(columns)
        if by_day:
            parsed_df = parsed_df.hint("rebalance", "bronze_day").sortWithinPartitions(
                "bronze_day"
            )
        self._rows = materialize(parsed_df)
        self.days = self._summarise()

    def readable_days(self) -> list[date]:
        """Return the days with at least one readable file. Only these may overwrite previously loaded data."""
        return [day for day, stats in self.days.items() if stats.is_readable]

    def records(self, days: Collection[date]) -> DataFrame:
        """Return the records for ``days`` with their ``object_key``, ``row_no`` and ``bronze_day``."""
        return extract_records(self._rows).where(in_values("bronze_day", days))

    def whole(self, days: Collection[date]) -> list[date]:
        """Return the unexpired ``days``, for which bronze still contains every file."""
        return [day for day in days if day not in self._expired]

    def lake_rows(self, records_df: DataFrame) -> DataFrame:
        """Select the record and partition columns that the lake stores."""
        return records_df.select(*self._columns, *to_partition_columns("bronze_day"))

    def write_csv(self, days: Collection[date]) -> None:
        """Overwrite the consolidated CSV for the unexpired ``days``."""
        days = self.whole(days)
        self._lake.daily_csv.write(
            self.records(days), days, sum(self.days[day].text_bytes for day in days)
        )

    def write_silver(self, days: Collection[date]) -> None:
        """Overwrite the silver Parquet partitions for the unexpired ``days``."""
        self._replace(self._lake.silver, self.whole(days))

    def replace_in_table(self, days: Collection[date]) -> None:
        """Overwrite the lake table partitions for the unexpired ``days``."""
        self._replace(self._lake.table, self.whole(days))

    def append_to_table(self, days: Collection[date]) -> None:
        """Append the rows for the unexpired ``days`` to the lake table without deduplicating."""
        self._lake.table.append(self.lake_rows(self.records(self.whole(days))))

    def add_late_records(
        self, days: Collection[date], **transforms: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Load late-arriving files for the expired ``days`` exactly once, then rewrite each day's full CSV.

        ``transforms`` convert the records into rows for the lake's ``table`` and ``quarantine``. The CSV is
        rebuilt from silver, which does not track source files, so it is sorted by the record columns.
        """
        if not (expired := self._expired.intersection(days)):
            return
        new_df = materialize(self._ledger.unseen(self.records(expired), expired))
        self._ledger.add(
            new_df,
            expired,
            {name: transform(new_df) for name, transform in transforms.items()},
        )
        df = (
            self._lake.silver.read()
            .where(on_days(expired))
            .withColumn("bronze_day", lake_day())
        )
        self._lake.daily_csv.write(
            df, expired, df.agg(F.sum(text_bytes())).first()[0] or 0, RECORD_COLUMNS
        )

    def report(self) -> None:
        """Log per-day statistics and append any bad files to the dataset read by :func:`bad_files`."""
        for day, stats in self.days.items():
            log.info(
                "%s: %d files, %d unreadable, %d records",
                day,
                stats.files,
                stats.unreadable_files,
                stats.records,
            )
        if bad_file_count := sum(stats.bad_files for stats in self.days.values()):
            reasons_df = self._rows.select(
                "object_key", "bronze_day", _bad_file_reason().alias("reason")
            )
            folder = self._lake.state / "bad_files"
            folder.append_rows(reasons_df.dropna(subset="reason").distinct())
            log.warning(
                "%d files are unreadable or have surplus cells; they are listed in %s",
                bad_file_count,
                folder,
            )

    def _replace(self, store: DayStore, days: Collection[date]) -> None:
        if days:
            store.replace_days(
                self.lake_rows(self.records(days)),
                [day for day in days if not self.days[day].records],
            )

    def _summarise(self) -> dict[date, DaySummary]:
        """Compute per-day statistics. Valid files are aggregated directly by day; only bad files are grouped by key."""
        bad_key = when(_bad_file_reason().isNotNull(), col("object_key")).alias(
            "bad_key"
        )
        metrics = {
            "files": count_if(coalesce("row_no", lit(1)) == 1),
            "unreadable_files": count_if(col("status") != READABLE),
            "records": count("row_no"),
            "text_bytes": F.sum(text_bytes() + len(RECORD_COLUMNS)),
        }
        agg_df = self._rows.groupBy("bronze_day", bad_key).agg(
            *[expr.alias(name) for name, expr in metrics.items()]
        )
        summary = struct(
            count("bad_key").alias("bad_files"),
            F.min("bad_key").alias("first_bad_key"),
            *[F.sum(name).alias(name) for name in metrics],
        )
        daily_df = agg_df.groupBy("bronze_day").agg(summary)
        return {
            day: DaySummary(**stats.asDict())
            for day, stats in sorted(daily_df.collect())
        }


def _bad_file_reason() -> Column:
    """Return the reason a parsed row flags its file as bad, or null if the row is valid."""
    is_unreadable = col("status") != READABLE
    has_extra_fields = col("row_cells") > col("header_cells")
    return when(is_unreadable, col("status")).when(has_extra_fields, "long_rows")


def bad_files(lake: Lakehouse) -> DataFrame:
    """Return every file that a load flagged as unreadable or as having extra fields, with the reason."""
    return (lake.state / "bad_files").read_rows(BAD_FILE_SCHEMA).distinct()


class LoadTimes:
    """Per-day watermarks: the file listing time of each day's last successful load."""

    def __init__(self, lake: Lakehouse):
        self._log = CommitLog(lake.state / "load_times")

    def read(self) -> dict[date, datetime]:
        """Return the watermark for every day that has been loaded."""
        watermarks = self._log.latest().get("loads", {})
        return {
            date.fromisoformat(day): datetime.fromisoformat(timestamp)
            for day, timestamp in watermarks.items()
        }

    def record(self, days: Collection[date], listed_at: datetime) -> None:
        """Record that all files for ``days`` that had arrived by ``listed_at`` are loaded."""
        latest_entry = self._log.latest()
        watermarks = {str(day): listed_at.astimezone(UTC).isoformat() for day in days}
        self._log.append(latest_entry, loads=latest_entry.get("loads", {}) | watermarks)
