"""The lake table: a catalog table of all loaded records, partitioned by day."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lakeward.filesystem import Location, ManagedFolder
from lakeward.functions.days import (
    PARTITION_COLUMNS,
    between_days,
    collect_distinct_days,
    lake_day,
)
from lakeward.functions.records import LAKE_SCHEMA
from lakeward.functions.sql_text import sql_literal, quote_identifier
from lakeward.settings import ConfigurationError, Settings
from lakeward.sources.commit_log import CommitLog
from lakeward.sources.day_store import DayStore, commit_staged_files, file_sizes

# Formats stored as plain folders of files. Other formats, such as Iceberg, provide their own atomic commits.
FILE_FORMATS = ("parquet", "orc")

PARTITIONED_BY = f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)})"
_SCHEMA_FILE = "_schema.sql"
_DRAFT_PROPERTY = "lakeward-draft"


class LakeTable(DayStore):
    """The ``<catalog>.<database>.<table>`` configured in the settings. Its journals are stored under ``state``."""

    def __init__(self, settings: Settings, state: Location):
        super().__init__(state)
        self._settings = settings
        self._overwrites = CommitLog(state / "overwrites")
        self._is_files = settings.table_format in FILE_FORMATS
        in_warehouse = settings.warehouse and self._is_files
        self._warehouse = (
            Location(self.spark, settings.warehouse) / f"{settings.database}.db"
            if in_warehouse
            else None
        )
        self.database = quote_identifier(
            settings.required("catalog"), settings.required("database")
        )
        self.name = self.sibling(settings.required("table"))

    def sibling(self, name: str) -> str:
        """Return the fully qualified name of a table, view or function in the same database."""
        return f"{self.database}.{quote_identifier(name)}"

    def create_database(self) -> None:
        """Create the database if it does not exist."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} {_location_clause(self._warehouse)}"
        )

    def create(self, schema: str = LAKE_SCHEMA) -> None:
        """Create the database and the table if they do not exist.

        A file-based table in a configured warehouse recovers any existing partitions at its location.
        This lets a session without a metastore re-register the table.
        """
        if self.exists():
            return
        self.create_database()
        folder = self._warehouse / self._settings.table if self._warehouse else None
        folder_exists = folder is not None and folder.exists()
        if folder_exists and (folder / _SCHEMA_FILE).exists():
            schema = (folder / _SCHEMA_FILE).read_text()
        else:
            self._note_schema(schema)
        options = "OPTIONS (compression 'snappy')" if self._is_files else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema}) USING {quote_identifier(self._settings.table_format)} "
            f"{options} {PARTITIONED_BY} {_location_clause(folder)}"
        )
        if folder_exists:
            self.spark.catalog.recoverPartitions(self.name)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def read_range(self, start_date: date, end_date: date) -> DataFrame:
        """Return the rows from ``start_date`` to ``end_date`` inclusive, pruning all other partitions."""
        return self.read().where(between_days(start_date, end_date))

    def generation(self) -> int:
        """Return a counter that increments just before and just after each overwrite, but not on appends."""
        return self._overwrites.count()

    def read_appends(self) -> DataFrame:
        """Read the table as a stream. Rows appear exactly once only while :meth:`generation` is unchanged."""
        if not self._is_files:
            return self.spark.readStream.table(self.name)
        return self._location().stream_rows(
            self.read().schema.toDDL(), self._settings.table_format
        )

    def file_sizes(self) -> DataFrame:
        """Return ``(year, month, day, bytes)`` for each data file, without opening it."""
        if not self._is_files:
            raise ConfigurationError(
                f"{self._settings.table_format} manages its own files"
            )
        return file_sizes(self._location())

    def record_columns(self) -> list[str]:
        """Return the non-partition columns: the four record columns and any added later."""
        return [name for name in self.read().columns if name not in PARTITION_COLUMNS]

    def add_text_column(self, name: str) -> None:
        """Add a string column to the schema without rewriting files. Existing rows read it as null."""
        if name not in self.read().columns:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({quote_identifier(name)} string)"
            )
            self._note_schema(self.read().schema.toDDL())

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``, matching columns by name. Not idempotent: repeating the call creates duplicates."""
        self.recover()
        self.spark.sql(
            f"INSERT INTO {self.name} BY NAME SELECT * FROM {{rows}}", rows=rows
        )

    def draft(self, rows: DataFrame) -> ManagedFolder:
        if self._is_files:
            staging_folder = ManagedFolder(self._location(), "_append")
            writer = rows.write.format(self._settings.table_format).option(
                "compression", "snappy"
            )
            writer.partitionBy(*PARTITION_COLUMNS).save(staging_folder.uri)
        else:
            staging_folder = ManagedFolder(self._state, "append")
            rows.write.parquet(staging_folder.uri)
        return staging_folder

    def adopt(self, staging_name: str) -> None:
        self.recover()
        if not self._is_files:
            self._commit_once(staging_name)
        elif days := commit_staged_files(self._location() / staging_name):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(_partition_spec, days))}"
            )
            self.spark.catalog.refreshTable(self.name)

    def _commit_once(self, staging_name: str) -> None:
        """Append staged rows idempotently, recording ``staging_name`` as a snapshot property to detect retries."""
        if (
            self.spark.table(f"{self.name}.snapshots")
            .where(col("summary")[_DRAFT_PROPERTY] == staging_name)
            .isEmpty()
        ):
            rows = self.spark.read.parquet((self._state / staging_name).uri)
            rows.writeTo(self.name).option(
                f"snapshot-property.{_DRAFT_PROPERTY}", staging_name
            ).append()

    def _overwrite(self, rows: DataFrame, days_to_clear: Collection[date]) -> None:
        start_entry = self._overwrites.append(self._overwrites.latest())
        self._replace(rows, days_to_clear)
        self._overwrites.append(start_entry)

    def _replace(self, rows: DataFrame, days_to_clear: Collection[date]) -> None:
        if not self._is_files:
            days = [*collect_distinct_days(rows, lake_day()), *days_to_clear]
            predicates = [
                f"(year = {day.year} AND month = {day.month} AND day = {day.day})"
                for day in days
            ]
            rows.writeTo(self.name).overwrite(expr(" OR ".join(predicates) or "false"))
            return
        dynamic_overwrite = "WITH (partitionOverwriteMode = 'dynamic')"
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {dynamic_overwrite} BY NAME SELECT * FROM {{rows}}",
            rows=rows,
        )
        for day in days_to_clear:
            nulls = ", ".join("NULL" for _ in self.record_columns())
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {_partition_spec(day)} SELECT {nulls} WHERE false"
            )

    def _note_schema(self, schema: str) -> None:
        if self._warehouse:
            (self._warehouse / self._settings.table / _SCHEMA_FILE).write_text(
                schema, replace=True
            )

    def _location(self) -> Location:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return Location(
            self.spark,
            [row.data_type for row in details if row.col_name == "Location"][-1],
        )


def _location_clause(folder: Location | None) -> str:
    return f"LOCATION {sql_literal(folder.uri)}" if folder else ""


def _partition_spec(day: date) -> str:
    return f"PARTITION (year = {day.year}, month = {day.month}, day = {day.day})"
