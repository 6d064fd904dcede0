"""The silver zone: records stored as Snappy Parquet, partitioned by ``year=YYYY/month=MM/day=DD/``."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lpad

from lakeward.filesystem import Location, ManagedFolder, read_parquet
from lakeward.functions.days import PARTITION_COLUMNS
from lakeward.functions.records import LAKE_SCHEMA, RECORD_COLUMNS
from lakeward.functions.sql_text import sql_literal
from lakeward.sources.day_store import DayStore, commit_staged_files
from lakeward.sources.lake_table import PARTITIONED_BY

_PARTITION_WIDTHS = {"year": 4, "month": 2, "day": 2}


class SilverZone(DayStore):
    """Daily partitions under ``folder``, each made up of all files in its folder. ``state`` holds the rewrite log."""

    def __init__(self, folder: Location, state: Location):
        super().__init__(state)
        self.folder = folder

    def read(self) -> DataFrame:
        """Read only the partition folders, so a warehouse directory in the same location is ignored."""
        year_folders = [
            child for child in self.folder.children() if child.name.startswith("year=")
        ]
        return read_parquet(
            self.spark, LAKE_SCHEMA, year_folders, basePath=self.folder.uri
        )

    def register(self, table: str) -> None:
        """Register the zone as the partitioned external ``table``. Call again to discover new partitions."""
        location = sql_literal(self.folder.uri)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({LAKE_SCHEMA}) USING parquet {PARTITIONED_BY} LOCATION {location}"
        )
        self.spark.catalog.recoverPartitions(table)

    def draft(self, df: DataFrame) -> ManagedFolder:
        staging_folder = ManagedFolder(self.folder, "_append")
        _writer(df).parquet(staging_folder.uri)
        return staging_folder

    def adopt(self, staging_name: str) -> None:
        self.recover()
        commit_staged_files(self.folder / staging_name)

    def _day_folder(self, day: date) -> Location:
        return (
            self.folder / f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"
        )

    def _overwrite(self, df: DataFrame, empty_days: Collection[date]) -> None:
        _writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.uri, "overwrite"
        )
        for day in empty_days:
            empty_df = df.select(*RECORD_COLUMNS).limit(0)
            empty_df.write.parquet(
                self._day_folder(day).uri, "overwrite", compression="snappy"
            )


def _writer(df: DataFrame) -> DataFrameWriter:
    padded = [
        lpad(col(name).cast("string"), width, "0").alias(name)
        for name, width in _PARTITION_WIDTHS.items()
    ]
    return (
        df.select(*RECORD_COLUMNS, *padded)
        .write.partitionBy(*PARTITION_COLUMNS)
        .option("compression", "snappy")
    )
