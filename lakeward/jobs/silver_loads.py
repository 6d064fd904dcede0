"""Strategies for loading silver partitions into the catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeward.functions.days import on_days
from lakeward.functions.records import LAKE_COLUMNS
from lakeward.jobs.consolidation import NoDataError
from lakeward.lakehouse import Lakehouse
from lakeward.operators.multiset import count_occurrences, repeat_rows
from lakeward.sources.day_store import cluster_by_day


def append_silver(lake: Lakehouse) -> None:
    """Append all silver partitions to the table. Not idempotent: rows already loaded are duplicated."""
    if not _prepare_silver_load(lake):
        raise NoDataError(f"no day folders under {lake.silver.folder}")
    lake.table.append(lake.silver.read())


def replace_from_silver(lake: Lakehouse) -> None:
    """Overwrite the table partitions that exist in silver, leaving all other partitions untouched."""
    _prepare_silver_load(lake)
    lake.table.replace_days(lake.silver.read())


def insert_missing(lake: Lakehouse) -> None:
    """Idempotently append the silver rows missing from the table, preserving duplicate counts."""
    days = _prepare_silver_load(lake)
    counts_df = count_occurrences(
        wanted=lake.silver.read(),
        held=lake.table.read().where(on_days(days)).select(*LAKE_COLUMNS),
    )
    missing_df = counts_df.select(
        *LAKE_COLUMNS, (col("wanted") - col("held")).alias("copies")
    )
    lake.table.append(cluster_by_day(repeat_rows(missing_df, "copies")))


def register_silver(lake: Lakehouse, name: str = "silver") -> DataFrame:
    """Register silver as an external table in the lake table's database and return it as a DataFrame."""
    lake.table.create_database()
    lake.silver.register(lake.table.sibling(name))
    return lake.spark.table(lake.table.sibling(name))


def _prepare_silver_load(lake: Lakehouse) -> list[date]:
    """Ensure the table exists, recover interrupted writes in source and target, and return the silver days."""
    lake.silver.recover()
    lake.table.create()
    lake.table.recover()
    return lake.silver.folder.days()
