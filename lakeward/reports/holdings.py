"""Daily row and file counts across lakehouse layers, for quick consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from lakeward.functions.days import collect_distinct_days, lake_day
from lakeward.functions.sql_text import in_values
from lakeward.lakehouse import Lakehouse
from lakeward.reports.lake import partition_stats
from lakeward.scratch import materialize
from lakeward.sources.bronze_csv import data_files
from lakeward.sources.day_store import count_by_day


def daily_inventory(lake: Lakehouse) -> DataFrame:
    """Count table rows, silver rows, daily CSV rows (null if unpublished) and data files for each day with records."""
    table_rows = col("row_count").alias("table_rows")
    table_counts = partition_stats(lake.table.read()).select(
        lake_day().alias("lake_day"), table_rows, "distinct_rows"
    )
    row_counts = materialize(
        table_counts.join(
            count_by_day(lake.silver.read(), "lake_day", "silver_rows"),
            "lake_day",
            "full",
        )
    )
    days = collect_distinct_days(row_counts, "lake_day")
    published_days = lake.daily_csv.existing(days)
    file_counts = _count_per_day(
        data_files(lake.bronze_files(days).listing(), lake.settings), "data_files"
    )
    csv_counts = _count_per_day(lake.daily_csv.read(published_days), "csv_rows")
    inventory = (
        row_counts.join(file_counts, "lake_day", "left")
        .join(csv_counts, "lake_day", "left")
        .fillna(0)
    )
    csv_rows = when(in_values("lake_day", published_days), col("csv_rows")).alias(
        "csv_rows"
    )
    return inventory.select(
        "lake_day", "table_rows", "silver_rows", "distinct_rows", "data_files", csv_rows
    )


def _count_per_day(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy(col("bronze_day").alias("lake_day")).agg(
        count("*").alias(count_col)
    )
