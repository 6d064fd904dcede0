"""Daily reconciliation of the lake table against an upstream zone.

Each report counts the rows on both sides, plus the table's ``missing`` and ``surplus`` rows.
Comparisons count duplicates and use null-safe equality.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from lakeward.functions.days import collect_distinct_days, lake_day, on_days
from lakeward.functions.records import fingerprint
from lakeward.operators.multiset import count_occurrences
from lakeward.scratch import local_table
from lakeward.settings import DEFAULTS, Settings
from lakeward.sources.bronze_csv import BronzeCsv, data_files
from lakeward.sources.object_store import FileSet


def reconcile_bronze(
    files: FileSet, lake_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the lake table against bronze, returning one row per bronze day that has a data file."""
    days = collect_distinct_days(data_files(files.listing(), settings), "bronze_day")
    return _compare("bronze", BronzeCsv(files, settings).records(), lake_df, days)


def reconcile_silver(silver_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Reconcile the lake table against silver, returning one row per silver day.

    A day in the ``missing`` state can be repaired by appending rows; any other mismatch requires an overwrite.
    """
    records = silver_df.withColumn("silver_day", lake_day())
    return _compare(
        "silver", records, lake_df, collect_distinct_days(records, "silver_day")
    )


def _compare(
    zone: str, source_df: DataFrame, lake_df: DataFrame, days: list[date]
) -> DataFrame:
    day_col = f"{zone}_day"
    record_hash = fingerprint().alias("record")
    counts = count_occurrences(
        in_zone=source_df.select(day_col, record_hash),
        in_lake=lake_df.where(on_days(days)).select(
            lake_day().alias(day_col), record_hash
        ),
    )
    totals = counts.groupBy(day_col).agg(
        F.sum("in_zone").alias(f"{zone}_rows"),
        F.sum("in_lake").alias("lake_rows"),
        F.sum(_excess("in_zone", "in_lake")).alias("missing_rows"),
        F.sum(_excess("in_lake", "in_zone")).alias("surplus_rows"),
    )
    has_missing = col("missing_rows") > 0
    has_surplus = col("surplus_rows") > 0
    state = (
        when(has_missing & has_surplus, "mixed")
        .when(has_missing, "missing")
        .when(has_surplus, "surplus")
        .otherwise("match")
    )
    date_spine = local_table(
        lake_df.sparkSession, [(day,) for day in days], f"{day_col} date"
    )
    return date_spine.join(totals, day_col, "left").fillna(0).withColumn("state", state)


def _excess(left_col: str, right_col: str) -> Column:
    return greatest(col(left_col) - col(right_col), lit(0))
