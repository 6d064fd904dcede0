"""Expire old bronze partitions after verifying that their records are in the lake table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from lakeward.functions.days import collect_distinct_days, lake_day, on_days, target_day
from lakeward.functions.keys import is_data_file_name, parse_bronze_day
from lakeward.functions.records import fingerprint
from lakeward.functions.sql_text import in_values
from lakeward.jobs.ledger import FileLedger
from lakeward.lakehouse import Lakehouse
from lakeward.operators.multiset import count_occurrences
from lakeward.scratch import local_table, materialize
from lakeward.sources.bronze_csv import BronzeCsv
from lakeward.sources.csv_blocks import READABLE


def expire_bronze(
    lake: Lakehouse, today: date | None = None, retention_days: int = 7
) -> DataFrame:
    """Delete the files of every bronze day that is past retention and fully loaded into the table.

    Unreadable data files are retained because their contents cannot be verified as loaded.
    Later loads never overwrite an expired day; they append its late-arriving files. Returns each day's
    action and its ``deleted_`` metrics, named ``hidden_`` if the store only soft-deletes.
    """
    cutoff_day = (today or target_day(None, 0, lake.settings.time_zone)) - timedelta(
        days=retention_days
    )
    ledger = FileLedger(lake)
    files = lake.bronze_files()
    listing_df = _with_bronze_day(files.listing(), lake)
    days = collect_distinct_days(listing_df, "bronze_day")

    record_fingerprint = when(col("row_no").isNotNull(), fingerprint()).alias("record")
    parsed_df = materialize(
        BronzeCsv(files, lake.settings)
        .rows()
        .select("object_key", "bronze_day", "status", record_fingerprint)
    )
    unloaded_counts = _count_unloaded_records(
        parsed_df.select("bronze_day", "record").dropna(), lake, days
    )
    actions = {
        day: (
            "keep_recent"
            if day >= cutoff_day
            else "keep_unloaded" if day in unloaded_counts else "expire"
        )
        for day in days
    }

    expiring_days = [day for day in days if actions[day] == "expire"]
    unreadable_df = parsed_df.where(col("status") != READABLE)
    to_delete_df = materialize(
        listing_df.where(in_values("bronze_day", expiring_days)).join(
            unreadable_df, "object_key", "left_anti"
        )
    )
    if expiring_days:
        ledger.expire(to_delete_df.where(is_data_file_name()), expiring_days)
        lake.store.delete(to_delete_df, lake.settings.bronze_prefix)

    actions_df = local_table(
        lake.spark,
        [(day, actions[day], unloaded_counts.get(day, 0)) for day in days],
        "bronze_day date, action string, unloaded_records bigint",
    )
    metric_prefix = "deleted" if lake.store.erases else "hidden"
    deleted_stats_df = to_delete_df.groupBy("bronze_day").agg(
        count("*").alias(f"{metric_prefix}_files"),
        F.sum("size").alias(f"{metric_prefix}_bytes"),
    )
    remaining_stats_df = (
        _with_bronze_day(lake.bronze_files().listing(), lake)
        .groupBy("bronze_day")
        .agg(count("*").alias("remaining_files"))
    )
    return (
        actions_df.join(deleted_stats_df, "bronze_day", "left")
        .join(remaining_stats_df, "bronze_day", "left")
        .fillna(0)
    )


def _with_bronze_day(listing_df: DataFrame, lake: Lakehouse) -> DataFrame:
    return listing_df.withColumn(
        "bronze_day", parse_bronze_day(lake.settings.bronze_prefix)
    ).dropna(subset="bronze_day")


def _count_unloaded_records(
    bronze_df: DataFrame, lake: Lakehouse, days: list[date]
) -> dict[date, int]:
    """Count each day's bronze records missing from the matching table partition, omitting days with none."""
    lake.table.recover()
    lake_df = (
        lake.table.read()
        .where(on_days(days))
        .select(lake_day().alias("bronze_day"), fingerprint().alias("record"))
    )
    missing_df = count_occurrences(in_bronze=bronze_df, in_lake=lake_df).where(
        col("in_lake") == 0
    )
    return dict(missing_df.groupBy("bronze_day").sum("in_bronze").collect())
