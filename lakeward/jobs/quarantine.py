"""Load valid records and quarantine invalid ones with their rejection reason and source location."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from lakeward.functions.days import (
    collect_distinct_days,
    lake_day,
    to_partition_columns,
)
from lakeward.functions.json_fields import is_json_object
from lakeward.functions.records import LAKE_SCHEMA, RECORD_COLUMNS, record_time
from lakeward.functions.sql_text import in_values
from lakeward.jobs.bronze_load import BronzeLoad
from lakeward.lakehouse import Lakehouse
from lakeward.scratch import materialize
from lakeward.session import run_concurrently
from lakeward.sources.lake_table import LakeTable

ACCEPTED = "accepted"


def verdict() -> Column:
    """Return the first validation rule a record fails, or ``accepted`` if it passes all of them."""
    return (
        when(col("record_id").isNull(), "missing_id")
        .when(record_time().isNull(), "bad_time")
        .when(~is_json_object("intrinsics"), "bad_intrinsics")
        .when(~is_json_object("results"), "bad_results")
        .otherwise(ACCEPTED)
    )


def load_valid_records(
    lake: Lakehouse, days: Collection[date] | None = None
) -> DataFrame:
    """Route records from the given bronze days (default: all) to the lake table or the quarantine table.

    Both tables are overwritten by day partition, so reruns are idempotent and corrected records leave
    quarantine. For expired days, only new files are appended. Returns every record with its verdict.
    """
    lake.table.create()
    lake.quarantine.create(
        f"object_key string, row_no bigint, verdict string, {LAKE_SCHEMA}"
    )

    load = BronzeLoad(lake, lake.bronze_files(days), lake.table.record_columns())
    overwrite_days = load.whole(load.readable_days())
    validated_df = materialize(load.records(load.days).withColumn("verdict", verdict()))

    def select_accepted(records_df: DataFrame) -> DataFrame:
        return load.lake_rows(
            _with_verdict(records_df).where(col("verdict") == ACCEPTED)
        )

    def select_rejected(records_df: DataFrame) -> DataFrame:
        columns = (
            "object_key",
            "row_no",
            "verdict",
            *RECORD_COLUMNS,
            *to_partition_columns("bronze_day"),
        )
        return (
            _with_verdict(records_df).where(col("verdict") != ACCEPTED).select(*columns)
        )

    def overwrite_partitions(table: LakeTable, df: DataFrame) -> None:
        table.replace_days(
            df, set(overwrite_days).difference(collect_distinct_days(df, lake_day()))
        )

    overwrite_df = validated_df.where(in_values("bronze_day", overwrite_days))
    run_concurrently(
        lake.spark,
        load.report,
        lambda: overwrite_partitions(lake.table, select_accepted(overwrite_df)),
        lambda: overwrite_partitions(lake.quarantine, select_rejected(overwrite_df)),
    )
    load.add_late_records(
        load.readable_days(), table=select_accepted, quarantine=select_rejected
    )
    return validated_df


def _with_verdict(df: DataFrame) -> DataFrame:
    return df if "verdict" in df.columns else df.withColumn("verdict", verdict())
