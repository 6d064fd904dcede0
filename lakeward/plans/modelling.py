"""Views, data tests, history tables and aggregates built on the lake table."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from lakeward.functions.days import lake_day
from lakeward.models.current_records import CurrentRecords
from lakeward.models.data_tests import run_data_tests
from lakeward.models.device_days import DeviceDailyStats
from lakeward.models.history import History
from lakeward.models.project import Project, run_sql
from lakeward.plans.working_copy import create_read_only_copy
from lakeward.scratch import local_table, new_folder
from lakeward.sources.snapshot import Snapshot

log = logging.getLogger(__name__)

MONTHLY_REPEATS = """
SELECT year, month, days, row_count, repeated_rows, rows_without_id
FROM (
    SELECT year, month, count(*) AS days, sum(row_count - distinct_rows) AS repeated_rows
    FROM {{ ref('daily_counts') }}
    GROUP BY year, month
)
JOIN (
    SELECT year, month, count(*) AS row_count, count_if(record_id IS NULL) AS rows_without_id
    FROM {{ ref('lake') }}
    GROUP BY year, month
) USING (year, month)
"""


def view_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Create and read the daily counts view."""
    return Project(create_read_only_copy(Snapshot(spark, folder))).view("daily_counts")


def model_typed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Create and read the view that parses raw strings into typed columns."""
    return Project(create_read_only_copy(Snapshot(spark, folder))).view("typed_records")


def lake_adhoc_sql(
    spark: SparkSession,
    folder: str,
    statement: str = MONTHLY_REPEATS,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL against the table and the standard views it references. Defaults to monthly duplicate counts."""
    lake = create_read_only_copy(Snapshot(spark, folder))
    Project(lake).create_views_for(statement)
    return run_sql(lake, statement, parameters)


def models_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the standard project and return one row per view, test and snapshot, in the order they started."""
    results = Project(create_read_only_copy(Snapshot(spark, folder))).build()
    rows = [(step, *result) for step, result in enumerate(results, 1)]
    return local_table(
        spark,
        rows,
        "step int, kind string, name string, status string, row_count bigint",
    )


def model_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Run the lake table's data tests and return one row per test with its failures."""
    snapshot = Snapshot(spark, folder)
    results = run_data_tests(
        snapshot.table("lake_records"), snapshot.table("consolidation_runs")
    )
    log.info("data tests %s", "passed" if results.passed else "failed")
    return results.as_table(spark)


def model_snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the history without the latest month, merge that month in, and return each record's validity periods."""
    records_df = (
        Snapshot(spark, folder).table("lake_records").withColumn("lake_day", lake_day())
    )
    latest_month = records_df.agg(trunc(F.max("lake_day"), "month")).first()[0]
    history = History(new_folder(spark, "history"))
    history.merge(records_df.where(col("lake_day") < latest_month))
    history.merge(records_df)
    return history.read()


def current_records_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert silver into a table built from the lake and return the latest version of each record."""
    snapshot = Snapshot(spark, folder)
    current_records = CurrentRecords(new_folder(spark, "current"))
    current_records.build(snapshot.table("lake_records"))
    current_records.merge(snapshot.table("silver_records"))
    return current_records.read()


def model_incremental_device_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return stats per camera and capture day, built from the lake and incrementally refreshed with silver."""
    snapshot = Snapshot(spark, folder)
    daily_stats = DeviceDailyStats(new_folder(spark, "device-days"))
    existing_df = snapshot.table("lake_records")
    incoming_df = snapshot.table("silver_records")
    daily_stats.build(existing_df)
    daily_stats.refresh(existing_df.unionByName(incoming_df), incoming_df)
    return daily_stats.read()
