"""Standard data quality tests for the lake table, run after each load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, zeroifnull

from lakeward.functions.days import collect_distinct_days, on_days
from lakeward.functions.records import RECORD_COLUMNS, with_parsed_fields
from lakeward.scratch import local_table
from lakeward.session import run_concurrently
from lakeward.settings import DEFAULTS, Settings
from lakeward.sources.run_history import successful_loads

ACCEPTED_STATUSES = ("ok", "low", "error")


@dataclass(frozen=True)
class DataTestResults:
    """The number of failing rows for each test."""

    failures: dict[str, int]

    @property
    def passed(self) -> bool:
        """Whether all tests have zero failing rows."""
        return not any(self.failures.values())

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the results as a DataFrame with one row per test."""
        rows = [(name, count, count == 0) for name, count in self.failures.items()]
        return local_table(
            spark, rows, "test_name string, failures bigint, passed boolean"
        )


def run_data_tests(
    df: DataFrame, runs: DataFrame, settings: Settings = DEFAULTS
) -> DataTestResults:
    """Run all tests without stopping on failure. All except the ID uniqueness test share one scan."""
    loaded_days = collect_distinct_days(successful_loads(runs, settings), "target_day")
    failure_conditions = {
        **{f"not_null_{name}": col(name).isNull() for name in RECORD_COLUMNS},
        "valid_timestamp": col("timestamp").isNotNull() & col("record_time").isNull(),
        "accepted_status": ~col("status").isin(*ACCEPTED_STATUSES),
        "day_has_run": ~on_days(loaded_days),
    }
    row_checks = with_parsed_fields(df, "record_time", "status").agg(
        *[
            count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ]
    )
    duplicate_ids = (
        df.dropna(subset="record_id")
        .groupBy("record_id")
        .count()
        .where(col("count") > 1)
    )
    uniqueness_check = duplicate_ids.agg(
        zeroifnull(F.sum("count")).alias("unique_record_id")
    )
    row_failures, id_failures = run_concurrently(
        df.sparkSession, row_checks.first, uniqueness_check.first
    )
    return DataTestResults(row_failures.asDict() | id_failures.asDict())
