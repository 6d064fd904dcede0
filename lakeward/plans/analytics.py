"""Reports, sketches and ML models over the lake table."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeward.functions.days import target_day
from lakeward.learning.camera_types import CameraTypeModel, distinct_calibrations
from lakeward.learning.daily_volume import forecast_volume
from lakeward.learning.move_duration import MoveDurationModel, measured_moves
from lakeward.plans.working_copy import SNAPSHOT_TIME
from lakeward.reports import cameras, lake, sketches
from lakeward.scratch import new_folder
from lakeward.settings import DEFAULTS
from lakeward.sources.snapshot import Snapshot


def lake_missing_days(
    spark: SparkSession, folder: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the days missing from the table up to yesterday, with the sources available to backfill them."""
    snapshot = Snapshot(spark, folder)
    return lake.missing_days(
        snapshot.table("lake_records"),
        snapshot.table("consolidation_runs"),
        snapshot.table("silver_records"),
        snapshot.files("bronze_objects").listing(),
        through=target_day(now, -1, DEFAULTS.time_zone),
    )


def lake_double_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days that were appended more than once because of a rerun."""
    snapshot = Snapshot(spark, folder)
    return lake.double_loads(
        snapshot.table("lake_records"), snapshot.table("consolidation_runs")
    )


def lake_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each string column by month: nulls, cardinality, lengths and most frequent value."""
    return lake.column_profile(Snapshot(spark, folder).table("lake_records"))


def record_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate record ids, whether their rows are identical or conflicting."""
    return lake.duplicate_ids(Snapshot(spark, folder).table("lake_records"))


def record_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lag between capture dates and the partition date for each day."""
    return lake.arrival_lag(Snapshot(spark, folder).table("lake_records"))


def json_key_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the keys and value types in the two JSON columns."""
    return lake.json_key_profile(Snapshot(spark, folder).table("lake_records"))


def calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up volume, cameras and measurement quality by day, month, year and overall."""
    return lake.period_totals(Snapshot(spark, folder).table("lake_records"))


def calibration_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each camera's calibration history."""
    return cameras.calibration_history(Snapshot(spark, folder).table("lake_records"))


def capture_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each camera's readings into sessions."""
    return cameras.sessionize_readings(Snapshot(spark, folder).table("lake_records"))


def value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the measurements that are outliers for their camera."""
    return cameras.find_outliers(Snapshot(spark, folder).table("lake_records"))


def approx_distinct_records(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct record id counts per day, per month and overall from stored daily sketches."""
    id_sketches = sketches.DistinctIds(new_folder(spark, "distinct-ids"))
    id_sketches.update(Snapshot(spark, folder).table("lake_records"))
    return id_sketches.per_period()


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of measured values per month and model."""
    return sketches.value_quantiles(Snapshot(spark, folder).table("lake_records"))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent record ids and cameras in the table."""
    return sketches.hot_keys(Snapshot(spark, folder).table("lake_records"))


def approx_already_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """Check silver record ids against a stored Bloom filter of the lake table's ids."""
    snapshot = Snapshot(spark, folder)
    filter_path = new_folder(spark, "id-filter")
    sketches.store_id_filter(snapshot.table("lake_records"), filter_path)
    screened_df = sketches.screen_ids(snapshot.table("silver_records"), filter_path)
    return screened_df.withColumnRenamed("incoming_rows", "silver_rows")


def calibration_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster distinct calibrations into camera types and return each with its type and distance to the centre."""
    calibrations_df = distinct_calibrations(
        Snapshot(spark, folder).table("lake_records")
    )
    model = CameraTypeModel(new_folder(spark, "types"))
    model.learn(calibrations_df)
    return model.assign(calibrations_df)


def ingest_duration_model(
    spark: SparkSession,
    folder: str,
    learn_before: datetime = datetime(2025, 3, 26, tzinfo=UTC),
) -> DataFrame:
    """Train on moves created before ``learn_before`` and return predicted and actual durations for the rest."""
    snapshot = Snapshot(spark, folder)
    model_path = new_folder(spark, "durations")
    features_df = measured_moves(
        snapshot.table("ingest_runs"), snapshot.table("upload_events")
    )
    is_training = col("created_at") < lit(learn_before)
    MoveDurationModel(model_path).learn(features_df.where(is_training))
    return MoveDurationModel(model_path).predict(
        features_df.where(~is_training).drop("created_at")
    )


def daily_volume_forecast(
    spark: SparkSession, folder: str, first_day: date = date(2025, 2, 5)
) -> DataFrame:
    """Return forecast and actual daily volume for the four weeks starting on ``first_day``."""
    return forecast_volume(Snapshot(spark, folder).table("lake_records"), first_day)
