"""Per-camera reports. The data may be heavily skewed toward a single camera."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from lakeward.functions.days import floor_time
from lakeward.functions.records import (
    CALIBRATION_FIELDS,
    RECORD_COLUMNS,
    is_error,
    measured_value,
    with_parsed_fields,
)
from lakeward.operators.joins import lookup_join
from lakeward.operators.running import median, ranked_values
from lakeward.operators.sessions import merge_sessions
from lakeward.scratch import materialize

# Scale factor and recommended outlier threshold for the Iglewicz-Hoaglin modified z-score.
MAD_SCALE = 0.6745
OUTLIER_SCORE = 3.5


def distinct_readings(df: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate records across all days and parse ``fields``."""
    return with_parsed_fields(df.select(*RECORD_COLUMNS).distinct(), *fields)


def with_device(df: DataFrame) -> DataFrame:
    """Parse ``device`` from ``intrinsics`` and drop rows where it is null.

    A camera repeats the same ``intrinsics`` on every row, so aggregate by it first to reduce parsing.
    """
    return with_parsed_fields(df, "device").dropna(subset="device")


def sessionize_readings(
    df: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each camera's readings, splitting on inactivity longer than ``gap``. Sessions can span midnight."""
    readings = distinct_readings(df, "record_time", "status", "value").dropna(
        subset="record_time"
    )
    agg_exprs = {
        "readings": count("*"),
        "errors": count_if(is_error()),
        "value_sum": F.sum(measured_value()),
        "values": count(measured_value()),
    }
    spans = readings.groupBy(
        "intrinsics", floor_time("record_time", gap).alias("slot")
    ).agg(
        F.min("record_time").alias("session_start"),
        F.max("record_time").alias("session_end"),
        *[expr.alias(name) for name, expr in agg_exprs.items()],
    )
    sessions = merge_sessions(
        with_device(spans),
        "device",
        "session_start",
        "session_end",
        gap,
        list(agg_exprs),
    )
    return sessions.withColumn("mean_value", try_divide("value_sum", "values")).drop(
        "value_sum", "values"
    )


def calibration_history(
    df: DataFrame, slot_duration: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return each camera's periods of constant calibration and the change in ``fx`` between them.

    Runs of identical calibration are detected within short time slots, then numbered across slots
    using one summary row per slot. This avoids sorting a high-volume camera in a single task.
    """
    fields = ("device", "record_time", *CALIBRATION_FIELDS)
    observations = with_parsed_fields(df, *fields).select(*fields).dropna().distinct()
    slotted = observations.withColumns(
        {
            "slot": floor_time("record_time", slot_duration),
            "setting": struct(*CALIBRATION_FIELDS),
        }
    )

    slot_window = Window.partitionBy("device", "slot").orderBy(
        "record_time", *CALIBRATION_FIELDS
    )
    numbered = slotted.withColumn(
        "before", lag("setting").over(slot_window)
    ).withColumn("run", count_if(col("setting") != col("before")).over(slot_window))
    runs = materialize(
        numbered.groupBy("device", "slot", "run", "setting").agg(
            F.min("record_time").alias("first_time"),
            F.max("record_time").alias("last_time"),
            count("*").alias("observations"),
            F.max(when(col("setting") != col("before"), col("before.fx"))).alias(
                "fx_before"
            ),
        )
    )

    runs_with_offsets = runs.join(_slot_start_periods(runs), ["device", "slot"])
    previous_fx = when(col("run") == 0, col("fx_before_slot")).otherwise(
        col("fx_before")
    )
    period_no = (col("opening_period") + col("run")).alias("period_no")
    by_period = runs_with_offsets.groupBy(
        "device",
        period_no,
        *[col(f"setting.{name}").alias(name) for name in CALIBRATION_FIELDS],
    )
    return by_period.agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("observations").alias("observations"),
        F.max(col("setting.fx") - previous_fx).alias("fx_change"),
    )


def _slot_start_periods(runs: DataFrame) -> DataFrame:
    """Return each slot's first period number and, if that period is new, the previous ``fx``."""
    slots = runs.groupBy("device", "slot").agg(
        min_by("setting", "run").alias("first"),
        max_by("setting", "run").alias("last"),
        F.max("run").alias("changes"),
    )
    device_window = Window.partitionBy("device").orderBy("slot")
    lagged = slots.withColumn("before", lag("last").over(device_window))
    is_new_period = ~col("first").eqNullSafe(col("before"))
    cumulative_periods = F.sum(col("changes") + is_new_period.cast("int")).over(
        device_window
    )
    return lagged.select(
        "device",
        "slot",
        (cumulative_periods - col("changes")).alias("opening_period"),
        when(is_new_period, col("before.fx")).alias("fx_before_slot"),
    )


def find_outliers(df: DataFrame, limit: float = OUTLIER_SCORE) -> DataFrame:
    """Find outliers among valid measurements using each camera's exact median and median absolute deviation (MAD)."""
    measurements = with_device(
        distinct_readings(df, "status", "value").where(measured_value().isNotNull())
    )
    values = materialize(
        measurements.select("record_id", "timestamp", "device", "value")
    )

    medians = materialize(
        ranked_values(values, ["device"], "value")
        .groupBy("device")
        .agg(median().alias("median_value"))
    )
    with_medians = values.join(medians, "device")
    deviation = col("value") - col("median_value")
    device_mads = (
        ranked_values(with_medians, ["device"], F.abs(deviation))
        .groupBy("device")
        .agg(median().alias("mad"))
    )

    scored = lookup_join(with_medians, device_mads, "device").withColumn(
        "score", try_divide(MAD_SCALE * deviation, "mad")
    )
    return scored.where(F.abs("score") > limit).select(
        *values.columns, "median_value", "mad", "score"
    )
