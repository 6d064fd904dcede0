"""Forecast daily record volume for capacity planning and detecting incomplete loads."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    median,
    percentile,
    weekday,
    when,
)

from lakeward.functions.days import day_range, lake_day
from lakeward.reports.lake import daily_volumes
from lakeward.scratch import local_table, materialize

RECENT_DAYS = 28


def forecast_volume(
    df: DataFrame, first_day: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast distinct row counts for ``horizon_days`` days from ``first_day``, with actuals where available.

    Only earlier days are used for training, and empty days are treated as missing. The prediction is
    the weekday median times a recent level factor. Medians are robust to partial and duplicate loads,
    and the factor applies only when three quarters of the recent days deviate in the same direction.
    """
    horizon = day_range(first_day, first_day + timedelta(days=horizon_days - 1))
    volumes_df = materialize(
        daily_volumes(df.where(lake_day() <= horizon[-1])).withColumn(
            "weekday", weekday("lake_day")
        )
    )
    history_df = volumes_df.where(col("lake_day") < first_day)
    weekday_medians_df = history_df.groupBy("weekday").agg(
        median("distinct_rows").alias("usual")
    )

    is_recent = col("lake_day") >= first_day - timedelta(days=RECENT_DAYS)
    ratio = when(is_recent, col("distinct_rows") / col("usual"))
    overall_median, num_recent_days, quartiles = (
        history_df.join(weekday_medians_df, "weekday")
        .agg(
            median("distinct_rows"), count(ratio), percentile(ratio, [0.25, 0.5, 0.75])
        )
        .first()
    )
    has_level_shift = (
        num_recent_days >= RECENT_DAYS / 2 and not quartiles[0] <= 1 <= quartiles[2]
    )
    prediction = coalesce("usual", lit(overall_median).cast("double")) * (
        quartiles[1] if has_level_shift else 1.0
    )

    calendar_df = local_table(
        df.sparkSession,
        [(day, day.weekday()) for day in horizon],
        "lake_day date, weekday int",
    )
    return (
        calendar_df.join(weekday_medians_df, "weekday", "left")
        .join(volumes_df, "lake_day", "left")
        .select("lake_day", "distinct_rows", prediction)
        .toDF("forecast_day", "actual_rows", "predicted_rows")
    )
