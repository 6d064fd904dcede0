"""Reports on ingest and consolidation run history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from lakeward.functions import keys
from lakeward.functions.days import floor_time, local_day, to_micros, seconds_between
from lakeward.operators.running import (
    percentile,
    ranked_values,
    with_running_aggregates,
)
from lakeward.settings import DEFAULTS, Settings
from lakeward.sources.bronze_csv import data_files
from lakeward.sources.run_history import with_target_day

HOUR = timedelta(hours=1)


def consolidation_targets(
    runs: DataFrame, listing: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each consolidation run's target day, paths and counts of files seen and missed.

    ``slipped`` flags runs whose start was delayed past local midnight. Files and runs are unioned into
    one timeline per day and counted with a running sum, which avoids joining each run to every file.
    """
    runs_with_day = with_target_day(runs, settings)
    file_arrivals = data_files(listing, settings).groupBy(
        col("bronze_day").alias("target_day"), col("last_modified").alias("started_at")
    )
    timeline = runs_with_day.unionByName(
        file_arrivals.count(), allowMissingColumns=True
    )
    # File rows have a null run_id, so they sort before a run with the same timestamp.
    running_counts = with_running_aggregates(
        timeline,
        ["target_day"],
        ["started_at", "run_id"],
        {"files": ("sum", zeroifnull("count"))},
    )

    bronze_prefix = keys.bronze_folder_col(settings.bronze_prefix, "target_day")
    silver_prefix = keys.silver_folder_col(settings.silver_prefix, "target_day")
    return running_counts.where(col("run_id").isNotNull()).select(
        "run_id",
        "target_day",
        bronze_prefix.alias("bronze_prefix"),
        concat(
            bronze_prefix, lit(keys.CONSOLIDATED_FOLDER + keys.CONSOLIDATED_CSV)
        ).alias("csv_key"),
        concat(silver_prefix, lit(keys.CONSOLIDATED_PARQUET)).alias("parquet_key"),
        (
            local_day("created_at", settings.time_zone)
            != local_day("started_at", settings.time_zone)
        ).alias("slipped"),
        col("files").alias("files_seen"),
        (col("files_total") - col("files")).alias("files_missed"),
    )


def daily_ingest_health(runs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return ingest run, failure and retry counts per local day, with exact wait and duration percentiles."""
    runs = runs.withColumn("run_day", local_day("created_at", settings.time_zone))
    has_prefix = col("source_prefix") != ""
    succeeded = col("status") == "SUCCESS"
    counts = runs.groupBy("run_day").agg(
        count("*").alias("runs"),
        count_if(succeeded).alias("succeeded"),
        count_if(col("status") == "FAILURE").alias("failed"),
        count_if(has_prefix).alias("named"),
    )
    # Every run after a folder's first is a retry, so only the day of the first run is needed.
    folders = (
        runs.where(has_prefix)
        .groupBy("source_prefix")
        .agg(F.min("run_day").alias("run_day"))
    )
    first_runs = folders.groupBy("run_day").agg(count("*").alias("first_runs"))

    intervals = runs.select(
        "run_day",
        seconds_between("created_at", "started_at").alias("wait"),
        when(succeeded, seconds_between("started_at", "ended_at")).alias("duration"),
    ).unpivot("run_day", ["wait", "duration"], "span", "seconds")
    is_wait = col("span") == "wait"
    ranked = ranked_values(
        intervals.where(col("seconds") >= 0), ["run_day", "span"], "seconds"
    )
    timings = ranked.groupBy("run_day").agg(
        percentile(50, is_wait).alias("wait_p50"),
        percentile(95, is_wait).alias("wait_p95"),
        percentile(50, ~is_wait).alias("duration_p50"),
        percentile(100, ~is_wait).alias("duration_max"),
    )
    retries = col("named") - zeroifnull("first_runs")
    daily_counts = counts.join(first_runs, "run_day", "left").withColumn(
        "retries", retries
    )
    return daily_counts.drop("named", "first_runs").join(timings, "run_day", "left")


def hourly_queue_depth(runs: DataFrame) -> DataFrame:
    """Return the number of ingest runs created and the starting and peak queue depth per UTC hour.

    Queue depth is a running sum of +1 for each enqueue and -1 for each dequeue.
    """
    dequeued_at = coalesce("started_at", "ended_at")
    was_queued = coalesce(dequeued_at > col("created_at"), lit(True))
    enqueues = runs.select(
        col("created_at").alias("at"),
        was_queued.cast("int").alias("step"),
        lit(1).alias("created"),
    )
    dequeues = runs.where(dequeued_at > col("created_at")).select(
        dequeued_at, lit(-1), lit(0)
    )

    bounds = runs.agg(
        *[
            unix_micros(floor_time(agg_fn("created_at"), HOUR))
            for agg_fn in (F.min, F.max)
        ]
    ).toDF("from", "to")
    hours = bounds.select(
        explode(sequence("from", "to", lit(to_micros(HOUR)))).alias("at")
    )
    hours = hours.select(
        timestamp_micros("at").alias("at"),
        lit(0).alias("step"),
        lit(True).alias("opens_hour"),
    )

    events = enqueues.union(dequeues).unionByName(hours, allowMissingColumns=True)
    net_changes = events.groupBy("at").agg(
        F.sum("step").alias("step"),
        F.sum("created").alias("created"),
        F.max("opens_hour").alias("opens_hour"),
    )
    depths = with_running_aggregates(
        net_changes, [], ["at"], {"waiting": ("sum", "step")}
    )
    hourly = depths.groupBy(floor_time("at", HOUR).alias("hour_start")).agg(
        zeroifnull(F.sum("created")).alias("created_runs"),
        F.max(when(col("opens_hour"), col("waiting"))).alias("waiting_at_start"),
        F.max("waiting").alias("peak_waiting"),
    )
    return hourly.dropna(subset="waiting_at_start")
