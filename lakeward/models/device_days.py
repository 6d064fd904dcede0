"""Materialized measurement statistics per camera and capture day, refreshed incrementally after loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    count,
    count_if,
    explode,
    try_divide,
)

from lakeward.filesystem import Location
from lakeward.functions.days import collect_distinct_days, lake_day, local_day, on_days
from lakeward.functions.records import (
    RECORD_COLUMNS,
    is_error,
    measured_value,
    with_parsed_fields,
)
from lakeward.reports.cameras import with_device
from lakeward.scratch import materialize
from lakeward.settings import DEFAULTS, Settings
from lakeward.sources.keyed_table import KeyedTable

_KEY = ["device", "local_day"]
_SCHEMA = (
    "device string, local_day date, readings bigint, errors bigint, measured bigint, "
    "mean_value double, min_value double, max_value double, last_time timestamp_ltz, lake_days array<date>"
)


class DeviceDailyStats:
    """A table with one row per ``device`` and capture date (``local_day``), stored in ``folder``.

    Each row tracks the lake partitions that contain its readings, so a refresh can prune all others.
    """

    def __init__(self, folder: Location, settings: Settings = DEFAULTS):
        self._table = KeyedTable(folder, _SCHEMA, _KEY)
        self._local_day = local_day("record_time", settings.time_zone).alias(
            "local_day"
        )

    def read(self) -> DataFrame:
        """Return the statistics as of the last build or refresh."""
        return self._table.read().drop("lake_days")

    def build(self, df: DataFrame) -> None:
        """Aggregate all rows of ``df`` and upsert the results."""
        self._table.upsert(self._summarise(df))

    def refresh(self, df: DataFrame, loaded_df: DataFrame) -> None:
        """Recompute every device and day in ``loaded_df``, however old, from the full post-load table ``df``.

        Incrementing the stored counts could double count, because a load may contain duplicates of earlier readings.
        """
        parsed = with_parsed_fields(loaded_df, "record_time")
        camera_days = (
            parsed.select("intrinsics", self._local_day, lake_day().alias("lake_day"))
            .dropna()
            .distinct()
        )
        affected_keys = materialize(
            with_device(camera_days).select(*_KEY, "lake_day").distinct()
        )
        prior_partitions = (
            self._table.read()
            .join(affected_keys, _KEY, "left_semi")
            .select(explode("lake_days"))
        )
        pruned = df.where(
            on_days(
                collect_distinct_days(
                    affected_keys.select("lake_day").union(prior_partitions), "lake_day"
                )
            )
        )

        # Filter out other capture days by timestamp alone, before any shuffle or JSON parsing.
        with_local_day = with_parsed_fields(pruned, "record_time").select(
            "*", self._local_day
        )
        # Safe to broadcast: there is only one row per date.
        candidates = with_local_day.join(
            broadcast(affected_keys.select("local_day").distinct()),
            "local_day",
            "left_semi",
        )
        self._table.upsert(
            self._summarise(candidates).join(affected_keys, _KEY, "left_semi")
        )

    def _summarise(self, df: DataFrame) -> DataFrame:
        deduplicated = df.groupBy(*RECORD_COLUMNS).agg(
            F.max(lake_day()).alias("lake_day")
        )
        parsed = with_parsed_fields(
            deduplicated, "record_time", "status", "value"
        ).dropna(subset="record_time")
        partial_stats = parsed.groupBy("intrinsics", self._local_day, "lake_day").agg(
            count("*").alias("readings"),
            count_if(is_error()).alias("errors"),
            count(measured_value()).alias("measured"),
            F.sum(measured_value()).alias("value_sum"),
            F.min(measured_value()).alias("min_value"),
            F.max(measured_value()).alias("max_value"),
            F.max("record_time").alias("last_time"),
        )
        by_device_day = with_device(partial_stats).groupBy(_KEY)
        return by_device_day.agg(
            *[F.sum(name).alias(name) for name in ("readings", "errors", "measured")],
            try_divide(F.sum("value_sum"), F.sum("measured")).alias("mean_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.max("last_time").alias("last_time"),
            collect_set("lake_day").alias("lake_days"),
        )
