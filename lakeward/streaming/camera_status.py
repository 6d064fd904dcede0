"""Per-camera freshness and error counts, updated incrementally from appends to the lake table."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from lakeward.functions.days import lake_day, local_day
from lakeward.functions.records import is_error, with_parsed_fields
from lakeward.lakehouse import Lakehouse
from lakeward.streaming.live_table import LiveTable


class CameraStatus(LiveTable):
    """Per-camera status. ``last_time`` ignores timestamps after the row's partition date, which indicate clock skew."""

    schema = "device string, row_count bigint, error_rows bigint, first_day date, last_day date, last_time timestamp_ltz"
    key = ("device",)

    def updates(self, stream: DataFrame) -> DataFrame:
        records = with_parsed_fields(stream, "device", "status", "record_time").where(
            col("device").isNotNull()
        )
        has_valid_time = local_day("record_time", self.settings.time_zone) <= lake_day()
        return records.groupBy("device").agg(
            count("*").alias("row_count"),
            count_if(is_error()).alias("error_rows"),
            F.min(lake_day()).alias("first_day"),
            F.max(lake_day()).alias("last_day"),
            F.max(when(has_valid_time, col("record_time"))).alias("last_time"),
        )


def camera_status(lake: Lakehouse) -> CameraStatus:
    """Return the status table for the lake table's current generation."""
    return CameraStatus(
        lake.state / "live" / "cameras" / f"generation-{lake.table.generation()}",
        lake.settings,
    )


def follow_cameras(lake: Lakehouse, poll_seconds: int | None = None) -> DataFrame:
    """Poll the lake table every ``poll_seconds``. If omitted, process the available data and return the status.

    Overwriting or compacting a partition rewrites its rows, which the stream would double-count. The
    status is therefore rebuilt from the table after either operation.
    """
    while True:
        generation = lake.table.generation()
        status = camera_status(lake)
        query = status.start(lake.table.read_appends(), poll_seconds)
        try:
            while not query.awaitTermination(lake.settings.poll_seconds):
                if lake.table.generation() != generation:
                    query.stop()
        except StreamingQueryException:
            if lake.table.generation() == generation:
                raise
        if lake.table.generation() == generation:
            return status.read()
