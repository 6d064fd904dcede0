"""Live views of the landing zone, built from object store event notifications instead of file listings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from lakeward.filesystem import Location
from lakeward.functions import keys
from lakeward.functions.days import floor_time, local_day, to_micros
from lakeward.operators.batches import is_folder_marker
from lakeward.operators.sessions import merge_sessions
from lakeward.scratch import materialize
from lakeward.settings import DEFAULTS, Settings
from lakeward.sources.keyed_table import DELETED, KeyedTable, bucket
from lakeward.sources.notices import file_changes, is_created
from lakeward.streaming.live_table import LiveTable

LATE_AFTER = timedelta(minutes=10)
BURST_GAP = timedelta(minutes=5)


class MarkedFolders(LiveTable):
    """Folders that received a marker file, dated by the earliest marker. Emits exactly one run request per folder."""

    schema = "source_prefix string, run_key string, marker_time timestamp_ltz, bronze_day date, marker_events bigint"
    key = ("source_prefix",)

    def __init__(self, folder: Location, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        schema = "source_prefix string, run_key string, marker_time timestamp_ltz, batch_id bigint"
        self._requests = KeyedTable(
            folder / "run_requests", schema, self.key, self.partition()
        )

    def partition(self) -> Column:
        return bucket("source_prefix")

    def run_requests(self) -> DataFrame:
        """Return each folder's original run request. A late event with an earlier timestamp does not reissue it."""
        return self._requests.read()

    def updates(self, stream: DataFrame) -> DataFrame:
        markers = stream.where(
            is_created() & is_folder_marker(self.settings)
        ).dropDuplicates(["event_id"])
        folders = markers.groupBy(keys.parent_folder().alias("source_prefix")).agg(
            F.min("event_time").alias("marker_time"), count("*").alias("marker_events")
        )
        return folders.withColumns(
            {
                "run_key": keys.run_key("source_prefix"),
                "bronze_day": local_day("marker_time", self.settings.time_zone),
            }
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        folders = materialize(batch_df, self.spark)
        existing_requests = self._requests.read(self._requests.partitions_of(folders))
        new_folders = folders.join(existing_requests, "source_prefix", "left_anti")
        self._requests.upsert(new_folders.withColumn("batch_id", lit(batch_id)))
        return folders


class HourlyRates(LiveTable):
    """Files created, files removed and bytes added in the landing zone per UTC hour."""

    schema = (
        "hour_start timestamp_ltz, created_files bigint, removed_files bigint, created_bytes bigint, "
        "markers bigint, late_events bigint"
    )
    key = ("hour_start",)

    def updates(self, stream: DataFrame) -> DataFrame:
        in_landing_zone = col("object_key").startswith(
            self.settings.required("landing_prefix")
        )
        events = (
            file_changes(stream).where(in_landing_zone).dropDuplicates(["event_id"])
        )
        delay_micros = unix_micros("queued_at") - unix_micros("event_time")
        return events.groupBy(
            floor_time("event_time", timedelta(hours=1)).alias("hour_start")
        ).agg(
            count_if(is_created()).alias("created_files"),
            count_if(~is_created()).alias("removed_files"),
            zeroifnull(F.sum(when(is_created(), col("size")))).alias("created_bytes"),
            count_if(is_created() & keys.is_marker()).alias("markers"),
            count_if(delay_micros > to_micros(LATE_AFTER)).alias("late_events"),
        )


class ObjectInventory(LiveTable):
    """The current file inventory. Streaming state retains tombstones, so late events cannot restore deleted files."""

    schema = (
        "object_key string, size bigint, last_modified timestamp_ltz, event_id bigint"
    )
    key = ("object_key",)

    def partition(self) -> Column:
        return bucket("object_key")

    def updates(self, stream: DataFrame) -> DataFrame:
        event = struct(
            col("event_time").alias("last_modified"),
            "event_id",
            "size",
            (~is_created()).alias(DELETED),
        )
        latest_events = (
            file_changes(stream).groupBy("object_key").agg(F.max(event).alias("event"))
        )
        return latest_events.select("object_key", "event.*")


class UploadBursts(LiveTable):
    """Uploads sessionized into bursts per top-level folder. A late event may extend a burst or merge two."""

    schema = (
        "top_folder string, burst_start timestamp_ltz, burst_end timestamp_ltz, files bigint, bytes bigint, "
        "markers bigint"
    )
    key = ("top_folder", "burst_start")

    def partition(self) -> Column:
        return bucket("top_folder")

    def read(self) -> DataFrame:
        return (
            super().read().withColumn("has_marker", col("markers") > 0).drop("markers")
        )

    def updates(self, stream: DataFrame) -> DataFrame:
        landing_prefix = self.settings.required("landing_prefix")
        in_named_folder = keys.in_subfolder(landing_prefix) & ~col(
            "object_key"
        ).startswith(f"{landing_prefix}/")
        uploads = stream.where(
            is_created() & keys.is_file() & in_named_folder
        ).dropDuplicates(["event_id"])
        return uploads.select(
            keys.child_folder(landing_prefix).alias("top_folder"),
            col("event_time").alias("burst_start"),
            col("event_time").alias("burst_end"),
            lit(1).alias("files"),
            zeroifnull("size").alias("bytes"),
            keys.is_marker().cast("int").alias("markers"),
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge new uploads into stored bursts, since Spark's session windows only emit after the watermark passes."""
        uploads = materialize(batch_df, self.spark)
        candidates = self._table.read(self._table.partitions_of(uploads))
        existing = candidates.join(
            uploads.select("top_folder").distinct(), "top_folder", "left_semi"
        )
        intervals = uploads.withColumn("fresh", lit(1)).unionByName(
            existing.withColumn("fresh", lit(0))
        )
        sum_columns = ["files", "bytes", "markers", "fresh"]
        bursts = materialize(
            merge_sessions(
                intervals,
                "top_folder",
                "burst_start",
                "burst_end",
                BURST_GAP,
                sum_columns,
            )
        )
        deletes = existing.join(bursts, list(self.key), "left_anti").withColumn(
            DELETED, lit(True)
        )
        upserts = (
            bursts.where(col("fresh") > 0).drop("fresh").withColumn(DELETED, lit(False))
        )
        return upserts.unionByName(deletes)
