"""Match each marker event with the CSV events in the same folder."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from lakeward.filesystem import Location
from lakeward.functions import keys
from lakeward.functions.days import to_micros
from lakeward.operators.joins import lookup_join
from lakeward.operators.running import with_running_aggregates
from lakeward.scratch import materialize
from lakeward.settings import DEFAULTS, Settings
from lakeward.sources.keyed_table import KeyedTable
from lakeward.sources.notices import is_created
from lakeward.streaming.live_table import LiveTable

MATCH_WITHIN = timedelta(minutes=10)
_MATCH_WINDOW_MICROS = to_micros(MATCH_WITHIN)


class BatchReadiness(LiveTable):
    """Tracks, for each marker event, the number of CSV events within ten minutes and when it became ready."""

    schema = (
        "event_id bigint, source_prefix string, marker_time timestamp_ltz, data_events bigint, state string, "
        "ready_at timestamp_ltz"
    )
    key = ("event_id",)

    def __init__(self, folder: Location, settings: Settings = DEFAULTS):
        super().__init__(folder, settings)
        schema = "event_id bigint, source_prefix string, at bigint, is_marker boolean"
        self._seen = KeyedTable(
            folder / "notices", schema, self.key, _day_number(col("at"))
        )

    def partition(self) -> Column:
        return _day_number(unix_micros("marker_time"))

    def updates(self, stream_df: DataFrame) -> DataFrame:
        in_folder = keys.in_subfolder(self.settings.required("landing_prefix"))
        return stream_df.where(
            is_created() & in_folder & (keys.is_marker() | keys.is_data_file_name())
        ).select(
            "event_id",
            keys.parent_folder().alias("source_prefix"),
            unix_micros("event_time").alias("at"),
            keys.is_marker().alias("is_marker"),
        )

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert the new events and recompute the markers within the match window of any of them."""
        new_events_df = materialize(batch_df.distinct(), self.spark)
        self._seen.upsert(new_events_df)
        # Read two windows either side: a marker within one window of a new event needs its own full window.
        shifted_df = new_events_df.select(
            "source_prefix", "at", explode(lit([-2, -1, 0, 1, 2])).alias("steps")
        )
        shifted_df = shifted_df.withColumn(
            "at", col("at") + col("steps") * _MATCH_WINDOW_MICROS
        )
        slots_df = shifted_df.groupBy("source_prefix", _slot_start()).agg(
            F.min(F.abs("steps")).alias("steps")
        )
        seen_df = self._seen.read(self._seen.partitions_of(shifted_df)).select(
            "*", _slot_start()
        )
        candidates_df = lookup_join(seen_df, slots_df, ["source_prefix", "slot"])
        return _count_matches(
            candidates_df.where(~col("is_marker") | (col("steps") <= 1))
        )


def _day_number(epoch_micros: Column) -> Column:
    return floor(epoch_micros / to_micros(timedelta(days=1)))


def _slot_start() -> Column:
    """Return the start of the ten-minute tumbling window that contains ``at``."""
    return (col("at") - pmod("at", lit(_MATCH_WINDOW_MICROS))).alias("slot")


def _count_matches(events_df: DataFrame) -> DataFrame:
    """Count matches with a per-folder sweep line in descending time order, avoiding a range join.

    Each CSV event contributes +1 ten minutes after its timestamp and -1 ten minutes before it. At
    a marker, the running sum is the match count and the running minimum is the earliest match time.
    """
    event_time = col("at")

    def make_point(time: Column, step: int, data_at: Column | None = None) -> Column:
        return struct(
            time.alias("time"),
            lit(step).alias("step"),
            lit(data_at).cast("long").alias("data_at"),
        )

    bounds = array(
        make_point(event_time + _MATCH_WINDOW_MICROS, 1, event_time),
        make_point(event_time - _MATCH_WINDOW_MICROS, -1),
    )
    points = when(col("is_marker"), array(make_point(event_time, 0))).otherwise(bounds)
    cumulative_df = with_running_aggregates(
        events_df.select("source_prefix", "event_id", inline(points)),
        ["source_prefix"],
        [desc("time"), desc("step"), "event_id"],
        {"data_events": ("sum", "step"), "earliest": ("min", "data_at")},
    )
    is_ready = col("data_events") > 0
    return cumulative_df.where(col("step") == 0).select(
        "event_id",
        "source_prefix",
        timestamp_micros("time").alias("marker_time"),
        "data_events",
        when(is_ready, "ready").otherwise("no_data").alias("state"),
        when(is_ready, timestamp_micros(greatest("time", "earliest"))).alias(
            "ready_at"
        ),
    )
