"""Object store event notifications. Events may be late, out of order, duplicated or lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lakeward.functions.keys import is_file

NOTICE_SCHEMA = (
    "event_id bigint, event_type string, object_key string, size bigint, "
    "event_time timestamp_ltz, queued_at timestamp_ltz"
)


def is_created() -> Column:
    """Return a predicate matching events for new or overwritten objects."""
    return col("event_type") == "created"


def file_changes(events: DataFrame) -> DataFrame:
    """Return file creation and removal events, excluding test events and folder placeholders."""
    return events.where(col("event_type").isin("created", "removed") & is_file())
