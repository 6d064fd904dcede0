"""The latest version of each record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from lakeward.filesystem import Location
from lakeward.functions.days import lake_day
from lakeward.functions.records import CONTENT_COLUMNS
from lakeward.models.history import RECORD_STATE_SCHEMA
from lakeward.sources.keyed_table import KeyedTable


class CurrentRecords:
    """A table with one row per record ID, stored in ``folder``.

    ``action`` is ``kept`` for rows from the initial build, and ``inserted`` or ``updated`` for merged rows.
    """

    def __init__(self, folder: Location):
        self._table = KeyedTable(
            folder,
            f"{RECORD_STATE_SCHEMA}, lake_day date, action string",
            ["record_id"],
        )

    def read(self) -> DataFrame:
        """Return the latest record for each ID, with its ``lake_day`` and ``action``."""
        return self._table.read()

    def build(self, df: DataFrame) -> None:
        """Upsert the latest row for each ID in ``df``."""
        self._table.upsert(
            _latest_per_id(df).select(
                "record_id", "winner.*", lit("kept").alias("action")
            )
        )

    def merge(self, df: DataFrame) -> None:
        """Insert new IDs, and update existing ones if the incoming row differs and is from the same or a later day."""
        existing = self.read().select(
            "record_id", struct("lake_day", *CONTENT_COLUMNS).alias("stored")
        )
        should_update = (col("winner.lake_day") >= col("stored.lake_day")) & (
            col("winner") != col("stored")
        )
        action = when(col("stored").isNull(), "inserted").when(should_update, "updated")
        classified = (
            _latest_per_id(df)
            .join(existing, "record_id", "left")
            .withColumn("action", action)
        )
        self._table.upsert(
            classified.select("record_id", "winner.*", "action").dropna(subset="action")
        )


def _latest_per_id(df: DataFrame) -> DataFrame:
    """Return the latest row per ID, taking the greatest on ties. ``max`` allows partial aggregation before the shuffle."""
    row = struct(lake_day().alias("lake_day"), *CONTENT_COLUMNS)
    return (
        df.dropna(subset="record_id")
        .groupBy("record_id")
        .agg(F.max(row).alias("winner"))
    )
