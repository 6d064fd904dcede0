"""Base class for materialized tables maintained by a streaming query."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeward.filesystem import Location
from lakeward.settings import DEFAULTS, Settings
from lakeward.sources.keyed_table import KeyedTable
from lakeward.streaming.runner import start_stream


class LiveTable(ABC):
    """An incrementally updated table, stored with its checkpoint in ``folder``.

    No watermark is set, so late data is never dropped. The result is therefore independent of
    arrival order, micro-batch boundaries and restarts.
    """

    schema: ClassVar[str]
    key: ClassVar[tuple[str, ...]]

    def __init__(self, folder: Location, settings: Settings = DEFAULTS):
        self.spark = folder.spark
        self.settings = settings
        self._folder = folder
        self._table = KeyedTable(
            folder / "table", self.schema, self.key, self.partition()
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self._table.read()

    def start(
        self, stream: DataFrame, poll_seconds: int | None = None
    ) -> StreamingQuery:
        """Process ``stream`` every ``poll_seconds``. If omitted, process the available data and stop."""
        return start_stream(
            self.updates(stream),
            self._store,
            self._folder / "checkpoint",
            poll_seconds,
            "update",
        )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all data currently available in ``stream``, then stop and return the table."""
        self.start(stream).awaitTermination()
        return self.read()

    def partition(self) -> Column | None:
        """Return a partition expression for a growing table, so a batch reads and rewrites only affected partitions."""
        return None

    @abstractmethod
    def updates(self, stream: DataFrame) -> DataFrame:
        """Define the streaming transformation, which runs in update output mode."""

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to upsert for one micro-batch of :meth:`updates`. Defaults to the batch itself."""
        return batch_df

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._table.position() == batch_id:
            # Already written before a restart. The batch must still be evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.upsert(self.changes(batch_df, batch_id), batch_id)
