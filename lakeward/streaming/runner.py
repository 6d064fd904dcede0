"""Start a streaming query that either polls continuously or processes its backlog and stops."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lakeward import scratch
from lakeward.filesystem import Location

Sink = Callable[[DataFrame, int], None]


def start_stream(
    df: DataFrame,
    sink: Sink,
    checkpoint: Location,
    poll_seconds: int | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write ``df`` to ``sink`` every ``poll_seconds``, or with an ``availableNow`` trigger if that is unset.

    On restart the last micro-batch is replayed with the same batch ID, so the sink must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope():
            sink(batch_df, batch_id)

    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint.uri
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()
