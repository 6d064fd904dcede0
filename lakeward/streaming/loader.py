"""Load bronze CSV files as they arrive, so late-arriving folders still reach the correct daily partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import StreamingQuery

from lakeward.functions.days import collect_distinct_days
from lakeward.jobs.bronze_load import BronzeLoad
from lakeward.jobs.ledger import FileLedger
from lakeward.lakehouse import Lakehouse
from lakeward.scratch import materialize
from lakeward.sources.bronze_csv import data_files, is_data_file
from lakeward.streaming.runner import start_stream


def start_loader(
    lake: Lakehouse, new_objects: DataFrame, poll_seconds: int | None = None
) -> StreamingQuery:
    """Append the records of each data file in the ``new_objects`` stream exactly once.

    ``new_objects`` has a listing row for each new object and may redeliver it at any time. Unreadable
    files are reported and skipped, then retried if they are redelivered.
    """
    lake.table.create()

    def load_batch(batch_df: DataFrame, _: int) -> None:
        latest = max_by(struct(*batch_df.columns), "last_modified").alias("file")
        files = (
            batch_df.where(is_data_file(lake.settings))
            .groupBy("object_key")
            .agg(latest)
            .select("file.*")
        )
        files = materialize(files, lake.spark)
        ledger = FileLedger(lake)
        new_files = ledger.unseen(
            files, collect_distinct_days(data_files(files, lake.settings), "bronze_day")
        )
        load = BronzeLoad(
            lake, lake.store.announced(new_files), lake.table.record_columns()
        )
        load.report()
        if load.days:
            records = load.records(load.days)
            ledger.add(records, load.days, {"table": load.lake_rows(records)})

    return start_stream(
        new_objects, load_batch, lake.state / "loader" / "checkpoint", poll_seconds
    )
