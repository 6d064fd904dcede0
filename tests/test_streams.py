"""Tests that streaming results are independent of input order, batch boundaries and restarts."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lakeward.filesystem import Location
from lakeward.jobs.bronze_load import bad_files
from lakeward.jobs.ledger import FileLedger
from lakeward.jobs.repairs import compact
from lakeward.plans import sql
from lakeward.scratch import local_table
from lakeward.sources.keyed_table import KeyedTable
from lakeward.sources.notices import NOTICE_SCHEMA
from lakeward.sources.snapshot import Snapshot
from lakeward.streaming.camera_status import CameraStatus, follow_cameras
from lakeward.streaming.loader import start_loader
from lakeward.streaming.notices import (
    HourlyRates,
    MarkedFolders,
    ObjectInventory,
    UploadBursts,
)
from lakeward.streaming.readiness import BatchReadiness
from tests.builders import NOON, row_multiset, make_csv, fill_table, record, crash_after
from tests.comparison import assert_same_table, expected_table


def stream_in_batches(
    spark, snapshot_dir: str, table_name: str, input_dir: Path, num_batches: int = 3
):
    """Write the table's rows to ``input_dir`` in random batches, yielding a stream over it after each write."""
    arrow_table = pq.read_table(Path(snapshot_dir, f"{table_name}.parquet"))
    shuffled_indices = Random(8).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    (input_dir / f"{table_name}.parquet").mkdir()
    for batch_id in range(num_batches):
        pq.write_table(
            arrow_table.take(shuffled_indices[batch_id::num_batches]),
            input_dir / f"{table_name}.parquet" / f"{batch_id}.parquet",
        )
        yield Snapshot(spark, input_dir).stream(table_name)


@pytest.mark.parametrize(
    ("live_table", "source", "query"),
    [
        (MarkedFolders, "upload_events", "stream_discover_batches"),
        (HourlyRates, "upload_events", "stream_upload_rates"),
        (ObjectInventory, "upload_events", "stream_object_inventory"),
        (UploadBursts, "upload_events", "stream_upload_bursts"),
        (BatchReadiness, "upload_events", "stream_batch_ready"),
        (CameraStatus, "lake_records", "stream_device_status"),
    ],
)
def test_out_of_order_stream_recovers_from_crashes_after_upsert(
    spark, awkward, tmp_path, folder, monkeypatch, live_table, source, query
):
    def should_crash(table, *_):
        """Crash after the first upsert in batch 0, and after the result table's upsert in the next batch."""
        return batch_id == 0 or table.position() == batch_id

    for batch_id, stream_df in enumerate(
        stream_in_batches(spark, awkward, source, tmp_path)
    ):
        if batch_id < 2:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                crash_after(patch, KeyedTable, "upsert", should_crash)
                live_table(folder).drain(stream_df)
        result_df = live_table(folder).drain(stream_df)
    assert_same_table(
        result_df.toArrow(), expected_table(sql.statement(query), awkward)
    )


def test_run_requests_are_unique_per_folder_and_immutable(
    spark, awkward, tmp_path, folder
):
    run_requests = row_multiset([])
    for stream_df in stream_in_batches(spark, awkward, "upload_events", tmp_path):
        marked_folders_df = MarkedFolders(folder).drain(stream_df)
        assert run_requests <= (
            run_requests := row_multiset(MarkedFolders(folder).run_requests())
        )
        assert row_multiset(
            MarkedFolders(folder).run_requests().select("run_key")
        ) == row_multiset(marked_folders_df.select("run_key"))


def test_loader_appends_each_file_exactly_once_across_crashes(
    spark, new_lake, awkward, tmp_path, monkeypatch
):
    lake = new_lake()
    crash_points = [
        (Location, "rename", lambda source, *_: source.name.endswith(".parquet")),
        (Location, "rename", lambda _, target, *__: "journal" in target.uri),
        (FileLedger, "add"),
    ]
    for stream_df, crash_point in zip(
        stream_in_batches(spark, awkward, "bronze_objects", tmp_path),
        crash_points,
        strict=True,
    ):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            crash_after(patch, *crash_point)
            start_loader(lake, stream_df).awaitTermination()
        start_loader(lake, stream_df).awaitTermination()
    assert_same_table(
        lake.table.read().toArrow(),
        expected_table(sql.statement("consolidate_stream"), awkward),
    )
    assert {"not_utf8", "open_quote", "no_header"} <= {
        row.reason for row in bad_files(lake).collect()
    }


def test_loader_deduplicates_notifications_for_on_disk_file(spark, new_lake, folder):
    lake = new_lake({"data/2025/03/01/a/data.csv": make_csv("new")}, on_disk=True)
    fill_table(lake, record("old", 1))
    listing_df = lake.store.files().listing()
    for _ in range(2):
        folder.append_rows(listing_df.union(listing_df))
        start_loader(
            lake, spark.readStream.schema(listing_df.schema).parquet(folder.uri)
        ).awaitTermination()
        assert row_multiset(lake.table.read()) == row_multiset(
            [record("old", 1), record("new", 1)]
        )


def test_camera_rows_are_not_double_counted_after_compaction(new_lake):
    lake = new_lake()
    row = record("1", 1, '{"device": "cam"}')
    for append_count in (1, 2):
        fill_table(lake, row)
        assert follow_cameras(lake).first().row_count == append_count
    compact(lake.table)
    assert follow_cameras(lake).first().row_count == 2
    fill_table(lake, row)
    assert follow_cameras(lake).first().row_count == 3


@pytest.mark.parametrize("live_table", [MarkedFolders, UploadBursts, BatchReadiness])
def test_small_batch_does_not_read_or_rewrite_unrelated_partitions(
    spark, folder, monkeypatch, live_table
):
    def ingest_notifications(*day_offsets):
        event_times = {n: NOON + timedelta(days=n) for n in day_offsets}
        notifications = [
            (n, "created", f"uploads/{n}/intrinsics.json", 1, time, time)
            for n, time in event_times.items()
        ]
        (folder / "inbox").append_rows(local_table(spark, notifications, NOTICE_SCHEMA))
        table.start((folder / "inbox").stream_rows(NOTICE_SCHEMA)).awaitTermination()

    monkeypatch.setattr(KeyedTable.__init__, "__defaults__", (None, 1))
    table = live_table(folder / "live")
    ingest_notifications(0, 1, 2)
    original_files = {
        path: path.read_bytes()
        for path in Path(folder.uri, "live").rglob("part=*/*.parquet")
    }
    for path in original_files:
        # Corrupt the file so that any attempt to read it fails the stream.
        path.write_bytes(b"not Parquet")
    ingest_notifications(9)
    for path, content in original_files.items():
        path.write_bytes(content)
    assert len(original_files) >= 3 and table.read().count() == 4
