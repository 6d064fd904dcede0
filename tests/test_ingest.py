"""Tests for upload ingestion: both store backends, crash recovery, and the streaming watcher."""

import re
import time
from collections import Counter
from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from lakeward import ConfigurationError, Lakehouse
from lakeward.jobs.ingest import (
    summarize_batches,
    ingest,
    summarize_move_history,
    retry_failed,
    trace_file_lineage,
)
from lakeward.jobs.moves import MoveError, Mover
from lakeward.plans import sql
from lakeward.plans.ingest import ingest_uploads, ingest_uploads_stream
from lakeward.reports.landing import partially_moved_batches
from lakeward.scratch import local_table
from lakeward.sources.run_history import INGEST_RUN_SCHEMA
from lakeward.streaming.watcher import UploadWatcher
from tests.builders import (
    NOON,
    SimulatedCrash,
    row_multiset,
    keys_on_disk,
    march,
    stop,
    read_stored_files,
    utc,
    write_files,
)
from tests.comparison import assert_same_table, expected_table

UNMOVED_FILES = {
    "uploads/intrinsics.json": b"root",
    "uploads/a-b/data.csv": b"no marker",
    "elsewhere/c/intrinsics.json": b"outside",
}
FILES_BEFORE_INGEST = UNMOVED_FILES | {
    "uploads/a/Intrinsics.JSON": (b"", utc("2025-03-09T23:30")),
    "uploads/a/intrinsics.json": (b"second marker", utc("2025-03-01T12:00")),
    "uploads/a/_hidden/.state": b"hidden",
    "uploads/a/inner/intrinsics.json": (b"nested", utc("2025-03-05T12:00")),
    "uploads/a/empty/": b"",
    "uploads/site/50% [b]=é/intrinsics.json": (b"{}", utc("2025-03-30T22:00")),
    "uploads/site/50% [b]=é/data.csv": b"rows",
}
FILES_AFTER_INGEST = UNMOVED_FILES | {
    "data/2025/03/10/a_UID/Intrinsics.JSON": b"",
    "data/2025/03/10/a_UID/intrinsics.json": b"second marker",
    "data/2025/03/10/a_UID/_hidden/.state": b"hidden",
    "data/2025/03/10/a_UID/inner/intrinsics.json": b"nested",
    "data/2025/03/31/50% [b]=é_UID/intrinsics.json": b"{}",
    "data/2025/03/31/50% [b]=é_UID/data.csv": b"rows",
}

parametrize_stores = pytest.mark.parametrize("on_disk", [False, True])
parametrize_snapshots = pytest.mark.parametrize("snapshot", ["sample", "awkward"])


def assert_all_moved(lake: Lakehouse) -> None:
    files = lake.store.files().contents().collect()
    assert Counter(
        (re.sub("_[0-9a-f]{6}/", "_UID/", key), bytes(body)) for key, body in files
    ) == row_multiset(FILES_AFTER_INGEST.items())
    assert len({key.split("/")[4] for key, _ in files if key.startswith("data/")}) == 2


@parametrize_snapshots
def test_ingest_moves_all_batch_files_unchanged(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    moved = ingest_uploads(spark, snapshot_dir).toArrow()
    assert_same_table(
        moved.drop("new_key"),
        expected_table(sql.load_fragment("moved_files"), snapshot_dir),
    )
    destinations = set()
    for row in moved.to_pylist():
        pattern = f"({re.escape(row['dest_stem'])}[0-9a-f]{{6}})/{re.escape(row['relative_key'])}"
        destinations.add(
            (row["source_prefix"], re.fullmatch(pattern, row["new_key"])[1])
        )
    assert (
        len(destinations)
        == len(dict(destinations))
        == len(set(dict(destinations).values()))
    )


@parametrize_snapshots
def test_watcher_moves_batches_not_previously_launched(spark, request, snapshot):
    snapshot_dir = request.getfixturevalue(snapshot)
    moved = ingest_uploads_stream(spark, snapshot_dir).toArrow()
    assert_same_table(
        moved.drop("dest_prefix"),
        expected_table(sql.load_fragment("new_batches"), snapshot_dir),
    )
    assert len(moved["dest_prefix"].unique()) == moved.num_rows > 0


@parametrize_stores
def test_ingest_moves_entire_batches_and_is_idempotent(new_lake, on_disk):
    lake = new_lake(FILES_BEFORE_INGEST, on_disk)
    report = summarize_batches(ingest(lake).files).select(
        "source_prefix", "bronze_day", "files"
    )
    assert row_multiset(report) == row_multiset(
        [("uploads/a/", march(10), 4), ("uploads/site/50% [b]=é/", march(31), 2)]
    )
    assert ingest(lake).files.isEmpty()
    assert_all_moved(lake)


@parametrize_stores
@pytest.mark.parametrize(
    ("step", "column"), [("copy", "old_key"), ("delete", "object_key")]
)
def test_ingest_resumes_interrupted_run(new_lake, monkeypatch, on_disk, step, column):
    lake = new_lake(FILES_BEFORE_INGEST, on_disk)
    original_step = getattr(lake.store, step)

    def process_markers_then_crash(files, *args):
        original_step(files.where(col(column).rlike("(?i)json$")), *args)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(lake.store, step, process_markers_then_crash)
        ingest(lake)
    assert ingest(lake).days == [march(10), march(31)]
    assert_all_moved(lake)
    lineage = trace_file_lineage(lake).select("original_key", "moved")
    assert row_multiset(lineage) == row_multiset(
        (key, key not in UNMOVED_FILES)
        for key in FILES_BEFORE_INGEST
        if not key.endswith("/")
    )


def test_incomplete_copy_preserves_all_source_files_in_batch(new_lake, monkeypatch):
    lake = new_lake(FILES_BEFORE_INGEST)
    original_copy = lake.store.copy
    with monkeypatch.context() as patch, pytest.raises(MoveError):
        patch.setattr(
            lake.store,
            "copy",
            lambda files, within: original_copy(
                files.where("old_key NOT LIKE '%.state'"), within
            ),
        )
        ingest(lake)
    assert len(read_stored_files(lake, "uploads/a/")) == 4
    assert not read_stored_files(lake, "uploads/site/")
    ingest(lake)
    assert_all_moved(lake)


def test_working_copy_removes_moved_source_files_from_disk(new_lake):
    lake = new_lake(FILES_BEFORE_INGEST)
    ingest(lake)
    assert {key for key in keys_on_disk(lake) if not key.startswith("data/")} == {
        *UNMOVED_FILES,
        "uploads/a/empty/",
    }


def run_watcher(lake):
    UploadWatcher(lake).drain()


def retry_everything(lake):
    prefixes = {
        key.rpartition("/")[0] + "/" for key in read_stored_files(lake, "uploads/")
    }
    runs = [
        (n, None, prefix, NOON.isoformat(), "FAILURE", NOON, None, None)
        for n, prefix in enumerate(prefixes)
    ]
    retry_failed(lake, local_table(lake.spark, runs, INGEST_RUN_SCHEMA))


@pytest.mark.parametrize("run", [ingest, run_watcher, retry_everything])
def test_copy_failure_does_not_block_other_or_later_batches(new_lake, tmp_path, run):
    too_long_with_uid = f"uploads/{'n' * 252}/"
    lake = new_lake(
        {
            f"{too_long_with_uid}intrinsics.json": b"",
            "uploads/first/intrinsics.json": b"",
        },
        on_disk=True,
    )
    with pytest.raises(MoveError, match="too long") as exc_info:
        run(lake)
    assert row_multiset(exc_info.value.failed.select("source_prefix")) == row_multiset(
        [(too_long_with_uid,)]
    )

    write_files(tmp_path / "store", {"uploads/later/intrinsics.json": b""})
    with suppress(MoveError):
        run(lake)
    assert list(read_stored_files(lake, "uploads/")) == [
        f"{too_long_with_uid}intrinsics.json"
    ]
    assert sorted(
        path.name[:5] for path in (tmp_path / "store/data/2025/03/10").iterdir()
    ) == ["first", "later"]
    assert row_multiset(Mover(lake).failures().select("source_prefix")) == row_multiset(
        [(too_long_with_uid,)]
    )


def test_failed_batch_resumes_into_original_destination(
    new_lake, monkeypatch, tmp_path
):
    lake = new_lake(
        {"uploads/a/intrinsics.json": b"", "uploads/a/frame.bin": b"1"}, on_disk=True
    )
    original_copy = lake.store.copy
    with monkeypatch.context() as patch, pytest.raises(MoveError):
        patch.setattr(
            lake.store,
            "copy",
            lambda files, within: original_copy(
                files.where("old_key LIKE '%.json'"), within
            ),
        )
        ingest(lake)
    write_files(
        tmp_path / "store",
        {"uploads/a/intrinsics.json": (b"sent again", utc("2025-03-12T12:00"))},
    )
    ingest(lake)
    (destination,) = (tmp_path / "store/data").glob("*/*/*/*")
    copies = {path.name: path.read_bytes() for path in destination.iterdir()}
    assert copies == {"intrinsics.json": b"sent again", "frame.bin": b"1"}
    assert (
        Mover(lake).failures().isEmpty()
        and summarize_move_history(lake).first().files == 2
    )


def test_file_reuploaded_after_planning_is_not_deleted(new_lake, monkeypatch, tmp_path):
    lake = new_lake(
        {"uploads/a/intrinsics.json": b"", "uploads/a/data.csv": b"first"}, on_disk=True
    )
    original_delete = lake.store.delete

    def reupload_then_delete(files, within):
        write_files(
            tmp_path / "store",
            {"uploads/a/data.csv": (b"again", utc("2025-03-11T12:00"))},
        )
        original_delete(files, within)

    monkeypatch.setattr(lake.store, "delete", reupload_then_delete)
    ingest(lake)
    assert read_stored_files(lake, "uploads/") == {"uploads/a/data.csv": b"again"}


def test_ingest_does_not_list_bronze(new_lake, monkeypatch):
    lake = new_lake(FILES_BEFORE_INGEST, on_disk=True)
    original_walk = lake.store._walk
    listed_prefixes = []
    monkeypatch.setattr(
        lake.store,
        "_walk",
        lambda prefixes: listed_prefixes.extend(prefixes) or original_walk(prefixes),
    )
    ingest(lake)
    assert listed_prefixes == ["uploads/"]


def test_retry_finds_files_under_long_prefix(spark, new_lake):
    prefix = "uploads/" + "deep/" * 300 + "name"
    lake = new_lake({f"{prefix}/data.csv": b""})
    runs = local_table(
        spark, [(1, None, prefix, None, "FAILURE", NOON, None, None)], INGEST_RUN_SCHEMA
    )
    assert retry_failed(lake, runs).first().outcome == "moved"


def test_source_file_deleted_after_crash_does_not_block_recovery(
    new_lake, monkeypatch, tmp_path
):
    lake = new_lake(FILES_BEFORE_INGEST | {"uploads/a/draft": b"first"}, on_disk=True)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(lake.store, "copy", stop)
        ingest(lake)
    (tmp_path / "store/uploads/a/draft").unlink()
    ingest(lake)
    assert_all_moved(lake)


def test_batches_with_same_name_and_date_get_unique_destinations(new_lake):
    lake = new_lake(
        {f"uploads/site-{n}/out/intrinsics.json": b"" for n in range(20_000)}
    )
    assert ingest(lake).files.select("dest_prefix").distinct().count() == 20_000


def test_existing_bronze_prefix_is_not_reused(new_lake, tmp_path):
    lake = new_lake({"uploads/a/intrinsics.json": b"first"}, on_disk=True)
    ingest(lake)
    write_files(
        tmp_path / "store", {"uploads/a/INTRINSICS.JSON": b"same folder, same time"}
    )
    ingest(lake)
    assert len({key.split("/")[4] for key in read_stored_files(lake, "data/")}) == 2


def test_tombstones_are_removed_only_for_purged_files(new_lake, monkeypatch, tmp_path):
    monkeypatch.setattr("lakeward.sources.file_store.DELETES_BETWEEN_TIDYING", 3)
    lake = new_lake(
        {
            "uploads/a/intrinsics.json": b"",
            "uploads/a/purged": b"",
            "other/deleted": b"",
        },
        on_disk=True,
    )
    lake.store.delete(lake.store.files("other/").listing())
    ingest(lake)
    (tmp_path / "store/uploads/a/purged").unlink()
    write_files(tmp_path / "store", {"uploads/b/intrinsics.json": b""})
    ingest(lake)
    assert not read_stored_files(lake, "uploads/", "other/")

    write_files(tmp_path / "store", {"uploads/a/purged": b""})
    assert list(read_stored_files(lake, "uploads/")) == ["uploads/a/purged"]


def test_same_name_batches_match_every_candidate_destination(new_lake):
    uploads = {f"uploads/site-{n}/out/intrinsics.json": b"{}" for n in range(4)}
    lake = new_lake(
        uploads
        | {f"data/2025/03/10/out_00000{n}/intrinsics.json": b"{}" for n in range(3)}
    )
    pairs = partially_moved_batches(
        lake.landing_files(), lake.bronze_files(), lake.settings
    ).where("state = 'complete'")
    assert (
        list(row_multiset(pairs.select("source_prefix", "dest_prefix")).values())
        == [1] * 12
    )


def test_prefixes_are_configurable(new_lake):
    files = {"in/box/a/intrinsics.json": b"", "in/box/intrinsics.json": b""}
    lake = new_lake(files, landing_prefix="in/box", bronze_prefix="x/y")
    ingest(lake)
    assert [key[:-22] for key in read_stored_files(lake, "x/")] == ["x/y/2025/03/10/a_"]


def test_ingest_requires_landing_prefix(new_lake):
    lake = new_lake(FILES_BEFORE_INGEST, landing_prefix=None)
    with pytest.raises(ConfigurationError):
        ingest(lake)
    assert not read_stored_files(lake, "data/")


def test_retry_rejects_out_of_range_timestamps_without_blocking_other_runs(
    spark, new_lake
):
    timestamps = {
        "a": "0001-01-01T00:00:00Z",
        "b": "9999-12-31T23:59:59Z",
        "c": NOON.isoformat(),
    }
    lake = new_lake({f"uploads/{name}/data.csv": b"" for name in timestamps})
    runs = [
        (n, None, f"uploads/{name}/", timestamps[name], "FAILURE", NOON, None, None)
        for n, name in enumerate(timestamps)
    ]
    outcomes = retry_failed(lake, local_table(spark, runs, INGEST_RUN_SCHEMA)).orderBy(
        "run_id"
    )
    assert [row.outcome for row in outcomes.collect()] == [
        "bad_time",
        "bad_time",
        "moved",
    ]


def create_notification_stream(lake, folder, *keys):
    local_table(lake.spark, [(key,) for key in keys], "object_key string").write.mode(
        "append"
    ).parquet(folder.uri)
    return lake.spark.readStream.schema("object_key string").parquet(folder.uri)


def test_early_nested_marker_notification_does_not_trigger_move(new_lake, folder):
    lake = new_lake(FILES_BEFORE_INGEST)
    UploadWatcher(
        lake,
        create_notification_stream(
            lake, folder, "uploads/a/inner/intrinsics.json", "uploads/a/_hidden/.state"
        ),
    ).drain()
    assert not read_stored_files(lake, "data/")
    UploadWatcher(
        lake, create_notification_stream(lake, folder, "uploads/a/intrinsics.json")
    ).drain()
    UploadWatcher(
        lake, create_notification_stream(lake, folder, *FILES_BEFORE_INGEST)
    ).drain()
    assert_all_moved(lake)


@pytest.mark.parametrize("step", ["files", "delete"])
def test_watcher_restarts_after_error(new_lake, folder, monkeypatch, step):
    lake = new_lake(FILES_BEFORE_INGEST)
    notifications = create_notification_stream(lake, folder, *FILES_BEFORE_INGEST)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(lake.store, step, stop)
        UploadWatcher(lake, notifications).drain()
    UploadWatcher(lake, notifications).drain()
    assert_all_moved(lake)


def test_reuploaded_batch_is_skipped_by_watcher_but_ingested_manually(
    new_lake, tmp_path
):
    lake = new_lake({"uploads/a/intrinsics.json": b"first"}, on_disk=True)
    UploadWatcher(lake).drain()
    write_files(
        tmp_path / "store",
        {"uploads/a/intrinsics.json": (b"again", utc("2025-03-11T12:00"))},
    )
    UploadWatcher(lake).drain()
    assert read_stored_files(lake, "uploads/") == {
        "uploads/a/intrinsics.json": b"again"
    }
    assert lake.store.purgeable().isEmpty()
    assert ingest(lake).days == [march(11)]


def test_watcher_lists_only_prefixes_with_marker_notifications(
    new_lake, folder, monkeypatch
):
    lake = new_lake(FILES_BEFORE_INGEST)
    original_files = lake.store.files
    listed_prefixes = []
    monkeypatch.setattr(
        lake.store,
        "files",
        lambda *prefixes: listed_prefixes.append(prefixes) or original_files(*prefixes),
    )
    UploadWatcher(
        lake, create_notification_stream(lake, folder, "uploads/a-b/data.csv")
    ).drain()
    assert listed_prefixes == []
    UploadWatcher(
        lake, create_notification_stream(lake, folder, "uploads/a/intrinsics.json")
    ).drain()
    assert listed_prefixes[0] == ("uploads/a/",)


def test_full_listing_fallback_moves_only_notified_batches(
    new_lake, folder, monkeypatch
):
    monkeypatch.setattr("lakeward.streaming.watcher.NARROW_LISTING_FOLDERS", 1)
    lake = new_lake(FILES_BEFORE_INGEST | {"uploads/unannounced/intrinsics.json": b""})
    UploadWatcher(
        lake, create_notification_stream(lake, folder, *FILES_BEFORE_INGEST)
    ).drain()
    assert read_stored_files(lake, "uploads/").keys() - UNMOVED_FILES.keys() == {
        "uploads/unannounced/intrinsics.json"
    }


def test_drain_records_one_move_per_tick_across_crash(new_lake, monkeypatch):
    lake = new_lake(
        {f"uploads/{n}/intrinsics.json": b"" for n in range(5)}, folders_per_tick=2
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(UploadWatcher, "_remember", stop)
        UploadWatcher(lake).drain()
    UploadWatcher(lake).drain()
    launches = UploadWatcher(lake).launches().select("run_key", "move")
    assert row_multiset(launches) == row_multiset(
        (f"ingest_uploads/{n}/", n // 2 + 1) for n in range(5)
    )
    assert not read_stored_files(lake, "uploads/")


def test_backlog_is_planned_once_and_each_tick_reads_only_its_files(
    new_lake, monkeypatch
):
    uploads = {f"uploads/{n}/intrinsics.json": bytes([n]) for n in range(5)}
    lake = new_lake(UNMOVED_FILES | uploads, folders_per_tick=2)
    original_list = lake.store._list
    original_delete = lake.store.delete
    events = []

    def delete_and_record_pending_count(files, within):
        original_delete(files, within)
        events.append(len(uploads.keys() & keys_on_disk(lake)))

    monkeypatch.setattr(
        lake.store,
        "_list",
        lambda prefixes: events.append("listing") or original_list(prefixes),
    )
    monkeypatch.setattr(lake.store, "_erase", stop)
    monkeypatch.setattr(lake.store, "delete", delete_and_record_pending_count)
    UploadWatcher(lake).drain()
    assert events == ["listing", "listing", 3, 1, 0]
    assert sorted(read_stored_files(lake, "data/").values()) == list(uploads.values())
    assert read_stored_files(lake, "uploads/", "elsewhere/") == UNMOVED_FILES


def test_backlog_ticks_trigger_no_spark_jobs_on_working_copy(
    spark, new_lake, monkeypatch
):
    lake = new_lake(
        {f"uploads/{n}/intrinsics.json": b"" for n in range(7)}, folders_per_tick=2
    )
    original_delete = lake.store.delete
    latest_job_ids = []

    def delete_and_record_latest_job_id(files, within):
        original_delete(files, within)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        latest_job_ids.append(
            max(spark.sparkContext.statusTracker().getJobIdsForGroup())
        )

    monkeypatch.setattr(lake.store, "delete", delete_and_record_latest_job_id)
    UploadWatcher(lake).drain()
    assert latest_job_ids == latest_job_ids[:1] * 4
    assert row_multiset(UploadWatcher(lake).launches()) == row_multiset(
        (f"ingest_uploads/{n}/", n // 2 + 1, n // 2) for n in range(7)
    )


def test_tick_publishes_only_its_own_copies_before_deleting_sources(
    new_lake, monkeypatch
):
    lake = new_lake(
        {f"uploads/{n}/intrinsics.json": b"" for n in range(5)}, folders_per_tick=2
    )
    original_delete = lake.store.delete
    observed_counts = []

    def record_counts_then_delete(files, within):
        observed_counts.append(
            (
                UploadWatcher(lake).launches().count(),
                len(read_stored_files(lake, "data/")),
                len(read_stored_files(lake, "uploads/")),
            )
        )
        original_delete(files, within)

    monkeypatch.setattr(lake.store, "delete", record_counts_then_delete)
    UploadWatcher(lake).drain()
    assert observed_counts == [(2, 2, 5), (4, 4, 3), (5, 5, 1)]


def test_backlog_overwrites_partial_copies_from_failed_move(new_lake, monkeypatch):
    lake = new_lake(FILES_BEFORE_INGEST, folders_per_tick=1)
    original_copy = lake.store.copy
    with monkeypatch.context() as patch, pytest.raises(MoveError):
        patch.setattr(
            lake.store,
            "copy",
            lambda files, within: original_copy(
                files.where("old_key LIKE '%.json'"), within
            ),
        )
        ingest(lake)
    UploadWatcher(lake).drain()
    assert_all_moved(lake)
    assert Mover(lake).failures().isEmpty()


@parametrize_stores
def test_backlog_crash_after_copy_does_not_duplicate_files(
    new_lake, monkeypatch, on_disk
):
    lake = new_lake(FILES_BEFORE_INGEST, on_disk, folders_per_tick=1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(lake.store, "delete", stop)
        UploadWatcher(lake).drain()
    UploadWatcher(lake).drain()
    assert_all_moved(lake)


def test_polling_respects_folders_per_tick_limit(new_lake, monkeypatch):
    lake = new_lake(
        {f"uploads/{n}/intrinsics.json": b"" for n in range(5)},
        folders_per_tick=2,
        poll_seconds=1,
    )
    original_delete = lake.store.delete
    files_per_tick = []

    def delete_and_record_file_count(files, within):
        original_delete(files, within)
        files_per_tick.append(files.count())

    monkeypatch.setattr(lake.store, "delete", delete_and_record_file_count)
    query = UploadWatcher(lake).start()
    deadline = time.monotonic() + 120
    while (
        not (sum(files_per_tick) == 5 and query.lastProgress)
        and time.monotonic() < deadline
    ):
        query.awaitTermination(1)
    query.stop()
    assert files_per_tick == [2, 2, 1]
    assert summarize_move_history(lake).count() == 5
