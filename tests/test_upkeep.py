"""Tests for silver loads, table repairs and versioning, covering file rewrites and crash recovery."""

import shutil
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, sha2

from lakeward import ConfigurationError, Lakehouse
from lakeward.jobs import repairs, silver_loads
from lakeward.jobs.consolidation import NoDataError
from lakeward.reports.lake import partition_stats
from lakeward.sources.commit_log import CommitLog
from lakeward.sources.versioned_table import VersionedTable
from tests.builders import (
    SimulatedCrash,
    row_multiset,
    fill_table,
    lake_rows,
    march,
    get_executed_plan,
    record,
    stop,
)


def list_day_partition_files(root: Path, day: str) -> list[Path]:
    return sorted(root.rglob(f"day={day}/*.parquet"))


@pytest.mark.parametrize(
    ("load", "second_day"),
    [
        (silver_loads.append_silver, ["a", "b"] + ["a", "a", None] * 2),
        (silver_loads.replace_from_silver, ["a", "a", None]),
        (silver_loads.insert_missing, ["a", "a", "b", None]),
    ],
)
def test_loading_silver_twice(spark, new_lake, tmp_path, load, second_day):
    lake = new_lake()
    fill_table(lake, record("a", 1), record("a", 2), record("b", 2))
    lake.silver.replace_days(
        lake_rows(spark, record("a", 2), record("a", 2), record(None, 2))
    )
    untouched_files = list_day_partition_files(tmp_path, "1")
    load(lake)
    load(lake)
    assert row_multiset(lake.table.read()) == row_multiset(
        [record("a", 1), *[record(record_id, 2) for record_id in second_day]]
    )
    assert list_day_partition_files(tmp_path, "1") == untouched_files != []


def test_append_rejects_unconfigured_or_empty_silver_zone(new_lake):
    with pytest.raises(ConfigurationError):
        silver_loads.append_silver(new_lake(silver_prefix=""))
    with pytest.raises(NoDataError):
        silver_loads.append_silver(new_lake())


def test_register_silver_discovers_new_partitions_without_rewriting_files(
    spark, new_lake, tmp_path
):
    lake = new_lake()
    lake.silver.replace_days(lake_rows(spark, record("a", 1)))
    original_files = list_day_partition_files(tmp_path, "01")
    assert silver_loads.register_silver(lake).count() == 1
    lake.silver.replace_days(lake_rows(spark, record("b", 2)))
    assert row_multiset(silver_loads.register_silver(lake)) == row_multiset(
        [record("a", 1), record("b", 2)]
    )
    assert row_multiset(
        silver_loads.register_silver(lake).where("month = 3 AND day = 2")
    ) == row_multiset([record("b", 2)])
    assert list_day_partition_files(tmp_path, "01") == original_files


def test_read_range_prunes_partitions(new_lake, tmp_path):
    lake = new_lake()
    rows_in_range = [
        ("a", None, None, None, 2024, 12, 31),
        ("b", None, None, None, 2025, 1, 1),
    ]
    fill_table(
        lake,
        *rows_in_range,
        ("c", None, None, None, 2024, 12, 30),
        ("d", None, None, None, 2025, 1, 30),
    )
    for file in list_day_partition_files(tmp_path, "30"):
        file.write_bytes(b"made-up bytes that no reader would accept")
    assert row_multiset(
        lake.table.read_range(date(2024, 12, 31), date(2025, 1, 2))
    ) == row_multiset(rows_in_range)


def test_create_recovers_existing_table_without_metastore(spark, new_lake):
    lake = new_lake()
    fill_table(lake, record("a", 1))
    lake.table.add_text_column("operator")
    spark.sql(f"DROP TABLE {lake.table.name}")
    table = Lakehouse(lake.store, lake.settings).table
    table.create()
    assert row_multiset(table.read().select("record_id", "operator")) == row_multiset(
        [("a", None)]
    )


def test_deduplication_rewrites_only_partitions_with_duplicates(new_lake, tmp_path):
    lake = new_lake()
    fill_table(lake, record("a", 1), record("a", 2), record(None, 2), record(None, 2))
    untouched_files = list_day_partition_files(tmp_path, "1")
    assert repairs.deduplicate_by_day(lake.table) == [march(2)]
    assert repairs.deduplicate_by_day(lake.table) == []
    assert row_multiset(lake.table.read()) == row_multiset(
        [record("a", 1), record("a", 2), record(None, 2)]
    )
    assert list_day_partition_files(tmp_path, "1") == untouched_files


def test_crash_after_deleting_old_files_causes_no_data_loss(
    spark, new_lake, tmp_path, monkeypatch
):
    lake = new_lake()
    fill_table(lake, record("a", 2), record("a", 2), record("b", 2))

    def delete_partition_and_crash(*_):
        shutil.rmtree(list_day_partition_files(tmp_path, "2")[0].parent)
        raise SimulatedCrash

    monkeypatch.setattr(lake.table, "_overwrite", delete_partition_and_crash)
    with pytest.raises(SimulatedCrash):
        repairs.deduplicate_by_day(lake.table)
    table = Lakehouse(lake.store, lake.settings).table
    table.append(lake_rows(spark, record("c", 2)))
    assert row_multiset(table.read()) == row_multiset(
        [record("a", 2), record("b", 2), record("c", 2)]
    )


def test_compaction_preserves_rows_and_is_idempotent(spark, new_lake, tmp_path):
    lake, target_bytes = new_lake(), 200_000
    fill_table(lake, record("alone", 1), record("a", 2), record("a", 2))
    large_df = spark.range(12_000, numPartitions=40).select(
        sha2(col("id").cast("string"), 256).alias("record_id")
    )
    lake.table.append(
        large_df.withColumns({"year": lit(2025), "month": lit(3), "day": lit(3)})
    )
    original_rows = row_multiset(lake.table.read())
    untouched_files = list_day_partition_files(tmp_path, "1")

    file_counts = {
        row.day: row[3:] for row in repairs.compact(lake.table, target_bytes).collect()
    }
    assert (
        file_counts[1] == (1, 1) and file_counts[2][1] == 1 and file_counts[3][0] == 40
    )
    assert all(
        target_bytes / 2 <= file.stat().st_size <= target_bytes * 1.25
        for file in list_day_partition_files(tmp_path, "3")
    )
    assert (
        row_multiset(lake.table.read()) == original_rows
        and list_day_partition_files(tmp_path, "1") == untouched_files
    )

    compacted_files = list_day_partition_files(tmp_path, "*")
    repairs.compact(lake.table, target_bytes)
    assert list_day_partition_files(tmp_path, "*") == compacted_files


def test_compaction_uses_more_tasks_than_cores_when_partitions_exceed_task_size(
    spark, new_lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(repairs, "SHARED_TASK_BYTES", 1)
    days = [
        march(1) + timedelta(days=n)
        for n in range(spark.sparkContext.defaultParallelism + 3)
    ]
    lake = new_lake()
    rows = [("a", None, None, None, day.year, day.month, day.day) for day in days]
    fill_table(lake, *rows)
    fill_table(lake, *rows)
    repairs.compact(lake.table)
    task_ids = [
        file.name.split("-")[1] for file in list_day_partition_files(tmp_path, "*")
    ]
    assert len(set(task_ids)) == len(task_ids) == len(days)
    assert row_multiset(partition_stats(lake.table.read())) == row_multiset(
        (*row[4:], 2, 1, 2) for row in rows
    )


def test_compaction_writes_partition_without_sorting(spark, new_lake, monkeypatch):
    lake = new_lake()
    rows = [record("a", 1), record(None, 1)]
    fill_table(lake, *rows)
    fill_table(lake, *rows)
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    original_sql = spark.sql
    plans = []

    def capture_overwrite_plans(statement, **tables):
        result_df = original_sql(statement, **tables)
        if statement.startswith("INSERT OVERWRITE"):
            plans.append(get_executed_plan(result_df))
        return result_df

    monkeypatch.setattr(spark, "sql", capture_overwrite_plans)
    assert repairs.compact(lake.table).first().files_after == 1
    assert len(plans) == 1 and "WriteFiles" in plans[0] and "Sort" not in plans[0]
    assert row_multiset(lake.table.read()) == row_multiset(rows * 2)
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )


def test_delete_device_records_clears_emptied_partitions_and_skips_unaffected(
    spark, new_lake, tmp_path
):
    faulty_device_json = '{"device":"cam-9"}'
    retained_rows = [
        record("broken", 1, faulty_device_json[:-1]),
        record("other", 2, '{"device":"cam-90"}'),
    ]
    rows = [
        *retained_rows,
        record("a", 2, faulty_device_json),
        record("b", 3, faulty_device_json),
    ]
    lake = new_lake()
    fill_table(lake, *rows)
    lake.silver.replace_days(lake_rows(spark, *rows))
    untouched_files = list_day_partition_files(tmp_path, "*1")
    repairs.delete_device_records(lake, "cam-9")
    assert (
        row_multiset(lake.table.read())
        == row_multiset(lake.silver.read())
        == row_multiset(retained_rows)
    )
    assert list_day_partition_files(tmp_path, "*1") == untouched_files


def test_versions_remain_readable_after_rollback(spark, folder):
    table = VersionedTable(folder)
    initial_rows = [record("a", 1), record("b", 2), record("b", 2)]
    table.append(lake_rows(spark, *initial_rows))
    table.replace_days(lake_rows(spark, record("b", 2), record("c", 2)))
    assert table.roll_back(1) == 3

    reopened = VersionedTable(folder)
    assert (
        row_multiset(reopened.read())
        == row_multiset(reopened.read(1))
        == row_multiset(initial_rows)
    )
    assert row_multiset(reopened.changes(1, 2)) == row_multiset(
        [(*record("b", 2), "delete", 1), (*record("c", 2), "insert", 1)]
    )
    assert reopened.changes(1, 3).isEmpty()
    assert [operation for _, operation, _ in reopened.history()] == [
        "append",
        "replace_days",
        "roll_back_to_1",
    ]


def test_uncommitted_append_is_not_visible_in_any_version(spark, folder, monkeypatch):
    table = VersionedTable(folder)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CommitLog, "append", stop)
        table.append(lake_rows(spark, record("lost", 1)))
    assert table.append(lake_rows(spark, record("a", 1))) == 1
    assert row_multiset(table.read()) == row_multiset([record("a", 1)])


def test_expiry_deletes_only_files_unreferenced_by_retained_versions(spark, folder):
    table = VersionedTable(folder)
    table.append(lake_rows(spark, record("a", 1), record("old", 2)))
    table.replace_days(lake_rows(spark, record("newer", 2)))
    table.replace_days(lake_rows(spark, record("newest", 2)))
    report_df = repairs.expire_versions(table, keep=2).select(
        "lake_day", "files_before", "files_after", "row_count"
    )
    assert row_multiset(report_df) == row_multiset(
        [(march(1), 1, 1, 1), (march(2), 3, 2, 1)]
    )
    assert row_multiset(table.read(2)) == row_multiset(
        [record("a", 1), record("newer", 2)]
    )
    with pytest.raises(LookupError):
        table.roll_back(1)


def test_expiry_reports_but_does_not_delete_files_from_previous_run(spark, folder):
    for record_id in ("old", "new"):
        VersionedTable(folder).replace_days(lake_rows(spark, record(record_id, 1)))
    table = VersionedTable(folder)
    assert list(table.expire(keep=1).values()) == [False]
    assert table.stored_files().count() == 2
