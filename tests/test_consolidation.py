"""Tests for consolidation job output, rerun behaviour and crash recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakeward.filesystem import Location
from lakeward.jobs.bronze_load import bad_files
from lakeward.jobs.catch_up import consolidate_late_days
from lakeward.jobs.consolidation import (
    NoDataError,
    add_column,
    backfill,
    consolidate_day,
    consolidate_strict,
    upload_to_lake,
)
from lakeward.jobs.quarantine import load_valid_records
from lakeward.jobs.retention import expire_bronze
from lakeward.jobs.typed_load import load_with_inferred_types
from lakeward.plans import sql
from lakeward.plans.consolidation import consolidate_inferred_types
from tests.builders import (
    HEADER,
    SimulatedCrash,
    row_multiset,
    make_csv,
    fill_table,
    keys_on_disk,
    march,
    record,
    stop,
    crash_after,
    read_stored_files,
    utc,
    write_files,
)
from tests.comparison import assert_same_table, expected_table

BRONZE_FILES = {
    "data/2025/03/01/a/data.csv": make_csv("1", "1"),
    "data/2025/03/01/b/deep/DATA.CSV": make_csv("2"),
    "data/2025/03/01/b/olddata.csv": make_csv("ignored"),
    "data/2025/03/02/a/data.csv": make_csv("3"),
    "data/2025/03/02/b/data.csv": b"\xff",
    "data/2025/03/04/a/data.csv": HEADER,
    "data/2025/03/05/a/data.csv": b"",
}
FIRST_DAY_RECORDS = [record("1", 1), record("1", 1), record("2", 1)]
EVENING = utc("2025-03-01T22:59")


def list_files(folder: Path, pattern: str = "*.parquet") -> list[str]:
    return sorted(str(path.relative_to(folder)) for path in folder.rglob(pattern))


@pytest.mark.parametrize("on_disk", [False, True])
def test_nightly_rerun_overwrites_files_but_appends_to_table(new_lake, on_disk):
    lake = new_lake(
        BRONZE_FILES
        | {"data/2025/03/01/_consolidated/data_consolidated.csv": make_csv("stale")},
        on_disk,
    )
    assert (
        consolidate_day(lake, EVENING)
        == consolidate_day(lake, utc("2025-03-01T23:00"), day_offset=-1)
        == march(1)
    )

    assert row_multiset(lake.table.read()) == row_multiset(FIRST_DAY_RECORDS * 2)
    assert list(read_stored_files(lake, "data/2025/03/01/_consolidated/").values()) == [
        make_csv("1", "1", "2").encode()
    ]
    (silver_file,) = Path(lake.silver.folder.uri).glob(
        "year=2025/month=03/day=01/part-*.parquet"
    )
    metadata = pq.ParquetFile(silver_file).metadata
    assert (
        metadata.num_rows,
        metadata.num_columns,
        metadata.row_group(0).column(0).compression,
    ) == (3, 4, "SNAPPY")

    consolidate_day(lake, EVENING, replace=True)
    assert row_multiset(lake.table.read()) == row_multiset(FIRST_DAY_RECORDS)


def test_day_without_files_raises_no_data_error(new_lake):
    with pytest.raises(NoDataError, match="data/2025/03/03/"):
        consolidate_day(new_lake(BRONZE_FILES), EVENING, day_offset=2)


def test_prefixes_time_zone_and_table_format_are_configurable(new_lake, tmp_path):
    overrides = {
        "bronze_prefix": "raw.v1/in",
        "silver_prefix": "fine",
        "time_zone": "Asia/Tokyo",
        "table_format": "orc",
    }
    lake = new_lake({"raw.v1/in/2025/03/02/a/data.csv": make_csv("1")}, **overrides)
    consolidate_day(lake, EVENING)
    assert row_multiset(lake.table.read()) == row_multiset([record("1", 2)])
    assert list_files(Path(lake.store.root.uri, "fine")) and list_files(
        tmp_path / "warehouse", "*.orc"
    )


def test_interrupted_backfill_can_be_rerun(new_lake, monkeypatch):
    lake = new_lake(BRONZE_FILES)
    fill_table(lake, *[record("old", day) for day in (1, 2, 3, 4, 5)])
    backfill(lake, last=march(1))
    assert row_multiset(lake.table.read()) == row_multiset(
        FIRST_DAY_RECORDS + [record("old", day) for day in (2, 3, 4, 5)]
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(lake.table, "replace_days", stop)
        backfill(lake)
    backfill(lake)
    assert row_multiset(lake.table.read()) == row_multiset(
        [*FIRST_DAY_RECORDS, record("3", 2), record("old", 3), record("old", 5)]
    )
    assert row_multiset(lake.silver.read()) == row_multiset(
        [*FIRST_DAY_RECORDS, record("3", 2)]
    )


def test_strict_mode_skips_failed_days_and_reports_all_bad_files(new_lake):
    lake = new_lake(
        BRONZE_FILES | {"data/2025/03/05/b/data.csv": "record_id\n1,surplus\n"}
    )
    outcomes = consolidate_strict(lake).orderBy("bronze_day").collect()
    assert [row.outcome for row in outcomes] == [
        "loaded",
        "failed",
        "no_files",
        "loaded",
        "failed",
    ]
    assert (
        row_multiset(lake.table.read())
        == row_multiset(lake.silver.read())
        == row_multiset(FIRST_DAY_RECORDS)
    )
    assert [
        key[:10] for key in list_files(Path(lake.store.root.uri, "data"), "*.csv")
    ] == ["2025/03/01", "2025/03/04"]
    assert dict(bad_files(lake).select("object_key", "reason").collect()) == {
        "data/2025/03/02/b/data.csv": "not_utf8",
        "data/2025/03/05/a/data.csv": "no_header",
        "data/2025/03/05/b/data.csv": "long_rows",
    }


def test_catch_up_reloads_only_days_with_late_files(new_lake, tmp_path):
    lake = new_lake(BRONZE_FILES, on_disk=True)

    def run_catch_up():
        return [
            row.action
            for row in consolidate_late_days(lake).orderBy("bronze_day").collect()
        ]

    assert run_catch_up() == ["first_load"] * 3
    (tmp_path / "store/data/2025/03/02/data.csv").write_text(make_csv("late"))
    files_before = list_files(tmp_path / "warehouse", "day=1/*.parquet")
    assert run_catch_up() == ["skip", "reload", "skip"]
    assert run_catch_up() == ["skip"] * 3
    assert row_multiset(lake.table.read()) == row_multiset(
        [*FIRST_DAY_RECORDS, record("3", 2), record("late", 2)]
    )
    assert list_files(tmp_path / "warehouse", "day=1/*.parquet") == files_before != []


def test_skipped_day_is_reported_when_first_file_is_unreadable(new_lake):
    lake = new_lake(
        {"data/2025/03/01/a/data.csv": b"", "data/2025/03/01/b/data.csv": make_csv("1")}
    )
    consolidate_day(lake, EVENING)
    assert row_multiset(
        consolidate_late_days(lake).select("action", "rows_before", "rows_after")
    ) == row_multiset([("skip", 1, 1)])


def test_end_to_end_on_disk_loads_only_affected_days(new_lake):
    uploads = {
        "uploads/_new/intrinsics.json": (b"", EVENING),
        "uploads/_new/data.csv": make_csv("9"),
    }
    lake = new_lake(BRONZE_FILES | uploads, on_disk=True)
    upload_to_lake(lake)
    assert upload_to_lake(lake) == {}
    assert row_multiset(
        lake.spark.table(f"{lake.settings.database}.data_consolidated")
    ) == row_multiset([*FIRST_DAY_RECORDS, record("9", 1)])
    assert not read_stored_files(lake, "uploads/")


def test_end_to_end_on_disk_matches_snapshot_query(new_lake, sample):
    objects = pq.read_table(
        [f"{sample}/upload_objects.parquet", f"{sample}/bronze_objects.parquet"]
    ).to_pylist()
    lake = new_lake(
        {row["object_key"]: (row["body"], row["last_modified"]) for row in objects},
        on_disk=True,
    )
    upload_to_lake(lake)
    assert_same_table(
        lake.table.read().toArrow(),
        expected_table(sql.statement("upload_to_lake"), sample),
    )


def test_added_column_preserves_existing_files_and_is_populated_by_later_loads(
    new_lake, tmp_path
):
    lake = new_lake(
        {"data/2025/03/01/a/data.csv": "operator,record_id\nnight shift,1\n"}
    )
    fill_table(lake, record("old", 9))
    files_before = list_files(tmp_path / "warehouse", "day=9/*.parquet")
    add_column(lake, "operator")
    add_column(lake, "operator")
    consolidate_day(lake, EVENING)
    assert row_multiset(
        lake.table.read().select("record_id", "operator")
    ) == row_multiset([("old", None), *[("1", "night shift")] * 2])
    assert list_files(tmp_path / "warehouse", "day=9/*.parquet") == files_before


def test_corrected_record_is_removed_from_quarantine(new_lake, tmp_path):
    key = "data/2025/03/01/a/data.csv"
    valid_line = "1,1740800000,{},{}\n"
    lake = new_lake({key: HEADER + valid_line + "2,yesterday,{},{}\n"}, on_disk=True)
    load_valid_records(lake)
    load_valid_records(lake)
    assert row_multiset(lake.table.read().select("record_id")) == row_multiset([("1",)])
    assert row_multiset(
        lake.quarantine.read().select("object_key", "row_no", "verdict")
    ) == row_multiset([(key, 2, "bad_time")])

    write_files(tmp_path / "store", {key: HEADER + valid_line + "2,1740800001,{},{}\n"})
    load_valid_records(lake)
    assert lake.table.read().count() == 2 and lake.quarantine.read().isEmpty()


def test_typed_load_infers_schema_from_first_day_and_rejects_type_widening(new_lake):
    lake = new_lake(
        {
            "data/2025/03/01/a/data.csv": HEADER + "007,+5,1.50,1\n",
            "data/2025/03/01/b/data.csv": HEADER + "008,6,text,2.5\n009,,1.50,\n",
            "data/2025/03/02/a/data.csv": HEADER + "010,noon,x,3\n",
            "data/2025/03/03/a/data.csv": HEADER + "011,99999999999999999999,x,3\n",
            "data/2025/03/04/a/data.csv": "record_id,results\n012,4\n",
        }
    )
    report = (
        load_with_inferred_types(lake)
        .where("column_name = 'timestamp'")
        .orderBy("bronze_day")
    )
    assert [row[2:] for row in report.collect()] == [
        ("bigint", "bigint", "loaded", 3),
        ("string", "bigint", "refused", 0),
        ("string", "bigint", "refused", 0),
        ("string", "bigint", "loaded", 1),
    ]
    assert row_multiset(lake.table.read().drop("year", "month", "day")) == row_multiset(
        [
            ("007", 5, "1.5", 1.0),
            ("008", 6, "text", 2.5),
            ("009", None, "1.50", None),
            ("012", None, None, 4.0),
        ]
    )
    assert {
        row.outcome for row in load_with_inferred_types(lake, [march(2)]).collect()
    } == {"refused"}


def test_typed_load_keeps_all_records_of_accepted_days(spark, sample):
    counts_by_day = row_multiset(
        (day,)
        for day in expected_table(sql.statement("bronze_csv_scan"), sample)[
            "bronze_day"
        ].to_pylist()
    )
    report = consolidate_inferred_types(spark, sample).collect()
    assert {(row.bronze_day,) for row in report} == set(counts_by_day)
    assert all(
        row.rows_loaded
        == (counts_by_day[(row.bronze_day,)] if row.outcome == "loaded" else 0)
        for row in report
    )


def test_expiry_retains_recent_days_unloaded_days_and_unreadable_files(new_lake):
    lake = new_lake(BRONZE_FILES, on_disk=True)
    fill_table(lake, record("1", 1), record("3", 2))
    report = expire_bronze(lake, today=march(11)).orderBy("bronze_day")
    assert [row.action for row in report.collect()] == [
        "keep_unloaded",
        "expire",
        "keep_recent",
        "keep_recent",
    ]
    assert BRONZE_FILES.keys() - read_stored_files(lake).keys() == {
        "data/2025/03/02/a/data.csv"
    }
    assert [row.hidden_files for row in report.collect()] == [
        0,
        1,
        0,
        0,
    ] and "deleted_files" not in report.columns


def test_expiry_removes_files_and_daily_csv_from_a_working_copy(new_lake):
    lake = new_lake(BRONZE_FILES)
    backfill(lake)
    report = expire_bronze(lake, today=march(20)).orderBy("bronze_day")
    assert [row.deleted_files for row in report.collect()] == [4, 2, 2, 0]
    assert keys_on_disk(lake) == [
        "data/2025/03/02/b/data.csv",
        "data/2025/03/05/a/data.csv",
    ]
    assert not list_files(Path(lake.store.root.uri), "*.csv")


@pytest.fixture
def expired_with_late_file(new_lake, tmp_path):
    """Return a lake where a loaded, expired day has a late-arriving file with one duplicate and one new record."""
    lake = new_lake(
        {key: body for key, body in BRONZE_FILES.items() if "/01/" in key}, on_disk=True
    )
    backfill(lake)
    expire_bronze(lake, today=march(20))
    (tmp_path / "store/data/2025/03/01/data.csv").write_text(make_csv("2", "late"))
    return lake


def assert_day_fully_consolidated(lake) -> None:
    assert (
        row_multiset(lake.table.read())
        == row_multiset(lake.silver.read())
        == row_multiset([*FIRST_DAY_RECORDS, record("2", 1), record("late", 1)])
    )
    assert list(read_stored_files(lake, "data/2025/03/01/_consolidated/").values()) == [
        make_csv(*"1122", "late").encode()
    ]


@pytest.mark.parametrize(
    "load",
    [consolidate_late_days, backfill, lambda lake: consolidate_day(lake, EVENING)],
)
def test_late_file_for_expired_day_is_loaded_exactly_once(expired_with_late_file, load):
    for _ in range(2):
        load(expired_with_late_file)
        assert_day_fully_consolidated(expired_with_late_file)


def test_late_file_is_loaded_exactly_once_after_crash(
    expired_with_late_file, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after(
            patch,
            Location,
            "rename",
            lambda source, *_: source.name.endswith(".parquet"),
        )
        backfill(expired_with_late_file)
    backfill(expired_with_late_file)
    assert_day_fully_consolidated(expired_with_late_file)


def test_other_load_jobs_do_not_overwrite_expired_day(expired_with_late_file):
    lake = expired_with_late_file
    load_valid_records(lake)
    load_with_inferred_types(lake)
    add_column(lake, "operator")
    assert row_multiset(lake.table.read().drop("operator")) == row_multiset(
        FIRST_DAY_RECORDS
    )
    assert row_multiset(lake.quarantine.read().select("record_id")) == row_multiset(
        [("2",), ("late",)]
    )


def test_backfill_includes_table_rows_for_expired_day_missing_from_silver(
    new_lake, tmp_path
):
    lake = new_lake(
        {"data/2025/03/01/a/data.csv": make_csv("1", "1", "2")}, on_disk=True
    )
    fill_table(lake, *FIRST_DAY_RECORDS)
    expire_bronze(lake, today=march(20))
    (tmp_path / "store/data/2025/03/01/data.csv").write_text(make_csv("2", "late"))
    backfill(lake)
    assert_day_fully_consolidated(lake)
